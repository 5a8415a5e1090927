"""Language identification by naive Bayes over hashed character n-grams.

Training counts every one-, two- and three-character sequence of all
training texts per language.  Each task sums its own counts before the
shuffle.  The log-probability matrix (languages x 32,768 hash buckets) is
broadcast; its size depends on the number of languages only, which is checked.  Scoring sums
the matrix rows of a text's n-grams with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswire.llm.inputs import corpus_table

BUCKETS = 1 << 15
UNKNOWN = "und"
SLICE_CHARS = 1 << 18
#: Most languages a model may have: the matrix then takes 128 MB.
MAX_LANGUAGES = 1000


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _grams(codes: np.ndarray) -> Iterator[np.ndarray]:
    """Hash buckets of the 1-, 2- and 3-grams that end at each character."""
    rolling = codes * np.uint32(0x9E3779B1)
    for n in range(3):
        if n:
            rolling = rolling[1:] * np.uint32(0x85EBCA6B) + codes[n:] * np.uint32(0x9E3779B1)
        yield ((rolling ^ (rolling >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(17)


def _runs(texts: list[str | None]) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Yield (rows, starts, character codes) of joined texts, long ones in parts.

    Two blanks stand between texts, so no n-gram mixes letters of two texts.
    """
    rows: list[int] = []
    parts: list[str] = []
    held = 0
    for row, text in enumerate(texts):
        text = text or ""
        for at in range(0, max(len(text), 1), SLICE_CHARS):
            part = text[max(at - 2, 0):at + SLICE_CHARS]
            rows.append(row)
            parts.append(part.lower() + "  ")
            held += len(part) + 2
            if held >= SLICE_CHARS:
                yield rows, np.cumsum([0, *map(len, parts)])[:-1], _codes("".join(parts))
                rows, parts, held = [], [], 0
    if rows:
        yield rows, np.cumsum([0, *map(len, parts)])[:-1], _codes("".join(parts))


def count_grams(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """(lang, bucket, n): n-gram counts of all texts per language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, langs = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for lang in set(langs):
                counts = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for _, _, codes in _runs([t for t, of in zip(texts, langs) if of == lang]):
                    for buckets in _grams(codes):
                        counts += np.bincount(buckets, minlength=BUCKETS)
        for lang, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(counts[used])],
                ["lang", "bucket", "n"])

    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    return (rows.filter("text IS NOT NULL AND lang IS NOT NULL")
            .mapInArrow(count, "lang string, bucket int, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")))


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages in order, and log P(n-gram | language) as buckets x languages.

    Raises if there are more than ``MAX_LANGUAGES``.
    """
    if docs.select(lang_col).distinct().limit(MAX_LANGUAGES + 2).count() > MAX_LANGUAGES + 1:  # one may be NULL
        raise ValueError(f"more than {MAX_LANGUAGES} languages in {lang_col}")
    counts = count_grams(docs, text_col, lang_col).toPandas()
    langs = sorted(counts["lang"].unique())
    table = np.full((BUCKETS, len(langs)), 0.5)
    table[counts["bucket"], np.searchsorted(langs, counts["lang"])] += counts["n"]
    return langs, np.log(table / table.sum(axis=0)).astype(np.float32)


def predict_languages(docs: DataFrame, model: tuple[list[str], np.ndarray], text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the posterior at equal priors, 0 to 1).

    A text that is null, or has no letter, is ``und`` with score 0, and so is
    every text if the model saw no training text.  Ties go to the first
    language in alphabetical order.  All columns of ``docs`` stay, except
    that columns named like the two results are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts):
        import pandas as pd

        langs, table = shared.value
        values = texts.tolist()
        sums = np.zeros((len(values), len(langs)))
        for rows, starts, codes in _runs(values) if langs else ():
            for buckets in _grams(codes):
                gathered = table[buckets]
                np.add.at(sums, rows, np.add.reduceat(gathered, np.minimum(starts, len(gathered) - 1), dtype=np.float64))
        known = np.array([bool(langs) and isinstance(t, str) and any(map(str.isalpha, t)) for t in values], bool)
        if not langs:
            return pd.DataFrame({"lang": [UNKNOWN] * len(values), "score": 0.0})
        best = sums.argmax(axis=1)
        odds = np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
        return pd.DataFrame({"lang": np.where(known, np.array(langs, object)[best], UNKNOWN),
                             "score": np.where(known, 1 / odds, 0.0)})

    return (docs.withColumn("__language", predict(F.col(text_col)))
            .withColumns({"lang_pred": F.col("__language.lang"), "score": F.col("__language.score")})
            .drop("__language"))


def held_out(id_col: str = "doc_id"):
    """A fifth of all ids, chosen by checksum, that no model learns from."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of them."""
    docs = corpus_table(spark, data_dir, "documents")
    model = fit_languages(docs.filter(~held_out()))
    return predict_languages(docs.select("doc_id", "text", held_out().alias("held_out")), model).drop("text")
