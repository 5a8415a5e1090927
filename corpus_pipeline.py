"""A cleaning pipeline from raw documents to tokens, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame.  ``run``
writes every stage's result as Parquet to the shared folder and reads it again
as the next one's input, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswire.llm.bpe import default_vocabulary, encode_texts
from presswire.llm.contamination import find_contamination
from presswire.llm.inputs import corpus_table, staged
from presswire.llm.neardup import near_duplicates
from presswire.llm.secrets import mask_secrets
from presswire.llm.toxicity import fit_toxicity, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject, with all their columns as they were.

    Null and empty texts stay.  Repeated rows share one verdict.
    """
    weights = fit_toxicity(docs, corpus_table(spark, data_dir, "labels"))
    return score_toxicity(docs, weights, prefix="__toxicity_").filter("__toxicity_score < 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group that shares 80 percent of its shingles.

    Null and empty texts are alike to nothing and stay.
    """
    kept = near_duplicates(docs, percent=80).filter("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark.  Null and empty texts stay."""
    found = find_contamination(docs, corpus_table(spark, data_dir, "benchmark")).filter("n_hit > 0")
    return docs.join(found.select("doc_id"), "doc_id", "left_anti")


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets masked and ``n_chars`` counted anew.

    Null texts stay null and have a null ``n_chars``.
    """
    return mask_secrets(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with their token ids.  Fails if decoding doesn't restore a text.

    A null text has no tokens.  Columns called ``ids`` or ``n_tokens`` are replaced.
    """
    encoded = encode_texts(docs, default_vocabulary())
    restored = F.col("decoded") == F.coalesce("text", F.lit(""))
    count = F.when(restored, F.col("n_tokens")).otherwise(F.raise_error(F.lit("decoded text differs")).cast("long"))
    return encoded.withColumn("n_tokens", count).drop("decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", hide_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
