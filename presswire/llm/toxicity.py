"""Toxicity by multiple-instance learning over sentences.

Only documents carry labels, but a document is toxic because of some of its
sentences.  Each sentence gets a logistic score from its words, and the
document's score is their noisy-or: 1 - prod(1 - p(sentence)).  Gradients
flow through the noisy-or, so training on document labels teaches the model
which sentences, and which words, are to blame.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presswire.llm.inputs import corpus_table, staged, with_text_results
from presswire.llm.language import held_out
from presswire.llm.textbytes import running_hash, slices, span_hashes, word_spans

BUCKETS = 1 << 18
#: Besides whole words, their first so many bytes count, so that stems are learned.
STEM_BYTES = (4, 5, 6, 7)
#: Log-odds of a sentence without any telling word.
BACKGROUND = -7.0
#: Labelled documents used for training: at most so many of each label, and so many bytes in all.
SAMPLE_PER_LABEL = 2000
SAMPLE_BYTES = 1 << 24
MIN_DOCUMENTS = 3

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTER = np.zeros(256, bool)
_LETTER[97:123] = _LETTER[128:] = True
_STOP = np.zeros(256, bool)
_STOP[[ord(c) for c in ".!?\n"]] = True


def _sentences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word and stem buckets, the sentence of each, and where sentences start.

    A document always starts a sentence, and so does the byte after a stop.
    """
    lower = _LOWER[data]
    starts, ends = word_spans(_LETTER[lower], offsets)
    begins = np.flatnonzero(_STOP[data]) + 1
    begins = np.union1d(offsets[:-1], begins[begins < len(data)])
    sentence = np.searchsorted(begins, starts, "right") - 1
    sums = running_hash(lower)
    hashes, owners = [span_hashes(sums, starts, ends)], [sentence]
    for length in STEM_BYTES:
        longer = ends - starts > length
        hashes.append(span_hashes(sums, starts[longer], starts[longer] + length) + np.uint64(length << 50))
        owners.append(sentence[longer])
    return (np.concatenate(hashes) >> np.uint64(46)).astype(np.int64), np.concatenate(owners), begins


def _once(word: np.ndarray, sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word once per sentence, however often the sentence repeats it."""
    pairs = np.unique(sentence * BUCKETS + word)
    return pairs % BUCKETS, pairs // BUCKETS


def _evidence(z: np.ndarray) -> np.ndarray:
    """-log(1 - p) of each sentence, less that of a sentence without telling words."""
    return np.maximum(np.logaddexp(0, z) - np.logaddexp(0, BACKGROUND), 0)


def fit_noisy_or(texts: pa.Array, toxic: np.ndarray, epochs: int = 140, rate: float = 0.1,
                 sparsity: float = 3e-4) -> np.ndarray:
    """Word weights of the sentence model, learned from document labels.

    Full-batch Adam.  An L1 step picks the telling words in the first half; the
    second half fits their weights without it.  Words seen in fewer than
    ``MIN_DOCUMENTS`` documents get no weight.  If the labels are all alike
    there is nothing to learn, and every document scores 0.
    """
    parts, n_sentences = [], 0
    documents = np.zeros(BUCKETS, np.int32)
    for first, offsets, data in slices(texts):
        bucket, sentence, begins = _sentences(data, offsets)
        bucket, sentence = _once(bucket, sentence)
        owner = np.searchsorted(offsets, begins, "right") - 1
        documents += np.bincount(np.unique(owner[sentence] * BUCKETS + bucket) % BUCKETS, minlength=BUCKETS).astype(np.int32)
        parts.append((bucket.astype(np.int32), (sentence + n_sentences).astype(np.int32), (first + owner).astype(np.int32)))
        n_sentences += len(begins)
    weights = np.zeros(BUCKETS, np.float32)
    if not n_sentences or toxic.min() == toxic.max():
        return weights
    kept = [documents[bucket] >= MIN_DOCUMENTS for bucket, _, _ in parts]
    word = np.concatenate([bucket[k] for (bucket, _, _), k in zip(parts, kept)])
    sentence = np.concatenate([s[k] for (_, s, _), k in zip(parts, kept)])
    owner = np.concatenate([o for _, _, o in parts])
    del parts, kept
    vocabulary, word = np.unique(word, return_inverse=True)

    positive = toxic.astype(bool)
    share = 1 / len(toxic)
    w, m, v = np.zeros((3, len(vocabulary)))
    for step in range(1, epochs + 1):
        z = BACKGROUND + np.bincount(sentence, w[word], n_sentences)
        total = np.maximum(np.bincount(owner, _evidence(z), len(toxic)), 1e-3)
        slope = share * np.where(positive, -1 / np.expm1(np.minimum(total, 50)), 1.0)
        dz = slope[owner] / (1 + np.exp(-np.clip(z, -50, 50)))
        gradient = np.bincount(word, dz[sentence], len(w))
        m = 0.9 * m + 0.1 * gradient
        v = 0.99 * v + 0.01 * gradient**2
        stride = rate / (np.sqrt(v / (1 - 0.99**step)) + 1e-4)
        w = w - stride * m / (1 - 0.9**step)
        if step <= epochs // 2:
            w = np.sign(w) * np.maximum(np.abs(w) - stride * sparsity, 0)
            chosen = w != 0
        w = w * chosen
    weights[vocabulary] = w
    return weights


def score_texts(texts: pa.Array, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document score, and worst sentence as (score, first byte, end byte), per text."""
    score, worst = np.zeros(len(texts)), np.zeros(len(texts))
    begin, end = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    for first, offsets, data in slices(texts):
        bucket, sentence, begins = _sentences(data, offsets)
        has_words = np.bincount(sentence, minlength=len(begins)) > 0
        telling = weights[bucket] != 0
        bucket, sentence = _once(bucket[telling], sentence[telling])
        z = np.bincount(sentence, weights[bucket], len(begins))
        begins, z = begins[has_words], (z + BACKGROUND)[has_words]
        if not len(begins):
            continue
        owner = np.searchsorted(offsets, begins, "right") - 1
        rows = slice(first, first + len(offsets) - 1)
        score[rows] = -np.expm1(-np.bincount(owner, _evidence(z), len(offsets) - 1))
        order = np.lexsort((-np.arange(len(z)), z, owner))
        last = order[np.append(np.flatnonzero(np.diff(owner[order])), len(order) - 1)]
        at = first + owner[last]
        worst[at] = 1 / (1 + np.exp(-z[last]))
        begin[at] = begins[last] - offsets[owner[last]]
        stops = np.append(np.flatnonzero(_STOP[data]) + 1, len(data))
        end[at] = np.minimum(stops[np.searchsorted(stops, begins[last], "right")], offsets[owner[last] + 1]) - offsets[owner[last]]
    return score, worst, begin, end


def training_sample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "toxic", per_label: int = SAMPLE_PER_LABEL, n_bytes: int = SAMPLE_BYTES) -> pa.Table:
    """At most ``per_label`` labelled texts of each label, by id checksum.

    A bounded sample for the driver: it ends with the text that takes it past
    ``n_bytes``.  Texts of any length can be in it.  Null texts are left out.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("text IS NOT NULL")
    usable = staged(known.filter("label IN (0, 1)").dropDuplicates(["id"])
                    .join(texts.groupBy("id").agg(F.max(F.octet_length("text")).alias("size")), "id"), "labelled-ids")
    order = [F.xxhash64("id"), F.col("id")]
    clean, toxic = (usable.filter(F.col("label") == label).orderBy(*order).limit(per_label) for label in (0, 1))
    before = F.sum("size").over(Window.orderBy(*order)) - F.col("size")
    chosen = clean.union(toxic).withColumn("before", before).filter(F.col("before") < n_bytes)
    return texts.join(F.broadcast(chosen.select("id", "label")), "id").orderBy("id").select("text", "label").toArrow()


def score_toxicity(docs: DataFrame, weights: np.ndarray, text_col: str = "text", prefix: str = "") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and the most toxic sentence of each text.

    The sentence is given as ``sentence_score`` and its byte range in the
    UTF-8 text.  A null text, or one without words, scores 0 with an empty
    range.  Ties between sentences go to the first.  ``prefix`` goes before the
    new columns' names, which replace columns of the same name.
    """
    kinds = {"score": "double", "sentence_score": "double", "sentence_start": "long", "sentence_end": "long"}
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    return with_text_results(
        docs, text_col, {prefix + name: kind for name, kind in kinds.items()},
        lambda: lambda texts: [pa.array(x) for x in score_texts(texts, shared.value)])


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Word weights learned from the labelled documents that aren't held out."""
    sample = training_sample(docs, labels.filter(~held_out()))
    return fit_noisy_or(sample["text"].combine_chunks(), sample["label"].to_numpy())


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs, labels = corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "labels")
    scored = score_toxicity(docs.select("doc_id", "text"), fit_toxicity(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
                         "sentence_score", "sentence_start", "sentence_end")
