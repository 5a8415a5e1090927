"""Fingerprints of documents that can be compared and merged without the texts.

A fingerprint holds every hash of a five-word shingle that lies below a fixed
eighth of the hash range.  The same part of the range is kept for a short text
and for a very long one, so fingerprints also tell how much of one text
another one holds, and that of two texts together follows from their own.  A
text with few hashes in that part keeps its ``LEAST`` smallest ones, so that
short texts can be compared too.

Fingerprints are arrays of longs in ascending order, made and compared with
column expressions alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presswire.llm.inputs import corpus_table, staged
from presswire.operators.numbering import dense_numbers

SHINGLE_WORDS = 5
LEAST = 32
HIGHEST = (1 << 63) - 1
#: Hashes up to this one, an eighth of all, are always kept.
ALWAYS = -(1 << 63) + (1 << 61) - 1


def _retained(hashes: str) -> Column:
    """What a fingerprint keeps of the distinct hashes in a column."""
    low = F.filter(hashes, lambda h: h <= ALWAYS)
    return F.when(F.size(low) >= LEAST, F.sort_array(low)).otherwise(F.slice(F.sort_array(hashes), 1, LEAST))


def with_fingerprint(docs: DataFrame, text_col: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of each text, replacing any column called ``name``.

    Shingles are runs of five words; a text of fewer words is one shingle.
    White space (ASCII) separates words, and case doesn't matter.  A null text or
    one without words has an empty fingerprint.  Equal texts have equal ones.
    """
    # Each step is a column of its own: inside a lambda it would be computed for every element.
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(text_col), F.lit(""))), r"\s+"), "")
    last = F.greatest(F.size("__words") - SHINGLE_WORDS, F.lit(0))
    hashed = F.transform(F.sequence(F.lit(0), last), lambda at: F.xxhash64(
        *[F.get("__words", at + i) for i in range(SHINGLE_WORDS)]))
    none = F.array().cast("array<bigint>")
    return (docs.withColumn("__words", words)
            .withColumn("__hashes", F.when(F.size("__words") > 0, F.array_distinct(hashed)).otherwise(none))
            .withColumn(name, _retained("__hashes")).drop("__words", "__hashes"))


def with_merged(pairs: DataFrame, a: str, b: str, name: str) -> DataFrame:
    """Add the fingerprint of all shingles of two texts, from their fingerprints ``a`` and ``b``."""
    return pairs.withColumn("__hashes", F.array_union(a, b)).withColumn(name, _retained("__hashes")).drop("__hashes")


def with_likeness(pairs: DataFrame, a: str, b: str, likeness: str, contained: str) -> DataFrame:
    """Compare the fingerprints in columns ``a`` and ``b``.

    ``likeness`` estimates the shingles in both texts as a share of those in either, and
    ``contained`` the share of a's shingles that b has.  Both are 1 for equal
    fingerprints, also empty ones.  ``contained`` is null if ``b`` is too
    coarse to tell.
    """
    def complete_to(fingerprint: str) -> Column:
        """The value up to which a fingerprint has all hashes of its text."""
        last = F.greatest(F.lit(ALWAYS), F.element_at(fingerprint, -1))
        return F.when(F.size(fingerprint) < LEAST, F.lit(HIGHEST)).otherwise(last)

    def known(fingerprint: str) -> Column:
        return F.filter(fingerprint, lambda h: h <= F.col("__bound"))

    both, of_a, of_b = F.size(F.array_intersect("__a", "__b")), F.size("__a"), F.size("__b")
    same = F.col(a) == F.col(b)
    return (pairs.withColumn("__bound", F.least(complete_to(a), complete_to(b)))
            .withColumns({"__a": known(a), "__b": known(b)}).withColumn("__both", both)
            .withColumns({
                likeness: F.when(same, 1.0).otherwise(F.col("__both") / F.greatest(of_a + of_b - F.col("__both"), F.lit(1))),
                contained: F.when(same, 1.0).when(of_a > 0, F.col("__both") / of_a)})
            .drop("__bound", "__a", "__b", "__both"))


def with_ending_from_next(docs: DataFrame) -> DataFrame:
    """Documents whose last third is replaced by the start of the next one.

    ``docs`` has ``doc_id`` (unique), ``text`` (not null) and ``fingerprint``.
    The next document has the next smaller id; the first follows the last.
    Adds ``edited``, the changed text, and ``next_fingerprint``.

    Only ids are put in order.  Each text then goes to its own document's task
    and, up to the length needed, to that of the document before.
    """
    ids = docs.select("doc_id", F.floor(F.char_length("text") / 3).alias("wanted"))
    order = staged(dense_numbers(ids, [F.desc("doc_id")], "place"), "document-order")
    takers = order.select(F.col("doc_id").alias("taker"), "wanted", (F.col("place") % F.lit(order.count()) + 1).alias("place"))
    givers = takers.join(order.select("doc_id", "place"), "place").select("doc_id", "taker", "wanted")
    openings = docs.join(givers, "doc_id").select(
        F.col("taker").alias("doc_id"), "wanted", F.substring("text", F.lit(1), F.col("wanted")).alias("opening"),
        F.col("fingerprint").alias("next_fingerprint"))
    kept = F.substring("text", F.lit(1), F.char_length("text") - F.col("wanted"))
    return docs.join(openings, "doc_id").select(*docs.columns, F.concat(kept, "opening").alias("edited"), "next_fingerprint")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, compared with that of an edited text and of the next document."""
    texts = corpus_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    edited = with_fingerprint(with_ending_from_next(with_fingerprint(texts)), "edited", "edited_fingerprint")
    compared = with_likeness(edited, "fingerprint", "edited_fingerprint", "near_edited", "contained_in_edited")
    compared = with_likeness(compared, "fingerprint", "next_fingerprint", "near_next", "contained_in_next")

    def as_text(fingerprint: str) -> Column:
        return F.array_join(F.transform(fingerprint, F.hex), " ").alias(fingerprint)

    return compared.select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        as_text("fingerprint"), as_text("edited_fingerprint"), "near_edited", "near_next",
        "contained_in_edited", "contained_in_next")
