"""How quality filters interact, whatever order they run in.

Filters overlap: a document that one removes can't be removed by the next.
Each document is reduced to a mask of the filters it fails.  The documents of
one part and mask make a cell, and every cell is folded across all orders of
the filters.  This gives each order's steps, weighted by the cell's counts.
Summing the steps over the cells gives the report.

There are at most 2**n cells for each part, so the folding doesn't grow with the
corpus.  Only the masks are computed over all documents.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presswire.llm.inputs import corpus_table, staged

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def filter_steps(mask: Column, n_filters: int, weights: Mapping[str, Column]) -> Column:
    """An array with one struct for each order of the filters and each of its steps.

    ``mask`` has bit i set if the cell fails filter i.  ``weights`` holds the
    cell's counts ``docs``, ``good`` and ``toxic``.
    """
    orders = F.lit([list(order) for order in permutations(range(n_filters))])

    def count(condition: Column, of: str = "docs") -> Column:
        return F.when(condition, weights[of]).otherwise(F.lit(0)).cast("long")

    def fold(order: Column, order_no: Column) -> Column:
        def step(state: Column, filter_no: Column) -> Column:
            gone, fails = state["gone"], F.getbit(mask, filter_no) == 1
            removed = ~gone & fails
            return F.struct((gone | fails).alias("gone"), F.concat(state["steps"], F.array(F.struct(
                order_no.alias("order_no"), (F.size(state["steps"]) + 1).alias("step"), filter_no.alias("filter_no"),
                count(~gone & ~fails).alias("kept"), count(removed).alias("removed"), count(gone & fails).alias("redundant"),
                count(fails & (F.bit_count(mask) == 1)).alias("unique_fails"),
                count(removed, "good").alias("good_lost"), count(removed, "toxic").alias("toxic_lost"),
            ))).alias("steps"))

        kinds = ", ".join(["order_no int", "step int", "filter_no int", *(f"{c} bigint" for c in COUNTS)])
        start = F.struct(F.lit(False).alias("gone"), F.from_json(F.lit("[]"), f"array<struct<{kinds}>>").alias("steps"))
        return F.aggregate(order, start, step, lambda state: state["steps"])

    return F.flatten(F.transform(orders, fold))


def audit_filters(docs: DataFrame, filters: Mapping[str, Column], part: Column, good: Column, toxic: Column) -> DataFrame:
    """Count what each filter removes at each step of every order, for each part of ``docs``.

    ``filters`` maps one-letter names to conditions that are true if a
    document fails.  A condition that is null counts as passed, and a null
    ``good`` or ``toxic`` as false.  A null part counts as ''.  Repeated rows
    each count.  An empty table gives an empty result.  With n filters each
    part has n! * n rows, so n should stay small.

    Returns ``part``, ``filter_order``, ``step`` (from 1), the counts
    of ``COUNTS`` and ``shapley``: what the step's filter removes, summed
    over all orders.
    """
    def ones(condition: Column) -> Column:
        return F.coalesce(condition.cast("int"), F.lit(0))

    mask = sum((ones(fails) * (1 << i) for i, fails in enumerate(filters.values())), F.lit(0))
    cells = docs.groupBy(F.coalesce(part, F.lit("")).alias("part"), mask.alias("mask")).agg(
        F.count(F.lit(1)).alias("docs"), F.sum(ones(good)).alias("good"), F.sum(ones(toxic)).alias("toxic"))
    steps = filter_steps(F.col("mask"), len(filters), {c: F.col(c) for c in ("docs", "good", "toxic")})
    names = F.lit(["".join(order) for order in permutations(filters)])
    summed = (cells.select("part", F.inline(steps)).groupBy("part", "order_no", "step", "filter_no")
              .agg(*[F.sum(c).alias(c) for c in COUNTS]))
    return summed.select(
        "part", F.get(names, F.col("order_no")).alias("filter_order"), "step", *COUNTS,
        F.sum("removed").over(Window.partitionBy("part", "filter_no")).alias("shapley"))


def with_earlier_copies(docs: DataFrame, id_col: str, digest_col: str, name: str) -> DataFrame:
    """Add ``name``: whether a smaller id has the same digest.

    The smallest id of each digest is found with map-side combining and joined back by
    id, so a text with very many copies never gathers in one task.
    """
    first = docs.groupBy(digest_col).agg(F.min(id_col).alias(id_col)).withColumn("__first", F.lit(True))
    return docs.join(first, [id_col, digest_col], "left").withColumn(name, F.col("__first").isNull()).drop("__first")


def text_failures(docs: DataFrame, keep: Sequence[str] = (), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document, which of five text filters it fails.

    Returns the id, the columns of ``keep``, ``short`` (under 200 words), ``repetitive`` (less than
    half of the words distinct), ``capitals`` (over 3 % of the characters are
    A to Z), ``symbols`` (any of ``#$%&*|``) and ``copied`` (a smaller id has
    the same text).  Words are what ASCII white space separates, with their
    case.  A null text counts as an empty one.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    rows = docs.select(id_col, *keep, text.alias("__text"), words.alias("__words")).select(
        id_col, *keep,
        (F.size("__words") < 200).alias("short"),
        (100 * F.size(F.array_distinct("__words")) < 50 * F.size("__words")).alias("repetitive"),
        (100 * F.regexp_count("__text", F.lit("[A-Z]")) > 3 * F.char_length("__text")).alias("capitals"),
        F.col("__text").rlike(r"[#$%&*|]").alias("symbols"),
        F.sha2("__text", 256).alias("__digest"))
    return with_earlier_copies(staged(rows, "text-failures"), id_col, "__digest", "copied").drop("__digest")


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five text filters in all 120 orders, for each language of the documents."""
    docs = corpus_table(spark, data_dir, "documents")
    labels = corpus_table(spark, data_dir, "labels").select("doc_id", "quality", "toxic")
    rows = text_failures(docs, ["lang"]).join(labels, "doc_id", "left")
    names = {"A": "short", "B": "repetitive", "C": "capitals", "D": "symbols", "E": "copied"}
    return audit_filters(rows, {letter: F.col(name) for letter, name in names.items()}, F.col("lang"),
                         F.col("quality") == 1, F.col("toxic") == 1)
