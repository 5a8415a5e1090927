"""Balanced shards that never split a group of equal texts.

Texts are hashed to an ordered line of 65,536 atomic groups, so all copies
of a text share a group.  The shards are contiguous runs of groups.  A binary
search finds the smallest shard capacity for which a greedy pass needs no
more shards than asked for, and the line is cut within that capacity.

The line has a fixed length whatever the corpus size, so planning the cuts
reads one small aggregate.  Rows are numbered inside (shard, id bucket)
cells, which hold about 1/160,000 of the rows each even if one text makes
up a third of the corpus.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presswire.llm.inputs import corpus_table, staged

GROUPS = 1 << 16
CELLS = 4096
ROW_OVERHEAD = 16


def smallest_capacity(sizes: list[int], n_shards: int) -> int:
    """Least capacity for which ``sizes``, kept in order, fit ``n_shards`` runs."""
    ends = list(accumulate(sizes))
    total = ends[-1] if ends else 0

    def fits(capacity: int) -> bool:
        filled = 0
        for _ in range(n_shards):
            at = bisect_right(ends, filled + capacity)
            if at == len(ends):
                return True
            filled = ends[at - 1] if at else 0
        return False

    low, high = max([0, -(-total // n_shards), *sizes]), total
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return low


def cut_points(sizes: list[int], n_shards: int) -> list[int]:
    """Indexes at which shards 1, 2, ... begin, none above the smallest capacity.

    Within that capacity each cut is put as near as it can be to an even
    share of what is left, so the last shards aren't left short.
    """
    capacity = smallest_capacity(sizes, n_shards)
    ends = [0, *accumulate(sizes)]
    total, cuts, at = ends[-1], [], 0
    earliest = [len(sizes)]  # where the last k shards can begin at the earliest
    for _ in range(n_shards - 1):
        earliest.append(bisect_left(ends, ends[earliest[-1]] - capacity))
    for left in range(n_shards, 1, -1):
        want = ends[at] + (total - ends[at]) / left
        cut = bisect_left(ends, want, at)
        if cut > at and want - ends[cut - 1] < ends[min(cut, len(sizes))] - want:
            cut -= 1
        latest = bisect_right(ends, ends[at] + capacity) - 1
        at = max(at, min(max(cut, earliest[left - 1]), latest))
        cuts.append(at)
    return cuts


def shard_documents(docs: DataFrame, n_shards: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Assign every row to a shard of near-equal bytes and number it there.

    Returns the id, ``size`` (UTF-8 bytes plus 16), ``text_crc32``, ``shard``
    and ``slot`` (gapless from 0 in each shard).  A null text counts as an
    empty one.  Repeated rows each get a slot of their own.  An empty table
    gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = staged(docs.select(
        F.col(id_col),
        (F.octet_length(text) + F.lit(ROW_OVERHEAD)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(GROUPS)).cast("int").alias("group_no"),
        F.pmod(F.xxhash64(F.col(id_col)), F.lit(CELLS)).cast("int").alias("cell"),
    ), "shard-rows")
    sizes = [0] * GROUPS
    for group_no, size in rows.groupBy("group_no").agg(F.sum("size")).collect():
        sizes[group_no] = size
    shard = F.lit(0)
    for cut in cut_points(sizes, n_shards):
        shard = shard + (F.col("group_no") >= cut).cast("int")
    placed = rows.withColumn("shard", shard)

    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = placed.groupBy("shard", "cell").agg(F.count(F.lit(1)).alias("n"))
    firsts = cells.select("shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first_slot"))
    within = Window.partitionBy("shard", "cell").orderBy(id_col, "text_crc32")
    return (
        placed.withColumn("index", F.row_number().over(within) - 1)
        .join(firsts, ["shard", "cell"])
        .select(id_col, "size", "text_crc32", "shard", (F.col("first_slot") + F.col("index")).alias("slot"))
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes, copies kept together."""
    shards = shard_documents(corpus_table(spark, data_dir, "documents"), 40)
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
