"""Dense 1..N numbering in a global order without a single-task window.

A global ``row_number()`` window pulls every row into one task.  Here the
rows are range-partitioned and sorted by the order, each row gets its
index inside its partition, and partition offsets (one row per partition,
so a bounded table) are added.  The tagged rows are checkpointed to the
shared checkpoint folder first, so the counts and the numbering read the
very same rows even if an executor is lost in between.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dense_numbers(df: DataFrame, order_by: Sequence[Column], name: str = "row_num",
                  start: int = 1) -> DataFrame:
    """Add ``name`` = position (from ``start``) of each row in ``order_by``."""
    tagged = (
        df.orderBy(*order_by)
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    local_index = F.col("__mono") - F.shiftleft(F.col("__part").cast("bigint"), 33)
    return (
        tagged.join(F.broadcast(offsets), "__part")
        .withColumn(name, F.col("__off") + local_index + F.lit(start))
        .drop("__part", "__mono", "__off")
    )
