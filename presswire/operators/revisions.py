"""History of changing values: the versions of each key and when each was current.

A window over a key would send all its rows to one task.  Here the rows are
dealt in order over range partitions, so a key with very many rows spans
several.  Versions are found inside each partition, and a few figures for each key and
partition tell how they connect.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presswire.session import new_run_dir


def versions(rows: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str], parts: int | None = None) -> DataFrame:
    """One row for each run of equal ``values`` in a key's rows.

    Rows go by ``order``, whose first column is a time, and then by ``values``
    (ascending, NULL first).  NULL equals NULL.  A value that returns after another
    starts a new run.  Returns ``keys``, ``version`` (from 1), ``values``,
    ``valid_from`` and ``valid_to`` (NULL for the last version).  ``parts``
    is the number of range partitions, by default Spark's own choice.
    """
    spark, time = rows.sparkSession, order[0]
    sort = [*order, *[v for v in values if v not in order]]
    dealt = rows.select(*dict.fromkeys([*keys, *sort])).repartitionByRange(*([parts] if parts else []), *keys, *sort)
    path = new_run_dir(spark, "ordered-versions")
    dealt.withColumn("part", F.spark_partition_id()).write.parquet(path)
    dealt = spark.read.parquet(path)

    def along(*by: str):
        return Window.partitionBy(*keys, *by)

    value = F.struct(*values)
    in_part = along("part").orderBy(*sort)
    # The value of the row before: in the same partition, or the last one of the key's partition before.
    last = dealt.groupBy(*keys, "part").agg(F.max(F.struct(*sort)).alias("last"))
    carried = last.withColumn("carried", F.lag("last").over(along().orderBy("part"))).select(
        *keys, "part", F.when(F.col("carried").isNotNull(), F.struct(*[F.col("carried")[v].alias(v) for v in values])).alias("carried"))
    heads = dealt.withColumns({"before": F.lag(value).over(in_part), "row": F.row_number().over(in_part)})
    same = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys] + [F.col("part") == F.col("__part")]
    carried = carried.select(*[F.col(c).alias(f"__{c}") for c in (*keys, "part")], "carried")
    first_rows = heads.filter("row = 1").join(carried, same, "left").withColumn("before", F.col("carried")).select(heads.columns)
    starts = heads.filter("row > 1").union(first_rows).filter(F.col("before").isNull() | ~value.eqNullSafe(F.col("before")))

    # How many versions earlier partitions have, and when the next one with any starts.
    per_part = starts.groupBy(*keys, "part").agg(F.count(F.lit(1)).alias("n"), F.min(time).alias("first"))
    ordered = along().orderBy("part")
    links = per_part.select(
        *[F.col(c).alias(f"__{c}") for c in (*keys, "part")],
        (F.sum("n").over(ordered) - F.col("n")).alias("earlier"), F.lead("first").over(ordered).alias("next_part"))
    return (starts.withColumns({"index": F.row_number().over(in_part), "next": F.lead(time).over(in_part)})
            .join(links, same)
            .select(*keys, (F.col("earlier") + F.col("index")).alias("version"), *values, F.col(time).alias("valid_from"),
                    F.coalesce("next", "next_part").alias("valid_to")))
