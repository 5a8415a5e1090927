"""Rows that jobs add batch by batch, stored so that a batch reads only its own days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswire.sources.tables import has_files


class DayStore:
    """Parquet files in folders by ``day`` and, below, by ``batch_id``.

    ``schema`` is that of the other columns, as DDL.  A batch that is run again
    replaces what it wrote before.  Rows may have no day.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark, self.root, self.schema = spark, root, f"{schema}, day date, batch_id bigint"

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Add the rows of one batch: few files a day, a busy day in several tasks.

        The rows are dealt by ranges, as streams don't adapt their plans: each
        task writes a few days, and the hashes split a day with many rows.
        """
        dealt = rows.repartitionByRange("day", F.xxhash64(*rows.columns))
        (dealt.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(self.root))

    def of_days(self, days: DataFrame) -> DataFrame:
        """All stored rows of the days in ``days.day``."""
        names = sorted({str(r.day or "__HIVE_DEFAULT_PARTITION__") for r in days.select("day").distinct().collect()})
        return self._read(f"{self.root}/day={{{','.join(names)}}}")

    def all_days(self) -> DataFrame:
        """All stored rows."""
        return self._read(self.root)

    def _read(self, path: str) -> DataFrame:
        if not has_files(self.spark, path, basePath=self.root):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).option("basePath", self.root).parquet(path)
