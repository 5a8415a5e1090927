"""Input tables and a small path-backed warehouse catalog."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OVERWRITE_CONF = "spark.sql.sources.partitionOverwriteMode"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``<folder>/<name>.parquet``; filters and projections push down."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def has_files(spark: SparkSession, path: str, **options: str) -> bool:
    """Whether ``path`` holds Parquet files.  Any other fault in reading them raises."""
    try:
        spark.read.options(**options).parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
    return True


class Warehouse:
    """A Spark database whose tables live as Parquet under one folder.

    Tables are registered in the session catalog, so they can be queried
    with ``spark.table`` or SQL, and their files sit in shared storage so
    executors and later jobs can read them.  Writes always state their
    save mode.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or f"pw_{uuid.uuid4().hex[:10]}"
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}/_db'"
        )

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def register(self, table: str, path: str, fmt: str = "parquet") -> None:
        """Register existing files as an external table (no copy)."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} USING {fmt} LOCATION '{path}'"
        )

    def declare(self, table: str, schema) -> None:
        """Create an empty table with exactly ``schema`` unless it exists.

        No files are written; later writers (batch or stream) append files
        under the table's folder, or in folders below it.
        """
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({cols}) USING parquet "
            f"OPTIONS (recursiveFileLookup 'true') LOCATION '{self.path(table)}'"
        )

    def overwrite(self, df: DataFrame, table: str, partition_by: list[str] | None = None,
                  fmt: str = "parquet") -> DataFrame:
        """Replace a table's contents and return a fresh scan of it."""
        writer = df.write.mode("overwrite").format(fmt).option("path", self.path(table))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(self.name(table))
        return self.table(table)

    def overwrite_partitions(self, df: DataFrame, table: str) -> DataFrame:
        """Replace only the partitions that ``df`` has rows for, in an existing table."""
        rows = df.select(*self.table(table).columns)
        before = self.spark.conf.get(OVERWRITE_CONF)
        self.spark.conf.set(OVERWRITE_CONF, "dynamic")  # insertInto takes no option for it
        try:
            rows.write.mode("overwrite").insertInto(self.name(table))
        finally:
            self.spark.conf.set(OVERWRITE_CONF, before)
        return self.table(table)

    def update_days(self, changes: DataFrame, table: str, key: str, day_col: str = "published_date") -> None:
        """Set columns of existing rows, rewriting only the day folders that hold them.

        ``changes`` has ``key`` (unique), ``day_col`` and the columns to set.  It is
        read more than once and should be stored.
        """
        days = [r[0] for r in changes.select(day_col).distinct().collect()]
        if not days:
            return
        touched = F.col(day_col).isin([d for d in days if d]) | (F.col(day_col).isNull() if None in days else F.lit(False))
        names = [c for c in changes.columns if c not in (key, day_col)]
        new = changes.select(key, *[F.col(c).alias(f"__{c}") for c in names], F.lit(True).alias("__changed"))
        rows = self.table(table).filter(touched).join(new, key, "left")
        self.overwrite_partitions(rows.withColumns(
            {c: F.when(F.col("__changed"), F.col(f"__{c}")).otherwise(F.col(c)) for c in names}), table)

    def delete_keys(self, gone: DataFrame, table: str, key: str, day_col: str = "published_date") -> None:
        """Delete the rows whose ``key`` is in ``gone`` (``key``, ``day_col``), rewriting only their day folders.

        ``gone`` is read more than once and should be stored.  Its days must not be NULL.
        """
        days = [r[0] for r in gone.select(day_col).distinct().collect()]
        if not days:
            return
        left = self.table(table).filter(F.col(day_col).isin(days)).join(gone.select(key), key, "left_anti").select(
            *self.table(table).columns)
        filled = {r[0] for r in left.select(day_col).distinct().collect()}
        self.overwrite_partitions(left, table)
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in left.schema if f.name != day_col)
        for day in set(days) - filled:  # a day without rows is not overwritten by writing its rows
            self.spark.sql(f"INSERT OVERWRITE {self.name(table)} PARTITION ({day_col} = DATE'{day}') "
                           f"SELECT {nothing} WHERE false")

    def append(self, df: DataFrame, table: str, partition_by: list[str] | None = None) -> None:
        """Add rows to a table; existing files are never rewritten."""
        writer = df.write.mode("append").format("parquet").option("path", self.path(table))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(self.name(table))

    def create_if_missing(self, table: str, schema, partition_by: list[str] | None = None) -> None:
        """Create an empty typed table unless it already exists."""
        if not self.exists(table):
            empty = self.spark.createDataFrame([], schema)
            self.overwrite(empty, table, partition_by)

    def table(self, table: str) -> DataFrame:
        self.spark.catalog.refreshTable(self.name(table))
        return self.spark.table(self.name(table))
