"""Dated snapshots of tables and restores from them.

A snapshot store is a Parquet dataset partitioned by ``snapshot_date``.
Writing a day uses dynamic partition overwrite, so only that day's folder
is replaced and earlier snapshots stay untouched; a rerun of the same day
gives the same store.  A restore picks one date (never a union of several)
and reads only that partition.

A store can keep a manifest: the row count and a checksum of each date, taken
from the rows before they are written.  ``check_backups`` compares the files with it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType


class NoSnapshotError(RuntimeError):
    """Raised when a store holds no snapshot that qualifies."""


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def write_snapshot(df: DataFrame, store: str, day: str | dt.date) -> None:
    """Write ``df`` as the snapshot of ``day``, replacing only that date.

    A snapshot without rows clears the date.
    """
    df.drop("snapshot_date").write.mode("overwrite").parquet(f"{store}/snapshot_date={as_date(day)}")


def read_store(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(store)


def snapshot_dates(store: DataFrame) -> DataFrame:
    """Per date: row count, distinct reports (if any) and which date is latest.

    Raises ``NoSnapshotError`` when the store is empty.
    """
    if store.limit(1).count() == 0:
        raise NoSnapshotError("no snapshot exists")
    aggs = [F.count(F.lit(1)).alias("row_count")]
    if "report" in store.columns:
        aggs.append(F.countDistinct("report").alias("reports"))
    per_date = store.groupBy("snapshot_date").agg(*aggs)
    last = per_date.agg(F.max("snapshot_date").alias("__last"))
    return per_date.crossJoin(F.broadcast(last)).withColumn(
        "latest", F.col("snapshot_date") == F.col("__last")
    ).drop("__last").orderBy("snapshot_date")


def latest_on_or_before(store: DataFrame, as_of: str | dt.date) -> dt.date:
    """The greatest snapshot date <= ``as_of`` (a scalar, for partition pruning)."""
    row = store.filter(F.col("snapshot_date") <= F.lit(as_date(as_of))).agg(
        F.max("snapshot_date").alias("d")
    ).first()
    if row is None or row["d"] is None:
        raise NoSnapshotError(f"no snapshot on or before {as_of}")
    return row["d"]


def snapshot_of(store: DataFrame, day: dt.date) -> DataFrame:
    """The rows of one snapshot date (a partition filter, so one folder is read)."""
    return store.filter(F.col("snapshot_date") == F.lit(day))


def restore(spark: SparkSession, store: str, target: str, as_of: str | dt.date,
            where=None) -> DataFrame:
    """Overwrite ``target`` with the latest snapshot on or before ``as_of``.

    ``where`` optionally narrows the store (e.g. to one report).  Returns the
    restored dataset read back from ``target``.
    """
    rows = read_store(spark, store)
    if where is not None:
        rows = rows.filter(where)
    chosen = latest_on_or_before(rows, as_of)
    snapshot_of(rows, chosen).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def manifest_path(store: str) -> str:
    """Folder of a store's manifest, beside the store."""
    return f"{store}-manifest"


def totals(df: DataFrame, *by: str) -> DataFrame:
    """``row_count`` and ``checksum`` of the rows, whatever their order."""
    columns = sorted(c for c in df.columns if c != "snapshot_date")
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("row_count"),
                               F.sum(F.xxhash64(*columns).cast("decimal(20,0)")).alias("checksum"))


def record(expected: DataFrame, store: str, day: str | dt.date) -> None:
    """Set what the manifest expects of ``day``: a row of ``totals``."""
    expected.write.mode("overwrite").parquet(f"{manifest_path(store)}/snapshot_date={as_date(day)}")


def back_up(df: DataFrame, store: str, day: str | dt.date) -> None:
    """Write ``df`` as the snapshot of ``day`` and enter it in the manifest."""
    record(totals(df), store, day)
    write_snapshot(df, store, day)


def read_backups(spark: SparkSession, store: str, schema: StructType) -> DataFrame:
    """All snapshots of a store, without the files that can't be read."""
    full = StructType([*schema.fields, StructField("snapshot_date", DateType())])
    return spark.read.schema(full).option("ignoreCorruptFiles", True).option("ignoreMissingFiles", True).parquet(store)


def check_backups(spark: SparkSession, store: str, schema: StructType) -> DataFrame:
    """Per date of the manifest: expected and found row counts, and whether the snapshot is ``intact``."""
    expected = spark.read.parquet(manifest_path(store)).withColumnsRenamed({"row_count": "expected_rows", "checksum": "expected"})
    found = totals(read_backups(spark, store, schema), "snapshot_date")
    intact = (F.col("expected_rows") == F.coalesce("row_count", F.lit(0))) & F.col("expected").eqNullSafe(F.col("checksum"))
    return expected.join(found, "snapshot_date", "left").select(
        "snapshot_date", "expected_rows", F.coalesce("row_count", F.lit(0)).alias("found_rows"), intact.alias("intact"))
