"""Nightly report snapshots, stage snapshots and restores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswire.operators import articles, snapshots
from presswire.plans.common import AS_OF, table
from presswire.session import new_run_dir, use_utc
from presswire.sources import feeds


def todays_reports(fact: DataFrame) -> DataFrame:
    """The three report tables over the fact as (report, name, mention_count), in one pass."""
    return articles.mention_reports(articles.analyze(fact))


def snapshot_reports_into(spark: SparkSession, fact: DataFrame, store: str, day: str) -> DataFrame:
    """Add today's reports to ``store`` under ``day``; return the whole store."""
    snapshots.write_snapshot(todays_reports(fact), store, day)
    return snapshots.read_store(spark, store).select("snapshot_date", "report", "name", "mention_count")


def snapshot_stage_into(spark: SparkSession, stage: DataFrame, store: str, day: str) -> DataFrame:
    """Copy a stage dataset into ``store`` under ``day``; return that snapshot."""
    snapshots.write_snapshot(stage, store, day)
    back = snapshots.snapshot_of(snapshots.read_store(spark, store), snapshots.as_date(day))
    return back.select("snapshot_date", *stage.columns)


def snapshot_stages(spark: SparkSession, data_dir: str, day: str = AS_OF) -> DataFrame:
    """Snapshot the raw feed stage under ``day``, leaving other dates alone."""
    use_utc(spark)
    stage = feeds.read_feed_items(spark, f"{data_dir.rstrip('/')}/feed_items.parquet")
    store = f"{new_run_dir(spark, 'snapshot_stages')}/stage_snapshots"
    return snapshot_stage_into(spark, stage, store, day)


def list_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backup dates with row and report counts, the latest flagged."""
    return snapshots.snapshot_dates(table(spark, data_dir, "mention_snapshots"))


def restore_report(spark: SparkSession, store: str, target: str, report: str, as_of: str) -> DataFrame:
    """Reload one report table from its latest backup on or before ``as_of``."""
    restored = snapshots.restore(spark, store, target, as_of, F.col("report") == F.lit(report))
    return restored.select("name", "mention_count", "snapshot_date")


def restore_report_table(spark: SparkSession, data_dir: str, report: str = "company_mentions",
                         as_of: str = AS_OF) -> DataFrame:
    """The report table restored from the nightly backups."""
    use_utc(spark)
    target = f"{new_run_dir(spark, 'restore_report_table')}/{report}"
    return restore_report(spark, f"{data_dir.rstrip('/')}/mention_snapshots.parquet", target, report, as_of)
