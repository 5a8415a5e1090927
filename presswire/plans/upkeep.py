"""Jobs that keep a loaded warehouse right: repaired keys, refreshed reports, recovery.

They change only the day folders that they have to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswire import schemas
from presswire.functions import rules as R
from presswire.functions.timecols import parse_timestamp, utc_date
from presswire.operators import snapshots
from presswire.operators import warehouse as W
from presswire.operators.dedupe import first_landed
from presswire.operators.joins import without_known
from presswire.plans.common import AS_OF, table
from presswire.plans.warehouse import seed_warehouse
from presswire.session import new_run_dir
from presswire.sources.daystore import DayStore
from presswire.sources.keyregistry import KeyRegistry
from presswire.sources.tables import Warehouse
from presswire.streaming.messages import CONTENT_ROUTES, decode, item_fields


def repair_keys(spark: SparkSession, wh: Warehouse, items: DataFrame, run_dir: str) -> DataFrame:
    """Repair the fact's source and topic keys in place; returns the rows changed."""
    found = W.key_repairs(wh.table("fact_article"), items, wh.table("dim_source"), wh.table("dim_topic"))
    found.write.parquet(f"{run_dir}/key_repairs")
    repairs = spark.read.schema(found.schema).parquet(f"{run_dir}/key_repairs")
    wh.update_days(repairs, "fact_article", "article_id")
    return repairs


def repair_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of all articles after missing and dangling ones were looked up again."""
    run = new_run_dir(spark, "repair_fact_keys")
    wh = Warehouse(spark, f"{run}/warehouse")
    seed_warehouse(spark, data_dir, wh)
    repair_keys(spark, wh, table(spark, data_dir, "feed_items"), run)
    return wh.table("fact_article").select("article_id", "source_id", "topic_id")


def sync_with_feeds(spark: SparkSession, wh: Warehouse, items: DataFrame, run_dir: str) -> DataFrame:
    """Merge articles loaded twice and take over corrected texts, in place.

    Returns the articles dropped and what replaced them, which the table
    ``merged_articles`` collects.  A job that is stopped halfway can be run again.
    """
    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{run_dir}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{run_dir}/{name}")

    merged = stored(W.repeated_articles(wh.table("fact_article")), "merged")
    wh.append(merged.drop("published_date"), "merged_articles")
    wh.delete_keys(merged, "fact_article", "article_id")
    wh.update_days(stored(W.corrected_texts(wh.table("fact_article"), items), "corrected"), "fact_article", "article_id")
    return merged


def sync_fact_with_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact with one row per url and the titles and summaries that the outlets last sent."""
    run = new_run_dir(spark, "sync_fact_with_feeds")
    wh = Warehouse(spark, f"{run}/warehouse")
    seed_warehouse(spark, data_dir, wh)
    sync_with_feeds(spark, wh, table(spark, data_dir, "feed_items"), run)
    return wh.table("fact_article").select(*W.FACT_COLUMNS)


TREND_TABLE = "daily_topic_trends"
TREND_COLUMNS = ["day", "topic", "article_count", "added"]


class TrendRefresh:
    """Keeps the report of articles per publication day and topic current.

    Items seen so far lie in ``root``, by publication day.  Each run adds the
    items that first landed on its date and recounts only the days they
    were published on.  Dates are run in order; one that is run again changes nothing.
    """

    def __init__(self, spark: SparkSession, wh: Warehouse):
        self.wh = wh
        self.items = DayStore(spark, f"{wh.root}/seen_items", "feed string, id bigint, topic string")

    def add_items(self, landed: DataFrame, run_day: dt.date) -> DataFrame:
        """Store the items in ``landed`` that no earlier run had; returns them."""
        run = int(f"{run_day:%Y%m%d}")
        first = first_landed(landed.filter("id IS NOT NULL"), ("feed", "id"), ["title", "published_at"]).select(
            "feed", "id", R.theme(F.col("title")).alias("topic"), utc_date(parse_timestamp(F.col("published_at"))).alias("day"))
        known = self.items.all_days().filter(F.col("batch_id") < run)
        self.items.write(without_known(first, known, ["feed", "id"]), run)
        return self.items.all_days().filter(F.col("batch_id") == run)

    def refresh(self, items: DataFrame, run_day: dt.date) -> DataFrame:
        """Take in what landed on ``run_day``; returns the report of the days it touched."""
        start = dt.datetime.combine(run_day, dt.time())
        landed = items.filter((F.col("landed_at") >= F.lit(start)) & (F.col("landed_at") < F.lit(start + dt.timedelta(days=1))))
        added = self.add_items(landed, run_day).filter("day IS NOT NULL").select("day").distinct()
        run = int(f"{run_day:%Y%m%d}")
        counts = (self.items.of_days(added).filter(F.col("batch_id") <= run).groupBy("day", "topic")
                  .agg(F.count(F.lit(1)).alias("article_count"), F.count_if(F.col("batch_id") == run).alias("added")))
        if not self.wh.exists(TREND_TABLE):
            return self.wh.overwrite(counts, TREND_TABLE, ["day"]).select(TREND_COLUMNS)
        report = self.wh.overwrite_partitions(counts, TREND_TABLE)
        return report.join(F.broadcast(added), "day", "left_semi").select(TREND_COLUMNS)


def refresh_daily_trends(spark: SparkSession, data_dir: str, run_day: str = AS_OF) -> DataFrame:
    """The topic trends of the publication days that got new items on ``run_day``.

    What landed before that is taken in first, as one run.
    """
    day = dt.date.fromisoformat(run_day)
    items = table(spark, data_dir, "feed_items")
    trends = TrendRefresh(spark, Warehouse(spark, f"{new_run_dir(spark, 'refresh_daily_trends')}/warehouse"))
    trends.add_items(items.filter(F.col("landed_at") < F.lit(dt.datetime.combine(day, dt.time()))), day - dt.timedelta(days=1))
    return trends.refresh(items, day)


def recover_fact(spark: SparkSession, wh: Warehouse, store: str, items: DataFrame, as_of: str, run_dir: str) -> DataFrame:
    """Replace a lost fact by its latest intact backup and the feed items that it lacks.

    Every backup up to ``as_of`` is checked.  The table ``recovery_report`` tells which are
    damaged and which one was restored.  If none is intact, that is an
    error and the fact stays as it is.  It is replaced only after the recovered
    rows were written and counted.  Returns those, with their ``origin``.
    """
    day = F.col("snapshot_date")
    checked = snapshots.check_backups(spark, store, schemas.FACT_ARTICLE).filter(day <= F.lit(snapshots.as_date(as_of)))
    checked.write.parquet(f"{run_dir}/checked_backups")
    checked = spark.read.schema(checked.schema).parquet(f"{run_dir}/checked_backups")
    latest = checked.filter("intact").agg(F.max(day)).first()[0]
    wh.overwrite(checked.withColumn("restored", F.coalesce(day == F.lit(latest), F.lit(False))), "recovery_report")
    if latest is None:
        raise snapshots.NoSnapshotError(f"no intact backup on or before {as_of}")

    backup = snapshots.snapshot_of(snapshots.read_backups(spark, store, schemas.FACT_ARTICLE), latest).select(*W.FACT_COLUMNS)
    parts = {"backup": backup, "replay": W.merge_new_articles(backup, items).select(*W.FACT_COLUMNS)}
    for origin, rows in parts.items():
        rows.write.parquet(f"{run_dir}/recovered/origin={origin}")
    recovered = spark.read.parquet(f"{run_dir}/recovered")
    expected = checked.filter(day == F.lit(latest)).first()["expected_rows"]
    if recovered.filter("origin = 'backup'").count() != expected:
        raise RuntimeError(f"the backup of {latest} changed while it was read")
    wh.overwrite(W.clustered(recovered.drop("origin")), "fact_article", ["published_date"])
    return recovered


def article_presence(items: DataFrame, messages: DataFrame, fact: DataFrame) -> DataFrame:
    """Per url, its rows in the feeds and in the fact, and its distinct messages."""
    decoded = decode(messages).filter(~F.col("corrupt") & F.col("route").isin(*CONTENT_ROUTES))
    sent = item_fields(decoded).select("url", "message_id").distinct()
    counts = ["feed_rows", "messages", "fact_rows"]
    seen = [rows.select("url", *[F.lit(int(c == name)).alias(c) for c in counts])
            for name, rows in zip(counts, (items, sent, fact))]
    return seen[0].union(seen[1]).union(seen[2]).filter("url IS NOT NULL").groupBy("url").agg(*[F.sum(c).alias(c) for c in counts])


def reconcile_article_stores(spark: SparkSession, data_dir: str, registry: str | None = None) -> DataFrame:
    """How often each article is in the feeds, the message stream and the fact, under its stable key.

    ``registry`` is the folder of the keys given out so far, by default a new one.
    """
    run = new_run_dir(spark, "reconcile_article_stores")
    found = article_presence(*(table(spark, data_dir, name) for name in ("feed_items", "feed_messages", "article_facts")))
    found.write.parquet(f"{run}/presence")
    urls = spark.read.schema(found.schema).parquet(f"{run}/presence")
    keys = KeyRegistry(spark, registry or f"{run}/article_keys").register(urls.select(F.col("url").alias("name")))
    return urls.join(keys.withColumnRenamed("name", "url"), "url").select(
        F.col("key").alias("article_key"), "url", "feed_rows", "messages", "fact_rows")
