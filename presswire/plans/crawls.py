"""Jobs that judge crawls and make up for what they missed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswire.plans.common import table
from presswire.session import new_run_dir
from presswire.sources import feeds
from presswire.streaming.messages import decode, item_fields

ITEM_TEXTS = ("title", "url", "news_site", "summary", "published_at", "updated_at")
#: Sources of an item, the preferred one first.
ORIGINS = ("pages", "messages", "landings")


def crawl_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retries, errors, unreadable pages and missing items of every crawl run and feed."""
    return feeds.crawl_health(table(spark, data_dir, "feed_pages"))


def completed_items(pages: DataFrame, messages: DataFrame, landed: DataFrame) -> DataFrame:
    """One row per (feed, id) from the first of three sources that has the item.

    These are the crawled pages, the message stream and earlier landings.  Of
    several copies in a source the latest counts, and all values come from it.
    All copies meet in one aggregate, which keeps one per item in each task
    before the shuffle.
    """
    answered = feeds.parse_pages(pages.filter("status = 200"))
    crawled = answered.select("feed", "run_id", "page", "fetched_at", F.posexplode("results").alias("pos", "item")).select(
        "feed", F.col("item.id").alias("id"), "fetched_at", F.struct("run_id", "page", "pos"), F.lit(""),
        *[f"item.{c}" for c in ITEM_TEXTS])
    no_place = F.struct(*[F.lit(0)] * 3)
    sent = item_fields(decode(messages).filter("NOT corrupt")).select(
        F.col("route").alias("feed"), F.col("item_id").alias("id"), "publish_time", no_place,
        F.col("message_id").cast("string"), *ITEM_TEXTS)
    earlier = landed.select("feed", "id", "landed_at", F.struct(F.lit(0), "page", "pos"), F.lit(""), *ITEM_TEXTS)

    names = ["feed", "id", "time", "place", "message", *ITEM_TEXTS]
    place = "struct<run: bigint, page: bigint, pos: bigint>"
    copies = [rows.toDF(*names).withColumns({
        "id": F.col("id").try_cast("bigint"), "place": F.col("place").cast(place), "preferred": F.lit(-i)})
        for i, rows in enumerate((crawled, sent, earlier))]
    every = copies[0].union(copies[1]).union(copies[2]).filter(F.col("id").isNotNull() & F.col("feed").isin(*feeds.CONTENT_FEEDS))
    best = every.groupBy("feed", "id").agg(F.max(F.struct("preferred", "time", "place", "message", *ITEM_TEXTS)).alias("best"))
    origin = F.element_at(F.array(*map(F.lit, ORIGINS)), 1 - F.col("best.preferred"))
    return best.select("feed", "id", origin.alias("origin"), *[f"best.{c}" for c in ITEM_TEXTS])


def recover_missed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawled items, completed from messages and landings and written as a stage by feed."""
    found = completed_items(*(table(spark, data_dir, name) for name in ("feed_pages", "feed_messages", "feed_items")))
    path = f"{new_run_dir(spark, 'recover_missed_items')}/completed_items"
    found.write.partitionBy("feed").parquet(path)
    return spark.read.schema(found.schema).parquet(path).select(found.columns)
