"""Streaming jobs over the feed message stream.

Each job reads the message table's folder as a file stream, processes
everything available, stops, and returns what its sink holds.  Started
again with the same checkpoint, a job resumes after the last committed
batch, so a stop at any point neither loses nor repeats messages.  Sinks
write one folder per batch id, so a batch that runs again after a failure
replaces its own earlier output.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswire import schemas
from presswire.functions.timecols import parse_timestamp, utc_date
from presswire.operators.dedupe import first_landed
from presswire.operators.joins import without_known
from presswire.operators.warehouse import ids_above
from presswire.plans.common import AS_OF, table
from presswire.plans.feeds import encode_messages
from presswire.session import new_run_dir, use_utc
from presswire.sources.daystore import DayStore
from presswire.sources.tables import Warehouse, has_files
from presswire.streaming import messages as S
from presswire.streaming.delivery import write_batch, write_each_once
from presswire.streaming.topics import Topic, folder_topic, publish, read_topic

MESSAGE_FILE = "feed_messages.parquet"
ARTICLE_ENDPOINT = "/articles"


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return S.read_message_stream(spark, f"{data_dir.rstrip('/')}/{MESSAGE_FILE}")


def read_batches(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """Union of all batch folders under ``root`` (empty if none was written)."""
    if has_files(spark, root):
        return spark.read.parquet(root).select(*columns)
    return spark.range(0).select(*[F.lit(None).alias(c) for c in columns])


DECODED = ["message_id", "publish_time", "endpoint", "route", "corrupt"]


def decode_into(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str) -> None:
    """Decoded messages to ``out/decoded``, corrupt payloads to ``out/quarantine``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*DECODED), f"{out}/decoded", batch_id)
        write_batch(batch.filter("corrupt").select("message_id", "publish_time", "payload"),
                    f"{out}/quarantine", batch_id)

    write_each_once(S.decode(stream), checkpoint, write)


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct message id: endpoint, route and a corrupt flag."""
    run = new_run_dir(spark, "decode_messages")
    decode_into(spark, _stream(spark, data_dir), run, f"{run}/_checkpoint")
    return read_batches(spark, f"{run}/decoded", DECODED)


ROUTED = ["message_id", "route", "item_id", "topic", "keywords", "entities"]


def route_into(spark: SparkSession, stream: DataFrame, gazetteer: DataFrame, out: str,
               checkpoint: str) -> None:
    """Enrich content messages and write one output per route (info as raw JSON)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        enriched = S.enrich(S.item_fields(batch.filter(~F.col("corrupt"))), gazetteer).select(*ROUTED, "data")
        write_batch(enriched, f"{out}/routes", batch_id, ["route"])

    write_each_once(S.decode(stream), checkpoint, write)


def route_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched, routed messages: topic, name keywords and their entity types."""
    run = new_run_dir(spark, "route_messages")
    route_into(spark, _stream(spark, data_dir), table(spark, data_dir, "entity_gazetteer"),
               run, f"{run}/_checkpoint")
    return read_batches(spark, f"{run}/routes", ROUTED)


def append_articles(spark: SparkSession, stream: DataFrame, gazetteer: DataFrame, wh: Warehouse,
                    checkpoint: str, tables: Mapping[str, str] = {"articles": "articles"}) -> DataFrame:
    """Append enriched messages to one table per route (created if missing).

    ``tables`` maps routes to table names.  Returns the table of the route
    ``articles``.  Each batch has a folder of its own below the table's, so a batch
    that is run again after a stop replaces its rows instead of adding them twice.
    """
    for name in tables.values():
        wh.declare(name, schemas.STREAM_ARTICLE)

    def write(batch: DataFrame, batch_id: int) -> None:
        for route, name in tables.items():
            items = S.item_fields(batch.filter(~F.col("corrupt") & (F.col("route") == route)))
            write_batch(S.article_rows(S.enrich(items, gazetteer)), wh.path(name), batch_id)

    write_each_once(S.decode(stream), checkpoint, write)
    return wh.table(tables["articles"]).select(*schemas.STREAM_ARTICLE.fieldNames())


def append_article_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The articles table after the whole message stream was appended."""
    run = new_run_dir(spark, "append_article_stream")
    wh = Warehouse(spark, f"{run}/warehouse")
    return append_articles(spark, _stream(spark, data_dir), table(spark, data_dir, "entity_gazetteer"),
                           wh, f"{run}/_checkpoint")


CONTENT_TABLES = {route: route for route in S.CONTENT_ROUTES}


def ingest_published(spark: SparkSession, topic: Topic, gazetteer: DataFrame, wh: Warehouse, checkpoint: str) -> DataFrame:
    """Append a topic's new messages to the tables articles, blogs and reports; returns the articles."""
    return append_articles(spark, read_topic(spark, topic), gazetteer, wh, checkpoint, CONTENT_TABLES)


def ingest_published_feeds(spark: SparkSession, data_dir: str, topic: Topic | None = None) -> DataFrame:
    """Publish each item's first landed copy and stream the messages into the articles table.

    ``topic`` is a folder of files unless given.
    """
    run = new_run_dir(spark, "ingest_published_feeds")
    topic = topic or folder_topic(f"{run}/topic")
    columns = ["title", "url", "news_site", "summary", "published_at", "image_url", "updated_at", "featured"]
    items = table(spark, data_dir, "feed_items").filter("id IS NOT NULL")
    publish(encode_messages(first_landed(items, ("feed", "id"), columns)), topic)
    return ingest_published(spark, topic, table(spark, data_dir, "entity_gazetteer"), Warehouse(spark, f"{run}/warehouse"),
                            f"{run}/_checkpoint")


REPLAY_COLUMNS = ["route", "item_id", "message_id", "publish_time", "title"]


def dedupe_replays_into(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str) -> None:
    """Keep the earliest message per (route, item id) in ``out``.

    Items lie in folders by publication day.  A message is written only if the
    folder of its day has none of the same item that is as early, so replays
    add nothing, however late they come.  Messages may arrive in any order: an earlier
    one is added, and ``earliest_messages`` settles which counts.
    """
    items = DayStore(spark, out, "route string, item_id string, message_id string, publish_time timestamp, title string")

    def write(batch: DataFrame, batch_id: int) -> None:
        content = S.item_fields(batch.filter(~F.col("corrupt") & F.col("route").isin(*S.CONTENT_ROUTES)))
        dated = content.filter("item_id IS NOT NULL").withColumn("day", utc_date(parse_timestamp(F.col("published_at"))))
        known = earliest_messages(items.of_days(dated).filter(F.col("batch_id") != batch_id)).select(
            "route", "item_id", F.struct("publish_time", "message_id").alias("known"))
        first = dated.groupBy("route", "item_id").agg(
            F.min(F.struct("publish_time", "message_id", "title", "day")).alias("first")).select("route", "item_id", "first.*")
        earlier = F.col("known").isNull() | (F.struct("publish_time", "message_id") < F.col("known"))
        items.write(first.join(known, ["route", "item_id"], "left").filter(earlier).select(*REPLAY_COLUMNS, "day"), batch_id)

    write_each_once(S.decode(stream), checkpoint, write)


def earliest_messages(messages: DataFrame) -> DataFrame:
    """The earliest message per (route, item id), in whatever order they came."""
    return messages.groupBy("route", "item_id").agg(
        F.min(F.struct("publish_time", "message_id", "title")).alias("first")
    ).select("route", "item_id", "first.message_id", "first.publish_time", "first.title")


def dedupe_stream_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per streamed item per route: its earliest message."""
    run = new_run_dir(spark, "dedupe_stream_replays")
    dedupe_replays_into(spark, _stream(spark, data_dir), f"{run}/items", f"{run}/_checkpoint")
    return earliest_messages(read_batches(spark, f"{run}/items", REPLAY_COLUMNS))


LIVE = ["window_start", "window_end", "topic", "message_count"]


def live_counts_into(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str) -> None:
    """Keep the count per UTC arrival day and section topic current.

    Each batch writes what it adds to the counts.  A message may come however
    late, so no day is ever closed.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        content = S.item_fields(batch.filter(~F.col("corrupt") & F.col("route").isin(*S.CONTENT_ROUTES)))
        counts = content.groupBy(F.window("publish_time", "1 day"), S.section_topic(F.col("summary")).alias("topic")).agg(
            F.count(F.lit(1)).alias("message_count"))
        write_batch(counts.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                                  "topic", "message_count"), out, batch_id)

    write_each_once(S.decode(stream), checkpoint, write)


def read_live_counts(spark: SparkSession, out: str) -> DataFrame:
    """Counts after the last finished batch."""
    return read_batches(spark, out, LIVE).groupBy("window_start", "window_end", "topic").agg(
        F.sum("message_count").alias("message_count"))


def live_topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per arrival day and section topic over the whole stream."""
    run = new_run_dir(spark, "live_topic_counts")
    live_counts_into(spark, _stream(spark, data_dir), f"{run}/counts", f"{run}/_checkpoint")
    return read_live_counts(spark, f"{run}/counts")


def stream_load(spark: SparkSession, stream: DataFrame, gazetteer: DataFrame, out: str,
                checkpoint: str) -> None:
    """Articles to the eleven-column table; other routes and corrupt messages aside."""
    article = F.col("endpoint") == ARTICLE_ENDPOINT

    def write(batch: DataFrame, batch_id: int) -> None:
        enriched = S.enrich(S.item_fields(batch.filter(~F.col("corrupt"))), gazetteer).persist()
        write_batch(S.article_rows(enriched.filter(article)), f"{out}/articles", batch_id)
        others = enriched.filter(~article).select("message_id", "route", "item_id", "data")
        write_batch(others, f"{out}/routes", batch_id, ["route"])
        write_batch(batch.filter("corrupt").select("message_id", "publish_time", "payload"),
                    f"{out}/quarantine", batch_id)
        enriched.unpersist()

    write_each_once(S.decode(stream), checkpoint, write)


def trend_reports(spark: SparkSession, articles: DataFrame, wh: Warehouse, as_of: dt.date,
                  days: int = 7) -> DataFrame:
    """Freshness count for ``as_of`` and the rebuilt recent-trend table."""
    day = utc_date(F.col("published_at"))
    fresh = articles.filter(day == F.lit(as_of)).agg(F.count(F.lit(1)).alias("article_count"))
    wh.overwrite(fresh.select(F.lit(as_of).alias("day"), "article_count"), "published_today")
    trends = (
        articles.filter(day >= F.date_sub(F.lit(as_of), days))
        .groupBy("topic", day.alias("day"))
        .agg(F.count(F.lit(1)).alias("article_count"))
    )
    return wh.overwrite(trends, "topic_trends_report").select("topic", "day", "article_count")


def stream_to_report(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Stream messages into the articles table, then rebuild the trend report."""
    run = new_run_dir(spark, "stream_to_report")
    stream_load(spark, _stream(spark, data_dir), table(spark, data_dir, "entity_gazetteer"),
                run, f"{run}/_checkpoint")
    articles = read_batches(spark, f"{run}/articles", schemas.STREAM_ARTICLE.fieldNames())
    wh = Warehouse(spark, f"{run}/warehouse")
    return trend_reports(spark, articles, wh, dt.date.fromisoformat(as_of))


def upsert_articles_into(spark: SparkSession, stream: DataFrame, fact: DataFrame, out: str, checkpoint: str) -> None:
    """Write streamed articles whose url ``fact`` lacks to ``out``, one micro-batch at a time.

    The fact's own files aren't touched.  ``out`` is stored by publication day.  If a url
    comes again with an earlier message, that is added too, and ``merged_fact``
    settles which counts.
    """
    new = DayStore(spark, out, "url string, publish_time timestamp, message_id string, title string, summary string, "
                               "published_at timestamp, article_id bigint")
    content = ["publish_time", "message_id", "title", "summary", "published_at"]

    def write(batch: DataFrame, batch_id: int) -> None:
        articles = S.item_fields(batch.filter(~F.col("corrupt") & (F.col("endpoint") == ARTICLE_ENDPOINT)))
        timed = articles.filter("url IS NOT NULL").withColumn("published_at", parse_timestamp(F.col("published_at")))
        first = timed.groupBy("url").agg(F.min(F.struct(*content)).alias("b")).select("url", "b.*").withColumn(
            "day", utc_date(F.col("published_at")))
        fresh = without_known(first, fact, ["url"]).persist()
        others = F.col("batch_id") != batch_id
        known = new.of_days(fresh).filter(others).groupBy("url").agg(
            F.min(F.struct("publish_time", "message_id")).alias("known"))
        earlier = F.col("known").isNull() | (F.struct("publish_time", "message_id") < F.col("known"))
        rows = fresh.join(known, "url", "left").filter(earlier).drop("known")
        used = fact.select("article_id").union(new.all_days().filter(others).select("article_id"))
        new.write(ids_above(rows, used, "article_id", [F.col("url")], "article_id"), batch_id)
        fresh.unpersist()

    write_each_once(S.decode(stream), checkpoint, write)


def merged_fact(fact: DataFrame, streamed: DataFrame) -> DataFrame:
    """The fact plus one row per streamed url, from its earliest message."""
    settled = streamed.groupBy("url").agg(
        F.min("article_id").alias("article_id"),
        F.min(F.struct("publish_time", "message_id", "title", "summary", "published_at")).alias("b"),
    ).select("article_id", "url", "b.published_at", "b.title", "b.summary")
    return fact.unionByName(settled, allowMissingColumns=True)


def upsert_stream_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article fact after streamed articles with new urls were merged in."""
    run = new_run_dir(spark, "upsert_stream_articles")
    fact = table(spark, data_dir, "article_facts")
    upsert_articles_into(spark, _stream(spark, data_dir), fact, f"{run}/new_articles", f"{run}/_checkpoint")
    return merged_fact(fact, spark.read.parquet(f"{run}/new_articles")).select(
        "article_id", "url", "published_at", "title", "summary", "source_id", "topic_id", "visits", "shares",
        "front_page_duration")
