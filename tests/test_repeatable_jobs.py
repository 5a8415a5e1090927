"""Jobs that write: reruns add nothing, streams survive restarts."""

from __future__ import annotations

from pyspark.sql import functions as F

from presswire.operators import reports
from presswire.plans import streams, warehouse
from presswire.session import new_run_dir
from presswire.sources.tables import Warehouse


def test_second_daily_load_adds_nothing(spark, sf0001):
    run = new_run_dir(spark, "test_daily_load")
    wh = Warehouse(spark, f"{run}/warehouse")
    warehouse.seed_warehouse(spark, sf0001, wh)
    items = spark.read.parquet(f"{sf0001}/feed_items.parquet")
    before = wh.table("fact_article").count()
    first = warehouse.daily_load(spark, wh, items, f"{run}/one").count()
    after_one = wh.table("fact_article").count()
    second = warehouse.daily_load(spark, wh, items, f"{run}/two").count()
    assert first > 0 and after_one == before + first
    assert second == 0 and wh.table("fact_article").count() == after_one
    ids = wh.table("fact_article").groupBy("article_id").count().filter("count > 1").count()
    assert ids == 0
    sources = wh.table("dim_source")
    assert sources.groupBy("name").count().filter("count > 1").count() == 0


def test_day_filter_prunes_partitions(spark, sf0001):
    fact = warehouse.write_partitioned_fact(spark, sf0001)
    plan = fact.filter(F.col("published_date") == "2025-01-15")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(published_date" in plan


def test_writing_one_day_leaves_the_others(spark, sf0001):
    wh = Warehouse(spark, f"{new_run_dir(spark, 'test_one_day')}/warehouse")
    warehouse.seed_warehouse(spark, sf0001, wh)
    before = wh.table("fact_article")
    total = before.count()
    busiest = before.groupBy("published_date").count().orderBy(F.desc("count")).first()
    rows = before.filter(F.col("published_date") == busiest["published_date"]).limit(1).collect()
    after = wh.overwrite_partitions(spark.createDataFrame(rows, before.schema), "fact_article")
    assert total > busiest["count"] > 1
    assert after.count() == total - busiest["count"] + 1


def test_date_reports_read_only_their_days(spark, sf0001):
    fact = warehouse.write_partitioned_fact(spark, sf0001)
    topics = spark.read.parquet(f"{sf0001}/news_topics.parquet")
    plain = fact.drop("published_date")
    for report in (lambda f: reports.published_on(f, "2025-01-15"),
                   lambda f: reports.recent_topic_trends(f, topics, "2025-01-15"),
                   lambda f: reports.category_counts_in_period(f, topics, "2025-01-01", "2025-01-15")):
        plan = report(fact)._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(published_date" in plan
        assert report(fact).collect() == report(plain).collect()


def _split_messages(spark, src):
    msgs = spark.read.parquet(f"{src}/feed_messages.parquet").withColumn("__n", F.monotonically_increasing_id())
    cut = msgs.approxQuantile("__n", [0.5], 0.0)[0]
    first = msgs.filter(F.col("__n") <= cut).drop("__n")
    second = msgs.filter(F.col("__n") > cut).drop("__n")
    return first, second


def test_stream_restart_neither_loses_nor_repeats(spark, sf0001):
    run = new_run_dir(spark, "test_stream_restart")
    inbox = f"{run}/inbox"
    first, second = _split_messages(spark, sf0001)
    first.coalesce(1).write.parquet(f"{inbox}/part1")
    ckpt, out = f"{run}/ckpt", f"{run}/out"

    def stream():
        return spark.readStream.schema(first.schema).option("recursiveFileLookup", "true").parquet(inbox)

    streams.decode_into(spark, stream(), out, ckpt)
    second.coalesce(1).write.parquet(f"{inbox}/part2")
    streams.decode_into(spark, stream(), out, ckpt)
    streams.decode_into(spark, stream(), out, ckpt)
    got = streams.read_batches(spark, f"{out}/decoded", streams.DECODED)
    want = spark.read.parquet(f"{sf0001}/feed_messages.parquet").select("message_id").distinct()
    assert got.count() == want.count()
    assert got.select("message_id").distinct().count() == got.count()


def test_article_stream_restart_appends_once(spark, sf0001):
    run = new_run_dir(spark, "test_article_restart")
    wh = Warehouse(spark, f"{run}/warehouse")
    gaz = spark.read.parquet(f"{sf0001}/entity_gazetteer.parquet")
    src = streams._stream(spark, sf0001)
    first = streams.append_articles(spark, src, gaz, wh, f"{run}/ckpt").count()
    again = streams.append_articles(spark, streams._stream(spark, sf0001), gaz, wh, f"{run}/ckpt").count()
    assert first == again > 0
    assert wh.table("articles").columns == [
        "id", "title", "url", "image_url", "news_site", "summary", "published_at", "updated_at",
        "keywords", "entities", "topic"]


def test_replay_dedupe_across_restarts_matches_one_run(spark, sf0001):
    run = new_run_dir(spark, "test_replay_restart")
    inbox = f"{run}/inbox"
    first, second = _split_messages(spark, sf0001)
    first.coalesce(1).write.parquet(f"{inbox}/part1")

    def stream():
        return spark.readStream.schema(first.schema).option("recursiveFileLookup", "true").parquet(inbox)

    streams.dedupe_replays_into(spark, stream(), f"{run}/items", f"{run}/ckpt")
    second.coalesce(1).write.parquet(f"{inbox}/part2")
    streams.dedupe_replays_into(spark, stream(), f"{run}/items", f"{run}/ckpt")
    got = streams.earliest_messages(streams.read_batches(spark, f"{run}/items", streams.REPLAY_COLUMNS))
    want = streams.dedupe_stream_replays(spark, sf0001)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_live_counts_across_restarts_match_one_run(spark, sf0001):
    run = new_run_dir(spark, "test_live_restart")
    inbox = f"{run}/inbox"
    first, second = _split_messages(spark, sf0001)
    first.coalesce(1).write.parquet(f"{inbox}/part1")

    def stream():
        return spark.readStream.schema(first.schema).option("recursiveFileLookup", "true").parquet(inbox)

    streams.live_counts_into(spark, stream(), f"{run}/counts", f"{run}/ckpt")
    second.coalesce(1).write.parquet(f"{inbox}/part2")
    streams.live_counts_into(spark, stream(), f"{run}/counts", f"{run}/ckpt")
    got = streams.read_live_counts(spark, f"{run}/counts")
    want = streams.live_topic_counts(spark, sf0001)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
    assert got.groupBy("window_start", "topic").count().filter("count > 1").count() == 0


def test_late_messages_in_a_folder_are_kept(spark, sf0001):
    run = new_run_dir(spark, "test_late")
    first, second = _split_messages(spark, sf0001)
    folder = f"{run}/feed_messages.parquet"
    second.coalesce(1).write.parquet(folder)
    streams.decode_into(spark, streams._stream(spark, run), f"{run}/out", f"{run}/ckpt")
    first.coalesce(1).write.mode("append").parquet(folder)
    streams.decode_into(spark, streams._stream(spark, run), f"{run}/out", f"{run}/ckpt")
    got = streams.read_batches(spark, f"{run}/out/decoded", streams.DECODED)
    want = streams.decode_messages(spark, sf0001)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0


def test_live_counts_keep_messages_that_come_days_late(spark):
    """Made-up messages: the second run brings an older day and repeats an old message."""
    run = new_run_dir(spark, "test_live_late")
    payload = '{"endpoint": "/articles/", "data": {"id": 1, "summary": "New technology"}}'

    def send(*messages):
        rows = spark.createDataFrame(list(messages), "message_id string, day string")
        rows.select("message_id", F.to_timestamp("day").alias("publish_time"), F.lit(payload).cast("binary").alias("payload")
                    ).coalesce(1).write.mode("append").parquet(f"{run}/feed_messages.parquet")
        streams.live_counts_into(spark, streams._stream(spark, run), f"{run}/counts", f"{run}/ckpt")

    send(("a", "2025-01-01"), ("b", "2025-01-20"))
    send(("c", "2025-01-20"))
    send(("a", "2025-01-01"), ("d", "2025-01-01"), ("e", "2025-01-05"))
    got = streams.read_live_counts(spark, f"{run}/counts").collect()
    assert {(r.window_start.day, r.topic, r.message_count) for r in got} == {
        (1, "technology", 2), (5, "technology", 1), (20, "technology", 2)}
