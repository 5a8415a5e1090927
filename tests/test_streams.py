"""Streams: any message source, small state, late and repeated messages."""

from __future__ import annotations

import json
import os
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, DataSourceWriter, InputPartition, WriterCommitMessage

from presswire.plans import streams
from presswire.session import new_run_dir
from presswire.sources.tables import Warehouse
from presswire.streaming.delivery import write_batch, write_each_once
from presswire.streaming.topics import Topic, folder_topic, publish, read_topic


class LogTopic(DataSource):
    """A made-up broker for the tests: each published task is a file of JSON lines, read by position."""

    @classmethod
    def name(cls):
        return "log_topic"

    def schema(self):
        return "key binary, value binary, timestamp timestamp"

    def writer(self, schema, overwrite):
        return LogWriter(self.options["folder"])

    def streamReader(self, schema):
        return LogReader(self.options["folder"])


class LogWriter(DataSourceWriter):
    def __init__(self, folder):
        self.folder = folder

    def write(self, rows):
        with open(f"{self.folder}/{uuid.uuid4().hex}", "w") as log:
            log.writelines(json.dumps([row.key, bytes(row.value).decode()]) + "\n" for row in rows)
        return WriterCommitMessage()


class LogReader(DataSourceStreamReader):
    def __init__(self, folder):
        self.folder = folder

    def initialOffset(self):
        return {"files": ""}

    def latestOffset(self):
        return {"files": ",".join(sorted(os.listdir(self.folder)))}

    def partitions(self, start, end):
        return [InputPartition(f) for f in sorted(set(end["files"].split(",")) - set(start["files"].split(",")))]

    def read(self, partition):
        import datetime as dt

        for line in open(f"{self.folder}/{partition.value}"):
            key, value = json.loads(line)
            yield key.encode(), value.encode(), dt.datetime(2025, 1, 1)


def _value(n: int, feed: str = "articles", **fields) -> str:
    return json.dumps({"endpoint": f"/{feed}", "data": {"id": n, **fields}}, ensure_ascii=False)


@pytest.mark.parametrize("kind", ["folder", "broker"])
def test_ingestion_runs_on_any_source_and_resumes(spark, tmp_path, kind):
    """Made-up items, published in two parts, the first of them twice."""
    spark.dataSource.register(LogTopic)
    topic = folder_topic(f"{tmp_path}/topic") if kind == "folder" else Topic("log_topic", {"folder": str(tmp_path)})
    gazetteer = spark.createDataFrame([("Orbita", "ORGANIZATION")], "name string, entity_type string")
    wh = Warehouse(spark, f"{new_run_dir(spark, 'test_ingest')}/warehouse")

    def send(*values):
        publish(spark.createDataFrame([(v,) for v in values], "value string"), topic)

    def ingest():
        return {r.id: r for r in streams.ingest_published(spark, topic, gazetteer, wh, f"{wh.root}/ckpt").collect()}

    texts = [_value(1, title=" Ünï 🚀\t", summary="Orbita in space"), _value(2, title="", summary=None)]
    send(*texts, _value(1, "blogs", title="a blog"))
    assert set(ingest()) == {"1", "2"}
    send(*texts, _value(3, title=None))
    got = ingest()
    assert set(got) == {"1", "2", "3"} and wh.table("articles").count() == 3
    assert (got["1"].title, got["1"].entities, got["1"].topic) == (" Ünï 🚀\t", ["ORGANIZATION"], "science")
    assert got["2"].title == "" and got["2"].summary is None and got["3"].title is None
    assert [r.title for r in wh.table("blogs").collect()] == ["a blog"] and wh.table("reports").count() == 0


def test_state_expires_and_old_copies_are_still_dropped(spark, tmp_path):
    """Made-up ids: every batch repeats the first message, published long ago."""
    topic, out = f"{tmp_path}/topic", f"{tmp_path}/out"
    kept = []
    for batch in range(4):
        rows = [("first", "2025-01-01")] + [(f"{batch}-{i}", f"2025-02-{i + 1:02}") for i in range(5)]
        spark.createDataFrame(rows, "message_id string, day string").select(
            "message_id", F.to_timestamp("day").alias("publish_time"), F.lit(b"x").alias("payload")
        ).coalesce(1).write.mode("append").parquet(topic)
        write_each_once(read_topic(spark, folder_topic(topic)), f"{tmp_path}/ckpt",
                        lambda rows, n: write_batch(rows, out, n), memory_hours=0)
        kept.append(spark.read.format("statestore").load(f"{tmp_path}/ckpt").count())
    assert max(kept) <= 6
    got = spark.read.parquet(out)
    assert got.count() == got.select("message_id").distinct().count() == 21


def test_upsert_takes_the_earliest_message_even_if_it_comes_later(spark, tmp_path):
    """Made-up articles: one url is loaded already, one comes twice with the earlier message last."""
    fact = spark.createDataFrame([(7, "u/old", "kept")], "article_id long, url string, title string")
    topic = f"{tmp_path}/topic"

    def send(*rows):
        spark.createDataFrame([(m, t, _value(1, url=u, title=title, published_at=p)) for m, t, u, title, p in rows],
                              "message_id string, publish_time string, payload string").select(
            "message_id", F.to_timestamp("publish_time").alias("publish_time"), F.col("payload").cast("binary").alias("payload")
        ).coalesce(1).write.mode("append").parquet(topic)
        streams.upsert_articles_into(spark, read_topic(spark, folder_topic(topic)), fact, f"{tmp_path}/new", f"{tmp_path}/ckpt")
        return {r.url: (r.article_id, r.title) for r in streams.merged_fact(fact, spark.read.parquet(f"{tmp_path}/new")).collect()}

    day = "2025-01-05T00:00:00Z"
    first = send(("b", "2025-01-09", "u/new", "second", day), ("c", "2025-01-09", "u/old", "changed", day))
    assert first == {"u/old": (7, "kept"), "u/new": (8, "second")}
    again = send(("a", "2025-01-08", "u/new", "first", "2025-01-06T00:00:00Z"), ("d", "2025-01-10", "u/new", "third", day),
                 ("e", "2025-01-10", "u/other", None, None))
    assert again["u/new"] == (8, "first") and again["u/old"] == (7, "kept")
    assert again["u/other"][1] is None and len({i for i, _ in again.values()}) == 3


def test_replayed_items_are_not_stored_again(spark, sf0001, tmp_path):
    """The same items, published again under new message ids and times."""
    messages = spark.read.parquet(f"{sf0001}/feed_messages.parquet")
    later = messages.select(F.concat("message_id", F.lit("-again")).alias("message_id"),
                            F.expr("publish_time + interval 30 days").alias("publish_time"), "payload")
    for part in (messages, later):
        part.coalesce(1).write.mode("append").parquet(f"{tmp_path}/topic")
        streams.dedupe_replays_into(spark, read_topic(spark, folder_topic(f"{tmp_path}/topic")), f"{tmp_path}/out", f"{tmp_path}/ckpt")
    stored = streams.read_batches(spark, f"{tmp_path}/out", streams.REPLAY_COLUMNS)
    want = streams.dedupe_stream_replays(spark, sf0001)
    assert stored.count() == want.count() and streams.earliest_messages(stored).exceptAll(want).count() == 0


def test_a_batch_of_many_days_is_stored_in_few_files(spark, tmp_path):
    """Made-up items: sixty days with ten each, and a busy day."""
    item = F.concat(F.lit('{"endpoint": "/blogs", "data": {"id": '), "id", F.lit(', "published_at": "'), "day", F.lit('T08:00:00Z"}}'))
    days = spark.range(1200).withColumn("day", F.expr("date_add(date'2025-01-01', int(if(id < 600, id % 60, 60)))"))
    days.select(F.col("id").cast("string").alias("message_id"), F.to_timestamp("day").alias("publish_time"),
                item.cast("binary").alias("payload")).write.parquet(f"{tmp_path}/topic")
    streams.dedupe_replays_into(spark, read_topic(spark, folder_topic(f"{tmp_path}/topic")), f"{tmp_path}/out", f"{tmp_path}/ckpt")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for store in (f"{tmp_path}/out", f"{tmp_path}/ckpt/message_ids"):
        stored = spark.read.parquet(store)
        assert stored.count() == 1200 and len(stored.inputFiles()) <= 61 + tasks
        assert len(stored.filter("day = '2025-03-02'").select(F.input_file_name()).distinct().collect()) > 1
