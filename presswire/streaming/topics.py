"""Publishing messages where a stream can read them, and reading them back.

A topic is a Spark data source with its options.  A folder of Parquet files is
one, a broker's topic another: Spark's Kafka source, or any that has
its columns ``key``, ``value`` and ``timestamp``.  Jobs take a ``Topic``, so the same job
runs on either.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswire import schemas


@dataclass(frozen=True)
class Topic:
    """Where messages are published and read.

    ``options`` go to the reader and the writer.  For Kafka they hold
    ``kafka.bootstrap.servers``, ``subscribe`` (to read) and ``topic`` (to write).
    """

    format: str
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def is_folder(self) -> bool:
        return self.format == "parquet"


def folder_topic(path: str) -> Topic:
    """Messages in Parquet files below ``path``."""
    return Topic("parquet", {"path": path})


def publish(messages: DataFrame, topic: Topic) -> None:
    """Add the messages in ``messages.value`` (JSON text) to a topic.

    A message's id is a digest of its text, so one that is published again, say
    by a task that was repeated, is the same message to a reader.
    """
    rows = messages.select(F.sha2("value", 256).alias("message_id"), F.current_timestamp().alias("publish_time"),
                           F.col("value").cast("binary").alias("payload"))
    if not topic.is_folder:
        rows = rows.select(F.col("message_id").alias("key"), F.col("payload").alias("value"))
    rows.write.format(topic.format).options(**topic.options).mode("append").save()


def read_topic(spark: SparkSession, topic: Topic) -> DataFrame:
    """The topic's messages as a stream of ``message_id``, ``publish_time`` and ``payload``."""
    reader = spark.readStream.format(topic.format).options(**topic.options)
    if topic.is_folder:
        return reader.schema(schemas.MESSAGE).load()
    return reader.load().select(
        F.col("key").cast("string").alias("message_id"), F.col("timestamp").alias("publish_time"),
        F.col("value").cast("binary").alias("payload"))
