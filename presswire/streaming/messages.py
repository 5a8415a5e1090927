"""Decoding, enrichment and routing of feed messages, batch or stream.

The column logic here is stateless, so the same functions serve a static
DataFrame and a streaming one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from presswire import schemas
from presswire.functions import rules as R
from presswire.functions.jsontext import json_document, json_kind
from presswire.functions.text import name_spans
from presswire.functions.timecols import parse_timestamp

CONTENT_ROUTES = ("articles", "blogs", "reports")
ROUTES = (*CONTENT_ROUTES, "info")
_ITEM_TEXT = StructType([
    StructField("id", StringType(), True),
    StructField("title", StringType(), True),
    StructField("url", StringType(), True),
    StructField("image_url", StringType(), True),
    StructField("news_site", StringType(), True),
    StructField("summary", StringType(), True),
    StructField("published_at", StringType(), True),
    StructField("updated_at", StringType(), True),
])


def read_message_stream(spark, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Unbounded read of message files (Parquet): one file, or a folder of them.

    Raises if there is nothing at ``path``.
    """
    spark.read.parquet(path)
    reader = spark.readStream.schema(schemas.MESSAGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # As a pattern, the path may name a single file as well as a folder.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def decode(messages: DataFrame) -> DataFrame:
    """Add ``endpoint``, ``route``, raw JSON ``data`` and a ``corrupt`` flag.

    A payload is corrupt when it is not valid UTF-8 JSON, or lacks a text
    endpoint or an object ``data``; then endpoint and route are NULL.
    """
    text = F.col("payload").cast("string")
    ok = (json_kind(F.col("document"), "$.endpoint") == "STRING") & json_kind(F.col("document"), "$.data").startswith("OBJECT")
    # Each step has a projection of its own, or Spark would parse a payload again for every column.
    parsed = (messages.select("message_id", "publish_time", "payload", json_document(F.when(F.is_valid_utf8(text), text)).alias("document"))
              .withColumn("ok", F.coalesce(ok, F.lit(False)))
              .withColumn("env", F.from_json(F.when(F.col("ok"), text), schemas.MESSAGE_ENVELOPE)))
    return parsed.select(
        "message_id", "publish_time",
        F.col("env.endpoint").alias("endpoint"),
        F.btrim(F.col("env.endpoint"), F.lit("/")).alias("route"),
        F.col("env.data").alias("data"),
        (~F.col("ok")).alias("corrupt"),
        "payload",
    )


def item_fields(decoded: DataFrame) -> DataFrame:
    """Typed item fields of content messages; ``item_id`` is data.id as text."""
    item = F.from_json("data", _ITEM_TEXT)
    return decoded.select(
        "*",
        item["id"].alias("item_id"),
        *[item[c].alias(c) for c in _ITEM_TEXT.fieldNames() if c != "id"],
    )


def section_topic(summary: Column) -> Column:
    """science / technology / politics / general from the summary."""
    return R.classify(F.coalesce(summary, F.lit("")), R.SECTION_RULES, R.SECTION_DEFAULT)


def enrich(items: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Add topic, name keywords and their entity types to content routes.

    ``gazetteer`` (name, entity_type) may be of any size: it is joined on the
    names that the messages mention, and the types found are grouped by
    message.  ``items`` is static, such as one micro-batch.
    """
    content = F.col("route").isin(*CONTENT_ROUTES)
    names = F.array_distinct(name_spans(F.coalesce(F.col("summary"), F.lit(""))))
    named = items.select("*", F.when(content, section_topic(F.col("summary"))).alias("topic"),
                         F.when(content, names).alias("keywords"))
    types = gazetteer.filter("name IS NOT NULL").groupBy("name").agg(F.min("entity_type").alias("entity_type"))
    found = (
        named.select("message_id", F.explode("keywords").alias("name")).distinct().join(types, "name")
        .groupBy("message_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("name", "entity_type"))).alias("__types"))
    )
    entities = F.transform("keywords", lambda k: F.coalesce(F.col("__types")[k], F.lit("OTHER")))
    return named.join(found, "message_id", "left").select(
        *items.columns, "topic", "keywords", entities.alias("entities"))


def article_rows(enriched: DataFrame) -> DataFrame:
    """Enriched article messages in the fixed eleven-column articles schema."""
    return enriched.select(
        F.col("item_id").alias("id"), "title", "url", "image_url", "news_site", "summary",
        parse_timestamp(F.col("published_at")).alias("published_at"),
        parse_timestamp(F.col("updated_at")).alias("updated_at"),
        "keywords", "entities", "topic",
    )
