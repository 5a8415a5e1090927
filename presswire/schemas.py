"""Explicit schemas for every file this package reads.

Reading JSON and CSV with a declared schema skips the inference pass (a
full extra scan at scale) and keeps types stable across runs.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# One item of a content feed, as the API sends it.
FEED_ITEM = _s(
    ("id", LongType()),
    ("title", StringType()),
    ("url", StringType()),
    ("image_url", StringType()),
    ("news_site", StringType()),
    ("summary", StringType()),
    ("published_at", StringType()),
    ("updated_at", StringType()),
    ("featured", BooleanType()),
)

# A landed feed item: the item plus where and when it was landed.
RAW_FEED_ROW = _s(
    ("id", LongType()),
    ("feed", StringType()),
    ("title", StringType()),
    ("url", StringType()),
    ("image_url", StringType()),
    ("news_site", StringType()),
    ("summary", StringType()),
    ("published_at", StringType()),
    ("updated_at", StringType()),
    ("featured", BooleanType()),
    ("page", IntegerType()),
    ("pos", IntegerType()),
    ("landed_at", TimestampType()),
)

# Body of one API page of a content feed.
PAGE_BODY = StructType(
    [
        StructField("count", LongType(), True),
        StructField("next", StringType(), True),
        StructField("previous", StringType(), True),
        StructField("results", ArrayType(FEED_ITEM, True), True),
    ]
)

# Envelope of one stream message; ``data`` stays raw JSON text here.
MESSAGE_ENVELOPE = _s(("endpoint", StringType()), ("data", StringType()))

# One delivered stream message.
MESSAGE = _s(
    ("message_id", StringType()),
    ("publish_time", TimestampType()),
    ("payload", BinaryType()),
)

# The articles table fed by the stream: a fixed eleven-column schema.
STREAM_ARTICLE = StructType(
    [
        StructField("id", StringType(), True),
        StructField("title", StringType(), True),
        StructField("url", StringType(), True),
        StructField("image_url", StringType(), True),
        StructField("news_site", StringType(), True),
        StructField("summary", StringType(), True),
        StructField("published_at", TimestampType(), True),
        StructField("updated_at", TimestampType(), True),
        StructField("keywords", ArrayType(StringType(), True), True),
        StructField("entities", ArrayType(StringType(), True), True),
        StructField("topic", StringType(), True),
    ]
)

# Star schema.
DIM_SOURCE = _s(
    ("source_id", LongType()),
    ("name", StringType()),
    ("url", StringType()),
    ("reliability_score", DoubleType()),
)
DIM_TOPIC = _s(("topic_id", LongType()), ("name", StringType()), ("category", StringType()))
FACT_ARTICLE = _s(
    ("article_id", LongType()),
    ("source_id", LongType()),
    ("topic_id", LongType()),
    ("published_at", TimestampType()),
    ("title", StringType()),
    ("summary", StringType()),
    ("url", StringType()),
    ("visits", LongType()),
    ("shares", LongType()),
    ("front_page_duration", LongType()),
)

# Rows of the report snapshot store.
MENTION_SNAPSHOT = StructType(
    [
        StructField("snapshot_date", DateType(), True),
        StructField("report", StringType(), True),
        StructField("name", StringType(), True),
        StructField("mention_count", LongType(), True),
    ]
)
