"""Cleaning, keying and enrichment of feed items.

All enrichment is native column expressions (rule chains, dictionary
filters, in-row keyword counting), so it runs inside whole-stage code
generation or the JVM's lambda evaluator and never ships rows to Python.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswire.functions import rules as R
from presswire.functions.text import with_frequent_keywords
from presswire.functions.timecols import parse_timestamp, parse_timestamp_seconds
from presswire.operators.dedupe import one_per_key

CLEAN_COLUMNS = ("id", "title", "summary", "published_at", "news_site", "url")


def union_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """UNION ALL of per-feed item DataFrames by column name, tagged with ``feed``.

    Feeds may differ in columns; a column missing from one feed is NULL
    there.
    """
    tagged = [df.withColumn("feed", F.lit(name)) for name, df in feeds.items()]
    if not tagged:
        raise ValueError("no feeds given")
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def clean(items: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """One row per key across feeds, six columns, outlet name lower-cased.

    By default the key is ``id`` alone, so an article and a blog sharing
    an id leave one row; pass ``("feed", "id")`` to keep both.  NULL ids
    form one group.
    """
    keys = list(keys)
    rest = [c for c in CLEAN_COLUMNS if c not in keys]
    one = one_per_key(items.select(*keys, *rest), keys)
    return one.select(*CLEAN_COLUMNS, *[k for k in keys if k not in CLEAN_COLUMNS]).withColumn(
        "news_site", F.lower("news_site")
    )


def analyze(cleaned: DataFrame, k: int = 5) -> DataFrame:
    """Add frequent keywords, a rule category and dictionary companies/places."""
    summary = F.col("summary")
    return with_frequent_keywords(cleaned, "summary", "keywords", k).select(
        *cleaned.columns,
        "keywords",
        R.category(summary).alias("category"),
        F.array_join(R.dictionary_matches(summary, R.COMPANIES), ", ").alias("companies"),
        F.array_join(R.dictionary_matches(summary, R.PLACES), ", ").alias("places"),
    )


def mention_reports(analyzed: DataFrame) -> DataFrame:
    """Category, company and place counts in one pass over the articles.

    Each article emits (report, name) pairs; one aggregation counts them
    all.  Packed lists are split on ', ' and empty names are skipped.
    """
    def tagged(report: str, names):
        return F.transform(names, lambda n: F.struct(F.lit(report).alias("report"), n.alias("name")))

    def unpack(col: str):
        return F.filter(F.split(F.coalesce(F.col(col), F.lit("")), ", "), lambda n: n != F.lit(""))

    pairs = F.concat(
        tagged("topic_trends", F.array(F.col("category"))),
        tagged("company_mentions", unpack("companies")),
        tagged("place_mentions", unpack("places")),
    )
    return (
        analyzed.select(F.explode(pairs).alias("p"))
        .groupBy(F.col("p.report").alias("report"), F.col("p.name").alias("name"))
        .agg(F.count(F.lit(1)).alias("mention_count"))
    )


def prepare(items: DataFrame, full_timestamps: bool = False) -> DataFrame:
    """Typed, keyed articles: one row per id, titled rows only.

    ``published_at`` is cut to whole seconds (fraction and offset dropped)
    unless ``full_timestamps`` asks for the full ISO parse.  ``article_key``
    is unique and 64-bit, but neither dense nor stable across runs.
    """
    cols = ["feed", "title", "summary", "url", "image_url", "news_site", "published_at"]
    one = one_per_key(items.select("id", *cols), ["id"]).filter(F.col("title").isNotNull())
    parse = parse_timestamp if full_timestamps else parse_timestamp_seconds
    return one.select(
        "id", "feed", "title", "summary", "url", "image_url",
        F.col("news_site").alias("source"),
        parse(F.col("published_at")).alias("published_at"),
        F.monotonically_increasing_id().alias("article_key"),
    )


def with_theme(prepared: DataFrame) -> DataFrame:
    """Theme of each article from its title."""
    return prepared.withColumn("theme", R.theme(F.col("title")))
