"""Feed pages, landed feed files and staged files.

Landed API pages are rows of ``(run_id, feed, page, url, status, body)``.
They are parsed with an explicit schema on the executors, so a crawl of
any size is flattened in parallel; nothing is fetched or parsed on the
Spark driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from presswire import schemas
from presswire.functions.jsontext import json_document, json_kind
from presswire.operators.dedupe import first_per_key

CONTENT_FEEDS = ("articles", "blogs", "reports")
# NULL marker in staged CSV, so that NULL and '' stay apart.
CSV_NULL = "\\N"
# Item fields are read as text: a value of another type doesn't make the page invalid.
_ITEMS = f"array<struct<{', '.join(f'{f.name}: string' for f in schemas.FEED_ITEM.fields)}>>"


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add ``valid_json``, ``results`` (the items, NULL where one isn't an object), ``next``, if it is text,
    and ``announced``, the feed's own number of items."""
    return pages.withColumn("document", json_document(F.col("body"))).select(
        "*", F.col("document").isNotNull().alias("valid_json"),
        F.try_variant_get("document", "$.results", _ITEMS).alias("results"),
        F.when(json_kind(F.col("document"), "$.next") == "STRING", F.try_variant_get("document", "$.next", "string")).alias("next"),
        F.when(json_kind(F.col("document"), "$.count").rlike("^(BIGINT|DECIMAL|DOUBLE)"),
               F.try_variant_get("document", "$.count", "bigint")).alias("announced"),
    ).drop("document")


def counted_attempts(pages: DataFrame) -> DataFrame:
    """Per (run, feed, page) the latest attempt that was not rate limited.

    A 429 answer is a retry signal, so it never counts as the page's answer.
    """
    answered = pages.filter(F.col("status") != 429)
    return first_per_key(
        answered.withColumn("__neg_t", -F.col("fetched_at").cast("double")),
        ["run_id", "feed", "page"],
        ["__neg_t"],
        ["url", "status", "body"],
    )


def judge_pages(pages: DataFrame, feeds=CONTENT_FEEDS) -> DataFrame:
    """Counted attempt per page, parsed once, with why it would end a chain.

    Columns: run_id, feed, page, results (the parsed items) and ``reason``
    (NULL for a good page; otherwise the status, invalid JSON or empty
    results).  Jobs write this as a stage so the bodies are parsed once.
    """
    counted = parse_pages(counted_attempts(pages.filter(F.col("feed").isin(*feeds))))
    reason = (
        F.when(F.col("status") != 200, F.concat(F.lit("status "), F.col("status").cast("string")))
        .when(~F.col("valid_json"), F.lit("invalid json"))
        .when(F.coalesce(F.size("results"), F.lit(0)) <= 0, F.lit("empty results"))
    )
    return counted.select(
        "run_id", "feed", "page", "results", reason.alias("reason")
    )


def chain_stops(judged: DataFrame) -> DataFrame:
    """Per (run, feed) the first page that ends the chain, and why.

    A page ends the chain when it is absent, answered with a status other
    than 200, not valid JSON, or has no results.  The stop is a ``min`` over
    bad and missing page numbers, so long chains never gather in one task.
    """
    present = judged.select("run_id", "feed", "page")
    after = present.select("run_id", "feed", (F.col("page") + 1).alias("page"))
    first_missing = after.join(present, ["run_id", "feed", "page"], "left_anti")
    page_one = present.select("run_id", "feed").distinct().withColumn("page", F.lit(1))
    missing_first = page_one.join(present, ["run_id", "feed", "page"], "left_anti")
    missing = first_missing.unionByName(missing_first).withColumn("reason", F.lit("missing page"))
    bad = judged.filter(F.col("reason").isNotNull()).select("run_id", "feed", "page", "reason")
    return (
        bad.unionByName(missing)
        .groupBy("run_id", "feed")
        .agg(F.min(F.struct("page", "reason")).alias("s"))
        .select("run_id", "feed", F.col("s.page").alias("stop_page"), F.col("s.reason").alias("reason"))
    )


def chain_pages(judged: DataFrame, stops: DataFrame) -> DataFrame:
    """The good pages before each chain's stop (stops are one row per chain)."""
    good = judged.filter(F.col("reason").isNull()).join(stops.select("run_id", "feed", "stop_page"),
                                                        ["run_id", "feed"])
    return good.filter(F.col("page") < F.col("stop_page")).drop("stop_page", "reason")


def page_chains(pages: DataFrame, feeds=CONTENT_FEEDS) -> tuple[DataFrame, DataFrame]:
    """Walk each (run, feed) chain from page 1 to its first bad page.

    Returns ``(good, stops)``: the parsed pages before the stop and, per
    chain, the stop page and why.  This composes the three steps above
    without a stage in between; jobs that can write one should do so.
    """
    judged = judge_pages(pages, feeds)
    stops = chain_stops(judged)
    return chain_pages(judged, stops), stops


def page_items(good_pages: DataFrame) -> DataFrame:
    """One row per item of the given pages, ``pos`` its 0-based index.

    Items without an id are dropped, and an id seen at an earlier
    (page, pos) of the same run and feed is dropped again.
    """
    items = good_pages.select(
        "run_id", "feed", "page", F.posexplode("results").alias("pos", "item")
    ).withColumn("id", F.col("item.id").try_cast("bigint")).filter(F.col("id").isNotNull())
    flat = items.select(
        "run_id", "feed", "page", "pos", "id",
        *[F.col(f"item.{c}").alias(c) for c in
          ("title", "url", "news_site", "summary", "published_at", "updated_at")],
    )
    return first_per_key(
        flat, ["run_id", "feed", "id"], ["page", "pos"],
        ["page", "pos", "title", "url", "news_site", "summary", "published_at", "updated_at"],
    ).select("run_id", "feed", "page", "pos", "id", "title", "url", "news_site", "summary",
             "published_at", "updated_at")


def chain_gaps(pages: DataFrame) -> DataFrame:
    """Next-page links pointing at pages never landed with status 200.

    Per (run, feed, next) the smallest linking page is kept.
    """
    ok = parse_pages(pages.filter(F.col("status") == 200))
    links = (
        ok.filter("next IS NOT NULL")
        .groupBy("run_id", "feed", F.col("next").alias("missing_url"))
        .agg(F.min("page").alias("page"))
    )
    landed = pages.filter(F.col("status") == 200).select(
        "run_id", "feed", F.col("url").alias("missing_url")
    )
    return links.join(landed, ["run_id", "feed", "missing_url"], "left_anti").select(
        "run_id", "feed", "page", "missing_url"
    )


def crawl_health(pages: DataFrame) -> DataFrame:
    """Per run and feed: attempts by outcome, distinct items, and how many the feed announced.

    Each attempt is parsed once and gives a row for itself and one per item id.
    They are combined per id before the shuffle, so a feed with very many
    pages or items is never gathered in one task.
    """
    ok = F.col("status") == 200
    outcomes = {
        "attempts": F.lit(True), "rate_limited": F.col("status") == 429, "failed": ~F.col("status").isin(200, 429),
        "unreadable": ok & ~F.col("valid_json"),
    }
    body = F.when(ok, F.col("body")).alias("body")
    judged = parse_pages(pages.select("run_id", "feed", "status", body)).select(
        "run_id", "feed", "announced", *[c.cast("bigint").alias(name) for name, c in outcomes.items()],
        F.concat(F.array(F.lit(None).cast("string")), F.coalesce("results.id", F.array())).alias("ids"))
    parts = judged.select("*", F.posexplode("ids").alias("part", "id")).drop("ids")
    own = [F.sum(F.when(F.col("part") == 0, F.col(name)).otherwise(0)).alias(name) for name in outcomes]
    per_id = parts.groupBy("run_id", "feed", "id").agg(*own, F.max("announced").alias("announced"))
    return per_id.groupBy("run_id", "feed").agg(
        *[F.sum(name).alias(name) for name in outcomes], F.count("id").alias("items"), F.max("announced").alias("announced"),
    ).withColumn("missing", F.col("announced") - F.col("items"))


def read_feed_items(spark: SparkSession, path: str) -> DataFrame:
    """Landed feed items (Parquet) read with the declared raw-row schema."""
    return spark.read.schema(schemas.RAW_FEED_ROW).parquet(path)


def land_json(items: DataFrame, path: str) -> None:
    """Write items as JSON lines, one folder per feed, replacing old output.

    Folder names hold the feed in quotes, since an empty name would read as NULL.
    """
    folder = F.concat(F.lit('"'), F.col("feed"), F.lit('"')).alias("feed")
    items.select(folder, *[f.name for f in schemas.FEED_ITEM.fields]).write.mode("overwrite").partitionBy("feed").json(path)


def read_landed_json(spark: SparkSession, path: str) -> DataFrame:
    """Read landed JSON back with the item schema; ``feed`` from folder names."""
    schema = StructType(schemas.FEED_ITEM.fields + [StructField("feed", StringType(), True)])
    return spark.read.schema(schema).json(path).withColumn("feed", F.expr("substr(feed, 2, length(feed) - 2)"))


def _each_text(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    return df.select(*[change(F.col(f.name)).alias(f.name) if f.dataType == StringType() else F.col(f.name)
                       for f in df.schema.fields])


def read_staged(spark: SparkSession, path: str, fmt: str, schema: StructType) -> DataFrame:
    """Read staged JSON or CSV files with an explicit schema, never inferred.

    CSV is read as written by ``write_staged``: a header line, RFC 4180
    quoting (inner quotes doubled), fields that may span lines, and NULL
    written as ``\\N`` so that it differs from a quoted empty string.  A text
    that begins with a backslash is written with one more, which goes again.
    """
    if fmt == "json":
        return spark.read.schema(schema).json(path)
    if fmt == "csv":
        rows = (
            spark.read.schema(schema)
            .option("header", True).option("multiLine", True)
            .option("quote", '"').option("escape", '"')
            .option("nullValue", CSV_NULL).option("emptyValue", "")
            .option("mode", "FAILFAST")
            .csv(path)
        )
        return _each_text(rows, lambda c: F.when(c.startswith("\\\\"), F.substr(c, F.lit(2))).otherwise(c))
    raise ValueError(f"unsupported staging format: {fmt}")


def write_staged(df: DataFrame, path: str, fmt: str) -> None:
    """Write files in the form ``read_staged`` reads, replacing old output."""
    if fmt == "json":
        df.write.mode("overwrite").option("ignoreNullFields", False).json(path)
    elif fmt == "csv":
        escaped = _each_text(df, lambda c: F.when(c.startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(c))
        (escaped.write.mode("overwrite").option("header", True)
         .option("quote", '"').option("escape", '"').option("quoteAll", True)
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .option("nullValue", CSV_NULL).option("emptyValue", '""')
         .csv(path))
    else:
        raise ValueError(f"unsupported staging format: {fmt}")
