"""Jobs over landed pages and raw feed items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswire import schemas
from presswire.functions.timecols import day_label, parse_timestamp
from presswire.operators import articles, textmining
from presswire.operators.dedupe import first_landed
from presswire.operators.revisions import versions
from presswire.plans.common import table
from presswire.session import new_run_dir, use_utc
from presswire.sources import feeds
from presswire.sources.tables import Warehouse


def _items(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return feeds.read_feed_items(spark, f"{data_dir.rstrip('/')}/feed_items.parquet")


def _stage(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite a Parquet stage dataset and return a scan of it."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    out = df.sparkSession.read.parquet(path)
    return out.select(*df.columns)


def paged_items_job(spark: SparkSession, pages: DataFrame, run_dir: str) -> DataFrame:
    """Pages → items along each chain, in three written stages.

    The counted page bodies are parsed once into ``parsed_pages``; the chain
    stops (page and reason per run and feed) and the items, partitioned by
    feed, are both computed from that stage.
    """
    judged = _stage(feeds.judge_pages(pages), f"{run_dir}/parsed_pages")
    stops = _stage(feeds.chain_stops(judged), f"{run_dir}/chain_stops")
    return _stage(feeds.page_items(feeds.chain_pages(judged, stops)), f"{run_dir}/paged_items", ["feed"])


def paged_feed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed items from landed page responses, up to each chain's first bad page."""
    pages = table(spark, data_dir, "feed_pages")
    return paged_items_job(spark, pages, new_run_dir(spark, "paged_feed_items"))


def page_chain_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next links pointing at pages never landed with status 200 in the run."""
    return feeds.chain_gaps(table(spark, data_dir, "feed_pages"))


def land_raw_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land raw items as JSON by feed, then read them back with the item schema."""
    path = f"{new_run_dir(spark, 'land_raw_feeds')}/raw"
    feeds.land_json(_items(spark, data_dir), path)
    back = feeds.read_landed_json(spark, path)
    return back.select("feed", *[f.name for f in schemas.FEED_ITEM.fields])


def clean_stage(spark: SparkSession, items: DataFrame, run_dir: str) -> DataFrame:
    return _stage(articles.clean(items), f"{run_dir}/cleaned")


def clean_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per item id across the three feeds, six columns."""
    return clean_stage(spark, _items(spark, data_dir), new_run_dir(spark, "clean_feeds"))


def analyze_stage(spark: SparkSession, cleaned: DataFrame, run_dir: str) -> DataFrame:
    return _stage(articles.analyze(cleaned), f"{run_dir}/analyzed")


def analyze_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned articles with keywords, category, companies and places."""
    run_dir = new_run_dir(spark, "analyze_articles")
    cleaned = clean_stage(spark, _items(spark, data_dir), run_dir)
    return analyze_stage(spark, cleaned, run_dir)


def report_tables(spark: SparkSession, analyzed: DataFrame, run_dir: str) -> DataFrame:
    """Write the three count tables from one aggregation; return all rows."""
    counts = _stage(articles.mention_reports(analyzed), f"{run_dir}/mention_reports")
    wh = Warehouse(spark, f"{run_dir}/warehouse")
    for name in ("topic_trends", "company_mentions", "place_mentions"):
        wh.overwrite(counts.filter(F.col("report") == name).drop("report"), name)
    return counts


def topic_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category, company and place counts over analyzed articles."""
    run_dir = new_run_dir(spark, "topic_reports")
    cleaned = clean_stage(spark, _items(spark, data_dir), run_dir)
    analyzed = analyze_stage(spark, cleaned, run_dir)
    return report_tables(spark, analyzed, run_dir)


def staged_text_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed pages → items → cleaned → analyzed → three report tables.

    Each step reads the stage the previous one wrote; an exception in any
    step stops the run before later stages are written.
    """
    run_dir = new_run_dir(spark, "staged_text_analysis")
    items = paged_items_job(spark, table(spark, data_dir, "feed_pages"), run_dir)
    cleaned = clean_stage(spark, items, run_dir)
    analyzed = analyze_stage(spark, cleaned, run_dir)
    return report_tables(spark, analyzed, run_dir)


def prepare_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, keyed article table (times cut to seconds); stage and table."""
    run_dir = new_run_dir(spark, "prepare_articles")
    prepared = _stage(articles.prepare(_items(spark, data_dir)), f"{run_dir}/prepared")
    Warehouse(spark, f"{run_dir}/warehouse").overwrite(prepared, "articles_prepared")
    return prepared


def content_and_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared articles (full timestamps) classified by theme, plus reports.

    The prepared rows are written once and every output reads that stage:
    the classified dataset, the daily volume and active source tables, the
    hashed title term weights and the named entities of titles.
    """
    run_dir = new_run_dir(spark, "content_and_trends")
    prepared = _stage(articles.prepare(_items(spark, data_dir), full_timestamps=True), f"{run_dir}/prepared")
    classified = _stage(
        articles.with_theme(prepared).select("id", "title", "source", "published_at", "theme"),
        f"{run_dir}/classified",
    )
    wh = Warehouse(spark, f"{run_dir}/warehouse")
    wh.overwrite(
        prepared.groupBy(day_label(F.col("published_at")).alias("day"))
        .agg(F.count("id").alias("article_count")),
        "daily_volume",
    )
    wh.overwrite(
        prepared.groupBy("source").agg(F.count("id").alias("article_count")), "active_sources"
    )
    _stage(textmining.hashed_tfidf(prepared, "article_key"), f"{run_dir}/title_tfidf")
    _stage(
        textmining.named_entities(prepared, table(spark, data_dir, "entity_gazetteer"), "article_key"),
        f"{run_dir}/title_entities",
    )
    return classified


def dedupe_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first landed copy of each item within its feed."""
    items = _items(spark, data_dir).filter(F.col("id").isNotNull())
    cols = ["landed_at", "title", "url", "news_site", "summary", "published_at"]
    return first_landed(items, ("feed", "id"), cols).select("feed", "id", *cols)


def article_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each item's title and summary, and when it was current."""
    items = _items(spark, data_dir).filter(F.col("id").isNotNull())
    return versions(items, ["feed", "id"], ["landed_at", "page", "pos"], ["title", "summary"]).select(
        "feed", "id", "version", "title", "summary", "valid_from", "valid_to")


def _first_copies(spark, data_dir, cols):
    items = _items(spark, data_dir).filter(F.col("id").isNotNull())
    return first_landed(items, ("feed", "id"), cols)


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (feed, id) items per UTC publication day, earliest first."""
    first = _first_copies(spark, data_dir, ["published_at"])
    return (
        first.groupBy(day_label(parse_timestamp(F.col("published_at"))).alias("day"))
        .agg(F.count(F.lit(1)).alias("article_count"))
        .orderBy(F.col("day").asc_nulls_first())
    )


def active_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (feed, id) items per outlet name as written, busiest first."""
    first = _first_copies(spark, data_dir, ["news_site"])
    return (
        first.groupBy(F.col("news_site").alias("source"))
        .agg(F.count(F.lit(1)).alias("article_count"))
        .orderBy(F.col("article_count").desc(), F.col("source"))
    )


def approx_distinct_items_per_site(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct urls per lower-cased outlet."""
    items = _items(spark, data_dir)
    return items.groupBy(F.lower("news_site").alias("site")).agg(
        F.approx_count_distinct("url", rsd).alias("distinct_urls")
    )


def encode_messages(items: DataFrame) -> DataFrame:
    """One ``{endpoint, data}`` JSON message per item with a feed.

    NULL values are kept as JSON nulls so a reader gets every field back.
    """
    data = F.struct(*[F.col(f.name) for f in schemas.FEED_ITEM.fields])
    endpoint = F.concat(F.lit("/"), F.col("feed"))
    value = F.to_json(
        F.struct(endpoint.alias("endpoint"), data.alias("data")), {"ignoreNullFields": "false"}
    )
    return items.filter(F.col("feed").isNotNull()).select(endpoint.alias("endpoint"), value.alias("value"))


def publish_feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode raw items as messages into a folder a stream can read."""
    path = f"{new_run_dir(spark, 'publish_feed_messages')}/messages"
    encode_messages(_items(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("endpoint", "value")


ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"


def validate_rows(items: DataFrame) -> DataFrame:
    """Add ``status`` and ``reason``, the first rule that a rejected row breaks.

    In order: the id is there, the url isn't blank, the feed is a content
    feed, ``published_at`` is an ISO-8601 date and time, and so is
    ``updated_at`` unless it is NULL.
    """
    def iso(name: str):
        parsed = F.when(F.col(name).rlike(ISO_TIMESTAMP), F.col(name)).try_cast("timestamp")
        return parsed.isNotNull()

    reason = (
        F.when(F.col("id").isNull(), "missing_id")
        .when(F.coalesce(F.col("url"), F.lit("")).rlike(r"^\s*$"), "missing_url")
        .when(~F.coalesce(F.col("feed").isin(*feeds.CONTENT_FEEDS), F.lit(False)), "bad_feed")
        .when(~iso("published_at"), "bad_published_at")
        .when(F.col("updated_at").isNotNull() & ~iso("updated_at"), "bad_updated_at")
    )
    return items.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), "accepted").otherwise("rejected"))


VERDICT = ["feed", "id", "url", "published_at", "status", "reason"]


def validate_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the valid raw rows and quarantine the rest with a reason."""
    run_dir = new_run_dir(spark, "validate_feed_rows")
    checked = validate_rows(_items(spark, data_dir))
    checked.filter("status = 'accepted'").drop("status", "reason").write.parquet(f"{run_dir}/staging")
    checked.filter("status = 'rejected'").write.parquet(f"{run_dir}/quarantine")
    accepted = spark.read.parquet(f"{run_dir}/staging").withColumns(
        {"status": F.lit("accepted"), "reason": F.lit(None).cast("string")})
    return accepted.select(VERDICT).union(spark.read.parquet(f"{run_dir}/quarantine").select(VERDICT))


def feed_landing_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours from publication to first landing, per feed and landing day.

    Per (feed, id) the first landed copy is taken; items whose publication
    time does not parse are counted but have no lag.  Quantiles come from
    mergeable sketches, so a busy feed-day is summarised map-side.
    """
    first = _first_copies(spark, data_dir, ["landed_at", "published_at"])
    lag = (F.col("landed_at").cast("double") - parse_timestamp(F.col("published_at")).cast("double")) / 3600.0
    return first.groupBy("feed", F.to_date("landed_at").alias("landed_day")).agg(
        F.count(F.lit(1)).alias("items"),
        F.count(lag).alias("timed_items"),
        F.percentile_approx(lag, 0.5, 10_000).alias("p50_lag_hours"),
        F.percentile_approx(lag, 0.9, 10_000).alias("p90_lag_hours"),
        F.max(lag).alias("max_lag_hours"),
    )
