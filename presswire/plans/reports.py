"""Reports over the article fact and its two dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswire.functions import rules as R
from presswire.functions.keys import placeholder_metric
from presswire.functions.timecols import utc_date
from presswire.operators import numbering, reports, timeseries
from presswire.plans.common import AS_OF, table
from presswire.session import new_run_dir, shared_root
from presswire.sources.tables import Warehouse


def _fact(spark, d):
    return table(spark, d, "article_facts")


def topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles per rule category of their summary."""
    return reports.category_counts(_fact(spark, data_dir))


def company_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles mentioning each dictionary company."""
    return reports.mention_counts(_fact(spark, data_dir), R.COMPANIES, "company")


def place_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles mentioning each dictionary place."""
    return reports.mention_counts(_fact(spark, data_dir), R.PLACES, "place")


def company_mentions_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily articles mentioning each dictionary company."""
    fact = _fact(spark, data_dir).withColumn("day", utc_date(F.col("published_at")))
    return reports.mention_counts(fact, R.COMPANIES, "company", extra_keys=["day"]).select(
        "day", "company", "mention_count"
    )


def published_on_day(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Freshness check: fact rows published on ``as_of``."""
    return reports.published_on(_fact(spark, data_dir), as_of)


def recent_topic_trends(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                        days: int = 7) -> DataFrame:
    """Articles per topic and day since ``as_of - days``."""
    return reports.recent_topic_trends(
        _fact(spark, data_dir), table(spark, data_dir, "news_topics"), as_of, days
    )


def category_counts_in_period(spark: SparkSession, data_dir: str, start: str = "2025-01-01",
                              end: str = "2025-01-31") -> DataFrame:
    """Articles per topic category within [start 00:00, end 00:00]."""
    return reports.category_counts_in_period(
        _fact(spark, data_dir), table(spark, data_dir, "news_topics"), start, end
    )


def engagement_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of visits and shares."""
    return reports.engagement_stats(_fact(spark, data_dir))


def engagement_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-article z-scores of visits and shares."""
    return reports.engagement_zscores(_fact(spark, data_dir))


def article_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows with source and topic names, newest first."""
    return reports.article_details(
        _fact(spark, data_dir), table(spark, data_dir, "news_sources"),
        table(spark, data_dir, "news_topics"),
    )


def influential_sources(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` sources with the highest total impact."""
    return reports.influential_sources(
        _fact(spark, data_dir), table(spark, data_dir, "news_sources"), k
    )


def reliability_weighted_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sources ranked by engagement weighted by their reliability score."""
    return reports.reliability_weighted_impact(_fact(spark, data_dir), table(spark, data_dir, "news_sources"))


def monthly_topic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles per month and topic name."""
    return reports.monthly_topic_trends(_fact(spark, data_dir), table(spark, data_dir, "news_topics"))


def source_topic_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each source's articles per topic."""
    return reports.source_topic_mix(
        _fact(spark, data_dir), table(spark, data_dir, "news_sources"),
        table(spark, data_dir, "news_topics"),
    )


def engagement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and p90 of visits per source id."""
    return reports.engagement_quantiles(_fact(spark, data_dir))


def daily_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: count, leading topic and source, change from the day before."""
    return reports.daily_insights(
        _fact(spark, data_dir), table(spark, data_dir, "news_sources"),
        table(spark, data_dir, "news_topics"),
    )


def classify_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category, theme and section labels per article."""
    return reports.classify_articles(_fact(spark, data_dir))


def dense_article_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows numbered 1..N by publication time, then article id."""
    fact = _fact(spark, data_dir).select("article_id", "published_at")
    shared_root(spark)  # the numbering checkpoints into the shared folder
    return numbering.dense_numbers(
        fact, [F.col("published_at"), F.col("article_id")]
    ).select("article_id", "row_num")


def placeholder_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable placeholder visits (0..999) and shares (0..499) from the url."""
    fact = _fact(spark, data_dir)
    return fact.select(
        "article_id", "url",
        placeholder_metric(F.col("url"), 1000, "visits:").alias("placeholder_visits"),
        placeholder_metric(F.col("url"), 500, "shares:").alias("placeholder_shares"),
    )


def engagement_anomalies(spark: SparkSession, data_dir: str, start: str = "2024-09-01",
                         end: str = AS_OF, k: float = 3.0) -> DataFrame:
    """Days whose total visits stray from the period's linear trend."""
    return timeseries.visit_anomalies(_fact(spark, data_dir), start, end, k)


def forecast_topics(spark: SparkSession, data_dir: str, as_of: str = AS_OF, history: int = 28,
                    horizon: int = 7) -> DataFrame:
    """Next ``horizon`` days of each topic's daily count from a linear fit."""
    end = dt.date.fromisoformat(as_of)
    start = end - dt.timedelta(days=history - 1)
    fact = _fact(spark, data_dir).filter(
        (F.col("published_at") >= F.lit(start).cast("timestamp"))
        & (F.col("published_at") < F.lit(end + dt.timedelta(days=1)).cast("timestamp"))
    )
    counts = (
        reports.with_topic(fact, table(spark, data_dir, "news_topics"))
        .groupBy(F.col("topic_name").alias("topic"), utc_date(F.col("published_at")).alias("day"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return timeseries.linear_forecast(
        counts, "topic", start, history, range(history, history + horizon)
    )


def trend_alerts(spark: SparkSession, data_dir: str, days: int = 7, k: float = 3.0) -> DataFrame:
    """Topic-days above the previous week's mean plus ``k`` deviations."""
    fact = _fact(spark, data_dir)
    first = fact.agg(F.min(utc_date(F.col("published_at"))).alias("first_day"))
    counts = (
        reports.with_topic(fact, table(spark, data_dir, "news_topics"))
        .groupBy(F.col("topic_name").alias("topic"), utc_date(F.col("published_at")).alias("day"))
        .agg(F.count(F.lit(1)).alias("n"))
        .crossJoin(F.broadcast(first))
    )
    out = timeseries.spikes(counts, ["topic"], F.col("first_day"), days, k)
    return out.select(
        "topic", "day", F.col("n").alias("article_count"), "baseline_mean", "baseline_std"
    )


def dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals for every combination of month, source and topic, stored as the dashboards' table."""
    totals = reports.dashboard_totals(
        _fact(spark, data_dir), table(spark, data_dir, "news_sources"), table(spark, data_dir, "news_topics"))
    return Warehouse(spark, f"{new_run_dir(spark, 'dashboard_totals')}/warehouse").overwrite(totals, "dashboard_totals")
