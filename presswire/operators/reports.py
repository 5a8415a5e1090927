"""Counts, engagement statistics and star-schema reports over the fact.

Every report is a partial-plus-final aggregate; dimension joins go
through ``bounded_broadcast`` so the fact is never shuffled for them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presswire.functions import rules as R
from presswire.functions.timecols import month_label, utc_date
from presswire.operators.joins import bounded_broadcast


def _date(value: str | dt.date) -> Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def in_days(fact: DataFrame, first: Column, last: Column | None = None) -> DataFrame:
    """Leave out the day folders outside ``first`` to ``last`` of a fact stored by day.

    A fact without ``published_date`` comes back as it is; the caller's own
    filter on ``published_at`` decides which rows count.
    """
    if "published_date" not in fact.columns:
        return fact
    inside = fact.filter(F.col("published_date") >= first)
    return inside if last is None else inside.filter(F.col("published_date") <= last)


def with_source(fact: DataFrame, sources: DataFrame, how: str = "inner") -> DataFrame:
    """Fact rows with their source name; NULL or unknown ids drop on inner."""
    dim = sources.select("source_id", F.col("name").alias("source_name"))
    return fact.join(bounded_broadcast(dim), "source_id", how)


def with_topic(fact: DataFrame, topics: DataFrame, how: str = "inner") -> DataFrame:
    """Fact rows with their topic name and category."""
    dim = topics.select("topic_id", F.col("name").alias("topic_name"), "category")
    return fact.join(bounded_broadcast(dim), "topic_id", how)


def category_counts(fact: DataFrame, text: str = "summary") -> DataFrame:
    """Rows per rule category of the text (NULL or empty text is General)."""
    return (
        fact.select(R.category(F.col(text)).alias("category"))
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("article_count"))
    )


def mention_counts(df: DataFrame, terms: Sequence[str], name: str, text: str = "summary",
                   extra_keys: Sequence[str] = ()) -> DataFrame:
    """Rows mentioning each dictionary term (articles, not occurrences)."""
    hits = df.select(
        *extra_keys, F.explode(R.dictionary_matches(F.col(text), terms)).alias(name)
    )
    return hits.groupBy(*extra_keys, name).agg(F.count(F.lit(1)).alias("mention_count"))


def published_on(fact: DataFrame, as_of: str | dt.date) -> DataFrame:
    """One row: ``as_of`` and the number of fact rows published that UTC day."""
    day = _date(as_of)
    n = in_days(fact, day, day).filter(utc_date(F.col("published_at")) == day).agg(
        F.count(F.lit(1)).alias("article_count")
    )
    return n.select(day.alias("day"), "article_count")


def recent_topic_trends(fact: DataFrame, topics: DataFrame, as_of: str | dt.date,
                        days: int = 7) -> DataFrame:
    """Rows per topic name and day for days >= as_of - days (no upper bound)."""
    since = F.date_sub(_date(as_of), days)
    recent = in_days(fact, since).filter(F.col("published_at") >= since.cast("timestamp"))
    return (
        with_topic(recent, topics)
        .groupBy(F.col("topic_name").alias("topic"), utc_date(F.col("published_at")).alias("day"))
        .agg(F.count(F.lit(1)).alias("article_count"))
        .orderBy(F.col("day").desc(), F.col("article_count").desc(), F.col("topic"))
    )


def category_counts_in_period(fact: DataFrame, topics: DataFrame, start: str | dt.date,
                              end: str | dt.date) -> DataFrame:
    """Rows per topic category with start 00:00 <= published_at <= end 00:00."""
    lo, hi = _date(start).cast("timestamp"), _date(end).cast("timestamp")
    inside = in_days(fact, _date(start), _date(end)).filter(F.col("published_at").between(lo, hi))
    return (
        with_topic(inside, topics)
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("article_count"))
        .orderBy(F.col("article_count").desc(), F.col("category"))
    )


def engagement_stats(fact: DataFrame) -> DataFrame:
    """Mean and sample deviation of visits and shares, NULLs ignored."""
    return fact.agg(
        F.avg("visits").cast("double").alias("avg_visits"),
        F.stddev_samp("visits").cast("double").alias("std_visits"),
        F.avg("shares").cast("double").alias("avg_shares"),
        F.stddev_samp("shares").cast("double").alias("std_shares"),
    )


def zscore(value: Column, mean: Column, std: Column) -> Column:
    """(x - mean) / std; NULL when x is NULL or std is NULL or zero."""
    return F.when(std != 0, (value - mean) / std)


def engagement_zscores(fact: DataFrame, keys: Sequence[str] = ("article_id",)) -> DataFrame:
    """Standardised visits and shares per row, statistics over all rows.

    The statistics are one row, so the cross join broadcasts a single row.
    """
    stats = engagement_stats(fact)
    return fact.crossJoin(F.broadcast(stats)).select(
        *keys,
        zscore(F.col("visits"), F.col("avg_visits"), F.col("std_visits")).alias("visits_z"),
        zscore(F.col("shares"), F.col("avg_shares"), F.col("std_shares")).alias("shares_z"),
    )


def article_details(fact: DataFrame, sources: DataFrame, topics: DataFrame) -> DataFrame:
    """Star join: source and topic names per article, newest first."""
    joined = with_topic(with_source(fact, sources), topics)
    return joined.select(
        "article_id", "source_name", "topic_name", "published_at", "title", "visits", "shares"
    ).orderBy(F.col("published_at").desc(), F.col("article_id"))


def influential_sources(fact: DataFrame, sources: DataFrame, k: int = 10) -> DataFrame:
    """Top-``k`` source names by Σvisits + Σshares (NULL if either sum is)."""
    per_source = with_source(fact, sources).groupBy("source_name").agg(
        F.count(F.lit(1)).alias("article_count"),
        F.sum("visits").alias("total_visits"),
        F.sum("shares").alias("total_shares"),
    )
    ranked = per_source.withColumn("total_impact", F.col("total_visits") + F.col("total_shares"))
    return ranked.orderBy(F.col("total_impact").desc_nulls_last(), F.col("source_name")).limit(k)


def reliability_weighted_impact(fact: DataFrame, sources: DataFrame) -> DataFrame:
    """Per source: total impact (visits + shares, NULLs as 0) times its reliability.

    Sources without a reliability score get a NULL weighted impact and sort
    last; ties by name.
    """
    dim = sources.select("source_id", F.col("name").alias("source_name"), "reliability_score")
    per_row = F.coalesce(F.col("visits"), F.lit(0)) + F.coalesce(F.col("shares"), F.lit(0))
    agg = fact.join(bounded_broadcast(dim), "source_id").groupBy("source_name", "reliability_score").agg(
        F.count(F.lit(1)).alias("article_count"), F.sum(per_row).alias("impact")
    )
    return agg.select(
        "source_name", "reliability_score", "article_count", "impact",
        (F.col("impact") * F.col("reliability_score")).alias("weighted_impact"),
    ).orderBy(F.col("weighted_impact").desc_nulls_last(), F.col("source_name"))


def monthly_topic_trends(fact: DataFrame, topics: DataFrame) -> DataFrame:
    """Rows per ``yyyy-MM`` month and topic name, latest month first."""
    return (
        with_topic(fact, topics)
        .groupBy(month_label(F.col("published_at")).alias("month"), "topic_name")
        .agg(F.count(F.lit(1)).alias("article_count"))
        .orderBy(F.col("month").desc(), F.col("article_count").desc(), F.col("topic_name"))
    )


def source_topic_mix(fact: DataFrame, sources: DataFrame, topics: DataFrame) -> DataFrame:
    """Share of each source's articles per topic; shares of a source sum to 1."""
    pairs = (
        with_topic(with_source(fact, sources), topics)
        .groupBy("source_name", "topic_name")
        .agg(F.count(F.lit(1)).alias("article_count"))
    )
    totals = pairs.groupBy("source_name").agg(F.sum("article_count").alias("__total"))
    return pairs.join(totals, "source_name").select(
        "source_name", "topic_name", "article_count",
        (F.col("article_count") / F.col("__total")).alias("share"),
    )


def engagement_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of visits per source id.

    ``percentile_approx`` keeps a mergeable sketch per group, so a hot
    source is summarised map-side; its rank error is about n / accuracy.
    """
    return fact.groupBy("source_id").agg(
        F.count("visits").alias("n"),
        F.percentile_approx("visits", 0.5, accuracy).alias("p50_visits"),
        F.percentile_approx("visits", 0.9, accuracy).alias("p90_visits"),
    )


def _leader(counts: DataFrame, key: str, name: str, out: str) -> DataFrame:
    """Per ``key``, the ``name`` with most rows; ties by name ascending.

    NULL names never lead (``min`` skips the NULL structs).
    """
    best = F.min(F.when(F.col(name).isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col(name).alias("nm"))))
    return counts.groupBy(key).agg(best.alias("b")).select(key, F.col("b.nm").alias(out))


def daily_insights(fact: DataFrame, sources: DataFrame, topics: DataFrame) -> DataFrame:
    """Per publication day: count, leading topic and source, change vs. the day before.

    One scan: grouping sets (day), (day, topic), (day, source) are counted
    in a single aggregate, and one per-day aggregate picks the total and
    both leaders by ``grouping_id`` (NULL names never lead; ties by name).
    The change uses the previous row of the per-day table, which has one
    row per calendar day with articles, so that window stays small.
    """
    dated = fact.withColumn("day", utc_date(F.col("published_at")))
    joined = with_topic(with_source(dated, sources, "left"), topics, "left")
    sets = joined.groupingSets(
        [["day"], ["day", "topic_name"], ["day", "source_name"]], "day", "topic_name", "source_name"
    ).agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("g"))
    g, n = F.col("g"), F.col("n")

    def leader(bit: int, name: str) -> Column:
        pick = (g == bit) & F.col(name).isNotNull()
        return F.min(F.when(pick, F.struct((-n).alias("neg"), F.col(name).alias("nm"))))

    per_day = sets.groupBy("day").agg(
        F.sum(F.when(g == 3, n)).alias("article_count"),
        leader(1, "topic_name").alias("bt"),
        leader(2, "source_name").alias("bs"),
    )
    by_day = Window.orderBy("day")
    prev_day, prev_n = F.lag("day").over(by_day), F.lag("article_count").over(by_day)
    before = F.when(prev_day == F.date_sub("day", 1), prev_n).otherwise(F.lit(0))
    return per_day.select(
        "day", F.col("article_count").cast("bigint").alias("article_count"),
        F.col("bt.nm").alias("top_topic"), F.col("bs.nm").alias("top_source"),
        (F.col("article_count") - before).cast("bigint").alias("change"),
    ).orderBy("day")


def classify_articles(fact: DataFrame) -> DataFrame:
    """Category (summary), theme (title) and section (summary) per article."""
    return fact.select(
        "article_id",
        R.category(F.col("summary")).alias("category"),
        R.theme(F.col("title")).alias("theme"),
        R.section(F.col("summary")).alias("section"),
    )


def dashboard_totals(fact: DataFrame, sources: DataFrame, topics: DataFrame) -> DataFrame:
    """Articles, visits and shares for every choice of month, source and topic filters.

    A filter that isn't set is NULL.  The fact is first reduced to one row per
    month and pair of keys; only these rows are joined and multiplied by the
    eight choices.
    """
    totals = {"article_count": F.count(F.lit(1)), "total_visits": F.sum("visits"), "total_shares": F.sum("shares")}
    reduced = fact.groupBy(month_label(F.col("published_at")).alias("month"), "source_id", "topic_id").agg(
        *[total.alias(name) for name, total in totals.items()])
    named = with_topic(with_source(reduced, sources), topics)
    return named.cube("month", "source_name", "topic_name").agg(*[F.sum(name).alias(name) for name in totals])
