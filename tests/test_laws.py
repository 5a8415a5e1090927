"""Laws for queries whose exact output is open (approximations, models, keys)."""

from __future__ import annotations

import json
import math

import pandas as pd
from pyspark.sql import functions as F

from presswire.plans import feeds, models, reports, warehouse


def test_quantiles_within_rank_tolerance(spark, sf001):
    got = reports.engagement_quantiles(spark, sf001).toPandas()
    fact = spark.read.parquet(f"{sf001}/article_facts.parquet").select("source_id", "visits").toPandas()
    for row in got.itertuples():
        vals = sorted(fact[(fact.source_id == row.source_id) if not pd.isna(row.source_id)
                           else fact.source_id.isna()].visits.dropna())
        assert row.n == len(vals)
        for q, v in ((0.5, row.p50_visits), (0.9, row.p90_visits)):
            if not vals:
                assert pd.isna(v)
                continue
            exact = math.ceil(q * len(vals))
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - exact) for r in ranks) <= max(1, 0.01 * len(vals))


def test_distinct_urls_within_five_percent(spark, sf001):
    got = {r.site: r.distinct_urls for r in feeds.approx_distinct_items_per_site(spark, sf001).collect()}
    items = spark.read.parquet(f"{sf001}/feed_items.parquet")
    exact = {r.site: r.n for r in items.groupBy(F.lower("news_site").alias("site"))
             .agg(F.countDistinct("url").alias("n")).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_popularity_models_recover_the_label(spark, sf001):
    coef = {r.feature: r.coefficient for r in models.train_popularity(spark, sf001).collect()}
    assert abs(coef["visits"] - 1) < 1e-3 and abs(coef["shares"] - 1) < 1e-3
    scored = models.predict_popularity(spark, sf001).join(
        spark.read.parquet(f"{sf001}/article_facts.parquet").select("article_id", "visits", "shares"), "article_id")
    worst = scored.agg(F.max(F.abs(F.col("predicted_impact") - F.col("visits") - F.col("shares"))
                             / F.greatest(F.col("visits") + F.col("shares"), F.lit(1)))).first()[0]
    assert worst < 1e-3
    weighted = models.train_weighted_popularity(spark, sf001)
    assert weighted.agg(F.max(F.abs(F.col("prediction") - F.col("label")) / F.greatest(F.abs("label"), F.lit(1)))).first()[0] < 1e-3


def test_topic_classifier_beats_majority(spark, sf001):
    row = models.train_topic_classifier(spark, sf001).first()
    assert row.accuracy >= row.majority_accuracy + 0.1
    topics = models.predict_topic(spark, sf001)
    items = spark.read.parquet(f"{sf001}/feed_items.parquet")
    assert topics.count() == items.filter("url is not null").select("url").distinct().count()
    assert {r.predicted_topic for r in topics.select("predicted_topic").distinct().collect()} <= {
        "Ciencia", "Economía", "Exploración", "Otro"}


def test_prepared_and_classified_rows(spark, sf0001):
    prepared = feeds.prepare_articles(spark, sf0001)
    assert prepared.select("article_key").distinct().count() == prepared.count()
    assert prepared.groupBy("id").count().filter("count > 1").count() == 0
    assert prepared.filter("title is null").count() == 0
    themed = feeds.content_and_trends(spark, sf0001)
    assert themed.count() == prepared.count()


def test_cleaned_ids_and_report_laws(spark, sf0001):
    items = spark.read.parquet(f"{sf0001}/feed_items.parquet")
    cleaned = feeds.clean_feeds(spark, sf0001)
    assert cleaned.count() == items.select("id").distinct().count()
    counts = feeds.topic_reports(spark, sf0001)
    topic_total = counts.filter("report = 'topic_trends'").agg(F.sum("mention_count")).first()[0]
    assert topic_total == cleaned.count()
    assert counts.filter("mention_count <= 0 or name = ''").count() == 0
    staged = feeds.staged_text_analysis(spark, sf0001)
    paged_ids = feeds.paged_feed_items(spark, sf0001).select("id").distinct().count()
    assert staged.filter("report = 'topic_trends'").agg(F.sum("mention_count")).first()[0] == paged_ids


def test_messages_parse_back_to_their_rows(spark, sf0001):
    msgs = feeds.publish_feed_messages(spark, sf0001).collect()
    items = spark.read.parquet(f"{sf0001}/feed_items.parquet").filter("feed is not null")
    assert len(msgs) == items.count()
    cols = ["id", "title", "url", "image_url", "news_site", "summary", "published_at", "updated_at", "featured"]
    want = sorted((tuple(r) for r in items.select(*cols).collect()), key=str)
    got = []
    for m in msgs:
        obj = json.loads(m.value)
        assert set(obj) == {"endpoint", "data"} and obj["endpoint"] == m.endpoint
        got.append(tuple(obj["data"][c] for c in cols))
    assert sorted(got, key=str) == sorted(want, key=str)


def test_dimension_and_merge_reruns_add_nothing(spark, sf0001):
    dims = warehouse.build_dimensions(spark, sf0001)
    ids = dims.groupBy("dimension").agg(F.min("id").alias("lo"), F.max("id").alias("hi"), F.count(F.lit(1)).alias("n"))
    for r in ids.collect():
        assert r.hi - r.lo + 1 == r.n
    merged = warehouse.merge_new_articles(spark, sf0001)
    fact = spark.read.parquet(f"{sf0001}/article_facts.parquet").select(*merged.columns)
    assert fact.exceptAll(merged).count() == 0
    assert merged.select("article_id").distinct().count() == merged.count()


def test_landing_lag_counts(spark, sf0001):
    out = feeds.feed_landing_lag(spark, sf0001)
    items = spark.read.parquet(f"{sf0001}/feed_items.parquet")
    assert out.agg(F.sum("items")).first()[0] == items.filter("id is not null").select("feed", "id").distinct().count()
    assert out.filter("timed_items > items or p50_lag_hours > p90_lag_hours").count() == 0
