"""Physical plans: no Python in the text path, dimensions broadcast, scans pruned."""

from __future__ import annotations

from presswire.plans import feeds, reports
from presswire.streaming import messages


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dimension_joins_broadcast(spark, sf0001):
    plan = _plan(reports.article_details(spark, sf0001))
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan


def test_scans_prune_columns_and_push_filters(spark, sf0001):
    plan = _plan(reports.recent_topic_trends(spark, sf0001))
    assert "PushedFilters: [IsNotNull(published_at), GreaterThanOrEqual(published_at" in plan
    assert "ReadSchema: struct<topic_id:bigint,published_at:timestamp>" in plan


def test_dedupe_combines_before_the_shuffle(spark, sf0001):
    plan = _plan(feeds.dedupe_first_seen(spark, sf0001))
    partial = plan.find("partial_min")
    assert partial > 0 and plan.find("Exchange hashpartitioning(feed") < partial
    assert "Window" not in plan


def test_daily_insights_reads_the_fact_once(spark, sf0001):
    df = reports.daily_insights(spark, sf0001)
    df.collect()
    final = _plan(df).split("Initial Plan")[0]
    assert final.count("article_facts.parquet") == 1


def test_message_payloads_are_parsed_once(spark, sf0001):
    plan = _plan(messages.decode(spark.read.parquet(f"{sf0001}/feed_messages.parquet")))
    assert plan.count("from_json(") == 1
    assert 0 < plan.count("parseJson") <= 3  # the parts of one document
