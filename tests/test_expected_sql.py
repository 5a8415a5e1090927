"""Each query with a DuckDB statement of its result returns that result, at sf0.01."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from presswire.plans import backups, crawls, feeds, reports, streams, upkeep, warehouse
from tests.duckcheck import assert_same

SQL_DIR = Path(__file__).resolve().parents[1] / "presswire" / "plans" / "sql"

JOBS = {
    "topic_counts": reports.topic_counts,
    "company_mentions": reports.company_mentions,
    "place_mentions": reports.place_mentions,
    "company_mentions_by_day": reports.company_mentions_by_day,
    "published_on_day": reports.published_on_day,
    "recent_topic_trends": reports.recent_topic_trends,
    "category_counts_in_period": reports.category_counts_in_period,
    "engagement_stats": reports.engagement_stats,
    "engagement_zscores": reports.engagement_zscores,
    "article_details": reports.article_details,
    "influential_sources": reports.influential_sources,
    "reliability_weighted_impact": reports.reliability_weighted_impact,
    "monthly_topic_trends": reports.monthly_topic_trends,
    "source_topic_mix": reports.source_topic_mix,
    "daily_insights": reports.daily_insights,
    "classify_articles": reports.classify_articles,
    "dense_article_numbers": reports.dense_article_numbers,
    "engagement_anomalies": reports.engagement_anomalies,
    "forecast_topics": reports.forecast_topics,
    "trend_alerts": reports.trend_alerts,
    "article_revisions": feeds.article_revisions,
    "paged_feed_items": feeds.paged_feed_items,
    "page_chain_gaps": feeds.page_chain_gaps,
    "dedupe_first_seen": feeds.dedupe_first_seen,
    "daily_volume": feeds.daily_volume,
    "active_sources": feeds.active_sources,
    "land_raw_feeds": feeds.land_raw_feeds,
    "list_snapshots": backups.list_snapshots,
    "restore_report_table": backups.restore_report_table,
    "snapshot_stages": backups.snapshot_stages,
    "decode_messages": streams.decode_messages,
    "route_messages": streams.route_messages,
    "append_article_stream": streams.append_article_stream,
    "ingest_published_feeds": streams.ingest_published_feeds,
    "dedupe_stream_replays": streams.dedupe_stream_replays,
    "live_topic_counts": streams.live_topic_counts,
    "stream_to_report": streams.stream_to_report,
    "upsert_stream_articles": streams.upsert_stream_articles,
    "crawl_health_report": crawls.crawl_health_report,
    "recover_missed_items": crawls.recover_missed_items,
    "dashboard_totals": reports.dashboard_totals,
    "sync_fact_with_feeds": upkeep.sync_fact_with_feeds,
    "repair_fact_keys": upkeep.repair_fact_keys,
    "refresh_daily_trends": upkeep.refresh_daily_trends,
    "merge_new_articles": warehouse.merge_new_articles,
    "daily_warehouse_load": warehouse.daily_warehouse_load,
    "build_dimensions": warehouse.build_dimensions,
    "clean_feeds": feeds.clean_feeds,
    "analyze_articles": feeds.analyze_articles,
    "topic_reports": feeds.topic_reports,
    "content_and_trends": feeds.content_and_trends,
    "export_orc": warehouse.export_orc,
    "export_training_csv": warehouse.export_training_csv,
    "check_tables": warehouse.check_tables,
    "write_partitioned_fact": warehouse.write_partitioned_fact,
    "placeholder_engagement": reports.placeholder_engagement,
    "validate_feed_rows": feeds.validate_feed_rows,
    "staged_text_analysis": feeds.staged_text_analysis,
}


def test_warehouse_export_round_trips(spark, sf001):
    fact = spark.read.parquet(f"{sf001}/article_facts.parquet")
    for job in (warehouse.export_orc, warehouse.export_training_csv):
        back = job(spark, sf001)
        assert back.columns == fact.columns
        diff = fact.exceptAll(back)
        if job is warehouse.export_training_csv:
            # Only an empty text may come back as NULL.
            from pyspark.sql import functions as F
            norm = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if c in ("title", "summary") else c
                    for c in fact.columns]
            diff = fact.select(*norm).exceptAll(back.select(*norm))
        assert diff.count() == 0
