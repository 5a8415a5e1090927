"""Reports over a few made-up articles, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from presswire import schemas
from presswire.operators.timeseries import spikes
from presswire.plans import feeds, reports

DAY = dt.date(2025, 2, 1)


@pytest.fixture
def tables(spark, tmp_path):
    """Writes an article table with the given (day, topic, source, title, summary, visits), beside small dimensions."""
    def write(articles, **more):
        rows = [(i, source, topic, dt.datetime.combine(DAY + dt.timedelta(days=day), dt.time(9)), title, summary, f"u{i}", visits, 0, None)
                for i, (day, topic, source, title, summary, visits) in enumerate(articles, 1)]
        named = {
            "article_facts": (rows, schemas.FACT_ARTICLE),
            "news_topics": ([(1, "Launch", "x"), (2, "Ciencia", "x")], schemas.DIM_TOPIC),
            "news_sources": ([(1, "orbita", None, None), (2, "luna", None, None)], schemas.DIM_SOURCE),
            "entity_gazetteer": ([("NASA", "ORGANIZATION")], "name string, entity_type string"), **more}
        for name, (data, schema) in named.items():
            spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)
    return write


def _day(n: int) -> dt.date:
    return DAY + dt.timedelta(days=n)


def test_daily_insights(spark, tables):
    folder = tables([(0, 1, 1, "a", None, 1), (0, 2, 2, "b", None, 1), (0, 2, 2, "c", None, 1), (1, 1, 1, "d", None, 1), (1, 2, 2, "e", None, 1),
                     (4, None, 99, "f", None, 1)])
    assert {tuple(r) for r in reports.daily_insights(spark, folder).collect()} == {
        (_day(0), 3, "Ciencia", "luna", 3), (_day(1), 2, "Ciencia", "luna", -1), (_day(4), 1, None, None, 1)}


@pytest.mark.parametrize("last, alerts", [(9, 1), (8, 0)])
def test_a_spike_must_pass_three_deviations(spark, last, alerts):
    """A week of 0, 0, 0, 0, 0, 0, 7 has mean 1 and deviation sqrt(7): nine is above 8.94, eight isn't."""
    counts = spark.createDataFrame([("t", _day(6), 7, _day(0)), ("t", _day(7), last, _day(0))], "topic string, day date, n long, first date")
    assert spikes(counts, ["topic"], F.col("first")).count() == alerts


def test_forecast_continues_a_straight_line(spark, tables):
    """Counts 1, 2, 3, 4 on the four days of history: 5 and 6 come next."""
    folder = tables([(day, 1, 1, "a", None, 1) for day in range(4) for _ in range(day + 1)])
    got = reports.forecast_topics(spark, folder, as_of=str(_day(3)), history=4, horizon=2).collect()
    assert {(r.topic, r.day, round(r.forecast, 9)) for r in got} == {("Launch", _day(4), 5.0), ("Launch", _day(5), 6.0)}


def test_visit_anomalies(spark, tables):
    """All visits fall on the middle day, so the line is flat at their mean, 10, and that day alone strays."""
    folder = tables([(10, 1, 1, "a", None, 210), (3, 1, 1, "a", None, None)])
    got = {r.day: r for r in reports.engagement_anomalies(spark, folder, str(_day(0)), str(_day(20))).collect()}
    assert len(got) == 21 and {d for d, r in got.items() if r.anomaly} == {_day(10)}
    assert (got[_day(10)].total_visits, round(got[_day(10)].fitted, 6), round(got[_day(3)].residual, 6)) == (210, 10.0, -10.0)


def test_page_chain_gaps(spark, tmp_path):
    """Page 1 links to page 2, which failed; page 3 links to page 4, which landed; run 2 has its own pages."""
    def page(run, number, status, link):
        return run, "articles", number, f"p{number}", status, json.dumps({"next": link, "results": []}), dt.datetime(2025, 1, 1)

    rows = [page(1, 1, 200, "p2"), page(1, 2, 503, None), page(1, 3, 200, "p4"), page(1, 4, 200, None), page(2, 3, 200, "p4"), page(2, 2, 200, "p4")]
    spark.createDataFrame(rows, "run_id long, feed string, page int, url string, status int, body string, fetched_at timestamp").write.parquet(
        f"{tmp_path}/feed_pages.parquet")
    assert {tuple(r) for r in feeds.page_chain_gaps(spark, str(tmp_path)).collect()} == {(1, "articles", 1, "p2"), (2, "articles", 2, "p4")}
