"""Crawl reports and completed items on small made-up crawls."""

from __future__ import annotations

import datetime as dt
import json

from presswire import schemas
from presswire.operators import reports
from presswire.plans import crawls
from presswire.sources import feeds

PAGE = "run_id long, feed string, page int, url string, status int, body string, fetched_at timestamp"
LANDED = ("feed string, id long, title string, url string, news_site string, summary string, published_at string, "
          "updated_at string, landed_at timestamp, page int, pos int")


def _at(minute: int) -> dt.datetime:
    return dt.datetime(2025, 1, 1, 12, minute)


def _page(run: int, page: int, status: int, body, minute: int = 0, feed: str = "articles") -> tuple:
    return run, feed, page, f"u{page}", status, body if body is None or isinstance(body, str) else json.dumps(body), _at(minute)


def test_crawl_health_counts_each_attempt_and_each_item_once(spark):
    good = _page(1, 1, 200, {"count": 5, "results": [{"id": 1}, {"id": 2}, {"id": None}]})
    pages = [good, good, _page(1, 2, 429, None), _page(1, 2, 200, {"count": 4, "results": [{"id": 2}, {"id": 3}]}),
             _page(1, 3, 503, "busy"), _page(1, 4, 200, '{"count": 9, "results": ['), _page(1, 5, 200, None),
             _page(2, 1, 200, {"version": 1}, feed="info"), _page(3, 1, 503, None)]
    got = {(r.run_id, r.feed): tuple(r)[2:] for r in feeds.crawl_health(spark.createDataFrame(pages, PAGE)).collect()}
    assert got == {(1, "articles"): (7, 1, 1, 2, 3, 5, 2), (2, "info"): (1, 0, 0, 0, 0, None, None),
                   (3, "articles"): (1, 0, 1, 0, 0, None, None)}


def test_missed_items_come_whole_from_the_first_source_that_has_them(spark):
    pages = spark.createDataFrame([
        _page(1, 1, 200, {"results": [{"id": 1, "title": "early", "url": "a"}, {"id": 2, "title": "x"}, {"id": 2, "title": "last"}]}, 1),
        _page(2, 1, 200, {"results": [{"id": 1, "title": "late"}]}, 2), _page(3, 1, 503, "busy", 3)], PAGE)
    payloads = [("m1", "/articles/", {"id": 1, "title": "sent"}), ("m2", "/blogs/", {"id": 1, "title": "blog"}),
                ("m3", "/blogs/", {"id": 1, "summary": "blog again"}), ("m4", "/info/", {"id": 7})]
    messages = spark.createDataFrame([
        (i, _at(5), json.dumps({"endpoint": endpoint, "data": data}).encode()) for i, endpoint, data in payloads], schemas.MESSAGE)
    landed = spark.createDataFrame([
        ("blogs", 1, "landed", None, None, None, None, None, _at(9), 1, 1), ("reports", 4, "older", None, None, None, None, None, _at(8), 9, 9),
        ("reports", 4, "newer", None, None, None, None, None, _at(9), 1, 1), ("reports", None, "no id", None, None, None, None, None, _at(9), 1, 1)],
        LANDED)
    got = crawls.completed_items(pages, messages, landed).select("feed", "id", "origin", "title", "url", "summary")
    assert sorted(map(tuple, got.collect())) == [
        ("articles", 1, "pages", "late", None, None), ("articles", 2, "pages", "last", None, None),
        ("blogs", 1, "messages", None, None, "blog again"), ("reports", 4, "landings", "newer", None, None)]


def test_dashboard_totals_add_up(spark):
    fact = spark.createDataFrame(
        [(1, 1, _at(0), 5, None), (1, 2, _at(0), None, None), (2, 1, dt.datetime(2025, 2, 1), 7, 1), (None, 1, _at(0), 9, 9)],
        "source_id long, topic_id long, published_at timestamp, visits long, shares long")
    sources = spark.createDataFrame([(1, "orbita"), (2, "luna")], "source_id long, name string")
    topics = spark.createDataFrame([(1, "Ciencia", "x"), (2, "Otro", "x")], "topic_id long, name string, category string")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in reports.dashboard_totals(fact, sources, topics).collect()}
    assert got[None, None, None] == (3, 12, 1) and got["2025-01", None, None] == (2, 5, None)
    assert got[None, "orbita", "Otro"] == (1, None, None) and got["2025-02", "luna", "Ciencia"] == (1, 7, 1)
    assert len(got) == 1 + 2 + 2 + 2 + 2 + 3 + 3 + 3
