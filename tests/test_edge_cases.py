"""Hand-worked cases for the operators, on small rows built here."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import groupby

import pytest
from pyspark.ml.feature import RegexTokenizer
from pyspark.sql import functions as F

from presswire import schemas
from presswire.functions import rules as R
from presswire.functions.text import name_spans, whitespace_terms, with_frequent_keywords
from presswire.functions.timecols import parse_timestamp, parse_timestamp_seconds
from presswire.operators import articles, reports, snapshots
from presswire.operators import warehouse as W
from presswire.operators.revisions import versions
from presswire.plans import streams, warehouse
from presswire.sources import feeds
from presswire.streaming import messages as S


def _one(df):
    return [tuple(r) for r in df.collect()]


def test_frequent_keywords(spark):
    df = spark.createDataFrame(
        [(1, "b a b c a d e f"), (2, "Misión, misión: año_2"), (3, None), (4, ""), (5, "!!!")],
        "id int, s string",
    )
    got = dict(_one(with_frequent_keywords(df, "s").select("id", "keywords")))
    assert got == {1: "b, a, c, d, e", 2: "misión, año_2", 3: "", 4: "", 5: ""}


def test_rule_labels(spark):
    df = spark.createDataFrame(
        [("SpaceX wins",), ("Rocket prelaunch",), (None,), ("NASA en Marte",), ("Inversión en Marte",),
         ("MISIÓN lunar",), ("mision lunar",), ("Government technology",), ("NASA technology",)],
        "t string",
    )
    out = df.select(
        R.category(F.col("t")).alias("c"), R.theme(F.col("t")).alias("th"), R.section(F.col("t")).alias("s")
    ).collect()
    assert [r.c for r in out[:3]] == ["Space", "Launch", "General"]
    assert [r.th for r in out[3:7]] == ["Ciencia", "Economía", "Exploración", "Otro"]
    assert [r.s for r in out[7:]] == ["technology", "science"]


def test_dictionary_entities_and_mentions(spark):
    df = spark.createDataFrame([("boeing, nasa and NASA at Marshall",)], "summary string")
    row = df.select(
        F.array_join(R.dictionary_matches(F.col("summary"), R.COMPANIES), ", ").alias("c"),
        F.array_join(R.dictionary_matches(F.col("summary"), R.PLACES), ", ").alias("p"),
    ).first()
    assert (row.c, row.p) == ("NASA, Boeing", "Mars")
    counts = dict(_one(reports.mention_counts(df, R.COMPANIES, "company")))
    assert counts == {"NASA": 1, "Boeing": 1}


def test_three_tokenisers_disagree(spark):
    df = spark.createDataFrame([("A misión, b",)], "t string")
    assert df.select(whitespace_terms(F.col("t"))).first()[0] == ["a", "misión,", "b"]
    tok = RegexTokenizer(inputCol="t", outputCol="o", pattern="\\W", toLowercase=True)
    assert tok.transform(df).first().o == ["a", "misi", "n", "b"]


def test_timestamp_parsers(spark):
    df = spark.createDataFrame([("2025-01-31T23:30:00.5-05:00",)], "t string")
    row = df.select(parse_timestamp_seconds(F.col("t")).alias("a"), parse_timestamp(F.col("t")).alias("b")).first()
    assert row.a == dt.datetime(2025, 1, 31, 23, 30, 0)
    assert row.b == dt.datetime(2025, 2, 1, 4, 30, 0, 500000)


def test_prepare_drops_only_null_titles(spark):
    items = spark.createDataFrame(
        [(1, "articles", None, "s", "u1", None, "x", "2025-01-01T00:00:00Z"),
         (2, "articles", "", "s", "u2", None, "x", "2025-01-01T00:00:00Z")],
        "id long, feed string, title string, summary string, url string, image_url string, "
        "news_site string, published_at string",
    )
    assert [r.id for r in articles.prepare(items).collect()] == [2]


def _fact(spark, rows):
    return spark.createDataFrame(
        rows, "article_id long, source_id long, topic_id long, published_at timestamp, "
              "title string, summary string, url string, visits long, shares long",
    )


def test_recent_window_has_no_upper_bound_and_period_ends_at_midnight(spark):
    topics = spark.createDataFrame([(1, "T", "c")], "topic_id long, name string, category string")
    fact = _fact(spark, [
        (1, 1, 1, dt.datetime(2025, 2, 2, 12), "", "", "u1", 1, 1),
        (2, 1, 1, dt.datetime(2025, 2, 3, 0), "", "", "u2", 1, 1),
        (3, 1, 1, dt.datetime(2025, 2, 11, 5), "", "", "u3", 1, 1),
        (4, 1, 1, dt.datetime(2025, 1, 31, 10), "", "", "u4", 1, 1),
    ])
    days = {r.day for r in reports.recent_topic_trends(fact, topics, "2025-02-10").collect()}
    assert days == {dt.date(2025, 2, 3), dt.date(2025, 2, 11)}
    assert reports.category_counts_in_period(fact.filter("article_id = 4"), topics, "2025-01-01",
                                             "2025-01-31").count() == 0


def test_impact_is_sum_of_sums(spark):
    sources = spark.createDataFrame([(1, "a"), (2, "b")], "source_id long, name string")
    fact = _fact(spark, [
        (1, 1, 1, dt.datetime(2025, 1, 1), "", "", "u1", 10, None),
        (2, 1, 1, dt.datetime(2025, 1, 1), "", "", "u2", 5, 2),
        (3, 2, 1, dt.datetime(2025, 1, 1), "", "", "u3", 50, None),
    ])
    out = reports.influential_sources(fact, sources).collect()
    assert [(r.source_name, r.total_impact) for r in out] == [("a", 17), ("b", None)]


def test_zscores(spark):
    fact = spark.createDataFrame([(1, 1, 5), (2, 2, 5), (3, 3, 5)], "article_id long, visits long, shares long")
    out = {r.article_id: (r.visits_z, r.shares_z) for r in reports.engagement_zscores(fact).collect()}
    assert out == {1: (-1.0, None), 2: (0.0, None), 3: (1.0, None)}


def test_insert_only_merge_is_repeatable(spark):
    target = spark.createDataFrame(
        [(1, "k1"), (2, "k2")], "article_id long, url string"
    ).select("article_id", *[F.lit(None).cast(t).alias(c) for c, t in
                             (("source_id", "bigint"), ("topic_id", "bigint"), ("published_at", "timestamp"),
                              ("title", "string"), ("summary", "string"))], "url",
             *[F.lit(None).cast("bigint").alias(c) for c in ("visits", "shares", "front_page_duration")])
    items = spark.createDataFrame(
        [("k2", "new title", 1, 0, dt.datetime(2025, 1, 1)), ("k3", "a", 1, 0, dt.datetime(2025, 1, 2)),
         ("k3", "a", 1, 0, dt.datetime(2025, 1, 2))],
        "url string, title string, page int, pos int, landed_at timestamp",
    ).withColumn("summary", F.lit(None).cast("string")).withColumn("published_at", F.lit("x")) \
     .withColumn("news_site", F.lit(None).cast("string"))
    added = W.merge_new_articles(target, items).collect()
    assert [(r.article_id, r.url) for r in added] == [(3, "k3")]
    merged = target.unionByName(spark.createDataFrame(added, target.schema))
    assert W.merge_new_articles(merged, items).count() == 0


def test_clean_keys(spark):
    items = spark.createDataFrame(
        [(7, "articles", "t", "s", "p", "Site", "u"), (7, "blogs", "t2", "s", "p", "SITE", "u2")],
        "id long, feed string, title string, summary string, published_at string, news_site string, url string",
    )
    assert articles.clean(items).count() == 1
    assert articles.clean(items).first().news_site == "site"
    assert articles.clean(items, ("feed", "id")).count() == 2


def test_page_chain_stops_at_first_empty_page(spark):
    # Made-up page responses for the test.
    def body(ids, nxt):
        items = ",".join(f'{{"id": {i}, "title": "t{i}"}}' for i in ids)
        return f'{{"count": 9, "next": {nxt}, "previous": null, "results": [{items}]}}'

    t = dt.datetime(2025, 1, 1)
    pages = spark.createDataFrame(
        [(1, "articles", 1, "p1", 429, None, t),
         (1, "articles", 1, "p1", 200, body([1, 2, 2], '"p2"'), t + dt.timedelta(seconds=5)),
         (1, "articles", 2, "p2", 200, body([], '"p3"'), t + dt.timedelta(seconds=9)),
         (1, "articles", 3, "p3", 200, body([3], "null"), t + dt.timedelta(seconds=12))],
        "run_id long, feed string, page int, url string, status int, body string, fetched_at timestamp",
    )
    good, stops = feeds.page_chains(pages)
    items = feeds.page_items(good)
    assert sorted((r.page, r.pos, r.id) for r in items.collect()) == [(1, 0, 1), (1, 1, 2)]
    assert _one(stops) == [(1, "articles", 2, "empty results")]


def test_info_and_malformed_messages(spark):
    # Made-up messages for the test; m2 is deliberately truncated JSON and
    # m4 deliberately holds a byte that is not valid UTF-8.
    msgs = spark.createDataFrame(
        [("m1", dt.datetime(2025, 1, 1), bytearray(b'{"endpoint": "/info", "data": {"version": "4"}}')),
         ("m2", dt.datetime(2025, 1, 1), bytearray(b'{"endpoint": "/articles", "data": {"id": 1')),
         ("m3", dt.datetime(2025, 1, 1), bytearray(b'{"endpoint": "/articles", "data": {"id": 1, "summary": "NASA Mars"}}')),
         ("m4", dt.datetime(2025, 1, 1), bytearray(b'{"endpoint": "/blogs", "data": {"title": "\xff"}}'))],
        "message_id string, publish_time timestamp, payload binary",
    )
    gaz = spark.createDataFrame([("NASA Mars", "ORGANIZATION")], "name string, entity_type string")
    dec = S.decode(msgs)
    assert {(r.message_id, r.route, r.corrupt) for r in dec.collect()} == {
        ("m1", "info", False), ("m2", None, True), ("m3", "articles", False), ("m4", None, True)}
    enr = {r.message_id: r for r in S.enrich(S.item_fields(dec.filter("not corrupt")), gaz).collect()}
    assert enr["m1"].topic is None and enr["m1"].keywords is None
    assert (enr["m3"].topic, enr["m3"].keywords, enr["m3"].entities) == ("science", ["NASA Mars"], ["ORGANIZATION"])


def test_only_whole_typed_json_messages_are_good(spark):
    # Made-up payloads for the test; all but the first and last are deliberately malformed.
    payloads = [
        '{"endpoint": "/articles", "data": {"id": 1}}',
        '{"endpoint": 5, "data": {"id": 1}}',
        '{"endpoint": "/articles", "data": "{\\"id\\": 1}"}',
        '{"endpoint": "/articles", "data": {"id": 1}} and more',
        '{"endpoint": "/articles", "data": {"id": 1}}}',
        "{'endpoint': '/articles', 'data': {'id': 1}}",
        '{"endpoint": "/articles"}', '{"endpoint": null, "data": {}}', "[]", "",
        ' {"endpoint": "/", "data": {}} ',
    ]
    rows = spark.createDataFrame([(str(i), bytearray(p.encode())) for i, p in enumerate(payloads)] + [("none", None)],
                                 "message_id string, payload binary").withColumn("publish_time", F.current_timestamp())
    got = {r.message_id: (r.endpoint, r.route) for r in S.decode(rows).filter("not corrupt").collect()}
    assert got == {"0": ("/articles", "articles"), "10": ("/", "")}


def test_large_gazetteer_and_bare_endpoint_are_routed(spark, tmp_path):
    # Made-up messages for the test.
    payloads = ['{"endpoint": "/blogs", "data": {"id": 7, "summary": "Name19999 met Nobody and Name3"}}',
                '{"endpoint": "/", "data": {}}']
    spark.createDataFrame([(str(i), dt.datetime(2025, 1, 1), bytearray(p.encode())) for i, p in enumerate(payloads)],
                          "message_id string, publish_time timestamp, payload binary"
                          ).write.parquet(f"{tmp_path}/feed_messages.parquet")
    spark.range(20_000).selectExpr("concat('Name', id) name", "'PERSON' entity_type").write.parquet(
        f"{tmp_path}/entity_gazetteer.parquet")
    got = {r.message_id: (r.route, r.item_id, r.keywords, r.entities)
           for r in streams.route_messages(spark, str(tmp_path)).collect()}
    assert got == {"0": ("blogs", "7", ["Name19999", "Nobody", "Name3"], ["PERSON", "OTHER", "PERSON"]),
                   "1": ("", None, None, None)}


def test_mistyped_item_field_keeps_the_page(spark):
    # A made-up page whose flag is deliberately text.
    body = '{"next": null, "results": [{"id": 1, "title": "t", "featured": "yes"}, {"id": "x"}]}'
    pages = spark.createDataFrame([(1, "blogs", 1, "p1", 200, body, dt.datetime(2025, 1, 1))],
                                  "run_id long, feed string, page int, url string, status int, body string, "
                                  "fetched_at timestamp")
    good, stops = feeds.page_chains(pages)
    assert [(r.id, r.title) for r in feeds.page_items(good).collect()] == [(1, "t")]
    assert _one(stops) == [(1, "blogs", 2, "missing page")]


def test_staged_csv_keeps_backslashes(spark, tmp_path):
    values = {(v,) for v in ("\\N", "\\\\N", "\\", "a\\", "", None, 'q"\\"', "x\n\\N")}
    rows = spark.createDataFrame(list(values), "v string")
    feeds.write_staged(rows, f"{tmp_path}/csv", "csv")
    assert {tuple(r) for r in feeds.read_staged(spark, f"{tmp_path}/csv", "csv", rows.schema).collect()} == values


def test_missing_table_is_reported(spark, tmp_path):
    spark.range(2).write.parquet(f"{tmp_path}/article_facts.parquet")
    got = {r.table_name: (r.present, r.row_count, r.ok) for r in warehouse.check_tables(spark, str(tmp_path)).collect()}
    assert got == {"article_facts": (True, 2, True), "news_sources": (False, None, False),
                   "news_topics": (False, None, False)}


def test_restore_picks_one_snapshot(spark, tmp_path):
    store = str(tmp_path / "store")
    df = spark.createDataFrame([(1,)], "x int")
    snapshots.write_snapshot(df, store, "2025-02-01")
    snapshots.write_snapshot(df.union(spark.createDataFrame([(2,)], "x int")), store, "2025-02-03")
    out = snapshots.restore(spark, store, str(tmp_path / "target"), "2025-02-02")
    assert [(r.x, r.snapshot_date) for r in out.collect()] == [(1, dt.date(2025, 2, 1))]
    snapshots.write_snapshot(df, store, "2025-02-03")
    assert snapshots.read_store(spark, store).count() == 2


def test_union_feeds_by_name(spark):
    a = spark.createDataFrame([(1, "x")], "id long, title string")
    b = spark.createDataFrame([("y", 2, "extra")], "title string, id long, image_url string")
    out = articles.union_feeds({"articles": a, "blogs": b})
    assert sorted(tuple(r) for r in out.select("feed", "id", "title", "image_url").collect()) == [
        ("articles", 1, "x", None), ("blogs", 2, "y", "extra")]


def test_validation_verdicts(spark):
    from presswire.plans.feeds import validate_rows

    # Made-up raw rows for the test, one per rule and one that breaks two.
    good = "2025-01-01T00:00:00.5+01:00"
    rows = spark.createDataFrame(
        [(1, "articles", "u", good, None), (2, "info", "u", good, None), (None, "blogs", " ", good, None),
         (4, "reports", " \t", good, None), (5, "articles", "u", "", None), (6, "articles", "u", "2025-01-01", None),
         (7, "blogs", "u", good, "yesterday"), (8, "blogs", "u", "2025-13-01T00:00:00Z", good)],
        "id long, feed string, url string, published_at string, updated_at string",
    )
    got = {r.id: r.reason for r in validate_rows(rows).collect()}
    assert got == {1: None, 2: "bad_feed", None: "missing_id", 4: "missing_url", 5: "bad_published_at",
                   6: "bad_published_at", 7: "bad_updated_at", 8: "bad_published_at"}


def test_incomplete_timestamps_are_null(spark):
    from presswire.functions.timecols import parse_timestamp

    rows = spark.createDataFrame([("12:30",), ("2025",), ("2025-01-31",), ("2025-01-31T10:00:00Z",)], "t string")
    assert [r[0] is None for r in rows.select(parse_timestamp(rows.t)).collect()] == [True, True, True, False]


def test_empty_snapshot_clears_its_day_only(spark, tmp_path):
    from presswire.operators.snapshots import write_snapshot

    store = str(tmp_path / "store")
    for day in ("2025-01-01", "2025-01-02"):
        write_snapshot(spark.range(3), store, day)
    write_snapshot(spark.range(0), store, "2025-01-02")
    assert [str(r.snapshot_date) for r in spark.read.parquet(store).collect()] == ["2025-01-01"] * 3


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_versions_of_a_key_that_spans_partitions(spark, parts):
    """Made-up values: runs of equal ones, NULLs and values that return, mostly of one key."""
    rng = random.Random(parts)
    rows = [("hot", t, rng.choice([None, "", "a", "a", "b"])) for t in range(60)] + [("cold", 1, "a"), (None, 2, "x"), (None, 3, "x")]
    shuffled = rng.sample(rows, len(rows))
    got = versions(spark.createDataFrame(shuffled, "key string, at int, value string"), ["key"], ["at"], ["value"], parts)
    want = {}
    for key in ("hot", "cold", None):
        runs = [(value, next(run)[1]) for value, run in groupby((r for r in rows if r[0] == key), lambda r: r[2])]
        for n, (value, start) in enumerate(runs, 1):
            want[key, n] = (value, start, runs[n][1] if n < len(runs) else None)
    assert {(r.key, r.version): (r.value, r.valid_from, r.valid_to) for r in got.collect()} == want


def test_name_spans_start_at_words(spark):
    text = spark.createDataFrame([("the iPhone and McDonald of eBay Inc, NASA Marte",)], "t string")
    assert text.select(name_spans(F.col("t"))).first()[0] == ["McDonald", "Inc", "NASA Marte"]


def test_page_bodies_are_judged_as_whole_json(spark):
    """Made-up bodies: text after the object, an item that is no object, cut off, and a number as link."""
    bodies = ['{"results": [{"id": 1}]} x', '{"next": "u", "results": [{"id": 1, "title": "a"}, "text", {"id": "2"}]}', '{"results": [', "{},{}",
              ' {"next": 5, "results": []}\n', None]
    pages = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "page int, body string")
    got = {r.page: (r.valid_json, r.results and [i and (i.id, i.title) for i in r.results], r.next) for r in feeds.parse_pages(pages).collect()}
    assert got == {0: (False, None, None), 1: (True, [("1", "a"), None, ("2", None)], "u"), 2: (False, None, None), 3: (False, None, None),
                   4: (True, [], None), 5: (False, None, None)}


def test_landed_feeds_keep_empty_and_missing_names(spark, tmp_path):
    rows = [(1, f) for f in ("", None, "articles", 'a "b"/c')]
    items = spark.createDataFrame(rows, "id long, feed string").selectExpr(
        "*", *[f"cast(null as {f.dataType.simpleString()}) {f.name}" for f in schemas.FEED_ITEM.fields if f.name != "id"])
    feeds.land_json(items, str(tmp_path / "raw"))
    back = feeds.read_landed_json(spark, str(tmp_path / "raw"))
    assert sorted(map(repr, (r.feed for r in back.collect()))) == sorted(repr(f) for _, f in rows)
