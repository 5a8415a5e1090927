"""Jobs that change a loaded warehouse: only what has to change, and nothing the second time."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from presswire import schemas
from presswire.operators import snapshots
from presswire.operators import warehouse as W
from presswire.plans import upkeep, warehouse
from presswire.session import new_run_dir
from presswire.sources.keyregistry import KeyRegistry
from presswire.sources.tables import Warehouse
from tests.duckcheck import duck

ITEM = "id long, feed string, title string, url string, news_site string, summary string, published_at string, landed_at timestamp, page int, pos int"


def _at(day: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"{day}T12:00:00")


@pytest.fixture
def wh(spark):
    return Warehouse(spark, f"{new_run_dir(spark, 'test_upkeep')}/warehouse")


def _files(wh: Warehouse, table: str) -> dict[str, set[str]]:
    """Data files of each partition folder."""
    return {folder: {f for f in os.listdir(f"{wh.path(table)}/{folder}") if f.endswith(".parquet")}
            for folder in os.listdir(wh.path(table)) if "=" in folder}


def test_key_repair_rewrites_only_the_days_it_changes(spark, wh):
    """Made-up articles: sound keys, missing and dangling ones, one that can't be found."""
    warehouse.create_star_schema(wh)
    wh.append(spark.createDataFrame([(4, "orbita"), (3, "orbita"), (9, "luna")], "source_id long, name string").selectExpr(
        "*", "cast(null as string) url", "cast(null as double) reliability_score"), "dim_source")
    wh.append(spark.createDataFrame([(1, "Otro", "x"), (2, "Ciencia", "x"), (5, "Exact title", "x")], schemas.DIM_TOPIC), "dim_topic")
    facts = [(1, 4, 1, "2025-01-01", "sound", "a"), (2, None, 2, "2025-01-02", "NASA", "b"), (3, 999, None, "2025-01-02", "Exact title", "c"),
             (4, 9, None, "2025-01-03", None, "d"), (5, 777, 1, "2025-01-04", "unknown outlet", "e"), (6, 9, 999, "2025-01-03", "NASA", "f")]
    rows = [(i, s, t, _at(day), title, None, url, 5, None, None) for i, s, t, day, title, url in facts]
    wh.append(W.clustered(spark.createDataFrame(rows, schemas.FACT_ARTICLE)), "fact_article", ["published_date"])
    items = spark.createDataFrame([
        (1, "articles", "t", "b", "Luna", None, None, _at("2025-01-03"), 1, 1), (1, "articles", "t", "b", "ORBITA", None, None, _at("2025-01-02"), 1, 2),
        (2, "articles", "t", "c", "luna", None, None, _at("2025-01-02"), 1, 1), (3, "articles", "t", "e", "luna ", None, None, _at("2025-01-02"), 1, 1)], ITEM)
    before, files = wh.table("fact_article").drop("source_id", "topic_id").collect(), _files(wh, "fact_article")
    assert upkeep.repair_keys(spark, wh, items, f"{wh.root}/one").count() == 4
    fact = wh.table("fact_article")
    assert {r.article_id: (r.source_id, r.topic_id) for r in fact.collect()} == {
        1: (4, 1), 2: (3, 2), 3: (9, 5), 4: (9, 1), 5: (777, 1), 6: (9, 2)}
    assert sorted(fact.drop("source_id", "topic_id").collect()) == sorted(before)
    after = _files(wh, "fact_article")
    assert {d for d in files if files[d] != after[d]} == {"published_date=2025-01-02", "published_date=2025-01-03"}
    assert upkeep.repair_keys(spark, wh, items, f"{wh.root}/two").count() == 0 and _files(wh, "fact_article") == after


def test_refreshing_day_by_day_equals_a_full_recount(spark, wh):
    """Made-up landings: copies of items on later days, old publication days, unreadable times."""
    landed = ["2025-01-01", "2025-01-02", "2025-01-02", "2025-01-03", "2025-01-04", "2025-01-04"]
    rows = [(1, "2025-01-01T05:00:00Z"), (2, "2025-01-01T23:00:00-05:00"), (1, "2025-01-02T05:00:00Z"), (3, "2024-06-01T00:00:00Z"),
            (4, "2024-06-01T00:00:00Z"), (5, "")]
    items = spark.createDataFrame([(i, "articles", "NASA" if i == 4 else None, f"u{i}", None, None, p, _at(day), 1, 1)
                                   for day, (i, p) in zip(landed, rows)], ITEM)
    trends, seen = upkeep.TrendRefresh(spark, wh), []
    for day in (1, 2, 3, 4, 4, 5):
        seen.append({tuple(r) for r in trends.refresh(items, dt.date(2025, 1, day)).collect()})
        if day == 3:
            files = _files(wh, upkeep.TREND_TABLE)
    june, first, second = dt.date(2024, 6, 1), dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    assert seen[0] == {(first, "Otro", 1, 1)} and seen[1] == {(second, "Otro", 1, 1)} and seen[2] == {(june, "Otro", 1, 1)}
    assert seen[3] == seen[4] == {(june, "Otro", 1, 0), (june, "Ciencia", 1, 1)} and seen[5] == set()
    report = wh.table(upkeep.TREND_TABLE)
    assert {(r.day, r.topic, r.article_count) for r in report.collect()} == {
        (first, "Otro", 1), (second, "Otro", 1), (june, "Otro", 1), (june, "Ciencia", 1)}
    assert {d for d, names in _files(wh, upkeep.TREND_TABLE).items() if names != files[d]} == {"day=2024-06-01"}


def test_recovery_takes_the_latest_intact_backup(spark, wh):
    """Made-up backups: one intact, one with a broken file, one with a changed row, one never finished."""
    store, fact = f"{wh.root}/backups", [(i, 1, 1, _at("2025-01-01"), f"t{i}", None, f"u{i}", 5, None, None) for i in range(1, 5)]
    rows = spark.createDataFrame(fact, schemas.FACT_ARTICLE)
    for day in ("2025-01-02", "2025-01-03", "2025-01-04", "2025-01-05"):
        snapshots.back_up(rows.coalesce(1), store, day)
    (name,) = [f for f in os.listdir(f"{store}/snapshot_date=2025-01-03") if f.endswith(".parquet")]
    with open(f"{store}/snapshot_date=2025-01-03/{name}", "r+b") as file:
        file.truncate(100)
    snapshots.write_snapshot(rows.withColumn("title", F.lit("changed")), store, "2025-01-04")
    snapshots.write_snapshot(rows.limit(0), store, "2025-01-05")
    items = spark.createDataFrame([(1, "articles", "new", u, None, None, "2025-01-09T00:00:00Z", _at("2025-01-09"), 1, 1) for u in ("u1", "u9", None)], ITEM)

    warehouse.create_star_schema(wh)
    wh.append(W.clustered(rows.limit(1)), "fact_article", ["published_date"])
    with pytest.raises(snapshots.NoSnapshotError):
        upkeep.recover_fact(spark, wh, store, items, "2025-01-01", f"{wh.root}/none")
    assert wh.table("fact_article").count() == 1
    got = upkeep.recover_fact(spark, wh, store, items, "2025-01-05", f"{wh.root}/all")
    assert sorted((r.article_id, r.url, r.origin) for r in got.collect()) == [
        *((i, f"u{i}", "backup") for i in range(1, 5)), (5, "u9", "replay")]
    assert wh.table("fact_article").select(got.drop("origin").columns).exceptAll(got.drop("origin")).count() == 0
    assert wh.table("fact_article").count() == 5
    report = {r.snapshot_date.day: (r.found_rows, r.intact, r.restored) for r in wh.table("recovery_report").collect()}
    assert report == {2: (4, True, True), 3: (0, False, False), 4: (4, False, False), 5: (0, False, False)}


def test_a_source_held_twice_gives_one_fact_row(spark):
    new = spark.createDataFrame([("u", "Orbita", "NASA")], "url string, news_site string, title string")
    sources = spark.createDataFrame([(4, "orbita"), (3, "orbita")], "source_id long, name string")
    topics = spark.createDataFrame([(2, "Ciencia"), (8, "Ciencia")], "topic_id long, name string")
    assert [(r.source_id, r.topic_id) for r in W.resolve_keys(new, sources, topics).collect()] == [(3, 2)]


def test_keys_are_stable_and_collisions_are_settled(spark, tmp_path):
    """Made-up names; the second registry hashes them all to the same few keys."""
    def named(*names):
        return spark.createDataFrame([(n,) for n in names], "name string")

    plain = KeyRegistry(spark, f"{tmp_path}/plain").register(named("a", "b", None, "a")).collect()
    other = KeyRegistry(spark, f"{tmp_path}/other").register(named("z", "b", "c")).collect()
    assert {r.key for r in plain if r.name == "b"} == {r.key for r in other if r.name == "b"} and len(plain) == 2

    narrow = KeyRegistry(spark, f"{tmp_path}/narrow", lambda name, attempt: F.length(name) * 10 + attempt)
    first = {r.name: r.key for r in narrow.register(named("aa", "bb")).collect()}
    second = {r.name: r.key for r in narrow.register(named("a0", "bb", "aa", "ccc")).collect()}
    assert first == {"aa": 20, "bb": 21} and second == {**first, "a0": 22, "ccc": 30}


def test_reconciled_counts_and_keys(spark, sf0001):
    got = upkeep.reconcile_article_stores(spark, sf0001)
    assert got.count() == got.select("article_key").distinct().count() == got.select("url").distinct().count()
    want = duck(sf0001).execute("""
        WITH m AS (SELECT DISTINCT message_id, try(decode(payload)) AS t FROM feed_messages),
        u AS (SELECT url, 1 AS f, 0 AS m, 0 AS a FROM feed_items UNION ALL SELECT url, 0, 0, 1 FROM article_facts
              UNION ALL SELECT json_extract_string(t, '$.data.url'), 0, 1, 0 FROM m
              WHERE json_valid(t) AND trim(json_extract_string(t, '$.endpoint'), '/') IN ('articles', 'blogs', 'reports'))
        SELECT url, sum(f), sum(m), sum(a) FROM u WHERE url IS NOT NULL GROUP BY 1""").fetchall()
    assert sorted(tuple(r)[1:] for r in got.collect()) == sorted((u, int(f), int(m), int(a)) for u, f, m, a in want)


def test_statistics_serve_filters_on_either_key(spark, tmp_path):
    """Made-up rows of one day, in small row groups."""
    rows = spark.range(40_000).selectExpr("id article_id", "id * 7919 % 64 source_id", "id * 104729 % 61 topic_id",
                                          "timestamp '2025-01-01' published_at")
    W.clustered(rows).coalesce(1).write.option("parquet.block.size", 4096).option("parquet.page.size.row.check.min", 100).parquet(str(tmp_path / "f"))
    (path,) = (tmp_path / "f").glob("*.parquet")
    meta = pq.ParquetFile(path).metadata
    names = [meta.schema.column(i).name for i in range(meta.num_columns)]
    for key in ("source_id", "topic_id"):
        stats = [meta.row_group(g).column(names.index(key)).statistics for g in range(meta.num_row_groups)]
        assert len(stats) > 20 and sum(s.min <= 33 <= s.max for s in stats) < 0.35 * len(stats)


def test_sync_merges_repeated_articles_and_takes_over_corrections(spark, wh):
    """Made-up articles: one loaded twice, alone on its day, one corrected, one untouched."""
    warehouse.create_star_schema(wh)
    facts = [(1, "2025-01-01", "old", "kept", "a"), (2, "2025-01-02", "copy", None, "a"), (3, "2025-01-03", "same", "same", "b")]
    rows = [(i, 1, 1, _at(day), title, summary, url, 5, None, None) for i, day, title, summary, url in facts]
    wh.append(W.clustered(spark.createDataFrame(rows, schemas.FACT_ARTICLE)), "fact_article", ["published_date"])
    items = spark.createDataFrame([
        (1, "articles", " new ", "a", None, "", None, _at("2025-02-02"), 1, 1), (1, "articles", "", "a", None, None, None, _at("2025-02-03"), 1, 1),
        (2, "articles", "same", "b", None, None, None, _at("2025-02-02"), 1, 1), (3, "articles", "x", "c", None, None, None, _at("2025-02-02"), 1, 1)], ITEM)
    files = _files(wh, "fact_article")
    merged = upkeep.sync_with_feeds(spark, wh, items, f"{wh.root}/one")
    assert [tuple(r) for r in merged.select("article_id", "replaced_by").collect()] == [(2, 1)]
    assert sorted(tuple(r) for r in wh.table("fact_article").select("article_id", "title", "summary").collect()) == [
        (1, " new ", "kept"), (3, "same", "same")]
    after = _files(wh, "fact_article")
    assert after["published_date=2025-01-03"] == files["published_date=2025-01-03"]
    upkeep.sync_with_feeds(spark, wh, items, f"{wh.root}/two")
    assert _files(wh, "fact_article") == after and wh.table("merged_articles").count() == 1
