"""Properties: brute-force agreement, partition independence, repeatable loads."""

from __future__ import annotations

import collections
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from presswire.functions.text import with_frequent_keywords, with_term_runs
from presswire.operators import articles
from presswire.operators.dedupe import first_landed
from presswire.operators.numbering import dense_numbers
from presswire.sources import feeds

WORDS = st.sampled_from(["a", "b", "c", "misión", "año_2", "X", "x", "Ünd", "z9"])
SEPS = st.sampled_from([" ", ", ", "  ", "\t", "!", ": "])
TEXTS = st.lists(st.tuples(WORDS, SEPS), max_size=25).map(lambda ps: "".join(w + s for w, s in ps))


def brute_keywords(text: str | None, k: int = 5) -> str:
    toks = re.findall(r"[^\W]+", (text or "").lower())
    first = {}
    for i, t in enumerate(toks):
        first.setdefault(t, i)
    counts = collections.Counter(toks)
    ranked = sorted(counts, key=lambda t: (-counts[t], first[t]))
    return ", ".join(ranked[:k])


@settings(max_examples=15, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=8))
def test_keywords_match_brute_force(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "id int, s string")
    got = {r.id: r.keywords for r in with_frequent_keywords(df, "s").collect()}
    assert got == {i: brute_keywords(t) for i, t in enumerate(texts)}


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(WORDS, max_size=30), min_size=1, max_size=6))
def test_term_runs_match_counter(spark, docs):
    df = spark.createDataFrame([(i, d) for i, d in enumerate(docs)], "id int, terms array<string>")
    got = {r.id: {e.term: e.n for e in r.runs} for r in with_term_runs(df, "terms", "runs").collect()}
    assert got == {i: dict(collections.Counter(d)) for i, d in enumerate(docs)}


def test_dedupe_does_not_depend_on_partitioning(spark, sf0001):
    items = feeds.read_feed_items(spark, f"{sf0001}/feed_items.parquet")
    one = first_landed(items.repartition(1).filter("id is not null"))
    many = first_landed(items.repartition(7, "url").filter("id is not null"))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
    cleaned = articles.clean(items.repartition(5))
    assert cleaned.count() == items.select("id").distinct().count()
    assert cleaned.groupBy("id").count().filter("count > 1").count() == 0


def test_dense_numbers_are_one_to_n(spark):
    df = spark.range(0, 5000, numPartitions=6).select(
        F.col("id").alias("k"), (F.col("id") % 97).alias("t")
    )
    out = dense_numbers(df, [F.col("t"), F.col("k")])
    nums = sorted(r.row_num for r in out.select("row_num").collect())
    assert nums == list(range(1, 5001))
    first = out.orderBy("row_num").select("t", "k").limit(3).collect()
    assert [(r.t, r.k) for r in first] == [(0, 0), (0, 97), (0, 194)]
