"""Operators that compare documents with one another, against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from presswire.llm import contamination, neardup, neighbours, passages, sharding

WORDS = [f"w{i}" for i in range(400)]


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: random words, exact and near copies, shared passages, odd rows."""
    rng = np.random.default_rng(3)
    passage = " ".join(rng.choice(WORDS, 30))
    base = rng.choice(WORDS, 120)
    out = [" ".join(rng.choice(WORDS, n)) for n in (3, 5, 60, 200)]
    for _ in range(12):
        copy = base.copy()
        copy[rng.integers(120)] = "changed"
        out.append(" ".join(copy))
    out += [f"{' '.join(rng.choice(WORDS, 40))} {passage} end" for _ in range(6)]
    return [*out, out[2], out[2].upper(), None, "", " \n", "aa " * 300, "aa " * 200, passage]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, size string")


def test_repeated_passages(docs, texts):
    got = {r.doc_id: r for r in passages.remove_repeats(docs).collect()}
    seen: set[bytes] = set()
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        own = [raw[a:a + 50] for a in range(len(raw) - 49)]
        gone = {b for a, window in enumerate(own) if window in seen for b in range(a, a + 50)}
        seen.update(own)
        assert {b for s in got[i].removed for b in range(s.start, s.end)} == gone
        assert got[i].kept == bytes(c for b, c in enumerate(raw) if b not in gone)


def test_near_duplicates(docs, texts):
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set())
    component = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in neardup.near_duplicates(docs).collect()}
    assert got == {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, component))}


def test_near_duplicates_in_groups_above_the_bounds(spark, monkeypatch):
    """Made-up copies that are linked with the original only, and pairs linked only with each other."""
    rng = np.random.default_rng(5)
    original = [f"o{i}" for i in range(400)]
    texts = []
    for copy in range(120):
        words = original.copy()
        for at in rng.choice(80, 6, replace=False) * 5:
            words[at] = f"c{copy}x{at}"
        texts.append(" ".join(words))
    texts.insert(70, " ".join(original))
    for pair in range(60):
        words = original.copy()
        for at in rng.choice(80, 14, replace=False) * 5:
            words[at] = f"p{pair}x{at}"
        texts += [" ".join(words), " ".join([*words, "more"])]
    monkeypatch.setattr(neardup, "NODE_ROWS", 40)
    monkeypatch.setattr(neardup, "GROUP_BYTES", 60_000)
    monkeypatch.setattr(neardup, "SHARED_MEMBERS", 2)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in neardup.near_duplicates(table).collect()}
    assert got == {i: 0 if i <= 120 else i - (i - 121) % 2 for i in range(len(texts))}


def test_large_nodes_branch_until_they_are_small(spark, monkeypatch):
    """Made-up texts that share a third of their words, and a near copy of each."""
    rng = np.random.default_rng(6)
    common = [f"c{i}" for i in range(75)]
    texts = []
    for i in range(400):
        words = common + [f"t{i}x{j}" for j in range(rng.integers(120, 180))]
        texts += [" ".join(words), " ".join([*words, "more", "words"])]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(neardup, "NODE_ROWS", 50)
    sets = neardup.describe_sets(table, neardup.tree_count(85))
    before = sets.select("id", F.explode("paths").alias("key"), "sketch")
    after = neardup.branched(before, 85)
    largest = [nodes.groupBy("key").count().agg(F.max("count")).first()[0] for nodes in (before, after)]
    assert largest[1] <= 50 < largest[0]
    got = {r.doc_id: r.component_id for r in neardup.near_duplicates(table).collect()}
    assert got == {i: i - i % 2 for i in range(len(texts))}


def test_pipeline_drops_documents_of_similarity_above_80_percent(spark):
    """Made-up texts: the second shares 82 percent of its shingles with the first, the third 67."""
    words = [f"w{i}" for i in range(104)]
    second, third = words.copy(), words.copy()
    for at in (10, 30):
        second[at] = "changed"
    for at in (10, 30, 50, 70):
        third[at] = "other"
    table = spark.createDataFrame(list(enumerate(map(" ".join, (words, second, third)))), "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, table, "").collect()} == {0, 2}
    assert neardup.tree_count(80) > neardup.tree_count(85) == 12
    assert neardup.likely_share(80) < neardup.likely_share(85) == pytest.approx(0.7, abs=1e-3)


def test_contamination(spark, docs, texts):
    items = [("a", texts[-1]), ("a", texts[-1]), ("b", "w1 nowhere w2"), ("c", None), ("d", "aa aa")]
    found = contamination.find_contamination(docs, spark.createDataFrame(items, "item_id string, text string"))
    got = {r.doc_id: (r.n_words, r.n_hit, r.items) for r in found.collect()}
    assert got[18][1:] == (30, ["a"]) and got[len(texts) - 3] == (300, 300, ["d"])
    assert got[2] == (60, 0, []) and got[len(texts) - 6] == (0, 0, [])


def test_neighbours(spark):
    rng = np.random.default_rng(1)
    vectors = [v.tolist() for v in rng.normal(size=(300, 16))]
    vectors[7] = vectors[8] = vectors[9]
    bad = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16]
    table = spark.createDataFrame(list(enumerate(vectors + bad)), "vec_id long, embedding array<double>")
    got = neighbours.nearest(table.filter("vec_id % 7 = 0"), table, 5).orderBy("query_id", "rank").collect()
    v = np.array(vectors)
    for q in range(0, 300, 7):
        score = neighbours.cosines(np.broadcast_to(v[q], v.shape), v)
        want = [i for i in np.lexsort((np.arange(300), -score)) if i != q][:5]
        assert [r.vec_id for r in got if r.query_id == q] == want


def test_neighbours_among_many_equal_vectors():
    """The smallest ids come first, and a query that is one of the equals leaves itself out."""
    rng = np.random.default_rng(2)
    vectors = np.concatenate([np.tile(rng.normal(size=8), (3000, 1)), rng.normal(size=(50, 8))])
    ids = rng.permutation(len(vectors))
    equal = np.sort(ids[:3000])
    found = neighbours.block_neighbours(ids[:2000], vectors[:2000], ids, vectors, 5)
    for query in (equal[0], *ids[:20]):
        assert {i for q, i, _ in found if q == query} in ({*equal[equal != query][:5].tolist()}, set())


def test_smallest_capacity_and_cuts():
    rng = np.random.default_rng(2)
    for _ in range(50):
        sizes = rng.integers(0, 20, 9).tolist()
        best = min(max(sum(sizes[:a]), sum(sizes[a:b]), sum(sizes[b:])) for a in range(10) for b in range(a, 10))
        a, b = sharding.cut_points(sizes, 3)
        assert sharding.smallest_capacity(sizes, 3) == best == max(sum(sizes[:a]), sum(sizes[a:b]), sum(sizes[b:]))


def test_shards_keep_copies_together(docs):
    rows = sharding.shard_documents(docs, 4).collect()
    shard = {r.doc_id: r.shard for r in rows}
    assert shard[2] == shard[22]
    for s in set(shard.values()):
        slots = sorted(r.slot for r in rows if r.shard == s)
        assert slots == list(range(len(slots)))


def test_empty_tables(docs):
    none = docs.limit(0)
    for result in (passages.remove_repeats(none), neardup.near_duplicates(none), sharding.shard_documents(none, 4)):
        assert result.count() == 0
