"""Clustering, fingerprints and the filter audit, against brute force."""

from __future__ import annotations

import hashlib
import random
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from presswire.llm import centroids, filteraudit, fingerprints


def plain_clusters(kept: list[tuple[int, np.ndarray]], k: int, rounds: int) -> dict[int, tuple[int, int, list[int]]]:
    first = sorted(kept, key=lambda row: hashlib.sha256(f"3:{row[0]}".encode()).hexdigest())[:k]
    middle, vectors = np.array([v for _, v in first]), np.array([v for _, v in kept])

    def nearest():
        apart = ((vectors[:, None] - middle[None]) ** 2).sum(2)
        return apart.argmin(1), apart.min(1)

    for _ in range(rounds):
        cluster, _ = nearest()
        for c in range(len(middle)):
            if (cluster == c).any():
                middle[c] = [int(x) // int((cluster == c).sum()) for x in vectors[cluster == c].sum(0)]
    cluster, distance = nearest()
    return {i: (int(c), int(d), middle[c].tolist()) for (i, _), c, d in zip(kept, cluster, distance)}


@pytest.mark.parametrize("n", [1, 5, 400])
def test_clusters_equal_plain_k_means(spark, n):
    """Made-up vectors with groups, ties, copies and rows that can't be used."""
    rng = np.random.default_rng(n)
    vectors = (rng.normal(size=(6, 12))[rng.integers(6, size=n)] + rng.normal(scale=0.1, size=(n, 12))).tolist()
    vectors[n // 2:n // 2 + 40] = [vectors[0]] * len(vectors[n // 2:n // 2 + 40])
    odd = [None, [], [0.5] * 11, [None] * 12, [float("nan")] * 12, [float("inf")] * 12]
    table = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<double>, cluster string")
    want = plain_clusters([(i, np.floor(1024 * np.array(v)).astype(np.int64)) for i, v in enumerate(vectors)], 7, 10)
    got = centroids.cluster_vectors(table, 7, size=12).collect()
    assert {r.vec_id: (r.cluster, r.distance, r.centroid) for r in got} == want


def test_equal_and_very_large_vectors_can_be_clustered(spark):
    same = spark.createDataFrame([(i, [0.25] * 4) for i in range(20)], "vec_id long, embedding array<float>")
    assert {(r.cluster, r.distance) for r in centroids.cluster_vectors(same, 3, size=4).collect()} == {(0, 0)}
    large = spark.createDataFrame([(1, [3e38] * 4), (2, [-3e38] * 4)], "vec_id long, embedding array<float>")
    assert [r.distance for r in centroids.cluster_vectors(large, 2, size=4).collect()] == [0, 0]
    assert centroids.cluster_vectors(large.limit(0), 2, size=4).count() == 0


def test_few_centroids_are_compared_in_full():
    rng = np.random.default_rng(0)
    middle = rng.integers(-900, 900, (8, 64))
    vectors = middle[rng.integers(8, size=2000)] + rng.integers(-60, 60, (2000, 64))
    axes, _ = np.linalg.qr(np.linalg.eigh(np.cov(vectors.T))[1][:, -centroids.LEADING:])
    best, distance, n_exact = centroids.nearest_centroids(vectors, *centroids.rotated(vectors.astype(float), axes), middle, axes)
    apart = ((vectors[:, None] - middle[None]) ** 2).sum(2)
    assert (best == apart.argmin(1)).all() and (distance == apart.min(1)).all()
    assert n_exact < 1.1 * len(vectors)


def shingles(text: str) -> set[tuple[str, ...]]:
    words = text.lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_fingerprints_estimate_likeness_and_containment(spark):
    """Made-up texts: short and long, one inside the other, equal, empty and null."""
    rng = random.Random(4)
    long = " ".join(f"w{rng.randrange(5000)}" for _ in range(20_000))
    part, words = long[:40_000], long.split()
    pairs = [(long, part), (part, long), (long, long.upper()), ("a b c", "A  b\nc "), ("a b c", "a b d"), ("", None), (None, "a"),
             (" ".join(words[:30]), " ".join(words[:24])), (" ".join(words[:4000]), " ".join(words[2000:6000]))]
    table = spark.createDataFrame([(i, a, b, "x") for i, (a, b) in enumerate(pairs)], "n int, a string, b string, fingerprint string")
    made = fingerprints.with_fingerprint(fingerprints.with_fingerprint(table, "a", "fa"), "b", "fb")
    found = fingerprints.with_likeness(made, "fa", "fb", "near", "inside").orderBy("n").collect()
    for (a, b), row in zip(pairs, found):
        a, b = shingles(a or ""), shingles(b or "")
        assert row.near == pytest.approx(len(a & b) / len(a | b) if a | b else 1, abs=0.05)
        assert row.inside is None or row.inside == pytest.approx(len(a & b) / len(a) if a else 1, abs=0.08)
        assert row.fingerprint == "x"
    assert found[2].fa == found[2].fb and len(found[0].fa) == pytest.approx(20_000 / 8, rel=0.1)
    assert found[4].near == 0 and found[7].near == 20 / 26


def test_fingerprints_of_parts_merge_into_that_of_all_shingles(spark):
    rng = random.Random(6)
    for n in (3, 40, 3000):
        a, b = (" ".join(f"w{rng.randrange(300)}" for _ in range(n)) for _ in "ab")
        # No shingle of the joined text spans both parts, since four words alone make one.
        table = spark.createDataFrame([(a, b)], "a string, b string")
        parts = fingerprints.with_fingerprint(fingerprints.with_fingerprint(table, "a", "fa"), "b", "fb")
        row = fingerprints.with_merged(parts, "fa", "fb", "ab").first()
        union = sorted(set(row.fa) | set(row.fb))
        low = [h for h in union if h <= fingerprints.ALWAYS]
        assert row.ab == (low if len(low) >= fingerprints.LEAST else union[:fingerprints.LEAST])


@pytest.mark.parametrize("texts", [["only one text"], ["", "é" * 10, "short", "a much longer text 🙂 " * 9, "", "zz"]])
def test_the_last_third_comes_from_the_next_document(spark, texts):
    table = spark.createDataFrame([(3 * i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    made = fingerprints.with_ending_from_next(fingerprints.with_fingerprint(table))
    got = {r.doc_id: r.edited for r in made.collect()}
    for i, text in enumerate(texts):
        third = len(text) // 3
        assert got[3 * i] == text[:len(text) - third] + texts[i - 1][:third]


def test_filter_audit_equals_running_every_order(spark):
    """Made-up documents that fail the filters in many combinations, with copies and labels for some."""
    rng = random.Random(8)
    texts = [None, "", "Ab", "x " * 300, " ".join(f"w{i}" for i in range(250)), " ".join(f"W{i} $" for i in range(250))]
    docs = [(i, rng.choice(texts), rng.choice(["en", None, "", "de"]), "kept") for i in range(60)]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 60, 2)}

    failures, seen = {}, set()
    for i, text, _, _ in docs:
        text = text or ""
        words = text.split()
        failures[i] = {f for f, fails in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text), "D": any(c in "#$%&*|" for c in text), "E": text in seen,
        }.items() if fails}
        seen.add(text)
    want = {}
    for part in ("en", "", "de"):
        ids = [i for i, _, lang, _ in docs if (lang or "") == part]
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, f in enumerate(order, 1):
                gone = {i for i in left if f in failures[i]}
                left -= gone
                failing = [i for i in ids if f in failures[i]]
                want[part, "".join(order), step] = (
                    len(left), len(gone), len(failing) - len(gone), sum(failures[i] == {f} for i in ids),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in gone), sum(labels.get(i, (0, 0))[1] == 1 for i in gone))

    table = spark.createDataFrame(docs, "doc_id long, text string, lang string, short string")
    label_rows = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    rows = filteraudit.text_failures(table, ["lang"]).join(label_rows, "doc_id", "left")
    names = dict(zip("ABCDE", ["short", "repetitive", "capitals", "symbols", "copied"]))

    def audit(rows):
        return filteraudit.audit_filters(rows, {f: F.col(c) for f, c in names.items()}, F.col("lang"), F.col("quality") == 1, F.col("toxic") == 1)

    got = audit(rows).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:9] for r in got} == want and len(got) == len(want)
    for r in got:
        letter = r.filter_order[r.step - 1]
        assert r.shapley == sum(v[1] for (part, order, step), v in want.items() if part == r.part and order[step - 1] == letter)
    assert audit(rows.limit(0)).count() == 0
