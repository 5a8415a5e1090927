"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its five-word shingles.  Documents with equal sets
are merged first.  The others descend independent trees: at each level a
document follows its smallest shingle under that level's hash function, so
similar documents tend to take the same path.  A node that is still large
branches on until its nodes are small or further branching doesn't part its
members.  Documents that end in the same node are compared with one another by
sketches, at a threshold low enough not to miss a link.  The groups found this way are compared again on
their full sets, which alone decides the links.

A comparison stops at documents that are known to be connected, so a group of
copies costs about one comparison per copy, not one per pair.  Groups above a
bound, and large nodes whose members are too alike to branch on, are dealt into parts.  All parts of a node share a few
dozen members, through which most stay connected.  Members that this leaves
apart are then compared with all others of their node, part by part.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presswire.llm.components import connected_components
from presswire.llm.inputs import corpus_table, staged
from presswire.llm.textbytes import mix, running_hash, slices, span_hashes, word_spans
from presswire.operators.joins import bounded_broadcast

SHINGLE_WORDS = 5
LEVELS = 3
SKETCH = 128
#: Chance that a pair just similar enough shares no node in any tree.
MISSED = 1.2e-5
#: Standard deviations by which a sketch may understate a pair's similarity.
DEVIATIONS = 4.75
NODE_ROWS = 4096
#: Hash functions that tell how alike a large node's members are.
TRIED = 16
#: Levels below the first ones after which a node stays as large as it is.
DEEPEST = 40
GROUP_BYTES = 16 << 20
SHARED_MEMBERS = 32

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WORD = np.ones(256, bool)
_WORD[[0x20, *range(0x09, 0x0E)]] = False


def tree_count(percent: int) -> int:
    """Trees needed for pairs that share ``percent`` of their union."""
    if not 0 < percent <= 100:
        raise ValueError(f"percent must be above 0 and at most 100, not {percent}")
    together = (percent / 100) ** LEVELS
    return math.ceil(math.log(MISSED) / math.log1p(-together)) if together < 1 else 1


def likely_share(percent: int) -> float:
    """Share of equal sketch entries from which a pair is looked at more closely."""
    share = percent / 100
    return share - DEVIATIONS * math.sqrt(share * (1 - share) / SKETCH)


def shingle_sets(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each document, sorted, and where each set begins.

    A document of one to four words has one shingle: all its words.
    """
    lower = _LOWER[data]
    starts, ends = word_spans(_WORD[data], offsets)
    word = span_hashes(running_hash(lower), starts, ends)
    n_docs = len(offsets) - 1
    doc = np.searchsorted(offsets, starts, "right") - 1
    counts = np.bincount(doc, minlength=n_docs)
    first = np.cumsum(counts) - counts
    rolled = np.zeros(len(word), np.uint64)
    left = np.repeat(first + counts, counts) - np.arange(len(word))  # words from here to the document's end
    for step in range(SHINGLE_WORDS):
        have = np.flatnonzero(left > step)
        rolled[have] = mix(rolled[have] + word[have + step])
    keep = (left >= SHINGLE_WORDS) | (np.arange(len(word)) == first[doc])
    bits = np.uint64(max(n_docs - 1, 1).bit_length())
    shingles = np.unique((doc[keep].astype(np.uint64) << (np.uint64(64) - bits)) | (rolled[keep] >> bits))
    begins = np.searchsorted(shingles, np.arange(n_docs, dtype=np.uint64) << (np.uint64(64) - bits))
    # The document number goes; what is left of the hash no longer depends on the slice.
    return (shingles << bits) >> np.uint64(16), np.append(begins, len(shingles))


def describe_sets(docs: DataFrame, trees: int) -> DataFrame:
    """(id, n, set_a, set_b, paths, sketch) of every document (id, text).

    ``set_a`` and ``set_b`` are equal for equal sets.  ``paths`` has the node
    that the document reaches in each tree.  Empty sets have neither paths
    nor a sketch.
    """
    functions = max(SKETCH, trees * LEVELS)
    factors = (mix(np.arange(1, functions + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, data in slices(batch.column(1)):
                shingles, begins = shingle_sets(offsets, data)
                n = np.diff(begins)
                full = np.flatnonzero(n)
                least = np.zeros((len(full), functions), np.uint32)
                sums = np.zeros((2, len(n)), np.uint64)
                if len(full):
                    mixed = mix(shingles)
                    short = (mixed >> np.uint64(32)).astype(np.uint32)
                    for i, factor in enumerate(factors):
                        least[:, i] = np.minimum.reduceat(short * factor, begins[full])
                    sums[0, full] = np.add.reduceat(mixed, begins[full])
                    sums[1, full] = np.add.reduceat(mix(mixed + np.uint64(1)), begins[full])
                paths = np.zeros((len(full), trees), np.uint64)
                for level in range(LEVELS):
                    paths = mix(paths + least[:, level * trees:(level + 1) * trees] + np.uint64(1))
                paths += np.arange(trees, dtype=np.uint64)
                at = np.cumsum(n > 0) - 1
                sketches = mix(least[:, :SKETCH].astype(np.uint64)).astype(np.uint8)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, len(n)), pa.array(n, pa.int64()),
                    pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)),
                    pa.array([paths[at[i]].view(np.int64) if n[i] else None for i in range(len(n))], pa.list_(pa.int64())),
                    pa.array([sketches[at[i]].tobytes() if n[i] else None for i in range(len(n))], pa.binary()),
                ], ["id", "n", "set_a", "set_b", "paths", "sketch"])

    return docs.mapInArrow(describe, "id long, n long, set_a long, set_b long, paths array<long>, sketch binary")


def branched(nodes: DataFrame, percent: int) -> DataFrame:
    """Nodes (id, key, sketch) after those above ``NODE_ROWS`` members branched on.

    Each member follows its smallest shingle under several of the sketch's hash
    functions, chosen by the node.  On average a similar pair meets in more
    than one of the branches, so it isn't lost however deep they go.  Other
    functions tell beforehand how many members a branch would keep.  If that is
    more than its fair share, they are alike and the node stays whole, since
    branching on would only multiply them.
    """
    branches = max(2, math.ceil(150 / percent))

    def smallest(function: int) -> Column:
        at = F.pmod(F.xxhash64("key", F.lit(function)), F.lit(SKETCH)).cast("int") + 1
        return F.substring("sketch", at, F.lit(1))

    settled = []
    for _ in range(DEEPEST):
        totals = nodes.groupBy("key").agg(F.count(F.lit(1)).alias("total"))
        large = staged(totals.filter(F.col("total") > NODE_ROWS), "large-nodes")
        if large.isEmpty():
            break
        tried = F.array(*map(smallest, range(branches, branches + TRIED)))
        sizes = (nodes.join(bounded_broadcast(large), "key").select("key", "total", F.posexplode(tried).alias("function", "entry"))
                 .groupBy("key", "total", "function", "entry").agg(F.count(F.lit(1)).alias("n")))
        kept = sizes.groupBy("key", "total", "function").agg((F.max("n") / F.col("total")).alias("kept"))
        parted = staged(kept.groupBy("key").agg(F.avg("kept").alias("kept")).filter(F.col("kept") <= 1 / branches).select("key"),
                        "parted-nodes")
        if parted.isEmpty():
            break
        settled.append(nodes.join(bounded_broadcast(parted), "key", "left_anti"))
        child = F.array(*[F.xxhash64("key", F.lit(i), smallest(i)) for i in range(branches)])
        nodes = staged(nodes.join(bounded_broadcast(parted), "key", "left_semi").select(
            "id", F.explode(child).alias("key"), "sketch"), "branches")
    return reduce(DataFrame.unionByName, settled, nodes)


def dealt(rows: DataFrame, large: DataFrame, limit: int) -> DataFrame:
    """Rows (id, key, ...) grouped by (key, part), no part much over ``limit``.

    Only the keys of ``large`` (key, total, members) are split.  Some
    ``SHARED_MEMBERS`` rows of such a key go to each of its parts.
    """
    parts = F.coalesce(F.ceil(F.col("total") / limit), F.lit(1)).cast("int")
    shared = F.pmod(F.xxhash64("id"), F.coalesce("members", F.lit(1))) < F.when(F.col("total").isNotNull(), SHARED_MEMBERS).otherwise(0)
    part = F.when(shared, F.sequence(F.lit(0), parts - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("id", "key"), parts).cast("int")))
    return (rows.join(bounded_broadcast(large), "key", "left")
            .withColumn("part", F.explode(part)).drop("total", "members")
            .repartition("key", "part").sortWithinPartitions("key", "part", "id"))


def dealt_apart(rows: DataFrame, large: DataFrame, links: DataFrame, weight: str, limit: int) -> DataFrame:
    """Rows of the ``large`` keys such that any two not yet connected share a part.

    Of each key the heaviest component is the trunk.  The members outside it
    are dealt into some slices, all members into others, and each pair of
    slices is a part.  A key that ``links`` (a, b) connect whole has no parts.
    Members with many links go to every part and come first there, since they
    may connect the others at once.
    """
    known = connected_components(links).withColumnRenamed("component", "known")
    degrees = links.groupBy(F.col("a").alias("id")).agg(F.count(F.lit(1)).alias("degree"))
    members = (rows.join(bounded_broadcast(large.select("key", "members")), "key").join(known, "id", "left")
               .withColumn("known", F.coalesce("known", "id")))
    weights = members.groupBy("key", "known").agg(F.sum(F.expr(weight)).alias("heavy"))
    split = weights.groupBy("key").agg(F.sum("heavy").alias("total"), F.max(F.struct("heavy", "known")).alias("trunk")).filter(
        F.col("total") > F.col("trunk.heavy"))
    across = F.ceil(2 * F.col("total") / limit).cast("int")
    down = F.ceil(2 * (F.col("total") - F.col("trunk.heavy")) / limit).cast("int")
    column, row = F.pmod(F.xxhash64("id", "key"), across).cast("int"), F.pmod(F.xxhash64("key", "id"), down).cast("int")
    in_column = F.transform(F.sequence(F.lit(0), down - 1), lambda i: i * across + column)
    in_row = F.transform(F.sequence(F.lit(0), across - 1), lambda i: row * across + i)
    central = F.coalesce(F.col("degree") * SHARED_MEMBERS >= F.col("members"), F.lit(False))
    part = (F.when(central, F.sequence(F.lit(0), across * down - 1))
            .when(F.col("known") == F.col("trunk.known"), in_column)
            .otherwise(F.array_union(in_column, in_row)))
    return (members.join(bounded_broadcast(staged(split, "split-groups")), "key").join(degrees, "id", "left")
            .withColumn("part", F.explode(part)).withColumn("later", ~central)
            .select(*rows.columns, "known", "part", "later")
            .repartition("key", "part").sortWithinPartitions("key", "part", "later", "id"))


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of the rows of one (key, part) each, where there is more than one."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*held, batch])
        key, part = table["key"].to_numpy(), table["part"].to_numpy()
        cuts = np.flatnonzero((key[1:] != key[:-1]) | (part[1:] != part[:-1])) + 1
        starts = np.append(0, cuts)
        for i in np.flatnonzero(np.diff(starts) > 1).tolist():
            yield table.slice(starts[i], starts[i + 1] - starts[i])
        held = table.slice(starts[-1]).to_batches()
    if held and sum(map(len, held)) > 1:
        yield pa.Table.from_batches(held)


def spanning_links(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect what is connected among ``n`` items.

    ``near(i, others)`` says which of ``others`` are linked with item ``i``.
    Items already reached aren't compared again.
    """
    rest = np.arange(n)
    while len(rest) > 1:
        waiting, rest = [int(rest[0])], rest[1:]
        while waiting and len(rest):
            item = waiting.pop()
            linked = near(item, rest)
            found = rest[linked]
            yield from ((item, other) for other in found.tolist())
            waiting += found.tolist()
            rest = rest[~linked]


def _link_groups(groups: DataFrame, compare: Callable[[pa.Table], Callable]) -> DataFrame:
    """(a, b): the spanning links of every group, as ``compare`` judges them."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            ids = group["id"].to_numpy()
            near = compare(group)
            if "known" in group.column_names:
                near = _beyond_known(group["known"].to_numpy(), near)
            found = np.array(list(spanning_links(len(ids), near)), np.int64).reshape(-1, 2)
            if len(found):
                yield pa.RecordBatch.from_arrays([pa.array(ids[found[:, 0]]), pa.array(ids[found[:, 1]])], ["a", "b"])

    return groups.mapInArrow(link, "a long, b long")


def _beyond_known(known: np.ndarray, near: Callable) -> Callable:
    """``near`` for items of which those with equal ``known`` are connected already."""
    def linked(item: int, others: np.ndarray) -> np.ndarray:
        found = known[others] == known[item]
        apart = np.flatnonzero(~found)
        if len(apart):
            found[apart] = near(item, others[apart])
        return found

    return linked


def all_links(rows: DataFrame, weight: str, limit: int, compare: Callable[[pa.Table], Callable]) -> DataFrame:
    """(a, b): links that connect whatever ``compare`` links within a key of ``rows`` (id, key, ...).

    ``weight`` is a row's share of ``limit``, up to which a key is compared in one task.
    """
    large = staged(rows.groupBy("key").agg(F.sum(F.expr(weight)).alias("total"), F.count(F.lit(1)).alias("members"))
                   .filter(F.col("total") > limit), "large-groups")
    links = staged(_link_groups(dealt(rows, large, limit), compare), "group-links")
    if large.isEmpty():
        return links
    return links.union(_link_groups(dealt_apart(rows, large, links, weight, limit), compare))


def _by_sketch(likely: float) -> Callable[[pa.Table], Callable]:
    def compare(group: pa.Table) -> Callable:
        sketches = np.frombuffer(b"".join(group["sketch"].to_pylist()), np.uint8).reshape(-1, SKETCH)
        return lambda item, others: (sketches[others] == sketches[item]).mean(axis=1) >= likely

    return compare


def _by_full_sets(percent: int) -> Callable[[pa.Table], Callable]:
    """Exact test: 100 * intersection >= percent * union."""
    def compare(group: pa.Table) -> Callable:
        parts = [shingle_sets(offsets, data) for _, offsets, data in slices(group["text"])]
        sizes = np.concatenate([np.diff(begins) for _, begins in parts])
        values, number = np.unique(np.concatenate([s for s, _ in parts]), return_inverse=True)
        begins = np.append(0, np.cumsum(sizes))
        marked = np.zeros(len(values), bool)

        def near(item: int, others: np.ndarray) -> np.ndarray:
            own = number[begins[item]:begins[item + 1]]
            marked[own] = True
            ends = np.cumsum(sizes[others])
            at = np.arange(ends[-1]) + np.repeat(begins[others] - ends + sizes[others], sizes[others])
            both = np.add.reduceat(marked[number[at]], ends - sizes[others], dtype=np.int64)
            marked[own] = False
            return 100 * both >= percent * (sizes[others] + len(own) - both)

        return near

    return compare


def near_duplicates(docs: DataFrame, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, ``n_shingles`` and ``component_id`` of every document.

    Documents are linked if their shingle sets share ``percent`` of their
    union; ``component_id`` is the smallest id reachable over links.  A null
    text, or one without words, has an empty set and is linked with nothing.
    Ids must be unique whole numbers.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sets = staged(describe_sets(texts, tree_count(percent)), "shingle-sets")
    full = sets.filter("n > 0")
    first = full.groupBy("set_a", "set_b").agg(F.min_by(F.struct("id", "paths", "sketch"), "id").alias("one")).select("one.*")
    first = staged(first, "distinct-sets")

    nodes = branched(first.select("id", F.explode("paths").alias("key"), "sketch"), percent)
    groups = connected_components(all_links(nodes, "1", NODE_ROWS, _by_sketch(likely_share(percent))))
    members = groups.select("id", F.col("component").alias("key")).join(texts, "id")
    linked = connected_components(all_links(members, "octet_length(text)", GROUP_BYTES, _by_full_sets(percent)))

    equal = full.groupBy("set_a", "set_b").agg(F.min("id").alias("same"))
    found = (sets.join(equal, ["set_a", "set_b"], "left")
             .select("id", "n", F.when(F.col("n") > 0, F.col("same")).otherwise(F.col("id")).alias("same"))
             .join(linked.withColumnRenamed("id", "same"), "same", "left"))
    return found.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                        F.coalesce("component", "same").alias("component_id"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document; the smallest id of each is kept."""
    return near_duplicates(corpus_table(spark, data_dir, "documents")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))
