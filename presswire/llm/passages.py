"""Removing passages that an earlier document already has.

A byte goes if it lies in a 50-byte string that also starts in a document of
smaller id.  Such strings are found by sorting suffixes, but never those of
the whole corpus at once:

1. Each 50-byte window picks an anchor, its 24 bytes of smallest hash.  Equal
   windows pick equal anchors.  Anchors found in one document only can't
   belong to a repeated window, and most are ruled out here.
2. The text around the other anchors is cut into short pieces, and pieces with
   one anchor meet in one task.
3. There the suffixes of all pieces are sorted column by column: each round
   puts the next symbol of every piece before its last suffix and updates the
   collection's Burrows-Wheeler transform, which gives the new suffixes'
   places.  Equal windows end up side by side.

An anchor that very many documents have isn't sorted in one task.  Its windows
are grouped by their text, with the smallest id taken before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswire.llm.buckets import PACKED, bucket_count, pack, per_bucket
from presswire.llm.inputs import corpus_table, staged
from presswire.llm.textbytes import mix, slices

WINDOW = 50
ANCHOR = 24
#: Places in a window where its anchor can start.
REACH = WINDOW - ANCHOR + 1
#: Pieces whose suffixes are sorted together, and copies from which an anchor counts as very common.
COLLECTION = 20_000
COMMON = 200_000
#: Bytes of pieces that a task packs at a time.
PACK_BYTES = 16 << 20


def anchors(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(document, key, first, last) of each anchor: the windows that picked it start at first..last."""
    n = len(data) - WINDOW + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 4
    wide = data.astype(np.uint64)
    for shift in (1, 2, 4):
        wide = wide[:-shift] | (wide[shift:] << np.uint64(8 * shift))
    count = len(data) - ANCHOR + 1
    keys = wide[:count].copy()
    for at in range(8, ANCHOR, 8):
        keys *= np.uint64(0x9E3779B97F4A7C15)
        keys += wide[at:at + count] ^ (keys >> np.uint64(32))
    keys = mix(keys) >> np.uint64(16)
    bits = np.uint64(len(data).bit_length())
    least = (keys << np.uint64(16) >> bits << bits) | np.arange(len(keys), dtype=np.uint64)  # of equal hashes the first
    size = 1
    while 2 * size <= REACH:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[:n], least[REACH - size:REACH - size + n])
    picked = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)

    document = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
    inside = np.flatnonzero(np.arange(n) + WINDOW <= offsets[document + 1])
    if not len(inside):
        return (np.zeros(0, np.int64),) * 4
    picked, document = picked[inside], document[inside]
    starts = np.append(0, np.flatnonzero((picked[1:] != picked[:-1]) | (document[1:] != document[:-1])) + 1)
    return (document[starts], keys[picked[starts]].view(np.int64), inside[starts],
            inside[np.append(starts[1:], len(inside)) - 1])


def shared_anchors(texts: DataFrame) -> DataFrame:
    """(id, key, common): anchors of each document (id, text) that others have too.

    ``common`` marks keys with ``COMMON`` or more copies.
    """
    buckets = bucket_count(texts)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            found = [(ids[first + document], key) for first, offsets, data in slices(batch.column(1))
                     for document, key, _, _ in (anchors(offsets, data),)]
            if found:
                owner, key = (np.concatenate(x) for x in zip(*found))
                rows = pa.RecordBatch.from_arrays([pa.array(owner), pa.array((key & 0xFFFFFFFF).astype(np.uint32)),
                                                   pa.array((key >> 32).astype(np.uint16))], ["id", "low", "high"])
                yield pack(rows, key % buckets, buckets)

    def share(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        owner = rows["id"].to_numpy()
        key = rows["low"].to_numpy().astype(np.int64) | rows["high"].to_numpy().astype(np.int64) << 32
        order = np.lexsort((owner, key))
        owner, key = owner[order], key[order]
        new = np.append(True, key[1:] != key[:-1])
        starts = np.flatnonzero(new)
        ends = np.append(starts[1:], len(key))
        several = owner[starts] != owner[ends - 1]
        group = np.cumsum(new) - 1
        keep = several[group] & (new | np.append(True, owner[1:] != owner[:-1]))
        yield pa.RecordBatch.from_arrays([pa.array(owner[keep]), pa.array(key[keep]), pa.array(
            (ends - starts >= COMMON)[group[keep]])], ["id", "key", "common"])

    return per_bucket(texts.mapInArrow(collect, PACKED), share, "id long, key long, common boolean")


def _pieces(texts: DataFrame, finish: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """(key, id, at, piece) around the anchors that each row of (id, text, keys) lists."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for rows in found(batches):
            held.append(rows)
            size += rows.nbytes
            if size >= PACK_BYTES:
                yield finish(pa.Table.from_batches(held).combine_chunks().to_batches()[0])
                held, size = [], 0
        if size:
            yield finish(pa.Table.from_batches(held).combine_chunks().to_batches()[0])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, offsets, data in slices(batch.column(1)):
                wanted = batch.column(2).slice(row, len(offsets) - 1)
                owner = pc.list_parent_indices(wanted).to_numpy().astype(np.uint64)
                if not len(owner):
                    continue
                asked = mix(wanted.flatten().to_numpy().view(np.uint64) + (owner << np.uint64(48)))
                document, key, first, last = anchors(offsets, data)
                there = np.isin(mix(key.view(np.uint64) + (document.astype(np.uint64) << np.uint64(48))), asked)
                document, key, first, last = document[there], key[there], first[there], last[there]
                whole = data.tobytes()
                yield pa.RecordBatch.from_arrays([
                    pa.array(key), pa.array(ids[row + document]), pa.array(first - offsets[document]),
                    pa.array([whole[a:b] for a, b in zip(first.tolist(), (last + WINDOW).tolist())], pa.binary()),
                ], ["key", "id", "at", "piece"])

    return texts.mapInArrow(cut, schema)


def sorted_windows(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(piece, place, class) of every window of ``pieces``; equal windows share a class.

    ``order`` holds, for all suffixes so far in sorted order, the symbol that
    comes before each.  Sorting these symbols, stably, gives the order of the
    suffixes that they begin; only those of the newest column are new.
    """
    lengths = np.array([len(p) for p in pieces])
    width, n = int(lengths.max()), len(pieces)
    text = np.frombuffer(b"".join(p.rjust(width + 1, b"\0") for p in pieces), np.uint8).reshape(n, width + 1)
    symbols = text + np.uint8(1)  # 0 stands for "nothing before"; UTF-8 has no byte 255
    symbols[np.arange(width + 1) < width + 1 - lengths[:, None]] = 0
    order = symbols[:, width].copy()
    owner, size = np.arange(n, dtype=np.int32), np.zeros(n, np.uint8)
    newest = np.ones(n, bool)
    while newest.any():
        by_symbol = np.argsort(order, kind="stable")[np.count_nonzero(order == 0):]
        new = newest[by_symbol]
        parent = by_symbol[new]
        places = n + np.flatnonzero(new)
        total = n + len(by_symbol)
        kept = np.ones(total, bool)
        kept[places] = False
        grown = []
        for old, added in ((order, symbols[owner[parent], width - 1 - size[parent]]), (owner, owner[parent]),
                           (size, size[parent] + np.uint8(1))):
            array = np.empty(total, old.dtype)
            array[kept], array[places] = old, added
            grown.append(array)
        order, owner, size = grown
        newest = ~kept & (order != 0)
    full = size >= WINDOW
    piece, place = owner[full].astype(np.int64), (lengths[owner[full]] - size[full]).astype(np.int64)
    start = piece * (width + 1) + width + 1 - size[full].astype(np.int64)
    flat = np.lib.stride_tricks.sliding_window_view(text.reshape(-1), WINDOW)
    differs = np.ones(len(start), bool)
    for a in range(1, len(start), 1 << 16):
        differs[a:a + (1 << 16)] = (flat[start[a:a + (1 << 16)]] != flat[start[a - 1:a - 1 + len(start[a:a + (1 << 16)])]]).any(axis=1)
    return piece, place, np.cumsum(differs) - 1


def _repeated(key: np.ndarray, ids: np.ndarray, at: np.ndarray, pieces: list[bytes]) -> pa.RecordBatch:
    """(id, start, end) of windows that a smaller id has, for whole groups of equal keys."""
    number: dict[tuple[int, bytes], int] = {}
    distinct = np.array([number.setdefault(k, len(number)) for k in zip(key.tolist(), pieces)])
    texts = [piece for _, piece in number]
    never = np.iinfo(np.int64).max
    least = np.full(len(texts), never)
    np.minimum.at(least, distinct, ids)
    earliest = np.where(np.arange(REACH) <= np.array([len(t) - WINDOW for t in texts])[:, None], least[:, None], never)
    _, group, sizes = np.unique([k for k, _ in number], return_inverse=True, return_counts=True)
    differing = np.flatnonzero(sizes[group] > 1)  # equal pieces alone need no sorting
    if len(differing):
        piece, place, group = sorted_windows([texts[i] for i in differing])
        piece = differing[piece]
        first = np.full(group[-1] + 1, never)
        np.minimum.at(first, group, least[piece])
        earliest[piece, place] = first[group]
    row, place = np.nonzero(earliest[distinct] < ids[:, None])
    opens = np.append(True, (row[1:] != row[:-1]) | (place[1:] != place[:-1] + 1)) if len(row) else np.zeros(0, bool)
    starts = np.flatnonzero(opens)
    ends = np.append(starts[1:], len(row))[:len(starts)] - 1
    return pa.RecordBatch.from_arrays([
        pa.array(ids[row[starts]]), pa.array(at[row[starts]] + place[starts]),
        pa.array(at[row[starts]] + place[ends] + WINDOW)], ["id", "start", "end"])


def repeated_spans(packed: DataFrame) -> DataFrame:
    """(id, start, end) of text in packed pieces that a document of smaller id has."""
    def find(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        rows = rows.take(pa.array(np.argsort(rows["key"].to_numpy(), kind="stable"))).combine_chunks()
        key = rows["key"].to_numpy()
        start = 0
        while start < len(key):
            end = int(np.searchsorted(key, key[min(start + COLLECTION, len(key)) - 1], "right"))
            part = rows.slice(start, end - start)
            yield _repeated(*(part[c].to_numpy() for c in ("key", "id", "at")), part["piece"].to_pylist())
            start = end

    return per_bucket(packed, find, "id long, start long, end long")


def _common_spans(pieces: DataFrame) -> DataFrame:
    """The same for very common anchors: one row per window, joined by its text."""
    places = F.sequence(F.lit(0), F.octet_length("piece") - WINDOW)
    windows = pieces.select("id", "at", "piece", F.explode(places).alias("place")).select(
        "id", (F.col("at") + F.col("place")).alias("start"), F.expr(f"substring(piece, place + 1, {WINDOW})").alias("window"))
    first = windows.groupBy("window").agg(F.min("id").alias("first"))
    return windows.join(first, "window").filter("id > first").select(
        "id", "start", (F.col("start") + WINDOW).alias("end"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, ``removed`` (array of start, end in bytes) and ``kept`` (bytes) per document.

    Strings are judged on the input, not on what is left of it.  Matches don't
    cross documents; repeats within one document stay.  A null text counts as
    an empty one.  Ids must be unique whole numbers.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    buckets = bucket_count(docs)
    shared = staged(shared_anchors(texts), "shared-anchors")

    def with_keys(keys: DataFrame) -> DataFrame:
        return texts.join(keys.groupBy("id").agg(F.collect_list("key").alias("keys")), "id", "left")

    spans = repeated_spans(_pieces(with_keys(shared.filter("NOT common")), lambda rows: pack(
        rows, rows["key"].to_numpy() % buckets, buckets), PACKED))
    if not shared.filter("common").isEmpty():
        spans = spans.union(_common_spans(_pieces(
            with_keys(shared.filter("common")), lambda rows: rows, "key long, id long, at long, piece binary")))
    listed = spans.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            removed, kept = [], []
            for text, found in zip(batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist()):
                runs: list[dict[str, int]] = []
                for start, end in sorted((s["start"], s["end"]) for s in found or ()):
                    if runs and start <= runs[-1]["end"]:
                        runs[-1]["end"] = max(runs[-1]["end"], end)
                    else:
                        runs.append({"start": start, "end": end})
                edges = [0, *(e for r in runs for e in (r["start"], r["end"])), len(text or b"")]
                removed.append(runs)
                kept.append(b"".join((text or b"")[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(removed, kind), pa.array(kept, pa.binary())],
                                             ["id", "removed", "kept"])

    return texts.join(listed, "id", "left").mapInArrow(
        cut, "id long, removed array<struct<start: long, end: long>>, kept binary").withColumnRenamed("id", id_col)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeated passages take from each document."""
    left = remove_repeats(corpus_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return left.select("doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
