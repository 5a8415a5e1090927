"""Vectorised access to the UTF-8 bytes and words of an Arrow text column.

Everything here works on the column's own buffer, a slice at a time, so
memory follows the slice and not the batch.  A document longer than a slice
makes a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, offsets, bytes) for runs of rows of about ``limit`` bytes.

    ``offsets`` has one more entry than the run has rows and starts at 0.
    A null text has no bytes.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, raw_offsets, raw = column.buffers()
    kind = np.int64 if wide else np.int32
    ends = np.frombuffer(raw_offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(ends, ends[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, ends[first:last + 1] - ends[first], data[ends[first]:ends[last]]
        first = last


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, at least ``n`` of them."""
    global _powers, _inverses
    if len(_powers) < n:
        with np.errstate(over="ignore"):
            steps = np.full(n, _BASE, np.uint64)
            steps[0] = 1
            _powers = np.cumprod(steps, dtype=np.uint64)
            steps[1:] = pow(_BASE, -1, 1 << 64)
            _inverses = np.cumprod(steps, dtype=np.uint64)
    return _powers, _inverses


def word_spans(is_word: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of maximal runs of word bytes; none crosses a document."""
    before = np.empty_like(is_word)
    before[:1] = False
    before[1:] = is_word[:-1]
    edges = offsets[:-1][offsets[:-1] < len(is_word)]
    before[edges] = False
    starts = np.flatnonzero(is_word & ~before)
    stops = ~is_word
    stops[edges] = True
    cuts = np.append(np.flatnonzero(stops), len(is_word))
    return starts, cuts[np.searchsorted(cuts, starts, "right")]


def running_hash(data: np.ndarray) -> np.ndarray:
    """Prefix sums of ``data`` from which ``span_hashes`` reads any span's hash."""
    powers, _ = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers[:len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span; equal bytes hash equally anywhere."""
    _, inverses = _power_tables(len(sums))
    return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))
