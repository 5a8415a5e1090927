"""Joins against dimension-sized tables, broadcast only behind a size check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimensions above this many rows are joined with a shuffle instead.
DEFAULT_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(small: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``small`` for broadcast when it provably holds at most ``max_rows``.

    The check reads at most ``max_rows + 1`` rows of the (small) side.  A
    larger side is returned unmarked, so the join falls back to a shuffle
    and AQE may still broadcast it if runtime statistics allow.
    """
    n = small.limit(max_rows + 1).count()
    return F.broadcast(small) if n <= max_rows else small


def possible_matches(known: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``known`` that may have the ``keys`` of a row of ``new``.

    ``known`` may be far larger than ``new``.  It is narrowed where it lies, by the
    hashes of the new keys, so that a join only shuffles what may match.  The
    keys must have the same types on both sides.
    """
    hashes = bounded_broadcast(new.select(F.xxhash64(*keys).alias("__hash")).distinct())
    return known.withColumn("__hash", F.xxhash64(*keys)).join(hashes, "__hash", "left_semi").drop("__hash")


def without_known(new: DataFrame, known: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``new`` whose ``keys`` aren't in ``known``.  It is read twice and should be stored."""
    return new.join(possible_matches(known.select(*keys), new, keys), list(keys), "left_anti")
