"""One row per key, chosen by an order, with map-side combining.

``groupBy(key).agg(min(struct(order..., payload...)))`` keeps one
candidate per key in each task before the shuffle, so a key that holds a
third of all rows is reduced where it lies instead of being sent whole to
one task (which a ``row_number`` window would do).  The struct carries the
full row, so the survivor is always a real input row, and the choice is
deterministic, so a retried task picks the same row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                  columns: Sequence[str] | None = None) -> DataFrame:
    """The row with the smallest ``order_by`` tuple for each ``keys`` value.

    Ties on ``order_by`` fall to the smallest remaining column values.
    NULL keys form one group, as in SQL GROUP BY.
    """
    keep = [c for c in (columns or df.columns) if c not in keys]
    ordered = [F.col(c).alias(f"__o{i}") for i, c in enumerate(order_by)]
    best = F.min(F.struct(*ordered, *[F.col(c) for c in keep])).alias("__best")
    return df.groupBy(*keys).agg(best).select(
        *keys, *[F.col(f"__best.{c}").alias(c) for c in keep]
    )


def one_per_key(df: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """Any one whole row per key (deterministically the smallest)."""
    return first_per_key(df, keys, [], columns)


def first_landed(items: DataFrame, keys: Sequence[str] = ("feed", "id"),
                 columns: Sequence[str] | None = None) -> DataFrame:
    """Earliest landed copy per key: ``landed_at``, then page, then position."""
    return first_per_key(items, list(keys), ["landed_at", "page", "pos"], columns)
