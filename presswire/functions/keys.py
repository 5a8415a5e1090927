"""Repeatable keys and placeholder values derived from natural keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _hex_bits(digest: Column, start: int) -> Column:
    """Fifteen hex digits of a digest, from 1-based ``start``, as a BIGINT."""
    return F.conv(F.substring(digest, start, 15), 16, 10).cast("bigint")


def placeholder_metric(natural_key: Column, modulus: int, salt: str) -> Column:
    """A value in ``0..modulus-1`` that is a function of the key alone.

    Used to fill engagement metrics in test loads.  NULL keys give NULL.
    """
    digest = F.md5(F.concat(F.lit(salt), natural_key))
    return F.when(natural_key.isNotNull(), F.pmod(_hex_bits(digest, 1), F.lit(modulus)))
