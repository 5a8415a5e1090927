"""Shared helpers for jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from presswire.session import use_utc
from presswire.sources.tables import read_table

AS_OF = "2025-02-28"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan an input table with the session pinned to UTC."""
    use_utc(spark)
    return read_table(spark, data_dir, name)
