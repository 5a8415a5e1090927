"""Loading staged JSON or CSV feed files into a staging table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from presswire.sources import feeds
from presswire.sources.tables import Warehouse


def load_staging(spark: SparkSession, path: str, fmt: str, schema: StructType,
                 warehouse_root: str, name: str = "feed_staging") -> DataFrame:
    """Read files with an explicit schema and overwrite the staging table."""
    rows = feeds.read_staged(spark, path, fmt, schema)
    return Warehouse(spark, warehouse_root).overwrite(rows, name).select(*schema.fieldNames())
