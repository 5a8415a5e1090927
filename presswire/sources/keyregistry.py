"""Stable 64-bit keys for texts such as urls, without collisions.

A key is a hash of its text, so it is the same in every table and run.  Hashes
can collide, so the keys given out are stored.  A text whose hash is taken by
another gets its next hash, and keeps that from then on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presswire.operators.joins import possible_matches, without_known
from presswire.session import new_run_dir
from presswire.sources.tables import has_files


def text_hash(name: Column, attempt: int) -> Column:
    """The hash of a text that is tried as its key the ``attempt``-th time."""
    return F.xxhash64(name, F.lit(attempt)) if attempt else F.xxhash64(name)


class KeyRegistry:
    """The keys given out so far, as (name, key) rows below ``root``."""

    def __init__(self, spark: SparkSession, root: str, hashed: Callable[[Column, int], Column] = text_hash):
        self.spark, self.root, self.hashed = spark, root, hashed

    def keys(self) -> DataFrame:
        """All names and their keys."""
        if not has_files(self.spark, self.root):
            return self.spark.createDataFrame([], "name string, key bigint")
        return self.spark.read.schema("name string, key bigint").parquet(self.root)

    def register(self, names: DataFrame) -> DataFrame:
        """Give each new text in ``names.name`` a key; returns the keys of all of them.

        One run writes at a time.  If it is cut short, the keys stored by then stay valid.
        """
        path = new_run_dir(self.spark, "new-names")
        names.filter("name IS NOT NULL").select("name").distinct().write.parquet(path)
        wanted = self.spark.read.schema("name string").parquet(path)
        left, attempt = without_known(wanted, self.keys(), ["name"]), 0
        while not left.isEmpty():
            tried = left.withColumn("key", self.hashed(F.col("name"), attempt).cast("bigint")).groupBy("key").agg(F.min("name").alias("name"))
            without_known(tried, self.keys(), ["key"]).select("name", "key").write.mode("append").parquet(self.root)
            left, attempt = without_known(wanted, self.keys(), ["name"]), attempt + 1
        return wanted.join(possible_matches(self.keys(), wanted, ["name"]), "name")
