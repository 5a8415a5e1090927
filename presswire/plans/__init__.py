"""Runnable jobs: each takes ``(spark, data_dir)`` and returns one DataFrame.

``data_dir`` is a folder of Parquet tables (``feed_items.parquet``,
``article_facts.parquet``, ...).  Jobs that write stage datasets, report
tables, snapshots or stream checkpoints do so in a fresh folder under the
session's ``spark.checkpoint.dir``, and return what they read back.
"""
