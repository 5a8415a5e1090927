"""presswire: news-feed analytics on Apache Spark.

The package turns landed news-feed data (API pages, raw items, a message
stream and a small star schema) into cleaned stage datasets, enriched
articles, warehouse loads, trend reports, models and snapshots.  Every job
is a DataFrame plan: Catalyst chooses the physical strategy, and nothing
article-level is collected to the Spark driver.

Layout:

* ``functions``: column expressions (parsing, rules, tokens, keys).
* ``sources``: readers and writers for tables, feeds and staged files.
* ``operators``: DataFrame-to-DataFrame building blocks.
* ``streaming``: Structured Streaming jobs over the message stream.
* ``plans``: runnable jobs of ``(spark, data_dir)`` that read the input
  tables and return one result DataFrame each.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
