"""Distributed reading of paged feed APIs with an injected fetch function.

Pages are requested on executors: each round asks every still-open feed
for its next block of pages through ``mapInPandas``, appends the answers to
a landing folder and finds, per feed, the first page that is empty or
failed.  Only that one-row-per-feed summary reaches the Spark driver;
bodies go straight to storage.  Rounds double in size, so a chain of n
pages needs about log2(n) rounds.

``fetch(feed, page)`` returns ``(status, body)``.  It must be picklable (a
module-level function or an object) because it runs in executor Python
workers.  A 429 answer is retried after ``wait_seconds``, at most
``max_retries`` times; then the page counts as failed.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswire.sources.feeds import parse_pages

Fetch = Callable[[str, int], tuple[int, "str | None"]]
LANDED_SCHEMA = "feed string, page int, status int, attempts int, body string"


def _fetcher(fetch: Fetch, max_retries: int, wait_seconds: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for feed, page in zip(batch["feed"], batch["page"]):
                attempts = 0
                while True:
                    attempts += 1
                    status, body = fetch(str(feed), int(page))
                    if status != 429 or attempts > max_retries:
                        break
                    time.sleep(wait_seconds)
                rows.append((feed, int(page), int(status), attempts, body))
            yield pd.DataFrame(rows, columns=["feed", "page", "status", "attempts", "body"])
    return run


def _stops(landed: DataFrame) -> DataFrame:
    """Per feed, the first page whose answer is not a page with results, its status and whether it could be read."""
    parsed = parse_pages(landed)
    ends = (F.col("status") != 200) | (F.coalesce(F.size("results"), F.lit(0)) <= 0)
    return parsed.filter(ends).groupBy("feed").agg(F.min(F.struct("page", "status", "valid_json")).alias("stop"))


def read_paged_feed(spark: SparkSession, feeds: Sequence[str], fetch: Fetch, landing: str,
                    first_round: int = 4, max_pages: int = 1_000_000, max_retries: int = 5,
                    wait_seconds: float = 5.0) -> DataFrame:
    """Fetch pages 1, 2, ... of each feed until its first empty or missing page.

    Returns the landed pages before each feed's stop, as
    ``(feed, page, status, attempts, body)``; everything fetched is kept in
    ``landing``.  A damaged page, a server error, or a rate limit that outlasts the retries,
    raises an error naming feed and page.  A feed that never stops within ``max_pages`` raises.
    """
    start = {f: 1 for f in feeds}
    stop: dict[str, int] = {}
    size = first_round
    fetch_pages = _fetcher(fetch, max_retries, wait_seconds)
    while len(stop) < len(start):
        open_feeds = [f for f in start if f not in stop]
        if any(start[f] > max_pages for f in open_feeds):
            raise RuntimeError(f"feeds did not end within {max_pages} pages: {open_feeds}")
        wanted = spark.createDataFrame([(f, start[f]) for f in open_feeds], "feed string, first int").select(
            "feed", F.explode(F.sequence(F.col("first"), F.col("first") + size - 1)).alias("page")
        ).repartition(max(1, min(len(open_feeds) * size, 64)))
        wanted.mapInPandas(fetch_pages, LANDED_SCHEMA).write.mode("append").parquet(landing)
        round_pages = spark.read.parquet(landing).filter(F.col("feed").isin(*open_feeds))
        for row in _stops(round_pages).collect():
            if row.stop.status not in (200, 404):
                raise RuntimeError(f"feed {row.feed} failed on page {row.stop.page} with status {row.stop.status}")
            if row.stop.status == 200 and not row.stop.valid_json:
                raise RuntimeError(f"feed {row.feed} sent a damaged page {row.stop.page}")
            stop[row.feed] = row.stop.page
        for f in open_feeds:
            start[f] += size
        size *= 2
    landed = spark.read.parquet(landing)
    stops = spark.createDataFrame(list(stop.items()), "feed string, stop_page int")
    return landed.join(F.broadcast(stops), "feed").filter(F.col("page") < F.col("stop_page")).select(
        "feed", "page", "status", "attempts", "body"
    )
