"""Handing every message to a sink exactly once, with state that stays small.

Brokers deliver some messages again, most at once and a few weeks later.
Ids that arrived lately are kept in the stream's state and expire there.  All ids
are also written to files in folders by publish day.  A message old enough that
its id may have expired is looked up in the folder of its own day, so no
batch reads the whole history, and no message is dropped for coming late.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswire.sources.daystore import DayStore

#: How long an id stays in the stream's state after it arrived.
MEMORY_HOURS = 24


def unseen(batch: DataFrame, seen: DayStore, batch_id: int, memory_hours: int) -> DataFrame:
    """The messages of ``batch`` that no earlier batch had."""
    age = F.unix_timestamp("arrived") - F.unix_timestamp("publish_time")
    # Half the time leaves room for clocks that differ.
    forgotten = batch.filter(F.coalesce(age > memory_hours * 1800, F.lit(True)))
    days = forgotten.select(F.to_date("publish_time").alias("day"))
    known = seen.of_days(days).filter(F.col("batch_id") != batch_id).select("message_id")
    return batch.join(known, "message_id", "left_anti").drop("arrived")


def write_each_once(messages: DataFrame, checkpoint: str, write: Callable[[DataFrame, int], None],
                    memory_hours: int = MEMORY_HOURS) -> None:
    """Call ``write(batch, batch_id)`` until all available messages were written once.

    ``messages`` is a stream with ``message_id`` and ``publish_time``; copies of
    a message agree in both, or else arrive within ``memory_hours``.  ``write``
    must replace what the same ``batch_id`` wrote before, since a batch that was
    cut short runs again.  The ids are kept below ``checkpoint``.
    """
    seen = DayStore(messages.sparkSession, f"{checkpoint}/message_ids", "message_id string")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        if batch_id > 0 and batch.isEmpty():  # such batches only expire state
            return
        fresh = unseen(batch, seen, batch_id, memory_hours).persist()
        write(fresh, batch_id)
        seen.write(fresh.select("message_id", F.to_date("publish_time").alias("day")), batch_id)
        fresh.unpersist()
        batch.unpersist()

    # By time of arrival nothing is ever late, so the watermark only expires ids.
    recent = (messages.withColumn("arrived", F.current_timestamp()).withWatermark("arrived", f"{memory_hours} hours")
              .dropDuplicatesWithinWatermark(["message_id"]))
    run_available(recent.writeStream.foreachBatch(sink), checkpoint)


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Idempotent batch write: a replayed batch id overwrites its own folder.

    Columns of ``partition_by`` name subfolders and stay in the files too,
    since a folder name can't hold an empty text.
    """
    folders = {f"{c}_folder": F.col(c) for c in partition_by}
    df.withColumns(folders).write.mode("overwrite").partitionBy(*folders).parquet(f"{root}/batch_id={batch_id}")


def run_available(query_writer, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
