"""Shuffling many small rows as few packed ones.

A task packs its rows by hash bucket into compressed Arrow blobs, one per
batch and bucket.  All blobs of a bucket meet in one task, which works on
them as one table.  The number of buckets follows the session's shuffle
partitions, which are sized to the data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PACKED = "bucket int, packed binary"


def bucket_count(df: DataFrame) -> int:
    return 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def pack(rows: pa.RecordBatch, bucket: np.ndarray, buckets: int) -> pa.RecordBatch:
    """``rows`` as (bucket, packed): one compressed blob per bucket."""
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    rows = rows.take(pa.array(order))
    used = np.flatnonzero(np.diff(cuts)).tolist()
    blobs = []
    for b in used:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_batch(rows.slice(cuts[b], cuts[b + 1] - cuts[b]))
        blobs.append(sink.getvalue().to_pybytes())
    return pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(blobs, pa.binary())], ["bucket", "packed"])


def per_bucket(packed: DataFrame, work: Callable[[pa.Table], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Run ``work`` on the unpacked rows of each bucket."""
    def unpack(blobs: list[bytes]) -> pa.Table:
        return pa.concat_tables([pa.ipc.open_stream(blob).read_all() for blob in blobs])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held = None, []
        for batch in batches:
            for bucket, blob in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if bucket != at and held:
                    yield from work(unpack(held))
                    held = []
                at = bucket
                held.append(blob)
        if held:
            yield from work(unpack(held))

    return packed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, schema)
