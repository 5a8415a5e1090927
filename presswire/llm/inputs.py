"""Input tables and stage files of the training-data operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from presswire.llm.textbytes import SLICE_BYTES, slices
from presswire.session import new_run_dir, use_utc
from presswire.sources.tables import read_table


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet`` whole."""
    use_utc(spark)
    return read_table(spark, data_dir, name)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and return a scan of the files.

    Later steps read the same rows however often they run, and a lost
    executor costs a re-read, not a recomputation.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_text_results(docs: DataFrame, text_col: str, added: dict[str, str],
                      start: Callable[[], Callable[[pa.Array], Sequence[pa.Array]]]) -> DataFrame:
    """``docs`` with columns computed from its texts, a few megabytes at a time.

    ``added`` maps each new column to its type.  ``start`` runs once per task
    and returns the function from texts to the new columns.  Columns of
    ``docs`` named like a new one are replaced.
    """
    new = {name.lower() for name in added}
    kept = [f for f in docs.schema.fields if f.name.lower() not in new or f.name == text_col]
    clash = text_col.lower() in new
    rows = docs.select([F.col(f"`{f.name}`") for f in kept])
    place = [f.name for f in kept].index(text_col)
    fields = [f for i, f in enumerate(kept) if not (clash and i == place)]
    schema = StructType(fields + [StructField(name, DataType.fromDDL(kind)) for name, kind in added.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for first, offsets, _ in slices(batch.column(place), 4 * SLICE_BYTES):
                part = batch.slice(first, len(offsets) - 1)
                old = [c for i, c in enumerate(part.columns) if not (clash and i == place)]
                yield pa.RecordBatch.from_arrays([*old, *work(part.column(place))], schema.names)

    return rows.mapInArrow(run, schema)
