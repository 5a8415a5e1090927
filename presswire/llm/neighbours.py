"""Exact nearest neighbours by a block join of quantised vectors.

Queries and candidates are dealt into blocks, and each pair of blocks is one
task.  There a product of int8 tiles gives all cosines at once, with a bound
on the quantisation error.  A pair survives if its highest possible cosine
reaches the k-th best that its query is sure of.  Only survivors are computed
again from the original vectors in double precision.  Each block pair returns
k candidates per query, and these short lists are merged at the end.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presswire.llm.inputs import corpus_table

QUERY_BLOCK = 8192
CANDIDATE_BLOCK = 4096
TILE = 1024


def usable(vector: str):
    """Whether a vector is non-null, finite throughout and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(len(column), -1)


def _quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes and scales of the unit vectors, and the length of each error."""
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    unit = vectors / largest
    unit /= np.sqrt((unit * unit).sum(axis=1, keepdims=True))
    scale = np.abs(unit).max(axis=1, keepdims=True) / 127
    codes = np.rint(unit / scale).astype(np.int8)
    return codes, scale[:, 0], np.sqrt(((unit - codes * scale) ** 2).sum(axis=1))


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row-wise cosine in double precision; equal pairs give equal results."""
    return (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))


def first_of_equals(ids: np.ndarray, vectors: np.ndarray, n: int) -> np.ndarray:
    """Rows that are among the ``n`` smallest ids of those with their very vector."""
    _, same = np.unique(np.ascontiguousarray(vectors).view(f"V{vectors.shape[1] * vectors.itemsize}").ravel(), return_inverse=True)
    order = np.lexsort((ids, same))
    starts = np.flatnonzero(np.diff(same[order], prepend=-1))
    place = np.arange(len(ids)) - np.repeat(starts, np.diff(np.append(starts, len(ids))))
    return np.sort(order[place < n])


def block_neighbours(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                     k: int) -> list[tuple[int, int, float]]:
    """The k nearest rows of one block for each query: (query, id, cosine).

    Tiles are visited in turn.  A heap per query holds its best so far, and
    its worst member is the bar for the next tile.  Of equal vectors only the
    k + 1 smallest ids can be among a query's nearest, itself left out.
    """
    ahead = first_of_equals(ids, vectors, k + 1)
    ids, vectors = ids[ahead], vectors[ahead]
    # Sums of int8 products are whole numbers; a float holds them exactly up to 2**24.
    kind = np.float32 if queries.shape[1] * 127 * 127 < 1 << 24 else np.float64
    q_codes, q_scale, q_error = _quantised(queries)
    codes, scale, error = _quantised(vectors)
    heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    bar = np.full(len(query_ids), -np.inf)
    for q in range(0, len(query_ids), TILE):
        rows = slice(q, q + TILE)
        left = q_codes[rows].astype(kind)
        for c in range(0, len(ids), TILE):
            part = slice(c, c + TILE)
            near = (left @ codes[part].T.astype(kind)) * q_scale[rows, None] * scale[part]
            slack = q_error[rows, None] * (1 + error[part]) + error[part] + 1e-6
            near[query_ids[rows, None] == ids[part]] = -np.inf
            sure = near - slack
            if sure.shape[1] > k:
                bar[rows] = np.maximum(bar[rows], np.partition(sure, -k, axis=1)[:, -k])
            i, j = np.nonzero((near + slack >= bar[rows, None]) & (near > -np.inf))
            for at in range(0, len(i), 1 << 16):
                qi, cj = i[at:at + (1 << 16)] + q, j[at:at + (1 << 16)] + c
                for query, score, other in zip(qi.tolist(), cosines(queries[qi], vectors[cj]).tolist(), ids[cj].tolist()):
                    heap = heaps[query]
                    if len(heap) < k:
                        heapq.heappush(heap, (score, -other))
                    elif (score, -other) > heap[0]:
                        heapq.heapreplace(heap, (score, -other))
            bar[rows] = np.maximum(bar[rows], [h[0][0] - 1e-9 if len(h) == k else -np.inf for h in heaps[rows]])
    return [(int(query), -other, score) for query, heap in zip(query_ids, heaps) for score, other in heap]


def nearest(queries: DataFrame, candidates: DataFrame, k: int, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """Each query's ``k`` candidates of largest cosine, itself left out.

    Returns ``query_id``, ``rank`` (from 1), the candidate's id and ``score``.
    Ties go to the smaller id.  Vectors that are null, zero, or hold a null or
    non-finite component take no part; vectors of different lengths don't meet.
    A query with fewer candidates gets all of them.  Ids are whole numbers.
    """
    def blocks(df: DataFrame, size: int) -> tuple[DataFrame, int]:
        good = df.filter(usable(vector_col)).select(
            F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.size(vector_col).alias("length"))
        return good, -(-good.count() // size) or 1

    asked, n_asked = blocks(queries, QUERY_BLOCK)
    given, n_given = blocks(candidates, CANDIDATE_BLOCK)

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def own(n: int):
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    left = asked.withColumn("q", own(n_asked)).withColumn("c", every(n_given))
    right = given.withColumn("c", own(n_given)).withColumn("q", every(n_asked))

    def join(a: pa.Table, b: pa.Table) -> pa.Table:
        found = block_neighbours(a["id"].to_numpy(), _matrix(a["vector"]), b["id"].to_numpy(), _matrix(b["vector"]), k
                                 ) if len(a) and len(b) else []
        query, other, score = zip(*found) if found else ((), (), ())
        return pa.table({"query_id": pa.array(query, pa.int64()), "id": pa.array(other, pa.int64()),
                         "score": pa.array(score, pa.float64())})

    pairs = left.groupBy("q", "c", "length").cogroup(right.groupBy("q", "c", "length")).applyInArrow(
        join, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (pairs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, among all others."""
    vectors = corpus_table(spark, data_dir, "embeddings")
    return nearest(vectors.filter("vec_id % 50 = 0"), vectors, 5)
