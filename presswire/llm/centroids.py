"""K-means in exact integers, with most centroids ruled out by a few coordinates.

Vectors are scaled to integers, so sums and distances don't depend on the
order in which tasks finish.  Each vector is stored with its leading coordinates
in the axes of largest variance, and the length of what those leave out.
The squared distance of the leading coordinates plus the squared difference of the
leftover lengths never exceeds the true squared distance.  In every round a
vector is compared in integers with the centroid of the lowest bound, and then only
with those whose bound isn't above that distance.

A round reads the stored vectors once and returns one row of sums for each
cluster.  The centroids are the only thing sent to the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructType

from presswire.llm.inputs import corpus_table, staged

LEADING = 8
#: Larger components count as this, so that a squared distance fits a long.
LARGEST = (1 << 27) - 1
#: Rounding in a bound, as a share of the squared lengths that it is made of.
ROUNDING = 1e-9
BATCH_ROWS = 8192


def integer_vectors(vectors: DataFrame, size: int, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector): ``floor(scale * x)`` of vectors with ``size`` finite components."""
    doubles = F.col(vector_col).cast("array<double>")
    usable = (F.size("x") == size) & F.forall("x", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.transform("x", lambda x: F.greatest(F.least(F.floor(x * scale), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    return vectors.select(F.col(id_col).alias("id"), doubles.alias("x")).filter(usable).select("id", whole.alias("vector"))


def leading_axes(vectors: DataFrame, n_axes: int) -> np.ndarray:
    """The ``n_axes`` orthogonal directions of largest variance, as columns."""
    model = PCA(k=n_axes, inputCol="v", outputCol="p").fit(vectors.select(array_to_vector(F.col("vector").cast("array<double>")).alias("v")))
    axes, _ = np.linalg.qr(model.pc.toArray())
    return axes


def rotated(vectors: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Leading coordinates, and the length of what they leave out."""
    leading = vectors @ axes
    return leading, np.linalg.norm(vectors - leading @ axes.T, axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (b.slice(at, BATCH_ROWS) for b in batches for at in range(0, b.num_rows, BATCH_ROWS))


def with_rotated(vectors: DataFrame, axes: np.ndarray) -> DataFrame:
    """Add ``leading`` and ``left_out`` to each vector."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            leading, left_out = rotated(_matrix(batch["vector"]).astype(float), axes)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(leading.ravel()), axes.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists, pa.array(left_out)], [*batch.schema.names, "leading", "left_out"])

    schema = StructType([*vectors.schema.fields]).add("leading", ArrayType(DoubleType())).add("left_out", DoubleType())
    return vectors.mapInArrow(run, schema)


def nearest_centroids(vectors: np.ndarray, leading: np.ndarray, left_out: np.ndarray, centroids: np.ndarray,
                      axes: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Number of each vector's nearest centroid (ties: the smaller), its squared distance, and distances computed."""
    c_leading, c_left_out = rotated(centroids.astype(float), axes)
    lengths = (leading ** 2).sum(1) + left_out ** 2
    c_lengths = (c_leading ** 2).sum(1) + c_left_out ** 2
    bounds = np.empty((len(vectors), len(centroids)))
    for c in range(len(centroids)):
        bounds[:, c] = ((leading - c_leading[c]) ** 2).sum(1) + (left_out - c_left_out[c]) ** 2
        bounds[:, c] -= ROUNDING * (lengths + c_lengths[c])
    exact = np.full(bounds.shape, np.iinfo(np.int64).max)

    def compute(rows: np.ndarray, which: np.ndarray) -> None:
        apart = vectors[rows] - centroids[which]
        exact[rows, which] = np.einsum("ij,ij->i", apart, apart)

    every, likely = np.arange(len(vectors)), bounds.argmin(1)
    compute(every, likely)
    open_pairs = bounds <= exact[every, likely][:, None]
    open_pairs[every, likely] = False
    compute(*np.nonzero(open_pairs))
    best = exact.argmin(1)
    return best, exact[every, best], len(every) + int(open_pairs.sum())


def assign(stored: DataFrame, centroids: np.ndarray, axes: np.ndarray) -> DataFrame:
    """(id, cluster, distance) of each stored vector."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            best, distance, _ = nearest_centroids(
                _matrix(batch["vector"]).astype(np.int64), _matrix(batch["leading"]), batch["left_out"].to_numpy(), centroids, axes)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(best, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"])

    schema = StructType([stored.schema["id"]]).add("cluster", IntegerType()).add("distance", LongType())
    return stored.mapInArrow(run, schema)


def moved(stored: DataFrame, centroids: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Centroids after one round: the floored mean of their vectors; those without any stay."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for batch in _parts(batches):
            vectors = _matrix(batch["vector"]).astype(np.int64)
            best, _, _ = nearest_centroids(vectors, _matrix(batch["leading"]), batch["left_out"].to_numpy(), centroids, axes)
            np.add.at(sums, best, vectors)
            counts += np.bincount(best, minlength=len(centroids))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(centroids)), pa.int32()), pa.array(counts), pa.array(sums.tolist(), pa.list_(pa.int64()))],
                                         ["cluster", "n", "sums"])

    parts = stored.mapInArrow(run, "cluster int, n bigint, sums array<bigint>").filter("n > 0")
    # Whole numbers of 38 digits hold the sums of any number of vectors.
    total = [F.sum(F.col("sums")[i].cast("decimal(20,0)")).alias(f"s{i}") for i in range(centroids.shape[1])]
    after = centroids.copy()
    for row in parts.groupBy("cluster").agg(F.sum("n").alias("n"), *total).collect():
        after[row.cluster] = [int(row[f"s{i}"]) // row.n for i in range(centroids.shape[1])]
    return after


def cluster_vectors(vectors: DataFrame, n_clusters: int, rounds: int = 10, size: int = 64, scale: int = 1024, seed: int = 3,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Cluster vectors by squared Euclidean distance of their scaled, floored components.

    The first centroids are the vectors whose hashed ids (with ``seed``) are
    smallest, so a rerun gives the same clusters.  Returns the id,
    ``cluster``, ``distance`` (squared) and ``centroid``, the final one.

    Vectors that are null, hold a null or non-finite component or don't have
    ``size`` components are left out.  Components whose scaled value is beyond
    ``LARGEST`` count as that.  Repeated rows each count and are each returned.
    With fewer vectors than ``n_clusters`` each starts a cluster of its own.
    An empty table gives an empty result.  Other columns are ignored.
    """
    whole = staged(integer_vectors(vectors, size, scale, id_col, vector_col), "integer-vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256).asc_nulls_last()
    centroids = np.array([r.vector for r in whole.orderBy(order, "vector").limit(n_clusters).collect()], np.int64).reshape(-1, size)
    axes = leading_axes(whole, min(LEADING, size)) if len(centroids) > 1 else np.eye(size)[:, :LEADING]
    stored = staged(with_rotated(whole, axes), "rotated-vectors")
    for _ in range(rounds):
        before, centroids = centroids, moved(stored, centroids, axes) if len(centroids) else centroids
        if (before == centroids).all():
            break  # later rounds would change nothing either
    final = F.get(F.lit(centroids.tolist()) if len(centroids) else F.array().cast("array<array<bigint>>"), F.col("cluster"))
    return assign(stored, centroids, axes).select(F.col("id").alias(id_col), "cluster", "distance", final.alias("centroid"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of the embeddings, with how far their vectors lie from the centroids."""
    found = staged(cluster_vectors(corpus_table(spark, data_dir, "embeddings"), 8), "embedding-clusters")
    largest = (1 << 63) - 1  # reached only by components in the millions
    inertias = {r.cluster: min(int(r.inertia), largest) for r in found.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(20,0)")).alias("inertia")).collect()}
    of_cluster = F.lit([inertias.get(c, 0) for c in range(8)])
    return found.select(
        "vec_id", "cluster", "distance", F.get(of_cluster, F.col("cluster")).cast("long").alias("cluster_inertia"),
        F.lit(min(sum(inertias.values()), largest)).cast("long").alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))
