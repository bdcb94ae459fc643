"""Exact nearest-centroid clustering with progressive search in Walsh-Hadamard space.

The Walsh-Hadamard transform of 64 integers is 64 integers, and the squared
distance of two transforms is exactly 64 times that of the vectors. Summed from
the coarse coefficients, those with few sign changes, to the fine ones, a
distance only grows. So a centroid whose sum over the first coefficients already
exceeds the whole distance to another one is strictly worse and drops out; the
rest are summed over all 64. The result is that of a full search, ties included.

A clustering round is one pass over the vectors. Each task sums up its vectors
by cluster, so what is shuffled and what reaches the driver is one sum for each
cluster and coefficient, however many vectors there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root

SIZE, CLUSTERS, ROUNDS = 64, 40, 5
#: Vector components count in steps of 1 / SCALE.
SCALE = 256
#: Components beyond this count as this, so that 64 times a squared distance fits 64 bits.
MOST = 1 << 24
#: Coefficients after which centroids drop out.
STAGES = (8, 16, 32, 64)
#: Vectors that are compared together.
_TOGETHER = 4096


def transform() -> np.ndarray:
    """The Walsh-Hadamard matrix of 64 rows, from the row without a sign change to that with 63."""
    rows = np.array([[1]])
    while len(rows) < SIZE:
        rows = np.block([[rows, rows], [rows, -rows]])
    return rows[np.argsort((np.diff(rows) != 0).sum(1))]


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``vectors`` the number of its nearest centroid, the smaller one of equals, and 64 times the squared distance; both sides transformed."""
    def distance(a: int, b: int, rows, columns):
        return ((vectors[rows, a:b] - centroids[columns, a:b]) ** 2).sum(-1)

    every = np.arange(len(vectors))
    coarse = distance(0, STAGES[0], every[:, None], np.arange(len(centroids))[None])
    guess = coarse.argmin(1)
    most = coarse[every, guess] + distance(STAGES[0], SIZE, every, guess)
    rows, columns = np.nonzero(coarse <= most[:, None])
    sums = coarse[rows, columns]
    for a, b in zip(STAGES, STAGES[1:]):
        sums = sums + distance(a, b, rows, columns)
        left = sums <= most[rows]
        rows, columns, sums = rows[left], columns[left], sums[left]
    first = np.searchsorted(rows, every)
    least = np.minimum.reduceat(sums, first)
    best = np.flatnonzero(sums == least[rows])  # by row, then by number of the centroid
    return columns[best[np.searchsorted(rows[best], every)]], least


def _blocks(batches: Iterator[pa.RecordBatch], matrix: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, _TOGETHER):
            part = batch.slice(at, _TOGETHER)
            vectors = part.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, SIZE)
            yield part.column(0), (vectors.astype(float) @ matrix).astype(np.int64)  # whole numbers below 2 ** 53, so exact


def _summed(centroids: np.ndarray, matrix: np.ndarray):
    """Per cluster of a task's vectors: their number and the sum of their transforms."""
    def run(batches):
        count, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for _, vectors in _blocks(batches, matrix):
            cluster, _ = nearest(vectors, centroids)
            count += np.bincount(cluster, minlength=len(centroids))
            np.add.at(sums, cluster, vectors)
        full = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(full, SIZE), pa.int32()), pa.array(np.tile(np.arange(SIZE), len(full)), pa.int32()), pa.array(sums[full].ravel()), pa.array(np.repeat(count[full], SIZE))],
            ["cluster", "place", "total", "n"])
    return run


def _assigned(centroids: np.ndarray, matrix: np.ndarray):
    def run(batches):
        for ids, vectors in _blocks(batches, matrix):
            cluster, far = nearest(vectors, centroids)
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(far // SIZE)], ["vec_id", "cluster", "distance"])
    return run


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS) -> DataFrame:
    """Clusters the rows of ``vectors`` (``vec_id``, ``embedding``) and returns one row for each that it keeps.

    Kept are embeddings of exactly 64 components, none null, NaN or infinite.
    Component x becomes the integer floor(256 * x), at most ``MOST`` either way.
    The first centroids are the ``clusters`` vectors, or as many as there are,
    with the smallest SHA-256 of ``2:<vec_id>`` in hexadecimal; of equal ids, the
    smaller vectors. Each round assigns every vector to the nearest centroid, the
    smaller number if equally near, and moves each centroid that has vectors to
    the floor of their mean. Then vectors are assigned once more.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia``
    and ``inertia`` (distances summed over the cluster and over all; null beyond
    64 bits) and ``centroid_sha256`` (of the centroid's components as decimal
    integers joined by commas). Repeated rows stay. Without a vector to keep,
    the result is empty. Other columns are ignored.
    """
    checkpoint_root(vectors.sparkSession)
    usable = "size(embedding) = 64 and forall(embedding, x -> x is not null and abs(double(x)) < double('infinity'))"
    kept = (vectors.where(usable).select(F.col("vec_id").cast("bigint").alias("vec_id"), F.expr(
        f"transform(embedding, x -> int(greatest({-MOST}D, least({MOST}D, floor(double(x) * {SCALE}D)))))").alias("vector")).checkpoint())
    start = kept.orderBy(F.sha2(F.concat(F.lit("2:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256), "vector").limit(clusters).collect()
    if not start:
        return kept.selectExpr("vec_id", "0 as cluster", "0L as distance", "0L as cluster_inertia", "0L as inertia", "'' as centroid_sha256")
    centroids, matrix = np.array([r.vector for r in start], np.int64), transform().T
    for _ in range(rounds):
        sums = (kept.mapInArrow(_summed(centroids @ matrix, matrix), "cluster int, place int, total bigint, n bigint")
                .groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).collect())
        totals, n = np.zeros(centroids.shape, object), np.zeros(len(centroids), object)
        for r in sums:
            totals[r.cluster, r.place], n[r.cluster] = int(r.total), r.n
        full = n > 0
        centroids[full] = totals[full] @ matrix.T.astype(object) // (SIZE * n[full])[:, None]

    found = kept.mapInArrow(_assigned(centroids @ matrix, matrix), "vec_id bigint, cluster int, distance bigint").checkpoint()
    inertia = found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("far")).collect()
    names = [(r.cluster, r.far, sum(x.far for x in inertia), hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()) for r in inertia]
    known = vectors.sparkSession.createDataFrame(names, "cluster int, far decimal(38,0), every decimal(38,0), centroid_sha256 string")
    return (found.join(F.broadcast(known), "cluster")  # a row for each cluster
            .select("vec_id", "cluster", "distance", F.col("far").try_cast("bigint").alias("cluster_inertia"), F.col("every").try_cast("bigint").alias("inertia"), "centroid_sha256"))
