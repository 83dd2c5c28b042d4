"""K-means over integer vectors, with exact distances, means and ties.

A vector finds its centroid in a tournament. Which of two centroids is nearer depends on
the side of their bisecting plane, so one integer dot product with the pair's normal,
compared with its threshold, eliminates one of them. After k - 1 such tests one centroid
is left, and only its distance is computed. On the plane itself the smaller number stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contractflow.session import scratch_dir

COMPONENTS = 64
SCALE = 64
CLUSTERS = 16
ROUNDS = 3
#: Components stay below this size, so that squared distances and tests fit 64 bits.
LARGEST = 1 << 26


def whole_vectors(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """``(vec_id, vector array<long>)`` with ``floor(scale * x)`` for every component x of ``embedding``.

    Vectors of another length, and those with a null, non-finite or too large component
    (``LARGEST`` after scaling), are left out. Repeated rows stay.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < F.lit(LARGEST / scale), F.lit(False)))
    return vectors.where((F.size("embedding") == components) & usable).select("vec_id", scaled.alias("vector"))


@dataclass
class Bisectors:
    """For centroids i < j: ``x @ normals[i, j] > thresholds[i, j]`` exactly when j is nearer to x."""

    centroids: np.ndarray
    normals: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def between(cls, centroids: np.ndarray) -> Bisectors:
        lengths = (centroids**2).sum(axis=1)
        return cls(centroids, 2 * (centroids[None] - centroids[:, None]), lengths[None] - lengths[:, None])

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid of each vector and its squared distance."""
        winner = np.zeros(len(vectors), np.int64)
        for challenger in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", vectors, self.normals[winner, challenger])
            winner[side > self.thresholds[winner, challenger]] = challenger
        return winner, ((vectors - self.centroids[winner]) ** 2).sum(axis=1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        if batch.num_rows:
            yield batch, batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)


def first_centroids(vectors: DataFrame, clusters: int = CLUSTERS, seed: int = 1) -> np.ndarray:
    """The vectors whose ids hash lowest together with the seed, in the order of their hashes."""
    ticket = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(ticket.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    return np.array([row["vector"] for row in rows], np.int64)


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids as the floors of their vectors' exact means; those without a vector stay.

    A task sends one row per centroid and component, whatever the number of its vectors.
    """
    bisectors = Bisectors.between(centroids)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for _, block in _blocks(batches):
            winner, _ = bisectors.nearest(block)
            np.add.at(sums, winner, block)
            counts += np.bincount(winner, minlength=len(centroids))
        cluster, component = np.indices(sums.shape).reshape(2, -1)
        columns = [pa.array(c) for c in (cluster, component, sums.ravel(), counts[cluster])]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "component", "total", "n"])

    parts = vectors.mapInArrow(add, "cluster long, component long, total long, n long")
    totals = parts.groupBy("cluster", "component").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")
    )
    moved = centroids.copy()
    for row in totals.where("n > 0").collect():
        moved[row["cluster"], row["component"]] = int(row["total"]) // row["n"]
    return moved


def assigned(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``(vec_id, cluster, distance)`` of every vector."""
    bisectors = Bisectors.between(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in _blocks(batches):
            winner, distance = bisectors.nearest(block)
            columns = [batch.column(0), pa.array(winner.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    return vectors.select(F.col("vec_id").cast("long"), "vector").mapInArrow(
        assign, "vec_id long, cluster int, distance long"
    )


def cluster_vectors(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 1
) -> tuple[DataFrame, np.ndarray]:
    """Assignments ``(vec_id, cluster, distance)`` of whole-number vectors, and the final centroids.

    With fewer vectors than ``clusters`` each of them starts a cluster. No vectors give
    no rows and no centroids.
    """
    centroids = first_centroids(vectors, clusters, seed)
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], "vec_id long, cluster int, distance long"), centroids
    for _ in range(rounds):
        centroids = moved_centroids(vectors, centroids)
    return assigned(vectors, centroids), centroids


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every usable embedding, with its distance, the inertias and the centroid's checksum."""
    vectors = whole_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    rows, centroids = cluster_vectors(vectors)
    folder = scratch_dir(spark, "clusters")
    rows.write.parquet(folder)
    rows = spark.read.schema(rows.schema).parquet(folder)
    sums = dict(rows.groupBy("cluster").agg(F.sum("distance")).collect())  # one row per cluster
    facts = [
        (k, sums[k], sum(sums.values()), sha256(",".join(map(str, centroid)).encode()).hexdigest())
        for k, centroid in enumerate(centroids.tolist())
        if k in sums
    ]
    clusters = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return rows.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
