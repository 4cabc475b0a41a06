"""Centroid clustering of integer vectors with distances bounded by an n-simplex projection.

The squared distances of a vector to a few pivots are computed once.  They fix
where the vector lies in the span of the pivots and how far it is from that
span, so every vector becomes one point with as many coordinates as there are
pivots.  The distance of two such points is never more than that of the
vectors themselves, and never less once the last coordinate of one of them
changes its sign.  These bounds rule out most centroids; the others are
compared by exact whole-number distances, so rounding never decides.

Each round is one pass over the stored vectors.  A task returns one sum for
each cluster, and only the centroids and pivots travel to the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table, stored

DIMENSIONS = 64
CLUSTERS = 8
ROUNDS = 10
SCALE = 1024
SEED = 3
# Larger components count as this one, so that a squared distance always fits 64 bits.
LARGEST = 1 << 27
# What rounding may add to a squared bound, as a share of the squared distances that it is made of.
SLACK = 1e-6

ASSIGNED = "vec_id bigint, cluster int, distance bigint"


@dataclass
class Simplex:
    """Pivots and the coordinates of the simplex that they span."""

    pivots: np.ndarray
    corners: np.ndarray

    @classmethod
    def over(cls, candidates: np.ndarray) -> Simplex:
        """The simplex of the ``candidates`` that are clearly off the span of those before them."""
        chosen, basis = [candidates[0]], np.zeros((0, candidates.shape[1]))
        widest = max(1.0, float(np.abs(candidates - candidates[0]).max()))
        for point in candidates[1:]:
            rest = (point - candidates[0]).astype(np.float64)
            for _ in range(2):
                rest = rest - basis.T @ (basis @ rest)
            if np.linalg.norm(rest) > 1e-2 * widest:
                basis = np.vstack([basis, rest / np.linalg.norm(rest)])
                chosen.append(point)
        pivots = np.stack(chosen)
        return cls(pivots, (pivots[1:] - pivots[0]) @ basis.T)

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates of each vector from its distances to the pivots; the last one is its height over their span."""
        squares = np.stack([((vectors - pivot) ** 2).sum(1) for pivot in self.pivots], axis=1).astype(np.float64)
        # The law of cosines gives the product with each corner, and the corners are triangular.
        products = (squares[:, :1] - squares[:, 1:] + (self.corners ** 2).sum(1)) / 2
        flat = np.linalg.solve(self.corners, products.T).T if len(self.corners) else products
        return np.column_stack([flat, np.sqrt(np.maximum(squares[:, 0] - (flat ** 2).sum(1), 0))])


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, simplex: Simplex) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of each vector (the smallest number of equally near ones) and its exact squared distance."""
    centres = simplex.apexes(centroids)
    flat = ((apexes[:, None, :-1] - centres[None, :, :-1]) ** 2).sum(2)
    lower = flat + (apexes[:, None, -1] - centres[None, :, -1]) ** 2
    upper = flat + (apexes[:, None, -1] + centres[None, :, -1]) ** 2
    slack = SLACK * (1 + (apexes ** 2).sum(1)[:, None] + (centres ** 2).sum(1)[None, :])
    row, centre = np.nonzero(lower - slack <= (upper + slack).min(1)[:, None])
    exact = np.full(lower.shape, np.iinfo(np.int64).max)
    exact[row, centre] = ((vectors[row] - centroids[centre]) ** 2).sum(1)
    cluster = exact.argmin(1)
    return cluster, exact[np.arange(len(vectors)), cluster]


def whole_vectors(vectors: DataFrame, vec_id: str, vector: str, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``whole``, the floor of ``scale`` times each component, of the complete vectors.

    Vectors that are null, of another length or with a null, infinite or NaN component are left out.
    """
    found = F.col(f"`{vector}`")
    usable = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    whole = lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * scale))).cast("bigint")
    return (vectors.where((F.size(found) == dimensions) & F.forall(found, usable))
            .select(F.col(f"`{vec_id}`").cast("bigint").alias("vec_id"), F.transform(found, whole).alias("whole")))


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), -1)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32), rows.ravel())


def _with_apexes(simplex: Simplex) -> Callable:
    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apexes = simplex.apexes(_matrix(batch.column("whole"), np.int64)) if len(batch) else np.zeros((0, 1))
            yield pa.RecordBatch.from_arrays([*batch.columns, _lists(apexes)], names=["vec_id", "whole", "apex"])

    return projected


def _cluster_sums(centroids: np.ndarray, simplex: Simplex) -> Callable:
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros_like(centroids), np.zeros(len(centroids), dtype=np.int64)
        for batch in batches:
            if len(batch):
                vectors = _matrix(batch.column("whole"), np.int64)
                cluster, _ = nearest(vectors, _matrix(batch.column("apex"), np.float64), centroids, simplex)
                np.add.at(sums, cluster, vectors)
                sizes += np.bincount(cluster, minlength=len(sizes))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sizes), dtype=np.int32)), pa.array(sizes), _lists(sums)],
                                         names=["cluster", "size", "total"])

    return summed


def _assigned(centroids: np.ndarray, simplex: Simplex) -> Callable:
    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                cluster, distance = nearest(_matrix(batch.column("whole"), np.int64), _matrix(batch.column("apex"), np.float64),
                                            centroids, simplex)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                                 names=["vec_id", "cluster", "distance"])

    return judged


def _next_centroids(points: DataFrame, centroids: np.ndarray, simplex: Simplex) -> np.ndarray:
    """The floor of each cluster's mean; a cluster without vectors keeps its centroid."""
    total: list[Column] = [F.sum(F.col("total")[i]).alias(f"t{i}") for i in range(centroids.shape[1])]
    sums = (points.select("whole", "apex").mapInArrow(_cluster_sums(centroids, simplex), "cluster int, size bigint, total array<bigint>")
            .groupBy("cluster").agg(F.sum("size").alias("size"), *total).where("size > 0"))
    moved = centroids.copy()
    for cluster, size, *totals in sums.collect():
        moved[cluster] = [t // size for t in totals]
    return moved


def cluster_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", clusters: int = CLUSTERS,
                    rounds: int = ROUNDS, seed: int = SEED, dimensions: int = DIMENSIONS) -> DataFrame:
    """Cluster of each complete vector after ``rounds`` rounds.

    Centroids start as the vectors whose seeded id has the smallest hashes and
    move to the floor of their vectors' mean.  Returns ``vec_id``, ``cluster``,
    ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (distances added
    up over the cluster and over all) and ``centroid_sha256`` (of its components
    joined by commas).  Of equally near centroids the first one wins.  Repeated
    rows are all counted and returned, and with fewer vectors than ``clusters``
    each starts a cluster.  Sums beyond 64 bits are null.  An empty table gives an empty result.
    """
    whole = stored(whole_vectors(vectors, vec_id, vector, dimensions), "whole_vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = whole.orderBy(order, "whole").limit(clusters).collect()
    spark = vectors.sparkSession
    if not first:
        return spark.createDataFrame([], f"{ASSIGNED}, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    centroids = np.array([row["whole"] for row in first], dtype=np.int64)
    simplex = Simplex.over(centroids)
    points = stored(whole.mapInArrow(_with_apexes(simplex), "vec_id bigint, whole array<bigint>, apex array<double>"), "vector_apexes")
    for _ in range(rounds):
        moved = _next_centroids(points, centroids, simplex)
        if (moved == centroids).all():
            break
        centroids = moved
    assigned = stored(points.mapInArrow(_assigned(centroids, simplex), ASSIGNED), "clustered_vectors")
    # One row for each cluster.
    totals = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()
    total = sum(int(row["inertia"]) for row in totals)
    fitting = lambda inertia: int(inertia) if inertia < 1 << 63 else None
    digest = lambda cluster: sha256(",".join(map(str, centroids[cluster].tolist())).encode()).hexdigest()
    facts = spark.createDataFrame([(c, fitting(t), fitting(total), digest(c)) for c, t in totals],
                                  "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of the whole ``embeddings`` table."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings"))
