"""Clusters of embeddings: k-means on whole numbers that keeps every vector's products with the centroids."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import read_table, with_workers, written
from tillroll.llm.vectors import is_finite, matrix, whole_components

STATE = "vec_id long, point array<int>, products array<long>, cluster int, distance long"


def reassigned(state: DataFrame, before: np.ndarray, after: np.ndarray) -> DataFrame:
    """``state`` with each vector in the cluster of its nearest centroid in ``after``.

    ``products`` holds a vector's exact inner products with the centroids of ``before``.  A centroid adds only the
    components that it changed in, so a round costs less the less the centroids move.
    """
    change, squares = after - before, (after * after).sum(axis=1)
    moved = [np.flatnonzero(row) for row in change]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, products = matrix(batch["point"], after.shape[1]), matrix(batch["products"], len(after))
            for number, parts in enumerate(moved):
                products[:, number] += points[:, parts] @ change[number, parts]
            distances = (points * points).sum(axis=1)[:, None] - 2 * products + squares
            nearest = distances.argmin(axis=1)
            lists = pa.ListArray.from_arrays(
                np.arange(len(points) + 1, dtype=np.int32) * len(after), pa.array(products.astype(np.int64).ravel())
            )
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["point"], lists, pa.array(nearest.astype(np.int32)),
                 pa.array(distances[np.arange(len(points)), nearest].astype(np.int64))],
                ["vec_id", "point", "products", "cluster", "distance"],
            )

    return written(with_workers(state).mapInArrow(assign, STATE))


def moved_centroids(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The mean of each cluster's vectors, rounded down by component; a centroid without vectors stays."""
    sums = [F.sum(F.get("point", F.lit(i)).cast("decimal(18,0)")).alias(f"s{i}") for i in range(centroids.shape[1])]
    means = centroids.copy()
    for cluster, count, *totals in state.groupBy("cluster").agg(F.count("*"), *sums).collect():
        means[cluster] = [int(total) // count for total in totals]
    return means


def clustered_vectors(
    vectors: DataFrame, clusters: int = 16, rounds: int = 3, scale: int = 64, dimensions: int = 64, seed: int = 1
) -> DataFrame:
    """Cluster ``vectors`` (``vec_id`` long, ``embedding`` array of numbers) around ``clusters`` centroids.

    Components count as integers, ``floor(scale * x)``, so results don't depend on how rows are dealt out.  The
    first centroids are the vectors with the smallest hashes of seed and id; ``rounds`` times every vector joins the
    nearest centroid (the first of equally near ones) and each centroid moves to its vectors' mean, rounded down.
    Only the centroids, ``clusters`` rows, pass through the driver.

    Returns a row per vector that takes part: ``vec_id``, ``cluster``, squared ``distance``, ``cluster_inertia`` and
    ``inertia`` (distance summed over its cluster and over all; null beyond a long), ``centroid_sha256``.  Vectors
    that are null, of another length or hold null or non-finite components take no part.  Repeated rows count each,
    rows without an id are clustered but start none, and with fewer vectors than ``clusters`` each starts one.
    Components beyond 2**20 after scaling count as 2**20.  Other columns are ignored.
    """
    kept = vectors.where((F.size("embedding") == dimensions) & is_finite(F.col("embedding")))
    points = kept.select("vec_id", whole_components(F.col("embedding"), scale).alias("point"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.where("vec_id is not null").orderBy(order, "point").limit(clusters).collect()
    centroids = np.array([row.point for row in first], float).reshape(-1, dimensions)
    if not len(centroids):
        centroids = np.zeros((1, dimensions))
    before = np.zeros_like(centroids)
    state = points.withColumn("products", F.array_repeat(F.lit(0).cast("long"), len(centroids)))
    for _ in range(rounds):
        state = reassigned(state, before, centroids)
        before, centroids = centroids, moved_centroids(state, centroids)
    state = reassigned(state, before, centroids)
    return _with_totals(state, centroids)


def _with_totals(state: DataFrame, centroids: np.ndarray) -> DataFrame:
    sums = state.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20,0)")).alias("total")).collect()
    inertia = sum(int(row.total) for row in sums)
    long = lambda total: total if total < 1 << 63 else None
    totals = state.sparkSession.createDataFrame(
        [
            (row.cluster, long(int(row.total)), long(inertia),
             hashlib.sha256(",".join(str(int(x)) for x in centroids[row.cluster]).encode()).hexdigest())
            for row in sums
        ],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return state.select("vec_id", "cluster", "distance").join(F.broadcast(totals), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's cluster among 16."""
    return clustered_vectors(read_table(spark, data_dir, "embeddings"))
