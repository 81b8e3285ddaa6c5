"""Clusters of vectors by centroids, with distances read from lookup tables.

Components become small integers, so few different values occur.  Every round tabulates, for
each dimension, the squared difference between each occurring value and each centroid; a
distance is then a sum of table entries.  All arithmetic is exact, so results do not depend
on how rows are partitioned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import new_workspace

BLOCK_ROWS = 4096
# Integer components below this size keep every squared distance within 64 bits.
LARGEST = 1 << 27


def nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of each row (ties: the first) and the squared distance to it."""
    values, places = np.unique(points, return_inverse=True)
    places = places.reshape(points.shape)
    distances = np.zeros((len(points), len(centres)), np.int64)
    for dimension in range(points.shape[1]):
        table = (values[:, None] - centres[:, dimension]) ** 2
        distances += table[places[:, dimension]]
    chosen = distances.argmin(axis=1)
    return chosen, distances[np.arange(len(points)), chosen]


def _blocks(column: pa.Array, dimensions: int) -> Iterator[np.ndarray]:
    points = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)
    for at in range(0, len(points), BLOCK_ROWS):
        yield points[at:at + BLOCK_ROWS].astype(np.int64)


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64,
                    seed: int = 1, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Assign every vector to one of ``clusters`` centroids after some rounds of k-means.

    A component ``x`` counts as the integer ``floor(scale * x)``.  The first centroids are the
    vectors whose ``seed:key`` has the smallest SHA-256.  A round assigns all vectors and moves
    each centroid to the floor of the mean; one without vectors stays.

    Returns the key, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia``
    (distances summed over the cluster and over all) and ``centroid_sha256``.  Vectors that are
    null, of another length, or hold null or non-finite components are left out.  Repeated rows
    count each; a null key comes last in the choice of first centroids.  With fewer vectors than
    ``clusters`` each starts a cluster.  An empty table gives no rows.  Components of 2**27 or
    more after scaling raise an error, as distances would not fit 64 bits.
    """
    spark = vectors.sparkSession
    folder = new_workspace(spark, "clusters")
    kind = vectors.schema[key].dataType.simpleString()
    result = f"{key} {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    size = f"abs({scale} * double(x))"
    point = (f"transform(embedding, x -> case when {size} < {LARGEST} then int(floor({scale} * double(x))) "
             "else int(raise_error('a component is too large to cluster exactly')) end)")
    usable = vectors.select(F.col(key).alias("id"), F.col(vector).alias("embedding")).where(
        f"size(embedding) = {dimensions} and forall(embedding, x -> x is not null and abs(x) < double('infinity'))")
    usable.select("id", F.expr(point).alias("point")).write.parquet(f"{folder}/points")
    points = spark.read.parquet(f"{folder}/points")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = points.orderBy(order.asc_nulls_last(), "point").limit(clusters).select("point").collect()
    if not first:
        return spark.createDataFrame([], result)
    centres = np.array([r.point for r in first], np.int64)

    for _ in range(rounds):
        centres = _moved(points, centres)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest(block, centres) for block in _blocks(batch.column(1), dimensions)]
            if found:
                chosen, distance = (np.concatenate(part) for part in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(chosen.astype(np.int32)), pa.array(distance)],
                                                 ["id", "cluster", "distance"])

    points.select("id", "point").mapInArrow(assign, f"id {kind}, cluster int, distance long").write.parquet(f"{folder}/assigned")
    assigned = spark.read.parquet(f"{folder}/assigned")
    spread = {r[0]: int(r[1]) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect()}
    hashes = [hashlib.sha256(",".join(map(str, centre)).encode()).hexdigest() for centre in centres.tolist()]
    about = spark.createDataFrame([(c, s, sum(spread.values()), hashes[c]) for c, s in spread.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select(
        F.col("id").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def _moved(points: DataFrame, centres: np.ndarray) -> np.ndarray:
    """The centres after one round.  Tasks send sums, one row per cluster and block of rows."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centres), np.zeros(len(centres), np.int64)
        for batch in batches:
            for block in _blocks(batch.column(0), centres.shape[1]):
                chosen, _ = nearest(block, centres)
                for cluster in np.unique(chosen):
                    sums[cluster] += block[chosen == cluster].sum(axis=0)
                counts += np.bincount(chosen, minlength=len(centres))
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(held.astype(np.int32)), pa.array(counts[held]), pa.array(sums[held].tolist(), pa.list_(pa.int64()))],
            ["cluster", "held", "sums"])

    parts = points.select("point").mapInArrow(add, "cluster int, held long, sums array<long>")
    # One row per cluster and dimension.
    total = parts.select("cluster", "held", F.posexplode("sums")).groupBy("cluster", "pos").agg(
        F.sum(F.col("col").cast("decimal(38,0)")).alias("sum"), F.sum("held").alias("held")).collect()
    moved = centres.copy()
    for row in total:
        moved[row.cluster, row.pos] = int(row.sum) // row.held
    return moved
