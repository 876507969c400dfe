"""Cluster integer vectors around centroids, most of them by a compressed copy (a VA-file).

Every vector is kept whole and as ``cells``: a few bits per component that say in which cell of a grid the
component lies. For each round, lookup tables give the least and greatest squared distance between any cell
and any centroid. Added up, they bound the distance of a vector to every centroid. Where only one centroid
can be nearest, the cells have decided; the whole vector is compared only where bounds overlap, and only
with the centroids that are still open. Results are therefore exactly those of a full comparison.

Tasks add up their own vectors per cluster, so what is shuffled is one short row per task and cluster,
however many vectors a cluster holds. The driver sees the grid and the centroids, never vectors.

Defined results for odd input: vectors that are null, of another width, or hold null or non-finite
components take no part; components beyond ``LARGEST`` count as that value, so that sums stay exact;
repeated rows are vectors like any other; with fewer vectors than wanted centroids each is a centroid; a
centroid that attracts no vector stays where it is; an empty table gives an empty result; further columns
are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import settings
from tidemark.sources.tables import read_table
from tidemark.workers import ship_with_tasks

CELL_BITS = 6
#: Cells cover so many standard deviations around a component's mean; the outer cells take what lies beyond.
GRID_SPREAD = 6
LARGEST = 1 << 28

N_CLUSTERS = 16
ROUNDS = 3
WIDTH = 64
#: Steps per unit that the components of embeddings are rounded down to.
STEPS = 64

ship_with_tasks(__name__)


def whole_numbers(vector: Column, width: int = WIDTH, steps: int = STEPS) -> Column:
    """Components times ``steps``, rounded down; null for vectors that take no part."""
    components = vector.cast("array<double>")
    broken = F.exists(components, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    bounded = lambda x: F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), F.floor(x * steps).cast("double")))
    return F.when((F.size(vector) == width) & ~broken, F.transform(components, lambda x: bounded(x).cast("int")))


def grid(vectors: DataFrame, bits: int = CELL_BITS) -> np.ndarray:
    """Borders of the cells of each component: cell ``c`` holds the whole numbers from border ``c`` up to the next."""
    known = (vectors.select(F.posexplode("vector").alias("at", "x")).groupBy("at")
             .agg(F.min("x"), F.max("x"), F.avg("x"), F.stddev_pop("x")).orderBy("at").collect())
    low, high, mean, spread = np.array([row[1:] for row in known], float).reshape(-1, 4).T
    cell = np.maximum(1, np.ceil(GRID_SPREAD * spread / (1 << bits)))
    borders = np.floor(mean)[:, None] + cell[:, None] * (np.arange((1 << bits) + 1) - (1 << bits - 1))
    borders[:, 0] = np.minimum(borders[:, 0], low)
    borders[:, -1] = np.maximum(borders[:, -1], high + 1)
    return borders.astype(np.int64)


def pack(points: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """The cell numbers of each vector as a row of bytes."""
    n_bits = (borders.shape[1] - 2).bit_length()
    cells = np.stack([np.searchsorted(border[1:-1], x, "right") for border, x in zip(borders, points.T)], axis=1)
    return np.packbits((cells[:, :, None] >> np.arange(n_bits) & 1).reshape(len(points), -1), axis=1)


def unpack(packed: np.ndarray, borders: np.ndarray) -> np.ndarray:
    width, n_bits = len(borders), (borders.shape[1] - 2).bit_length()
    bits = np.unpackbits(packed, axis=1, count=width * n_bits).reshape(-1, width, n_bits)
    return bits @ (1 << np.arange(n_bits))


class Bounds:
    """Least and greatest squared distance between every cell of a grid and every centroid."""

    def __init__(self, borders: np.ndarray, centroids: np.ndarray):
        self.centroids = centroids
        first, last = borders[:, :-1, None], borders[:, 1:, None] - 1
        at = centroids.T[:, None, :]
        self.least = np.maximum(np.maximum(first - at, at - last), 0) ** 2
        self.greatest = np.maximum(np.abs(first - at), np.abs(last - at)) ** 2

    def nearest(self, cells: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each vector, and which vectors had to be compared whole."""
        least, greatest = (sum(table[d, cells[:, d]] for d in range(len(table))) for table in (self.least, self.greatest))
        open_ = least <= greatest.min(axis=1, keepdims=True)
        cluster = open_.argmax(axis=1)
        unsure = np.flatnonzero(open_.sum(axis=1) > 1)
        distance = np.full((len(unsure), len(self.centroids)), np.iinfo(np.int64).max)
        for k, centroid in enumerate(self.centroids):
            asked = open_[unsure, k]
            distance[asked, k] = ((points[unsure[asked]] - centroid) ** 2).sum(axis=1)
        # argmin takes the first of equal distances, which is the smaller number.
        cluster[unsure] = distance.argmin(axis=1)
        return cluster, unsure


def _points(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(np.int64)


def _packed(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


def compressed(vectors: DataFrame, borders: np.ndarray) -> DataFrame:
    """The vectors (``vec_id``, ``vector``) with their ``cells``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                cells = pack(_points(batch.column(1), len(borders)), borders)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([row.tobytes() for row in cells], pa.binary())], ["vec_id", "vector", "cells"])

    return vectors.select("vec_id", "vector").mapInArrow(rows, "vec_id long, vector array<int>, cells binary")


def moved(table: DataFrame, borders: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the mean of its vectors, rounded down; one without vectors stays."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = Bounds(borders, centroids)
        count, total = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            if len(batch):
                points = _points(batch.column(1), len(borders))
                cluster, _ = bounds.nearest(unpack(_packed(batch.column(0)), borders), points)
                count += np.bincount(cluster, minlength=len(centroids))
                np.add.at(total, cluster, points)
        held = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(count[held]), pa.array(list(total[held]), pa.list_(pa.int64()))], ["cluster", "n", "total"])

    sums = (table.select("cells", "vector").mapInArrow(summed, "cluster long, n long, total array<long>")
            .select("cluster", "n", F.posexplode("total").alias("at", "total"))
            .groupBy("cluster", "at").agg(F.sum("n").alias("n"), F.sum("total").alias("total")))
    after = centroids.copy()
    for row in sums.collect():
        after[row.cluster, row["at"]] = row.total // row.n
    return after


def clusters(vectors: DataFrame, n_clusters: int = N_CLUSTERS, rounds: int = ROUNDS, seed: int = 1,
             bits: int = CELL_BITS) -> DataFrame:
    """``vec_id``, ``cluster``, squared ``distance``, ``cluster_inertia``, ``inertia`` and the final ``centroid`` of each vector.

    ``vectors`` has ``vec_id`` and ``vector`` (array of int, all of one width, no nulls). The start is drawn by
    a hash of seed and id, so the same vectors always give the same clusters.
    """
    spark = vectors.sparkSession
    settings.checkpoint_root(spark)
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    start = vectors.orderBy(drawn.asc_nulls_last(), "vector").limit(n_clusters).select("vector").collect()
    if not start:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>")
    centroids = np.array([row.vector for row in start], np.int64)
    borders = grid(vectors, bits)
    table = compressed(vectors, borders).checkpoint()
    for _ in range(rounds):
        centroids = moved(table, borders, centroids)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = Bounds(borders, centroids)
        for batch in batches:
            if len(batch):
                points = _points(batch.column(2), len(borders))
                cluster, _ = bounds.nearest(unpack(_packed(batch.column(1)), borders), points)
                distance = ((points - centroids[cluster]) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    found = table.select("vec_id", "cells", "vector").mapInArrow(assigned, "vec_id long, cluster int, distance long").checkpoint()
    inertia = {row.cluster: row.inertia for row in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    # One row per centroid, so its size does not depend on the vectors.
    known = spark.createDataFrame([(k, inertia[k], sum(inertia.values()), centroids[k].tolist()) for k in inertia],
                                  "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(known), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster, distance and inertia of every embedding, with a digest of its centroid."""
    vectors = (read_table(spark, tables_dir, "embeddings")
               .select(F.col("vec_id").cast("long").alias("vec_id"), whole_numbers(F.col("embedding")).alias("vector")).where("vector IS NOT NULL"))
    return clusters(vectors).select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                                    F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256).alias("centroid_sha256"))
