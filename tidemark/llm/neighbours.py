"""Approximate nearest neighbours with a forest of hash-prefix trees.

Every tree gives each vector a 64-bit hash string (on which side of 64 random planes it lies) and keeps
the strings as one sorted array, where all vectors sharing a prefix are neighbours. A query descends each
tree to its longest matching prefix and then ascends all trees together, one bit at a time, until the
shared prefixes hold enough candidates; these are ranked by their exact distance.

Vectors are dealt into blocks of a fixed size, each with a forest of its own, and queries visit the
blocks in chunks, so a task holds one block and one chunk whatever the size of the table. Equal vectors
are one entry with its smallest ids, so a vector that is repeated endlessly neither fills the
candidates nor slows its block.

``CANDIDATE_SHARE`` and ``CANDIDATES_PER_TREE`` trade speed for recall. The defaults suit embeddings
without much structure, where near and far vectors hardly differ in distance; clustered ones need far
less.

Defined results for odd input: vectors that are null, zero, or hold null or non-finite components take
no part; vectors are compared only with vectors of their length; rows with equal ids are separate
candidates, but a query never finds its own id; equal distances go to the smaller id; fewer than ``k``
candidates are all returned; an empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table
from tidemark.workers import ship_with_tasks

N_TREES = 48
#: Tree entries looked at per query: a share of the block, and so many more for each tree.
CANDIDATE_SHARE = 0.6
CANDIDATES_PER_TREE = 64
BLOCK_ROWS = 1 << 14
CHUNK_QUERIES = 1 << 12

ship_with_tasks(__name__)


class Forest:
    """Sorted arrays of 64-bit hash strings over the rows of a matrix."""

    def __init__(self, vectors: np.ndarray, n_trees: int = N_TREES, seed: int = 0):
        random = np.random.default_rng(seed)
        self.planes = random.standard_normal((n_trees, vectors.shape[1], 64))
        self.middles, self.codes, self.rows = [], [], []
        for planes in self.planes:
            sides = vectors @ planes
            self.middles.append(np.median(sides, axis=0))
            code = self._code(sides, self.middles[-1])
            self.rows.append(np.argsort(code, kind="stable"))
            self.codes.append(code[self.rows[-1]])

    @staticmethod
    def _code(sides: np.ndarray, middle: np.ndarray) -> np.ndarray:
        return np.packbits(sides > middle, axis=1).view(">u8").ravel().astype(np.uint64)

    def candidates(self, queries: np.ndarray, wanted: int) -> list[np.ndarray]:
        """For each query the rows under the longest common prefixes that hold ``wanted`` entries over all trees."""
        codes = [self._code(queries @ planes, middle) for planes, middle in zip(self.planes, self.middles)]
        spans = np.zeros((len(queries), len(codes), 2), np.int64)
        rising = np.arange(len(queries))
        for length in range(64, -1, -1):
            below = np.uint64((1 << 64 - length) - 1)
            for tree, (code, known) in enumerate(zip(codes, self.codes)):
                spans[rising, tree, 0] = np.searchsorted(known, code[rising] & ~below, "left")
                spans[rising, tree, 1] = np.searchsorted(known, code[rising] | below, "right")
            held = (spans[rising, :, 1] - spans[rising, :, 0]).sum(axis=1)
            rising = rising[held < wanted]
            if not len(rising):
                break
        found = []
        for each in spans:
            seen = np.zeros(len(self.rows[0]), bool)
            for rows, (start, end) in zip(self.rows, each):
                seen[rows[start:end]] = True
            found.append(np.flatnonzero(seen))
        return found


def usable(vector: Column) -> Column:
    """True for vectors that have a direction and only finite components."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~broken & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(rows: pa.Table, width: int) -> np.ndarray:
    return rows.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, width)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, n_trees: int = N_TREES,
            candidate_share: float = CANDIDATE_SHARE) -> DataFrame:
    """The ``k`` nearest found for each query: ``query_id``, ``rank``, ``vec_id`` and the distance ``score``.

    Both tables have ``vec_id`` and ``vector`` (array of double).
    """
    vectors, queries = vectors.where(usable(F.col("vector"))), queries.where(usable(F.col("vector")))
    n_blocks, n_chunks = vectors.count() // BLOCK_ROWS + 1, queries.count() // CHUNK_QUERIES + 1
    width = F.size("vector").alias("width")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n)).cast("int")
    rows = vectors.select("vec_id", "vector", width, dealt(n_blocks).alias("block"), each(n_chunks).alias("chunk"))
    asked = queries.select("vec_id", "vector", width, dealt(n_chunks).alias("chunk"), each(n_blocks).alias("block"))

    def searched(key: tuple, block: pa.Table, chunk: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(block) and len(chunk):
            ids, points = block.column("vec_id").to_numpy(), _matrix(block, key[0].as_py())
            order = np.argsort(ids, kind="stable")
            ids, points = ids[order], points[order]
            # Equal vectors share one entry; an entry answers with its k + 1 smallest ids, one of which may be the query's.
            _, first, entry = np.unique(np.ascontiguousarray(points + 0.0).view(f"V{points.shape[1] * 8}").ravel(), return_index=True, return_inverse=True)
            members = np.argsort(entry, kind="stable")
            starts = np.searchsorted(entry[members], np.arange(len(first) + 1))
            distinct = points[first]
            forest = Forest(distinct, n_trees)
            targets = _matrix(chunk, key[0].as_py())
            wanted = int(candidate_share * len(distinct)) + CANDIDATES_PER_TREE * n_trees
            for query, target, near in zip(chunk.column("vec_id").to_pylist(), targets, forest.candidates(targets, wanted)):
                distance = np.sqrt(((distinct[near] - target) ** 2).sum(axis=1))
                kept = np.flatnonzero(distance <= np.partition(distance, k)[k]) if len(near) > k else np.arange(len(near))
                hits = [(distance[at], ids[member]) for at in kept
                        for member in members[starts[near[at]]:min(starts[near[at]] + k + 1, starts[near[at] + 1])] if ids[member] != query]
                hits = sorted(hits)[:k]
                found.append((np.full(len(hits), query), np.array([hit[1] for hit in hits], np.int64), np.array([hit[0] for hit in hits], float)))
        query_id, vec_id, score = map(np.concatenate, zip(*found))
        return pa.table({"query_id": pa.array(query_id, pa.int64()), "vec_id": vec_id, "score": score})

    keys = ["width", "block", "chunk"]
    hits = asked.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(
        lambda key, chunk, block: searched(key, block, chunk), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings to every hundredth one."""
    vectors = read_table(spark, tables_dir, "embeddings").select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    return nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))
