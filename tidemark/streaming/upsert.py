"""Upserting a change feed into a keyed table, one micro-batch at a time, and tables written as whole versions.

A keyed table is split into parts by key hash (:mod:`tidemark.streaming.parts`). Micro-batch ``n`` keeps the newest row
per key of the version before ``n`` and the batch, and rewrites only the parts that change. The inputs of a version never
change, so a replayed batch gives the same rows; the newest version wins per key, so an older one that
arrives late overwrites nothing. A table format with MERGE can replace the folder layout where it is installed.

``VersionedTable`` is for small results that change as a whole.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemark.streaming.parts import PartTable, merge_newest
from tidemark.streaming.sources import child_names, exists, touch

VERSION_PREFIX = "v="
# Written after a version's data, so readers never see a half-written version.
COMMIT_MARKER = "_COMMITTED"


class VersionedTable:
    """A Parquet table written as whole numbered versions; the highest committed one is current."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> list[int]:
        found = []
        for name in child_names(self.spark, self.path):
            if name.startswith(VERSION_PREFIX) and name[len(VERSION_PREFIX):].isdigit():
                if exists(self.spark, f"{self.path}/{name}/{COMMIT_MARKER}"):
                    found.append(int(name[len(VERSION_PREFIX):]))
        return sorted(found)

    def next_version(self) -> int:
        return max(self.versions(), default=-1) + 1

    def version_path(self, version: int) -> str:
        return f"{self.path}/{VERSION_PREFIX}{version}"

    def read(self, before: int | None = None) -> DataFrame | None:
        candidates = [v for v in self.versions() if before is None or v < before]
        if not candidates:
            return None
        return self.spark.read.parquet(self.version_path(candidates[-1]))

    def write(self, df: DataFrame, version: int) -> None:
        path = self.version_path(version)
        df.write.mode("overwrite").parquet(path)
        touch(self.spark, f"{path}/{COMMIT_MARKER}")


def version_number(generation: int, batch_id: int) -> int:
    """Version that a micro-batch writes; those of a later generation of the source come later."""
    return (generation << 32) + batch_id


def upsert_stream(stream: DataFrame, target_path: str, checkpoint: str, keys: Sequence[str], version: str,
                  prepare: Callable[[DataFrame], DataFrame] | None = None, generation: int = 0) -> StreamingQuery:
    """Start a query that merges every micro-batch of ``stream`` into the keyed table at ``target_path``.

    ``prepare`` tidies each batch before the merge (it must not change keys or versions). A source
    that starts over with a new checkpoint needs a higher ``generation``, so that its batches come
    after those already merged. The query processes what is available and stops; run it again to
    pick up new files.
    """
    spark = stream.sparkSession
    target = PartTable(spark, target_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch) if prepare else batch
        merge_newest(rows, target, version_number(generation, batch_id), keys, version)

    return (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
