"""Tables in parts: a write replaces the parts it touches and leaves the files of all others alone.

``<table>/data`` holds what was written, ``<table>/commits`` one small file per version that says which folder holds each
part. A version is visible once its commit is there, so readers never see half of it. What an older version names
stays in place: running queries go on reading it, and ``superseded`` lists what no current reader needs.

Writing version ``n`` starts from the newest version before ``n``. A batch that is replayed after a failure therefore
gives the same table again.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.operators.latest import latest_per_key
from tidemark.streaming.sources import child_names, read_text, write_text

PART = "_part"
#: A table takes twice as many parts when a part holds more rows than this on average.
ROWS_PER_PART = 2_000_000


class PartTable:
    """A Parquet table whose rows are filed under a part."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> list[int]:
        return sorted(int(name) for name in child_names(self.spark, f"{self.path}/commits") if name.isdigit())

    def next_version(self) -> int:
        return max(self.versions(), default=-1) + 1

    def commit(self, before: int | None = None) -> dict | None:
        """What the newest version (before another one) says: ``schema``, the ``folders`` of the parts, and ``notes``."""
        known = [version for version in self.versions() if before is None or version < before]
        return json.loads(read_text(self.spark, f"{self.path}/commits/{known[-1]}")) if known else None

    def read(self, parts: Sequence[str] | None = None, before: int | None = None) -> DataFrame | None:
        """The whole table or some of its parts; None before the first version."""
        commit = self.commit(before)
        return None if commit is None else self.rows_of(commit, parts)

    def rows_of(self, commit: dict, parts: Sequence[str] | None = None) -> DataFrame:
        schema = StructType.fromJson(commit["schema"])
        chosen = [folder for part, folder in commit["folders"].items() if parts is None or part in set(parts)]
        if not chosen:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.path}/data/{folder}" for folder in chosen])

    def replace(self, rows: DataFrame, part: Column, touched: Sequence[str], version: int, notes: dict | None = None) -> DataFrame:
        """Write ``rows`` as the new content of the ``touched`` parts and return the table of this version.

        A touched part without rows becomes empty. Parts should each fit a task.
        """
        before = self.commit(version) or {"folders": {}}
        folder = f"{version}-{uuid.uuid4().hex[:8]}"
        target = f"{self.path}/data/{folder}"
        filed = rows.withColumn(PART, part.cast("string"))
        filed.repartition(PART).write.partitionBy(PART).parquet(target)
        written = [name.removeprefix(f"{PART}=") for name in child_names(self.spark, target) if name.startswith(f"{PART}=")]
        folders = {key: held for key, held in before["folders"].items() if key not in set(touched)}
        commit = {"schema": rows.schema.jsonValue(), "folders": folders | {key: f"{folder}/{PART}={key}" for key in written}, "notes": notes or {}}
        write_text(self.spark, f"{self.path}/commits/{version}", json.dumps(commit))
        return self.rows_of(commit)

    def superseded(self) -> list[str]:
        """Folders that the current version doesn't use; a retention job may remove those old enough."""
        current = self.commit()
        used = {folder.split("/")[0] for folder in current["folders"].values()} if current else set()
        return [f"{self.path}/data/{name}" for name in child_names(self.spark, f"{self.path}/data") if name not in used]


def merge_keys(batch: DataFrame, table: PartTable, version: int, keys: Sequence[str],
               newer: Callable[[DataFrame, DataFrame | None], DataFrame],
               merged: Callable[[DataFrame], DataFrame], rows_per_part: int | None = None) -> DataFrame:
    """Merge a batch into a table split by key hash, rewriting only the parts that change.

    ``newer`` gives the rows of the batch that the held table lacks, ``merged`` settles all rows of the touched keys.
    """
    limit = rows_per_part or ROWS_PER_PART
    before = table.commit(version)
    held = None if before is None else table.rows_of(before)
    news = newer(batch, held).persist()
    try:
        n_rows = news.count()
        if held is not None and not n_rows:
            return held
        n_rows += 0 if held is None else held.count()
        old_parts = n_parts = before["notes"]["parts"] if before else 1
        while n_rows > limit * n_parts:
            n_parts *= 2
        part = F.pmod(F.xxhash64(*keys), F.lit(n_parts))
        if held is None:
            touched, rows = [], news
        else:
            touched = [str(row[0]) for row in news.select(part).distinct().collect()] if n_parts == old_parts else list(before["folders"])
            rows = table.rows_of(before, touched).unionByName(news)
        return table.replace(merged(rows), part, touched, version, {"parts": n_parts})
    finally:
        news.unpersist()


def merge_newest(batch: DataFrame, table: PartTable, number: int, keys: Sequence[str], version: str,
                 rows_per_part: int | None = None) -> DataFrame:
    """Keep the newest row per key of the table and a batch; returns the table. Keys must not be null."""
    keys = list(keys)

    def newer(rows: DataFrame, held: DataFrame | None) -> DataFrame:
        newest = latest_per_key(rows, keys, version)
        if held is None:
            return newest
        known = held.select(*keys, F.col(version).alias("_held"))
        return newest.join(known, keys, "left").where(F.col("_held").isNull() | (F.col("_held") < F.col(version))).select(*held.columns)

    return merge_keys(batch, table, number, keys, newer, lambda rows: latest_per_key(rows, keys, version), rows_per_part)
