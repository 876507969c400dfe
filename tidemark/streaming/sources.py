"""Streaming file sources and small file-system helpers for stream targets."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_directory(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p))


def touch(spark: SparkSession, path: str) -> None:
    """Create (or replace) an empty marker file."""
    p, fs = _path(spark, path)
    fs.create(p, True).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create (or replace) a small text file."""
    p, fs = _path(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode()))
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    p, fs = _path(spark, path)
    stream = fs.open(p)
    text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return text


def content_tag(spark: SparkSession, *paths: str) -> str:
    """Short name for what now lies at some files or folders; it changes when a file comes, goes or is replaced."""
    known = []
    for path in paths:
        p, fs = _path(spark, path)
        for status in fs.listStatus(p):
            known.append((path.rstrip("/"), status.getPath().getName(), status.getModificationTime(), status.getLen()))
    return hashlib.sha1(repr(sorted(known)).encode()).hexdigest()[:12]


def child_names(spark: SparkSession, path: str) -> list[str]:
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def source_generation(spark: SparkSession, source: str, checkpoint: str) -> tuple[int, str]:
    """Number of the content now at ``source``, and the checkpoint folder that follows it.

    A folder only gains files, so it has one generation. A single file that was replaced keeps its
    name, and a stream would take it for the one it has read; each content of such a file (told by
    its time and length) is therefore followed by a checkpoint of its own and read from the start.
    """
    path, fs = _path(spark, source)
    status = fs.getFileStatus(path)
    if status.isDirectory():
        return 0, checkpoint
    content = f"{status.getModificationTime()}-{status.getLen()}"
    names = [re.fullmatch(r"(\d+)-(\d+-\d+)", name) for name in child_names(spark, checkpoint)]
    number, newest = max([(int(name[1]), name[2]) for name in names if name], default=(0, ""))
    number += newest != content
    return number, f"{checkpoint}/{number}-{content}"


def file_stream(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = None, options: dict[str, str] | None = None) -> DataFrame:
    """A streaming read of the files at ``path`` (a folder, or a single file watched in its folder).

    New files appear as new micro-batches in modification-time order; the checkpoint of the query
    remembers which files were already read, so a restart only picks up new ones.
    """
    reader = spark.readStream.schema(schema).format(fmt).options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.load(path)
    parent, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).load(parent)
