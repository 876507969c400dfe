"""The landing zone: files dropped by upstream systems, one row per file.

A landing zone is handled as a DataFrame ``(file_name, landed_at, content)``, whether it comes from
a landing log table or from a real directory (:func:`read_landing_directory`). Parsing, naming and
publishing then run as ordinary distributed jobs over that frame, one task per group of files,
instead of a loop on one machine.

Discovery rule: a file takes part in a run when its name has no ``/`` (top level, no recursion) and
ends in ``.csv`` or ``.json`` (exact, case-sensitive suffix). Names starting with ``_`` are included.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CSV = "csv"
JSON = "json"


def read_landing_directory(spark: SparkSession, path: str) -> DataFrame:
    """Read every file under ``path`` as ``(file_name, landed_at, content)``.

    ``file_name`` is relative to ``path`` (``archive/x.csv`` for a file in a subfolder) and
    ``landed_at`` is the file's modification time. Spark's file listing skips names that start with
    ``_`` or ``.``; keep such files out of landing directories or pass a landing log table instead.
    """
    root = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:", "", path.rstrip("/"))  # drop the scheme
    root = re.sub(r"^//[^/]*", "", root)  # and the authority
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select(
        F.regexp_replace(F.col("path"), "^.*?" + re.escape(root) + "/", "").alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
        F.decode(F.col("content"), "UTF-8").alias("content"),
    )


def is_discovered(file_name: Column) -> Column:
    return (~file_name.contains("/")) & (file_name.endswith(".csv") | file_name.endswith(".json"))


def file_format(file_name: Column) -> Column:
    return F.when(file_name.endswith(".csv"), F.lit(CSV)).when(file_name.endswith(".json"), F.lit(JSON))


def discovered_files(landing: DataFrame) -> DataFrame:
    """Files a landing run processes, with ``format`` and ``bytes`` (UTF-8 length of the content)."""
    name = F.col("file_name")
    return landing.where(is_discovered(name)).select(
        "file_name", file_format(name).alias("format"), F.octet_length("content").cast("bigint").alias("bytes"),
        "landed_at", "content",
    )


def clean_file_name(file_name: Column) -> Column:
    """Every ``_dirty`` (case-sensitive) replaced with ``_cleaned``."""
    return F.replace(file_name, F.lit("_dirty"), F.lit("_cleaned"))


def dataset_name(file_name: Column) -> Column:
    """The cleaned file name up to its first dot."""
    return F.substring_index(clean_file_name(file_name), ".", 1)


def publish_target(file_name: Column) -> Column:
    """``staging_<dataset>`` for CSV files, ``<dataset>`` for JSON files."""
    ds = dataset_name(file_name)
    return F.when(file_name.endswith(".csv"), F.concat(F.lit("staging_"), ds)).otherwise(ds)


def with_naming(files: DataFrame) -> DataFrame:
    name = F.col("file_name")
    return files.withColumn("clean_file_name", clean_file_name(name)).withColumn(
        "dataset", dataset_name(name)
    ).withColumn("target", publish_target(name))
