"""Where jobs write their outputs and checkpoints.

Every location comes from the Spark session, so a cluster points all executors at shared
storage through configuration alone:

* ``spark.tidemark.outputDir``  root for exported files, document collections and upsert targets;
  defaults to ``<spark.sql.warehouse.dir>/tidemark``.
* ``spark.checkpoint.dir``      shared folder for lineage cuts and streaming checkpoints; when the
  session has none (local runs and tests) one is derived from the output root.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "spark.tidemark.outputDir"
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _strip_slash(path: str) -> str:
    return path[:-1] if path.endswith("/") and len(path) > 1 else path


def output_root(spark: SparkSession) -> str:
    """Root folder for everything the jobs publish outside the table catalog."""
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return _strip_slash(configured)
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return _strip_slash(warehouse) + "/tidemark"


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def source_tag(*parts: str) -> str:
    """Short name for a source (and whatever else tells two targets apart), for use in a path."""
    return hashlib.sha1("|".join(part.rstrip("/") for part in parts).encode()).hexdigest()[:12]


def checkpoint_root(spark: SparkSession) -> str:
    """Shared checkpoint folder named by the session; set one only when it is missing."""
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if configured:
        root = _strip_slash(configured)
    else:
        root = output_path(spark, "_checkpoints")
        spark.conf.set(CHECKPOINT_DIR_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def checkpoint_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([checkpoint_root(spark), *parts])
