"""Published outputs, each run in a folder of its own.

A job that overwrote its last output would pull it from under everyone still reading it, and two jobs at once would
mix their files. So every run writes ``<output>/<name>/run=<time>-<id>`` and returns what it wrote there. A run counts
once its marker is in place, which is written last; ``newest_run`` is what other readers should take. Older
runs stay until the storage's own retention rule removes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

from tidemark import settings
from tidemark.streaming.sources import child_names, exists, touch

RUN_PREFIX = "run="
COMPLETE_MARKER = "_COMPLETE"


def new_run(spark: SparkSession, *name: str) -> str:
    """Folder for one run's output; those of later runs sort behind it."""
    return settings.output_path(spark, *name, f"{RUN_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")


def complete(spark: SparkSession, path: str) -> None:
    """Declare a run's output ready for readers."""
    touch(spark, f"{path}/{COMPLETE_MARKER}")


def newest_run(spark: SparkSession, *name: str) -> str | None:
    """Folder of the last complete run, if there is one."""
    folder = settings.output_path(spark, *name)
    for run in sorted((child for child in child_names(spark, folder) if child.startswith(RUN_PREFIX)), reverse=True):
        if exists(spark, f"{folder}/{run}/{COMPLETE_MARKER}"):
            return f"{folder}/{run}"
    return None
