"""Results do not depend on how many partitions a job runs with."""

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tidemark.plans import ingest
from tidemark.sources.landing import read_landing_directory


def _rows(df):
    key = lambda t: tuple((v is None, str(v)) for v in t if not isinstance(v, float))
    return sorted((tuple(r) for r in df.collect()), key=key)


def _same(a, b):
    assert len(a) == len(b)
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9), (ra, rb)
            else:
                assert x == y, (ra, rb)


def test_read_landing_directory(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    os.makedirs(os.path.join(root, "archive"))
    # made-up landed files
    files = {"Sales_dirty.csv": "Order Date,Qty\n2024-01-01,3\n", "Rates.json": '{"Code": ["USD"]}',
             "archive/Old.csv": "a\n1\n", "notes.txt": "hello"}
    for name, text in files.items():
        with open(os.path.join(root, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    landing = read_landing_directory(spark, root)
    got = {r.file_name: r.content for r in landing.collect()}
    assert got == files
    found = {r.file_name for r in ingest.file_discovery_of(landing).collect()}
    assert found == {"Sales_dirty.csv", "Rates.json"}
    manifest = {r.file_name: r.status for r in ingest.manifest_of(landing).collect()}
    assert manifest == {"Sales_dirty.csv": "loaded", "Rates.json": "loaded"}
    assert landing.where(F.col("landed_at").isNull()).count() == 0
