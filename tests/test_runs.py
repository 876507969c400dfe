"""Jobs that publish: side by side, again on other tables, and on tables that were replaced."""

from __future__ import annotations

import shutil
from tidemark.sinks.catalog import replace_table
from tidemark.sinks.runs import complete, new_run, newest_run


def test_only_complete_runs_are_found(spark):
    first, second = (new_run(spark, "tests", "runs") for _ in range(2))
    for path in (first, second):
        spark.range(1).write.parquet(path)
    assert newest_run(spark, "tests", "runs") is None
    complete(spark, first)
    assert newest_run(spark, "tests", "runs") == first
    complete(spark, second)
    assert newest_run(spark, "tests", "runs") == second


def test_replaced_table(spark):
    first = replace_table(spark.range(5), "replaced_for_test")
    second = replace_table(spark.range(2).selectExpr("id AS other"), "replaced_for_test")
    assert (first.count(), second.count(), spark.table("replaced_for_test").columns) == (5, 2, ["other"])
    assert replace_table(spark.range(0), "replaced_for_test").columns == ["id"]
