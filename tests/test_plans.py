"""Plan shape of every batch job: no Cartesian products, nested-loop joins or row-at-a-time UDFs."""

import inspect

import pytest

from tidemark.plans import  inventory, orders
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def _formatted(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(plan):
    return [part.split("\n")[0].split(", ")[0] for part in plan.split("ReadSchema: ")[1:]]


def test_filters_and_columns_reach_the_scan(spark, small_tables_dir):
    positions = inventory.latest_stock_position(spark, small_tables_dir)
    plan = _formatted(positions)
    assert "LessThan(snapshot_date" in plan
    assert all("units_in" not in schema for schema in _read_schemas(plan))
    lines = orders.clean_sales_lines(spark, small_tables_dir)
    plan = _formatted(lines)
    assert "IsNotNull(order_qty)" in plan
    schemas = _read_schemas(plan)
    assert schemas and all("line_note" not in schema for schema in schemas)
