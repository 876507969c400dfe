"""Parquet source tables of the sales lake.

A ``tables_dir`` holds one Parquet file or folder per table, named ``<table>.parquet``.
Only the columns a job selects are read: Catalyst prunes the scan and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SOURCE_TABLES = (
    "landing_files",
    "products",
    "warehouses",
    "customer_accounts",
    "sales_orders",
    "sales_order_lines",
    "inventory_snapshots",
    "reseller_exports",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessors for the source tables under one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)

    def path(self, name: str) -> str:
        return table_path(self.tables_dir, name)
