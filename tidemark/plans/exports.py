"""Exports of current customers: JSON records files and self-describing documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.orders import CUSTOMER_CURRENT_STATE_SQL, customer_current_state
from tidemark.sinks.catalog import documents_of
from tidemark.sinks.files import read_json, write_json
from tidemark.sinks.runs import complete, new_run

CUSTOMER_SCHEMA = (
    "customerkey BIGINT, first_name STRING, last_name STRING, email STRING, birth_date DATE, "
    "yearly_income DOUBLE, segment STRING, address_line STRING, city STRING, country STRING, "
    "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
)


def json_export_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export current customers as JSON records with explicit nulls and read them back."""
    path = new_run(spark, "exports", "customers_json")
    write_json(customer_current_state(spark, tables_dir), path)
    complete(spark, path)
    return read_json(spark, path, CUSTOMER_SCHEMA)


def rows_to_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One JSON document per current customer, every column present and nulls explicit."""
    return documents_of(customer_current_state(spark, tables_dir), key="customerkey")


# Reading the export back must give exactly the current customers, so its SQL is theirs.
JSON_EXPORT_ROUNDTRIP_SQL = CUSTOMER_CURRENT_STATE_SQL
