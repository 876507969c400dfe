import pyarrow.parquet as pq
import pytest
from oracle import assert_same_rows, duckdb_frame
from pyspark.sql import functions as F

from tidemark.plans import quality


@pytest.mark.parametrize("scale", ["tables_dir", "odd_tables_dir"])
def test_quality_report_matches_sql(spark, request, scale):
    folder = request.getfixturevalue(scale)
    got = quality.sales_data_quality_report(spark, folder)
    assert sorted(r.check for r in got.collect()) == sorted(quality.CHECKS)
    assert_same_rows(got, duckdb_frame(folder, quality.SALES_DATA_QUALITY_REPORT_SQL), ["check"])


def test_quality_report_of_defects_reads_tables_once(spark, small_tables_dir, tmp_path):
    # made-up defects: lines of no order and of no product, repeated rows, newer versions of orders, unknown and missing customers
    def write(name, *changes):
        table = spark.read.parquet(f"{small_tables_dir}/{name}.parquet")
        rows = table.where(f"pmod(hash(*), {len(changes) + 2}) > 0")
        for k, (column, value) in enumerate(changes):
            changed = table.where(f"pmod(hash(*), {len(changes) + 2}) = {k}").withColumn(column, F.lit(value).cast(table.schema[column].dataType))
            rows = rows.unionByName(changed.withColumn("loaded_at", F.expr("loaded_at + INTERVAL 900 DAYS")) if name == "sales_orders" else changed)
        pq.write_table((rows.unionByName(rows.limit(20)) if changes else table).toArrow(), f"{tmp_path}/{name}.parquet")

    write("sales_orders", ("customerkey", None), ("customerkey", -5), ("status", None), ("status", "lost"))
    write("sales_order_lines", ("salesorderkey", -7), ("salesorderkey", -8), ("productkey", -9), ("productkey", None), ("order_qty", None), ("order_qty", -1))
    write("inventory_snapshots", ("units_on_hand", -3), ("units_on_hand", None))
    write("products")
    write("customer_accounts")
    got = quality.sales_data_quality_report(spark, str(tmp_path))
    assert_same_rows(got, duckdb_frame(str(tmp_path), quality.SALES_DATA_QUALITY_REPORT_SQL), ["check"])
    assert all(r.violations > 0 for r in got.collect())
    # One scan a table, and one more of the orders for their current versions.
    assert got._jdf.queryExecution().sparkPlan().toString().count("FileScan parquet") == 6

    for name in ("sales_orders", "sales_order_lines", "inventory_snapshots"):
        spark.read.parquet(f"{tmp_path}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/empty/{name}.parquet")
    for name in ("products", "customer_accounts"):
        spark.read.parquet(f"{tmp_path}/{name}.parquet").write.parquet(f"{tmp_path}/empty/{name}.parquet")
    assert {r.check: r.violations for r in quality.sales_data_quality_report(spark, f"{tmp_path}/empty").collect()} == dict.fromkeys(quality.CHECKS, 0)
