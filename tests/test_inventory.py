import pytest
from oracle import assert_same_rows, duckdb_frame

from tidemark.plans import inventory

CASES = [
    (inventory.latest_stock_position, inventory.LATEST_STOCK_POSITION_SQL, ["warehousekey", "productkey"]),
    (inventory.stockout_risk, inventory.STOCKOUT_RISK_SQL, ["product_id"]),
    (inventory.stockout_risk_report, inventory.STOCKOUT_RISK_REPORT_SQL, ["product_id"]),
    (inventory.inventory_kpis, inventory.INVENTORY_KPIS_SQL, ["category"]),
    (inventory.inventory_reconciliation, inventory.INVENTORY_RECONCILIATION_SQL,
     ["warehousekey", "productkey", "snapshot_date"]),
    (inventory.reorder_alerts, inventory.REORDER_ALERTS_SQL, ["warehousekey", "productkey"]),
    (inventory.slow_moving_stock, inventory.SLOW_MOVING_STOCK_SQL, ["productkey"]),
    (inventory.stock_value_by_warehouse_monthly, inventory.STOCK_VALUE_BY_WAREHOUSE_MONTHLY_SQL,
     ["warehousekey", "Month"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["tables_dir", "odd_tables_dir"])
def test_inventory_matches_sql(spark, request, scale, job, sql, keys):
    folder = request.getfixturevalue(scale)
    assert_same_rows(job(spark, folder), duckdb_frame(folder, sql), keys, 1e-9)


def test_risk_thresholds_are_exclusive(spark):
    # made-up catalog: cover exactly 30 days is Medium, exactly 60 is Low, no demand is Low
    products = spark.createDataFrame([(1,), (2,), (3,), (4,)], "productkey long")
    positions = spark.createDataFrame(
        [(1, 1, 30), (1, 2, 60), (1, 3, 5), (1, 4, 29)], "warehousekey long, productkey long, units_on_hand int")
    lines = spark.createDataFrame(
        [(1, 365, "2024-01-01 00:00:00"), (2, 365, "2024-01-01 00:00:00"), (4, 365, "2024-01-01 00:00:00")],
        "productkey long, order_qty int, order_date string",
    ).selectExpr("productkey", "order_qty", "CAST(order_date AS TIMESTAMP_NTZ) AS order_date")
    got = {r.product_id: r.risk for r in inventory.stockout_risk_of(products, positions, lines).collect()}
    assert got == {1: "Medium", 2: "Low", 3: "Low", 4: "High"}
