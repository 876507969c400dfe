from oracle import assert_same_rows, duckdb_frame

from tidemark.plans import orders


def test_current_orders_matches_sql(spark, tables_dir):
    got = orders.current_orders(spark, tables_dir)
    assert got.columns == orders.ORDER_COLUMNS
    assert_same_rows(got, duckdb_frame(tables_dir, orders.CURRENT_ORDERS_SQL), ["salesorderkey"])


def test_clean_sales_lines_matches_sql(spark, tables_dir):
    got = orders.clean_sales_lines(spark, tables_dir)
    assert got.columns == orders.SALES_LINE_COLUMNS
    expected = duckdb_frame(tables_dir, orders.CLEAN_SALES_LINES_SQL)
    assert_same_rows(got, expected, ["salesorderkey", "line_number"])


def test_customer_current_state_matches_sql(spark, tables_dir):
    got = orders.customer_current_state(spark, tables_dir)
    assert got.columns == orders.CUSTOMER_COLUMNS
    expected = duckdb_frame(tables_dir, orders.CUSTOMER_CURRENT_STATE_SQL)
    assert_same_rows(got, expected, ["customerkey"])


def test_latest_version_wins_on_odd_rows(spark):
    # made-up versions of two orders, with an exact repeat and an out-of-order older version
    rows = [
        (1, "SO1", None, None, None, "Online", None, None, None, "Pending", "USD", 1.0, 5),
        (1, "SO1", None, None, None, "Online", None, None, None, "Shipped", "USD", 1.0, 9),
        (1, "SO1", None, None, None, "Online", None, None, None, "Shipped", "USD", 1.0, 9),
        (1, "SO1", None, None, None, "Online", None, None, None, "Pending", "USD", 1.0, 7),
        (2, "SO2", None, None, None, "Online", None, None, None, "Cancelled", None, 0.0, 1),
    ]
    schema = ("salesorderkey long, order_number string, customerkey long, employeekey long, "
              "salesterritorykey long, channel string, order_date timestamp_ntz, "
              "due_date timestamp_ntz, ship_date timestamp_ntz, status string, currency string, "
              "freight double, loaded_at long")
    got = {r.salesorderkey: (r.status, r.loaded_at)
           for r in orders.current_orders_of(spark.createDataFrame(rows, schema)).collect()}
    assert got == {1: ("Shipped", 9), 2: ("Cancelled", 1)}


def test_customer_history_matches_sql(spark, tables_dir, odd_tables_dir):
    for folder in (tables_dir, odd_tables_dir):
        assert_same_rows(orders.customer_history(spark, folder), duckdb_frame(folder, orders.CUSTOMER_HISTORY_SQL), ["customerkey", "valid_from"])


def test_deliveries_in_any_order_leave_the_same_tables(spark, tables_dir, tmp_path):
    jobs = {"sales_orders": (orders.current_orders, orders.CURRENT_ORDERS_SQL, "loaded_at", ["salesorderkey"]),
            "customer_accounts": (orders.customer_history, orders.CUSTOMER_HISTORY_SQL, "updated_at", ["customerkey", "valid_from"])}
    for name, (job, sql, version, keys) in jobs.items():
        feed = spark.read.parquet(f"{tables_dir}/{name}.parquet")
        middle = feed.selectExpr(f"percentile_approx(cast({version} as timestamp), 0.5)::timestamp_ntz").first()[0]
        newer, older = feed[version] >= middle, feed[version] < middle
        for part in (newer, older, newer):  # the older half comes late, and the newer half again
            feed.where(part).write.mode("overwrite").parquet(str(tmp_path / f"{name}.parquet"))
            result = job(spark, str(tmp_path))
        assert_same_rows(result, duckdb_frame(tables_dir, sql), keys)
