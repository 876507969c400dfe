import pytest
from oracle import assert_same_rows, duckdb_frame

from tidemark.plans import orders, sales

CASES = [
    (sales.monthly_sales, sales.MONTHLY_SALES_SQL, ["Month"], 1e-9),
    (sales.sales_forecast, sales.SALES_FORECAST_SQL, ["Month"], 1e-7),
    (sales.forecast_accuracy, sales.FORECAST_ACCURACY_SQL, ["months"], 1e-6),
    (sales.monthly_sales_by_territory, sales.MONTHLY_SALES_BY_TERRITORY_SQL,
     ["salesterritorykey", "Month"], 1e-9),
    (sales.sales_forecast_by_territory, sales.SALES_FORECAST_BY_TERRITORY_SQL,
     ["salesterritorykey", "Month"], 1e-7),
    (sales.product_demand_forecast, sales.PRODUCT_DEMAND_FORECAST_SQL, ["productkey", "Month"], 1e-7),
    (sales.demand_forecast_backtest, sales.DEMAND_FORECAST_BACKTEST_SQL, ["productkey", "horizon"], 1e-6),
    (sales.sales_yoy_growth, sales.SALES_YOY_GROWTH_SQL, ["Month"], 1e-9),
    (sales.channel_mix_monthly, sales.CHANNEL_MIX_MONTHLY_SQL, ["Month", "channel"], 1e-9),
    (sales.sales_performance_rollup, sales.SALES_PERFORMANCE_ROLLUP_SQL,
     ["level", "year", "channel", "salesterritorykey"], 1e-9),
    (sales.salesperson_performance, sales.SALESPERSON_PERFORMANCE_SQL, ["employeekey"], 1e-9),
    (sales.top_products_by_category, sales.TOP_PRODUCTS_BY_CATEGORY_SQL, ["category", "rank"], 1e-9),
    (sales.product_abc_classes, sales.PRODUCT_ABC_CLASSES_SQL, ["productkey"], 1e-9),
    (sales.product_return_rates, sales.PRODUCT_RETURN_RATES_SQL, ["productkey"], 1e-9),
    (sales.order_fulfillment_times, sales.ORDER_FULFILLMENT_TIMES_SQL, ["Month"], 1e-9),
    (sales.late_arrival_report, sales.LATE_ARRIVAL_REPORT_SQL, ["Month"], 1e-9),
    (sales.product_affinity_pairs, sales.PRODUCT_AFFINITY_PAIRS_SQL, ["product_a", "product_b"], 1e-9),
]


@pytest.mark.parametrize("job,sql,keys,rel", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["tables_dir", "odd_tables_dir"])
def test_report_matches_sql(spark, request, scale, job, sql, keys, rel):
    folder = request.getfixturevalue(scale)
    assert_same_rows(job(spark, folder), duckdb_frame(folder, sql), keys, rel)


def test_approx_distinct_within_five_percent(spark, tables_dir):
    got = {r.Month: r.approx_customers for r in sales.approx_distinct_customers_monthly(spark, tables_dir).collect()}
    exact = sales.clean_sales_lines(spark, tables_dir).where("customerkey IS NOT NULL")
    from pyspark.sql import functions as F

    from tidemark.functions.dates import month_start
    truth = {r.Month: r.n for r in exact.groupBy(month_start("order_date").alias("Month"))
             .agg(F.count_distinct("customerkey").alias("n")).collect()}
    assert got.keys() == truth.keys()
    for m, n in truth.items():
        assert abs(got[m] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark, tables_dir):
    est = {r.channel: r for r in sales.approx_order_value_quantiles(spark, tables_dir).collect()}
    values = {}
    for r in sales.orders_of(sales.clean_sales_lines(spark, tables_dir)).select("channel", "order_value").collect():
        values.setdefault(r.channel, []).append(r.order_value)
    assert est.keys() == values.keys()
    for ch, vals in values.items():
        n = len(vals)
        for q, v in ((0.5, est[ch].p50), (0.9, est[ch].p90), (0.99, est[ch].p99)):
            below = sum(1 for x in vals if x <= v)
            assert abs(below - q * n) <= 0.01 * n + 1


def test_heavy_hitters_cover_frequent_products(spark, tables_dir):
    got = {r.productkey: r.est_lines for r in sales.approx_heavy_hitter_products(spark, tables_dir).collect()}
    lines = sales.clean_sales_lines(spark, tables_dir).where("productkey IS NOT NULL")
    counts = {r.productkey: r["count"] for r in lines.groupBy("productkey").count().collect()}
    n = sum(counts.values())
    for p, c in counts.items():
        if c > 0.01 * n:
            assert p in got and abs(got[p] - c) <= 0.001 * n
        if c < 0.005 * n:
            assert p not in got


def test_staging_views_are_views(spark, tables_dir):
    sizes = {r.view_name: r.rows for r in sales.staging_views(spark, tables_dir).collect()}
    assert list(sizes) == ["current_orders", "customer_current_state", "clean_sales_lines"]
    for name in sizes:
        table = [t for t in spark.catalog.listTables() if t.name == name][0]
        assert table.isTemporary
    assert sizes["current_orders"] == orders.current_orders(spark, tables_dir).count()


def test_staging_view_sizes_match_sql(spark, tables_dir):
    assert_same_rows(sales.staging_views(spark, tables_dir), duckdb_frame(tables_dir, sales.STAGING_VIEWS_SQL),
                     ["view_name"])
