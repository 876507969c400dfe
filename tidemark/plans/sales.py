"""Sales reports over the sales fact (``clean_sales_lines``).

Every report aggregates before it joins or ranks: lines collapse to orders, products or months with
map-side partial aggregation first, so a hot product, customer or salesperson never ships all of its
lines through one task, and later windows only see one row per product, channel or month.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark import settings
from tidemark.functions.dates import MICROS_PER_DAY, MICROS_PER_HOUR, micros_between, month_start
from tidemark.functions.text import tidy_label
from tidemark.operators.latest import earliest_per_key
from tidemark.operators.ranking import with_global_position
from tidemark.operators.series import fill_month_gaps, trend_seasonal_forecast
from tidemark.plans.orders import (
    CLEAN_SALES_LINES_SQL,
    CURRENT_ORDERS_SQL,
    CUSTOMER_CURRENT_STATE_SQL,
    clean_sales_lines,
    clean_sales_lines_of,
    current_orders_of,
    customer_current_state_of,
)
from tidemark.sinks.files import read_csv, write_csv
from tidemark.sinks.runs import complete, new_run
from tidemark.sources.tables import Tables

FORECAST_CUTOFF = "2024-01-01"
FORECAST_LAST_MONTH = "2024-06-01"
FORECAST_SCHEMA = "Month DATE, Actual DOUBLE, Forecast DOUBLE"


# ---------------------------------------------------------------------------------------------
# Monthly series and forecasts
# ---------------------------------------------------------------------------------------------

def monthly_sales_of(lines: DataFrame) -> DataFrame:
    """Net sales per calendar month, zero for months without sales inside the range."""
    per_month = lines.groupBy(month_start("order_date").alias("Month")).agg(
        F.sum("net_amount").alias("Actual")
    )
    return fill_month_gaps(per_month, ["Actual"])


def monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total net sales per calendar month, with empty months shown as zero."""
    return monthly_sales_of(clean_sales_lines(spark, tables_dir))


def sales_forecast_of(monthly: DataFrame) -> DataFrame:
    return trend_seasonal_forecast(monthly, "Actual", FORECAST_CUTOFF, FORECAST_LAST_MONTH)


def sales_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual-versus-forecast monthly sales six months past the cutoff, published as a CSV file.

    The series is written to this run's folder below ``<output>/monthly_forecast.csv`` (header ``Month,Actual,Forecast``)
    and the published file is what the job returns.
    """
    return publish_sales_forecast(spark, sales_forecast_of(monthly_sales(spark, tables_dir)))


def publish_sales_forecast(spark: SparkSession, series: DataFrame) -> DataFrame:
    """Write the monthly series (a few dozen rows) as one CSV file and return it as read back."""
    path = new_run(spark, "monthly_forecast.csv")
    write_csv(series.coalesce(1).orderBy("Month"), path)
    complete(spark, path)
    return read_csv(spark, path, FORECAST_SCHEMA)


def forecast_accuracy_of(forecast: DataFrame) -> DataFrame:
    scored = forecast.where((F.col("Month") >= F.lit(FORECAST_CUTOFF).cast("date"))
                            & F.col("Actual").isNotNull())
    err = F.col("Actual") - F.col("Forecast")
    return scored.agg(
        F.count(F.lit(1)).alias("months"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(F.when(F.col("Actual") != 0, F.abs(err) / F.abs(F.col("Actual")))).alias("mape"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    )


def forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of the sales forecast in the months after the cutoff (MAE, MAPE, RMSE)."""
    return forecast_accuracy_of(sales_forecast_of(monthly_sales(spark, tables_dir)))


def monthly_sales_by_territory_of(lines: DataFrame) -> DataFrame:
    per_month = (
        lines.where(F.col("salesterritorykey").isNotNull())
        .groupBy("salesterritorykey", month_start("order_date").alias("Month"))
        .agg(F.sum("net_amount").alias("Actual"))
    )
    return fill_month_gaps(per_month, ["Actual"], by=["salesterritorykey"])


def monthly_sales_by_territory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net sales per territory and month, zero-filled inside each territory's range."""
    return monthly_sales_by_territory_of(clean_sales_lines(spark, tables_dir))


def sales_forecast_by_territory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One trend-plus-seasonality forecast per sales territory, six months past the cutoff."""
    series = monthly_sales_by_territory(spark, tables_dir)
    return trend_seasonal_forecast(series, "Actual", FORECAST_CUTOFF, FORECAST_LAST_MONTH,
                                   by=["salesterritorykey"])


def monthly_product_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold per product and month with lines."""
    lines = clean_sales_lines(spark, tables_dir).where(F.col("productkey").isNotNull())
    return lines.groupBy("productkey", month_start("order_date").alias("Month")).agg(F.sum("order_qty").alias("units"))


def product_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly unit forecast per product for January to June 2024."""
    series = fill_month_gaps(monthly_product_units(spark, tables_dir), ["units"], by=["productkey"])
    forecast = trend_seasonal_forecast(series, "units", FORECAST_CUTOFF, FORECAST_LAST_MONTH,
                                       by=["productkey"], forecast_col="forecast_units")
    return forecast.where(F.col("Month") >= F.lit(FORECAST_CUTOFF).cast("date")).select(
        "productkey", "Month", "forecast_units"
    )


def demand_forecast_backtest(spark: SparkSession, tables_dir: str, first_origin: str = "2022-01-01",
                             last_origin: str = FORECAST_CUTOFF, horizon: int = 6) -> DataFrame:
    """Mean error of the product demand forecast by how many months ahead it looks.

    The forecast is replayed from every month between the two origins. Each replay fits only what was
    sold before its origin, gaps included: a month without sales counts as zero only if the product had
    sold again by then. Everything after the first aggregate is months of products, not sales.
    """
    settings.checkpoint_root(spark)
    sold = monthly_product_units(spark, tables_dir).checkpoint()
    origins = F.expr(f"sequence(DATE '{first_origin}', DATE '{last_origin}', INTERVAL 1 MONTH)")
    known = sold.withColumn("origin", F.explode(origins)).where(F.col("Month") < F.col("origin"))
    by = ["productkey", "origin"]
    forecast = trend_seasonal_forecast(
        fill_month_gaps(known, ["units"], by=by), "units", F.col("origin"), F.add_months("origin", horizon - 1),
        by=by, forecast_col="forecast_units").where(F.col("Month") >= F.col("origin")).drop("units")
    actual = fill_month_gaps(sold, ["units"], by=["productkey"])
    ahead = (F.months_between("Month", "origin") + 1).cast("int")
    return (forecast.join(actual, ["productkey", "Month"])
            .groupBy("productkey", ahead.alias("horizon"))
            .agg(F.count(F.lit(1)).alias("forecasts"), F.round(F.avg(F.abs(F.col("forecast_units") - F.col("units"))), 6).alias("mae")))


def sales_yoy_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's net sales against the same month one year earlier."""
    monthly = monthly_sales(spark, tables_dir)
    prior = monthly.select(F.add_months("Month", 12).alias("Month"), F.col("Actual").alias("prior_revenue"))
    joined = monthly.join(prior, "Month", "left")
    return joined.select(
        "Month",
        F.col("Actual").alias("revenue"),
        "prior_revenue",
        F.when(F.col("prior_revenue") != 0, F.col("Actual") / F.col("prior_revenue") - 1).alias("growth"),
    )


def channel_mix_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net sales per month and channel with each channel's share of the month."""
    lines = clean_sales_lines(spark, tables_dir)
    per = lines.groupBy(month_start("order_date").alias("Month"), "channel").agg(
        F.sum("net_amount").alias("revenue")
    )
    total = F.sum("revenue").over(Window.partitionBy("Month"))
    return per.select("Month", "channel", "revenue",
                      F.when(total != 0, F.col("revenue") / total).alias("share"))


# ---------------------------------------------------------------------------------------------
# Order-level reports
# ---------------------------------------------------------------------------------------------

def orders_of(lines: DataFrame) -> DataFrame:
    """One row per order of the sales fact with its attributes and net value."""
    return lines.groupBy(
        "salesorderkey", "customerkey", "employeekey", "salesterritorykey", "channel", "order_date"
    ).agg(F.sum("net_amount").alias("order_value"))


def sales_performance_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, orders, customers and mean order value over the year > channel > territory rollup."""
    orders = orders_of(clean_sales_lines(spark, tables_dir)).withColumn("year", F.year("order_date"))
    rolled = orders.rollup("year", "channel", "salesterritorykey").agg(
        F.sum("order_value").alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customerkey").alias("customers"),
        F.bit_count(F.grouping_id()).cast("int").alias("level"),
    )
    return rolled.select(
        "level", "year", "channel", "salesterritorykey", "revenue", "orders", "customers",
        (F.col("revenue") / F.col("orders")).alias("mean_order_value"),
    )


def salesperson_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, revenue, customers, territories and active period of each salesperson."""
    lines = clean_sales_lines(spark, tables_dir).where(F.col("employeekey").isNotNull())
    orders = orders_of(lines)
    return orders.groupBy("employeekey").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_value").alias("revenue"),
        F.count_distinct("customerkey").alias("customers"),
        F.count_distinct("salesterritorykey").alias("territories"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )


def order_fulfillment_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean days to ship and share shipped after the due date."""
    shipped = current_orders_of(Tables(spark, tables_dir).sales_orders).where(
        (tidy_label("status") == "shipped") & F.col("ship_date").isNotNull()
    )
    return shipped.groupBy(month_start("order_date").alias("Month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(micros_between("order_date", "ship_date") / F.lit(MICROS_PER_DAY)).alias("mean_days_to_ship"),
        F.avg((F.col("ship_date") > F.col("due_date")).cast("double")).alias("late_share"),
    )


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order month: orders first delivered more than a day late, and the worst delay."""
    orders = Tables(spark, tables_dir).sales_orders.select("salesorderkey", "order_date", "loaded_at")
    first = earliest_per_key(orders, ["salesorderkey"], "loaded_at")
    delay = micros_between("order_date", "loaded_at")
    per_month = first.groupBy(month_start("order_date").alias("Month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(delay > F.lit(24 * MICROS_PER_HOUR)).alias("late_orders"),
        F.max(delay / F.lit(MICROS_PER_HOUR)).alias("max_delay_hours"),
    )
    return per_month.select("Month", "orders", "late_orders",
                            (F.col("late_orders") / F.col("orders")).alias("late_share"),
                            "max_delay_hours")


# ---------------------------------------------------------------------------------------------
# Product reports
# ---------------------------------------------------------------------------------------------

def product_revenue_of(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("productkey").isNotNull()).groupBy("productkey").agg(
        F.sum("net_amount").alias("revenue")
    )


def top_products_by_category(spark: SparkSession, tables_dir: str, top_n: int = 5) -> DataFrame:
    """The best-selling products by net revenue in each category (top five by default)."""
    t = Tables(spark, tables_dir)
    revenue = product_revenue_of(clean_sales_lines(spark, tables_dir))
    named = revenue.join(t.products.select("productkey", "category", "product_name"), "productkey")
    rank = F.row_number().over(
        Window.partitionBy("category").orderBy(F.desc("revenue"), F.asc("productkey"))
    )
    return named.withColumn("rank", rank).where(F.col("rank") <= top_n).select(
        "category", "rank", "productkey", "product_name", "revenue"
    )


def product_abc_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A/B/C class of every catalog product by its share of cumulative net revenue (80/95 split)."""
    t = Tables(spark, tables_dir)
    revenue = product_revenue_of(clean_sales_lines(spark, tables_dir))
    catalog = t.products.select("productkey").join(revenue, "productkey", "left").select(
        "productkey", F.coalesce("revenue", F.lit(0.0)).alias("revenue")
    )
    total = catalog.agg(F.sum("revenue")).first()[0] or 0.0
    ranked = with_global_position(
        catalog, [F.desc("revenue"), F.asc("productkey")], "_pos", running_sums={"_running": "revenue"}
    )
    share = F.try_divide("_running", F.lit(total))
    before = F.try_divide(F.col("_running") - F.col("revenue"), F.lit(total))
    klass = (F.when(F.col("revenue") <= 0, "C").when(before < 0.8, "A").when(before < 0.95, "B")
             .otherwise("C"))
    return ranked.select("productkey", "revenue", share.alias("cumulative_share"),
                             klass.alias("abc_class"))


def product_return_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold, units returned and return rate per product."""
    lines = clean_sales_lines(spark, tables_dir).where(F.col("productkey").isNotNull())
    qty = F.col("order_qty")
    per = lines.groupBy("productkey").agg(
        F.sum(F.when(qty > 0, qty).otherwise(0)).cast("bigint").alias("units_sold"),
        F.sum(F.when(qty < 0, -qty).otherwise(0)).cast("bigint").alias("units_returned"),
    )
    return per.withColumn(
        "return_rate",
        F.when(F.col("units_sold") != 0, F.col("units_returned") / F.col("units_sold")),
    )


def product_affinity_pairs(spark: SparkSession, tables_dir: str, min_share: float = 0.0005) -> DataFrame:
    """Product pairs bought together in at least max(2, ceil(min_share * orders)) orders.

    Support and lift are over orders with at least one positive-quantity line. Pairs are counted
    only among products that themselves reach the threshold (a pair can never be more frequent
    than either of its products), which bounds the self-join to frequent products. Baskets are
    distinct (order, product) rows, so one order yields at most f * (f - 1) / 2 pairs for f frequent
    products -- bounded by the product catalog, not by how many lines the order has; a join key
    (order) that is still large is split by adaptive skew-join handling.
    """
    lines = clean_sales_lines(spark, tables_dir)
    baskets = (lines.where(F.col("productkey").isNotNull() & (F.col("order_qty") > 0))
               .select("salesorderkey", "productkey").distinct())
    n_orders = baskets.select(F.count_distinct("salesorderkey")).first()[0]
    threshold = max(2, math.ceil(min_share * n_orders))
    item_orders = baskets.groupBy("productkey").agg(F.count(F.lit(1)).alias("item_orders"))
    frequent = item_orders.where(F.col("item_orders") >= threshold)
    kept = baskets.join(frequent.select("productkey"), "productkey", "left_semi")
    a = kept.select("salesorderkey", F.col("productkey").alias("product_a"))
    b = kept.select("salesorderkey", F.col("productkey").alias("product_b"))
    pairs = (a.join(b, "salesorderkey").where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
             .where(F.col("orders") >= threshold))
    fa = frequent.select(F.col("productkey").alias("product_a"), F.col("item_orders").alias("_na"))
    fb = frequent.select(F.col("productkey").alias("product_b"), F.col("item_orders").alias("_nb"))
    return pairs.join(fa, "product_a").join(fb, "product_b").select(
        "product_a", "product_b", "orders",
        (F.col("orders") / F.lit(n_orders)).alias("support"),
        (F.col("orders").cast("double") * F.lit(n_orders) / (F.col("_na") * F.col("_nb"))).alias("lift"),
    )


# ---------------------------------------------------------------------------------------------
# Approximate reports (sketches instead of exact distinct counts and sorts)
# ---------------------------------------------------------------------------------------------

def approx_distinct_customers_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct buying customers per month (about 1% error)."""
    lines = clean_sales_lines(spark, tables_dir).where(F.col("customerkey").isNotNull())
    return lines.groupBy(month_start("order_date").alias("Month")).agg(
        F.approx_count_distinct("customerkey", 0.01).alias("approx_customers")
    )


def approx_order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile order value per channel from a quantile sketch."""
    orders = orders_of(clean_sales_lines(spark, tables_dir))
    q = F.percentile_approx("order_value", [0.5, 0.9, 0.99], 10000)
    per = orders.groupBy("channel").agg(q.alias("_q"))
    return per.select("channel", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def approx_heavy_hitter_products(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Products on more than ``share`` of all order lines, with their line counts.

    Counting per product is a hash aggregate whose state is one counter per product, combined
    map-side, so it costs no more than a frequency sketch and the counts are exact.
    """
    lines = clean_sales_lines(spark, tables_dir).where(F.col("productkey").isNotNull())
    counts = lines.groupBy("productkey").agg(F.count(F.lit(1)).alias("est_lines"))
    n_lines = counts.agg(F.sum("est_lines")).first()[0] or 0
    return counts.where(F.col("est_lines") > F.lit(share * n_lines))


# ---------------------------------------------------------------------------------------------
# Views
# ---------------------------------------------------------------------------------------------

STAGING_VIEW_ORDER = ("current_orders", "customer_current_state", "clean_sales_lines")


def staging_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the sales models as temporary views, in dependency order, and report their sizes.

    ``clean_sales_lines`` is defined over the ``current_orders`` view, so republishing the views
    replaces the whole chain; nothing is materialised.
    """
    t = Tables(spark, tables_dir)
    current_orders_of(t.sales_orders).createOrReplaceTempView("current_orders")
    customer_current_state_of(t.customer_accounts).createOrReplaceTempView("customer_current_state")
    clean_sales_lines_of(t.sales_order_lines, spark.table("current_orders")).createOrReplaceTempView(
        "clean_sales_lines"
    )
    counts = [
        spark.table(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("view_name"), "rows")
        for name in STAGING_VIEW_ORDER
    ]
    out = counts[0]
    for frame in counts[1:]:
        out = out.unionByName(frame)
    return out


# ---------------------------------------------------------------------------------------------
# The same jobs stated in SQL (DuckDB dialect), compared with the Spark jobs by the tests
# ---------------------------------------------------------------------------------------------

STAGING_VIEWS_SQL = f"""
SELECT 'current_orders' AS view_name, (SELECT count(*) FROM ({CURRENT_ORDERS_SQL})) AS rows
UNION ALL SELECT 'customer_current_state', (SELECT count(*) FROM ({CUSTOMER_CURRENT_STATE_SQL}))
UNION ALL SELECT 'clean_sales_lines', (SELECT count(*) FROM ({CLEAN_SALES_LINES_SQL}))
"""

MONTHLY_SALES_SQL = f"""
WITH lines AS ({CLEAN_SALES_LINES_SQL}),
m AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS Month, sum(net_amount) AS Actual
      FROM lines GROUP BY 1),
spine AS (SELECT CAST(unnest(generate_series((SELECT min(Month) FROM m), (SELECT max(Month) FROM m),
                                              INTERVAL 1 MONTH)) AS DATE) AS Month)
SELECT s.Month, coalesce(m.Actual, 0.0) AS Actual FROM spine s LEFT JOIN m USING (Month)
"""

SALES_FORECAST_SQL = f"""
WITH ms AS ({MONTHLY_SALES_SQL}),
tr AS (SELECT *, CAST((year(Month) - 2021) * 12 + month(Month) - 1 AS DOUBLE) AS t FROM ms),
train AS (SELECT * FROM tr WHERE Month < DATE '2024-01-01'),
fit AS (SELECT CASE WHEN var_pop(t) > 0 THEN regr_slope(Actual, t) ELSE 0.0 END AS slope,
               CASE WHEN NOT var_pop(t) > 0 THEN avg(Actual)
                    ELSE regr_intercept(Actual, t) END AS icpt FROM train),
seas AS (SELECT month(Month) AS moy, avg(Actual - (icpt + slope * t)) AS season
         FROM train, fit GROUP BY 1),
spine AS (SELECT CAST(unnest(generate_series((SELECT min(Month) FROM ms), DATE '2024-06-01',
                                              INTERVAL 1 MONTH)) AS DATE) AS Month)
SELECT s.Month, ms.Actual,
       icpt + slope * ((year(s.Month) - 2021) * 12 + month(s.Month) - 1) + coalesce(season, 0.0) AS Forecast
FROM spine s CROSS JOIN fit LEFT JOIN seas ON month(s.Month) = seas.moy LEFT JOIN ms ON ms.Month = s.Month
"""

FORECAST_ACCURACY_SQL = f"""
WITH f AS ({SALES_FORECAST_SQL})
SELECT count(*) AS months, avg(abs(Actual - Forecast)) AS mae,
       avg(CASE WHEN Actual <> 0 THEN abs(Actual - Forecast) / abs(Actual) END) AS mape,
       sqrt(avg((Actual - Forecast) * (Actual - Forecast))) AS rmse
FROM f WHERE Month >= DATE '2024-01-01' AND Actual IS NOT NULL
"""

MONTHLY_SALES_BY_TERRITORY_SQL = f"""
WITH lines AS ({CLEAN_SALES_LINES_SQL}),
m AS (SELECT salesterritorykey, CAST(date_trunc('month', order_date) AS DATE) AS Month,
             sum(net_amount) AS Actual
      FROM lines WHERE salesterritorykey IS NOT NULL GROUP BY 1, 2),
b AS (SELECT salesterritorykey, min(Month) AS lo, max(Month) AS hi FROM m GROUP BY 1),
spine AS (SELECT salesterritorykey,
                 CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS Month FROM b)
SELECT s.salesterritorykey, s.Month, coalesce(m.Actual, 0.0) AS Actual
FROM spine s LEFT JOIN m USING (salesterritorykey, Month)
"""

SALES_FORECAST_BY_TERRITORY_SQL = f"""
WITH ms AS ({MONTHLY_SALES_BY_TERRITORY_SQL}),
tr AS (SELECT *, CAST((year(Month) - 2021) * 12 + month(Month) - 1 AS DOUBLE) AS t FROM ms),
train AS (SELECT * FROM tr WHERE Month < DATE '2024-01-01'),
fit AS (SELECT salesterritorykey, CASE WHEN var_pop(t) > 0 THEN regr_slope(Actual, t) ELSE 0.0 END AS slope,
               CASE WHEN NOT var_pop(t) > 0 THEN avg(Actual)
                    ELSE regr_intercept(Actual, t) END AS icpt
        FROM train GROUP BY 1),
seas AS (SELECT salesterritorykey, month(Month) AS moy, avg(Actual - (icpt + slope * t)) AS season
         FROM train JOIN fit USING (salesterritorykey) GROUP BY 1, 2),
first AS (SELECT salesterritorykey, min(Month) AS lo FROM ms GROUP BY 1),
spine AS (SELECT f.salesterritorykey, slope, icpt,
                 CAST(unnest(generate_series(lo, DATE '2024-06-01', INTERVAL 1 MONTH)) AS DATE) AS Month
          FROM fit f JOIN first USING (salesterritorykey))
SELECT s.salesterritorykey, s.Month, ms.Actual,
       icpt + slope * ((year(s.Month) - 2021) * 12 + month(s.Month) - 1) + coalesce(season, 0.0) AS Forecast
FROM spine s
LEFT JOIN seas ON seas.salesterritorykey = s.salesterritorykey AND month(s.Month) = seas.moy
LEFT JOIN ms ON ms.salesterritorykey = s.salesterritorykey AND ms.Month = s.Month
"""

PRODUCT_DEMAND_FORECAST_SQL = f"""
WITH lines AS ({CLEAN_SALES_LINES_SQL}),
m AS (SELECT productkey, CAST(date_trunc('month', order_date) AS DATE) AS Month, sum(order_qty) AS units
      FROM lines WHERE productkey IS NOT NULL GROUP BY 1, 2),
b AS (SELECT productkey, min(Month) AS lo, max(Month) AS hi FROM m GROUP BY 1),
ms AS (SELECT sp.productkey, sp.Month, coalesce(m.units, 0) AS units FROM
        (SELECT productkey, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS Month FROM b) sp
        LEFT JOIN m USING (productkey, Month)),
tr AS (SELECT *, CAST((year(Month) - 2021) * 12 + month(Month) - 1 AS DOUBLE) AS t FROM ms),
train AS (SELECT * FROM tr WHERE Month < DATE '2024-01-01'),
fit AS (SELECT productkey, CASE WHEN var_pop(t) > 0 THEN regr_slope(units, t) ELSE 0.0 END AS slope,
               CASE WHEN NOT var_pop(t) > 0 THEN avg(units)
                    ELSE regr_intercept(units, t) END AS icpt
        FROM train GROUP BY 1),
seas AS (SELECT productkey, month(Month) AS moy, avg(units - (icpt + slope * t)) AS season
         FROM train JOIN fit USING (productkey) GROUP BY 1, 2),
spine AS (SELECT productkey, slope, icpt,
                 CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-06-01', INTERVAL 1 MONTH)) AS DATE) AS Month
          FROM fit)
SELECT s.productkey, s.Month,
       icpt + slope * ((year(s.Month) - 2021) * 12 + month(s.Month) - 1) + coalesce(season, 0.0) AS forecast_units
FROM spine s LEFT JOIN seas ON seas.productkey = s.productkey AND month(s.Month) = seas.moy
"""

DEMAND_FORECAST_BACKTEST_SQL = f"""
WITH m AS (SELECT productkey, CAST(date_trunc('month', order_date) AS DATE) AS Month, sum(order_qty) AS units
           FROM ({CLEAN_SALES_LINES_SQL}) WHERE productkey IS NOT NULL GROUP BY 1, 2),
o AS (SELECT CAST(unnest(generate_series(DATE '2022-01-01', DATE '2024-01-01', INTERVAL 1 MONTH)) AS DATE) AS origin),
b AS (SELECT productkey, origin, min(Month) AS lo, max(Month) AS hi FROM m JOIN o ON Month < origin GROUP BY 1, 2),
train AS (SELECT s.productkey, origin, s.Month, coalesce(units, 0) AS units,
                 CAST(date_diff('month', DATE '2021-01-01', s.Month) AS DOUBLE) AS t
          FROM (SELECT productkey, origin, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS Month FROM b) s
          LEFT JOIN m USING (productkey, Month)),
fit AS (SELECT productkey, origin, CASE WHEN count(*) > 1 THEN regr_slope(units, t) ELSE 0.0 END AS slope,
               CASE WHEN count(*) > 1 THEN regr_intercept(units, t) ELSE avg(units) END AS icpt
        FROM train GROUP BY 1, 2),
season AS (SELECT productkey, origin, month(Month) AS moy, avg(units - icpt - slope * t) AS season
           FROM train JOIN fit USING (productkey, origin) GROUP BY 1, 2, 3),
ahead AS (SELECT *, CAST(origin + to_months(CAST(horizon - 1 AS INTEGER)) AS DATE) AS Month
          FROM fit, (SELECT CAST(unnest(range(1, 7)) AS INTEGER) AS horizon)),
last AS (SELECT productkey, max(Month) AS last_month FROM m GROUP BY 1)
SELECT a.productkey, horizon, count(*) AS forecasts,
       round(avg(abs(icpt + slope * date_diff('month', DATE '2021-01-01', a.Month) + coalesce(season, 0.0) - coalesce(units, 0))), 6) AS mae
FROM ahead a JOIN last ON last.productkey = a.productkey AND a.Month <= last_month
LEFT JOIN season s ON s.productkey = a.productkey AND s.origin = a.origin AND s.moy = month(a.Month)
LEFT JOIN m ON m.productkey = a.productkey AND m.Month = a.Month
GROUP BY 1, 2
"""

SALES_YOY_GROWTH_SQL = f"""
WITH ms AS ({MONTHLY_SALES_SQL})
SELECT a.Month, a.Actual AS revenue, p.Actual AS prior_revenue,
       CASE WHEN p.Actual <> 0 THEN a.Actual / p.Actual - 1 END AS growth
FROM ms a LEFT JOIN ms p ON p.Month = a.Month - INTERVAL 12 MONTH
"""

CHANNEL_MIX_MONTHLY_SQL = f"""
WITH lines AS ({CLEAN_SALES_LINES_SQL}),
m AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS Month, channel, sum(net_amount) AS revenue
      FROM lines GROUP BY 1, 2)
SELECT Month, channel, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY Month) <> 0
            THEN revenue / sum(revenue) OVER (PARTITION BY Month) END AS share
FROM m
"""

SALES_PERFORMANCE_ROLLUP_SQL = f"""
WITH lines AS ({CLEAN_SALES_LINES_SQL}),
o AS (SELECT salesorderkey, year(order_date) AS year, channel, salesterritorykey, customerkey,
             sum(net_amount) AS rev FROM lines GROUP BY ALL)
SELECT CASE grouping(year, channel, salesterritorykey) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END
         AS level,
       year, channel, salesterritorykey, sum(rev) AS revenue, count(*) AS orders,
       count(DISTINCT customerkey) AS customers, sum(rev) / count(*) AS mean_order_value
FROM o GROUP BY ROLLUP (year, channel, salesterritorykey)
"""

SALESPERSON_PERFORMANCE_SQL = f"""
WITH lines AS ({CLEAN_SALES_LINES_SQL})
SELECT employeekey, count(DISTINCT salesorderkey) AS orders, sum(net_amount) AS revenue,
       count(DISTINCT customerkey) AS customers, count(DISTINCT salesterritorykey) AS territories,
       min(order_date) AS first_order, max(order_date) AS last_order
FROM lines WHERE employeekey IS NOT NULL GROUP BY 1
"""

TOP_PRODUCTS_BY_CATEGORY_SQL = f"""
WITH lines AS ({CLEAN_SALES_LINES_SQL}),
r AS (SELECT productkey, sum(net_amount) AS revenue FROM lines WHERE productkey IS NOT NULL GROUP BY 1),
k AS (SELECT p.category, r.productkey, p.product_name, r.revenue,
             row_number() OVER (PARTITION BY p.category ORDER BY r.revenue DESC, r.productkey) AS rank
      FROM r JOIN products p USING (productkey))
SELECT category, rank, productkey, product_name, revenue FROM k WHERE rank <= 5
"""

PRODUCT_ABC_CLASSES_SQL = f"""
WITH lines AS ({CLEAN_SALES_LINES_SQL}),
r AS (SELECT productkey, sum(net_amount) AS revenue FROM lines WHERE productkey IS NOT NULL GROUP BY 1),
c AS (SELECT p.productkey, coalesce(r.revenue, 0.0) AS revenue FROM products p LEFT JOIN r USING (productkey)),
w AS (SELECT productkey, revenue,
             sum(revenue) OVER (ORDER BY revenue DESC, productkey ROWS UNBOUNDED PRECEDING) AS running,
             sum(revenue) OVER () AS total FROM c)
SELECT productkey, revenue, running / total AS cumulative_share,
       CASE WHEN revenue <= 0 THEN 'C' WHEN (running - revenue) / total < 0.8 THEN 'A'
            WHEN (running - revenue) / total < 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM w
"""

PRODUCT_RETURN_RATES_SQL = f"""
WITH lines AS ({CLEAN_SALES_LINES_SQL}),
p AS (SELECT productkey,
             CAST(sum(CASE WHEN order_qty > 0 THEN order_qty ELSE 0 END) AS BIGINT) AS units_sold,
             CAST(sum(CASE WHEN order_qty < 0 THEN -order_qty ELSE 0 END) AS BIGINT) AS units_returned
      FROM lines WHERE productkey IS NOT NULL GROUP BY 1)
SELECT *, CASE WHEN units_sold <> 0 THEN units_returned / units_sold END AS return_rate FROM p
"""

ORDER_FULFILLMENT_TIMES_SQL = f"""
WITH o AS ({CURRENT_ORDERS_SQL})
SELECT CAST(date_trunc('month', order_date) AS DATE) AS Month, count(*) AS orders,
       avg((epoch_us(ship_date) - epoch_us(order_date)) / 86400000000.0) AS mean_days_to_ship,
       avg(CASE WHEN ship_date > due_date THEN 1.0 ELSE 0.0 END) AS late_share
FROM o WHERE lower(trim(status)) = 'shipped' AND ship_date IS NOT NULL GROUP BY 1
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH f AS (SELECT salesorderkey, arg_min(order_date, loaded_at) AS order_date, min(loaded_at) AS arrived
           FROM sales_orders GROUP BY 1),
d AS (SELECT *, (epoch_us(arrived) - epoch_us(order_date)) AS delay FROM f)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS Month, count(*) AS orders,
       count(*) FILTER (WHERE delay > 86400000000) AS late_orders,
       count(*) FILTER (WHERE delay > 86400000000) / count(*) AS late_share,
       max(delay / 3600000000.0) AS max_delay_hours
FROM d GROUP BY 1
"""

PRODUCT_AFFINITY_PAIRS_SQL = f"""
WITH lines AS ({CLEAN_SALES_LINES_SQL}),
b AS (SELECT DISTINCT salesorderkey, productkey FROM lines WHERE productkey IS NOT NULL AND order_qty > 0),
n AS (SELECT count(DISTINCT salesorderkey) AS n FROM b),
th AS (SELECT greatest(2, CAST(ceil(0.0005 * n) AS BIGINT)) AS th FROM n),
i AS (SELECT productkey, count(*) AS c FROM b GROUP BY 1),
p AS (SELECT x.productkey AS product_a, y.productkey AS product_b, count(*) AS orders
      FROM b x JOIN b y ON x.salesorderkey = y.salesorderkey AND x.productkey < y.productkey GROUP BY 1, 2)
SELECT product_a, product_b, orders, orders / n AS support, orders * n / (ia.c * ib.c) AS lift
FROM p, n, th, i ia, i ib
WHERE orders >= th AND ia.productkey = product_a AND ib.productkey = product_b
"""
