"""Plans for the months ahead: forecasts that add up, what to buy, and who gets the stock there is."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import settings
from tidemark.functions.dates import ts_literal
from tidemark.functions.text import tidy_label
from tidemark.operators.latest import latest_per_key
from tidemark.operators.ranking import with_global_position
from tidemark.operators.series import fill_month_gaps, trend_seasonal_forecast
from tidemark.plans.inventory import AS_OF, LATEST_STOCK_POSITION_SQL, latest_stock_position_of
from tidemark.plans.orders import CLEAN_SALES_LINES_SQL, CURRENT_ORDERS_SQL, clean_sales_lines
from tidemark.plans.sales import FORECAST_CUTOFF, FORECAST_LAST_MONTH, monthly_product_units
from tidemark.sources.tables import Tables

UNKNOWN_CATEGORY = "Unknown"
PLAN_LAST_MONTH = "2024-09-01"


# ---------------------------------------------------------------------------------------------
# Forecasts that add up
# ---------------------------------------------------------------------------------------------

def reconciled(base: DataFrame) -> DataFrame:
    """Add ``forecast_units``: values that add up and differ least from ``base_units`` in their squares.

    ``base`` has ``level`` (product, category, total), ``category``, ``productkey``, ``Month`` and ``base_units``. Products of one
    category all move by the same amount, so the least-squares solution is a formula over sums per category and
    month, and no system of equations is solved however many products there are.
    """
    at = lambda level: base.where(F.col("level") == level)
    sums = at("product").groupBy("category", "Month").agg(F.sum("base_units").alias("parts"), F.count("*").alias("n"))
    categories = sums.join(at("category").select("category", "Month", "base_units"), ["category", "Month"])
    gap, share = F.col("base_units") - F.col("parts"), F.col("n") / (F.col("n") + 1)
    totals = categories.groupBy("Month").agg(F.sum("parts").alias("all_parts"), F.sum(share * gap).alias("gaps"), F.sum(share).alias("shares"))
    excess = ((F.col("all_parts") - F.col("base_units") + F.col("gaps")) / (F.col("shares") + 1)).alias("excess")
    months = totals.join(at("total").select("Month", "base_units"), "Month").select("Month", excess)
    moves = categories.join(months, "Month").select("category", "Month", "parts", "n", ((gap - F.col("excess")) / (F.col("n") + 1)).alias("move"))
    of_category = moves.select("category", "Month", (F.col("parts") + F.col("n") * F.col("move")).alias("forecast_units"))
    names = ["level", "category", "productkey", "Month", "base_units"]
    return (at("product").join(moves, ["category", "Month"]).select(*names, (F.col("base_units") + F.col("move")).alias("forecast_units"))
            .unionByName(at("category").join(of_category, ["category", "Month"]).select(*names, "forecast_units"))
            .unionByName(at("total").join(of_category.groupBy("Month").agg(F.sum("forecast_units").alias("forecast_units")), "Month")
                         .select(*names, "forecast_units")))


def base_forecasts(units: DataFrame, products: DataFrame) -> DataFrame:
    """Each product, each category and the total forecast on its own from monthly units per product."""
    category = F.coalesce("category", F.lit(UNKNOWN_CATEGORY))
    series = lambda level, category, product: F.struct(
        F.lit(level).alias("level"), category.cast("string").alias("category"), product.cast("long").alias("productkey"))
    nothing = F.lit(None)
    named = units.join(products.select("productkey", "category"), "productkey", "left").select("Month", "units", F.explode(F.array(
        series("product", category, F.col("productkey")), series("category", category, nothing), series("total", nothing, nothing))).alias("name"))
    monthly = named.groupBy(F.to_json("name").alias("series"), "name", "Month").agg(F.sum("units").alias("units"))
    forecast = trend_seasonal_forecast(
        fill_month_gaps(monthly.select("series", "Month", "units"), ["units"], by=["series"]), "units", FORECAST_CUTOFF, FORECAST_LAST_MONTH,
        by=["series"], forecast_col="base_units")
    return (forecast.where(F.col("Month") >= F.lit(FORECAST_CUTOFF).cast("date"))
            .join(monthly.select("series", "name").distinct(), "series").select("name.*", "Month", "base_units"))


def reconciled_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly units forecast for products, categories and the company so that the parts add up to the totals."""
    settings.checkpoint_root(spark)
    units = monthly_product_units(spark, tables_dir).checkpoint()
    base = base_forecasts(units, Tables(spark, tables_dir).products).checkpoint()
    return reconciled(base).withColumns({name: F.round(name, 4) for name in ("base_units", "forecast_units")})


# ---------------------------------------------------------------------------------------------
# Open orders, purchases and allocation
# ---------------------------------------------------------------------------------------------

def open_lines(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Sold lines of orders that had not been shipped when the day ``as_of`` began."""
    orders = latest_per_key(Tables(spark, tables_dir).sales_orders.select("salesorderkey", "order_date", "ship_date", "status", "loaded_at"),
                            ["salesorderkey"], "loaded_at")
    shipped = F.col("ship_date") < ts_literal(as_of)
    waiting = orders.where((F.col("order_date") < ts_literal(as_of)) & ~F.coalesce(shipped, F.lit(False))
                           & ~((tidy_label("status") == "shipped") & F.col("ship_date").isNull()))
    return clean_sales_lines(spark, tables_dir).where("order_qty > 0").join(waiting.select("salesorderkey"), "salesorderkey", "left_semi")


def stock_on_hand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units of each product at its latest counts, over all warehouses."""
    positions = latest_stock_position_of(Tables(spark, tables_dir).inventory_snapshots)
    return positions.groupBy("productkey").agg(F.coalesce(F.sum("units_on_hand"), F.lit(0)).cast("long").alias("on_hand"))


def purchase_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units of each product to buy for July to September 2024, and what they cost."""
    settings.checkpoint_root(spark)
    series = fill_month_gaps(monthly_product_units(spark, tables_dir).checkpoint(), ["units"], by=["productkey"])
    forecast = trend_seasonal_forecast(series, "units", AS_OF, PLAN_LAST_MONTH, by=["productkey"])
    demand = forecast.where(F.col("Month") >= F.lit(AS_OF).cast("date")).groupBy("productkey").agg(
        F.round(F.sum(F.greatest("Forecast", F.lit(0.0))), 4).alias("demand_units"))
    waiting = open_lines(spark, tables_dir).groupBy("productkey").agg(F.sum("order_qty").alias("open_units"))
    sold = Tables(spark, tables_dir).products.where(F.col("sell_end").isNull() | (F.col("sell_end") >= F.lit(AS_OF).cast("date")))
    known = sold.select("productkey", "safety_stock", "standard_cost")
    for table in (stock_on_hand(spark, tables_dir), waiting, demand):
        known = known.join(table, "productkey", "left")
    known = known.fillna(0, ["on_hand", "open_units", "demand_units", "safety_stock"])
    short = F.col("demand_units") + F.col("open_units") + F.col("safety_stock") - F.col("on_hand")
    return known.withColumn("order_units", F.greatest(F.ceil(short), F.lit(0)).cast("long")).select(
        "productkey", "on_hand", "open_units", "demand_units", "order_units", (F.col("order_units") * F.col("standard_cost")).alias("order_cost"))


def backlog_allocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many units each waiting order line gets from the stock on hand, oldest order first.

    The lines of all products are put in one order and summed up over ranges of it, so a product that waits in very many
    orders is spread over tasks.
    """
    lines = open_lines(spark, tables_dir).select("salesorderkey", "line_number", "productkey", "order_qty", "order_date")
    ranked = with_global_position(lines, [F.asc_nulls_first(name) for name in ("productkey", "order_date", "salesorderkey", "line_number")],
                                  "position", running_sums={"so_far": "order_qty"})
    before = F.col("so_far") - F.col("order_qty")
    starts = ranked.groupBy("productkey").agg(F.min(before).alias("start"))
    served = (ranked.join(starts, "productkey", "left").join(stock_on_hand(spark, tables_dir), "productkey", "left")
              .withColumn("left_over", F.greatest(F.coalesce("on_hand", F.lit(0)), F.lit(0)) - (before - F.col("start"))))
    allotted = F.coalesce(F.greatest(F.lit(0), F.least(F.col("left_over"), F.col("order_qty"))), F.lit(0)).cast("int")
    served = served.select("salesorderkey", "line_number", "productkey", "order_qty",
                           F.when(F.col("productkey").isNull(), 0).otherwise(allotted).alias("allotted_qty"))
    state = (F.when(F.min(F.col("allotted_qty") == F.col("order_qty")), "complete").when(F.max("allotted_qty") == 0, "none").otherwise("partial"))
    return served.join(served.groupBy("salesorderkey").agg(state.alias("order_state")), "salesorderkey")


# ---------------------------------------------------------------------------------------------
# The same jobs stated in SQL (DuckDB dialect), compared with the Spark jobs by the tests
# ---------------------------------------------------------------------------------------------

_OPEN_LINES_SQL = f"""
SELECT l.* FROM ({CLEAN_SALES_LINES_SQL}) l JOIN ({CURRENT_ORDERS_SQL}) o USING (salesorderkey)
WHERE l.order_qty > 0 AND o.order_date < TIMESTAMP '2024-07-01' AND (o.ship_date IS NULL OR o.ship_date >= TIMESTAMP '2024-07-01')
  AND NOT (lower(trim(o.status)) = 'shipped' AND o.ship_date IS NULL)
"""

BACKLOG_ALLOCATION_SQL = f"""
WITH s AS (SELECT productkey, greatest(coalesce(sum(units_on_hand), 0), 0) AS stock FROM ({LATEST_STOCK_POSITION_SQL}) GROUP BY 1),
r AS (SELECT l.*, coalesce(stock, 0) - coalesce(sum(order_qty) OVER (PARTITION BY l.productkey ORDER BY order_date, salesorderkey, line_number
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS rest
      FROM ({_OPEN_LINES_SQL}) l LEFT JOIN s ON s.productkey = l.productkey),
a AS (SELECT salesorderkey, line_number, productkey, order_qty,
             CASE WHEN productkey IS NULL THEN 0 ELSE greatest(0, least(rest, order_qty)) END AS allotted_qty FROM r)
SELECT *, CASE WHEN bool_and(allotted_qty = order_qty) OVER (PARTITION BY salesorderkey) THEN 'complete'
               WHEN max(allotted_qty) OVER (PARTITION BY salesorderkey) = 0 THEN 'none' ELSE 'partial' END AS order_state FROM a
"""
