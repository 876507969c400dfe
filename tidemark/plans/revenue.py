"""Revenue as finance asks for it: restated after a month closed, and in one currency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import month_start
from tidemark.functions.text import tidy_label
from tidemark.operators.latest import latest_per_key
from tidemark.plans.ingest import json_scan_of
from tidemark.plans.orders import CLEAN_SALES_LINES_SQL, CURRENT_ORDERS_SQL, clean_sales_lines
from tidemark.plans.sales import MONTHLY_SALES_SQL, monthly_sales
from tidemark.sources.tables import Tables

RATES_FILE = "Currency_Rates.json"


def _next_month(ts: str) -> Column:
    """The first day of a month that is later than ``ts``."""
    return F.add_months(month_start(ts), 1)


def revenue_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's revenue as it stood on the first day of every later month, until all data had arrived.

    An order version is known from its arrival until the next version arrives, and a line counts once
    both have arrived. Amounts are first summed by month and period of validity, which leaves a table
    bounded by the number of months; only that table is spread over the reporting days.
    """
    t = Tables(spark, tables_dir)
    lines = (t.sales_order_lines.where(F.col("order_qty").isNotNull()).dropDuplicates(["salesorderkey", "line_number"])
             .groupBy("salesorderkey", _next_month("loaded_at").alias("line_from"))
             .agg(F.sum(F.col("order_qty") * F.col("unit_price") * (1 - F.coalesce("unit_price_discount", F.lit(0.0)))).alias("amount")))
    arrivals = Window.partitionBy("salesorderkey").orderBy("loaded_at")
    versions = (t.sales_orders.select("salesorderkey", "loaded_at", "order_date", "status").dropDuplicates(["salesorderkey", "loaded_at"])
                .withColumn("replaced_at", F.lead("loaded_at").over(arrivals))
                .where(tidy_label("status") != "cancelled")
                .select("salesorderkey", month_start("order_date").alias("Month"),
                        _next_month("loaded_at").alias("order_from"), _next_month("replaced_at").alias("until")))
    known = (lines.join(versions, "salesorderkey")
             .groupBy("Month", F.greatest("line_from", "order_from").alias("from"), "until").agg(F.sum("amount").alias("amount"))
             .where(F.col("until").isNull() | (F.col("from") < F.col("until"))))

    newest = t.sales_orders.select("loaded_at").union(t.sales_order_lines.select("loaded_at")).agg(F.max("loaded_at").alias("newest")).select(_next_month("newest")).first()[0]
    after = F.add_months("Month", 1)
    last = F.greatest(after, F.lit(newest).cast("date"))
    days = monthly_sales(spark, tables_dir).select("Month", F.explode(F.sequence(after, last, F.expr("interval 1 month"))).alias("as_of"))
    in_force = (F.col("from") <= F.col("as_of")) & (F.col("until").isNull() | (F.col("as_of") < F.col("until")))
    return (days.join(known, "Month", "left").groupBy("Month", "as_of")
            .agg(F.coalesce(F.sum(F.when(in_force, F.col("amount"))), F.lit(0.0)).alias("revenue")))


def currency_rates(landing: DataFrame) -> DataFrame:
    """``currency`` and its ``rate`` in US dollars from the landed rates file; empty if it is missing or broken."""
    cells = json_scan_of(landing.where(F.col("file_name") == RATES_FILE))
    of = lambda name: F.max(F.when(F.col("column_name") == name, F.col("value")))
    rates = cells.groupBy("record_no").agg(F.upper(F.trim(of("currency_code"))).alias("currency"),
                                           of("rate_to_usd").try_cast("double").alias("rate"))
    return rates.where(F.col("currency").isNotNull()).groupBy("currency").agg(F.max("rate").alias("rate"))


def revenue_in_usd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue per order currency, and in US dollars where the landed rates know the currency."""
    t = Tables(spark, tables_dir)
    orders = (clean_sales_lines(spark, tables_dir).groupBy("salesorderkey", month_start("order_date").alias("Month"))
              .agg(F.sum("net_amount").alias("amount")))
    currency = latest_per_key(t.sales_orders.select("salesorderkey", "currency", "loaded_at"), ["salesorderkey"], "loaded_at").select(
        "salesorderkey", F.upper(F.trim("currency")).alias("currency"))
    monthly = orders.join(currency, "salesorderkey").groupBy("Month", "currency").agg(F.sum("amount").alias("revenue"))
    return monthly.join(currency_rates(t.landing_files), "currency", "left").select(
        "Month", "currency", "revenue", "rate", (F.col("revenue") * F.col("rate")).alias("revenue_usd"))


# ---------------------------------------------------------------------------------------------
# The same jobs stated in SQL (DuckDB dialect), compared with the Spark jobs by the tests
# ---------------------------------------------------------------------------------------------

REVENUE_RESTATEMENTS_SQL = f"""
WITH newest AS (SELECT date_trunc('month', max(loaded_at)) + INTERVAL 1 MONTH AS last_day
                FROM (SELECT loaded_at FROM sales_orders UNION ALL SELECT loaded_at FROM sales_order_lines)),
days AS (SELECT Month, unnest(generate_series(Month + INTERVAL 1 MONTH, greatest(Month + INTERVAL 1 MONTH, last_day), INTERVAL 1 MONTH)) AS as_of
         FROM ({MONTHLY_SALES_SQL}), newest),
known AS (SELECT d.as_of, o.salesorderkey, arg_max(o.order_date, o.loaded_at) AS order_date, arg_max(o.status, o.loaded_at) AS status
          FROM (SELECT DISTINCT as_of FROM days) d JOIN sales_orders o ON o.loaded_at < d.as_of GROUP BY ALL),
lines AS (SELECT DISTINCT ON (salesorderkey, line_number) * FROM sales_order_lines WHERE order_qty IS NOT NULL),
sums AS (SELECT k.as_of, date_trunc('month', k.order_date) AS Month,
                sum(l.order_qty * l.unit_price * (1 - coalesce(l.unit_price_discount, 0))) AS revenue
         FROM known k JOIN lines l ON l.salesorderkey = k.salesorderkey AND l.loaded_at < k.as_of
         WHERE lower(trim(k.status)) <> 'cancelled' GROUP BY ALL)
SELECT d.Month, CAST(d.as_of AS DATE) AS as_of, coalesce(s.revenue, 0.0) AS revenue
FROM days d LEFT JOIN sums s ON s.Month = d.Month AND s.as_of = d.as_of
"""

REVENUE_IN_USD_SQL = f"""
WITH file AS (SELECT content FROM landing_files WHERE file_name = '{RATES_FILE}'),
rates AS (SELECT unnest(CAST(content->'Currency Code' AS VARCHAR[])) AS currency, unnest(CAST(content->'Rate To USD' AS DOUBLE[])) AS rate FROM file),
lines AS (SELECT CAST(date_trunc('month', l.order_date) AS DATE) AS Month, upper(trim(o.currency)) AS currency, sum(l.net_amount) AS revenue
          FROM ({CLEAN_SALES_LINES_SQL}) l JOIN ({CURRENT_ORDERS_SQL}) o USING (salesorderkey) GROUP BY ALL)
SELECT Month, currency, revenue, rate, revenue * rate AS revenue_usd FROM lines LEFT JOIN rates USING (currency)
"""
