"""Orders on their way: the backlog per day, and what resellers report about the same orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.text import tidy_label
from tidemark.operators.latest import latest_per_key
from tidemark.plans.orders import CURRENT_ORDERS_SQL
from tidemark.sources.tables import Tables


def order_backlog_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders open, and open past their due date, at the end of every day.

    Each order adds one on the day it opens and takes one away on the day it ships; running totals over
    the days give the backlog, so an order is read once however long it stays open.
    """
    orders = latest_per_key(
        Tables(spark, tables_dir).sales_orders.select("salesorderkey", "order_date", "due_date", "ship_date", "status", "loaded_at"),
        ["salesorderkey"], "loaded_at")
    status = tidy_label("status")
    live = orders.where((status != "cancelled") & ~((status == "shipped") & F.col("ship_date").isNull())).select(
        F.to_date("order_date").alias("opened"), F.to_date("due_date").alias("due"), F.to_date("ship_date").alias("shipped"))

    def change(start, counted: str):
        shipped_later = F.col("shipped").isNull() | (F.col("shipped") > start)
        steps = F.array(F.struct(start.alias("day"), F.lit(1).alias("n")), F.struct(F.col("shipped").alias("day"), F.lit(-1).alias("n")))
        return (live.where(shipped_later).select(F.inline(steps)).where(F.col("day").isNotNull())
                .groupBy("day").agg(F.sum("n").alias(counted)))

    days = live.agg(F.min("opened").alias("a"), F.max("opened").alias("b")).where(F.col("a").isNotNull()).select(
        F.explode(F.sequence("a", "b")).alias("day"))
    changes = change(F.col("opened"), "open_orders").join(change(F.greatest("opened", "due"), "overdue_orders"), "day", "full")
    # One row per calendar day, so the running total fits one task at any number of orders.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.join(changes, "day", "left").select("day", *[
        F.coalesce(F.sum(name).over(so_far), F.lit(0)).cast("bigint").alias(name) for name in ("open_orders", "overdue_orders")])


def reseller_export_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported reseller lines that our orders lack, or whose quantity or price differs there."""
    t = Tables(spark, tables_dir)
    exported = latest_per_key(
        t.reseller_exports.select("export_number", "line_number", "salesorderkey", "order_qty", "unit_price", "exported_at"),
        ["export_number", "line_number"], "exported_at")
    orders = t.sales_orders.select("salesorderkey").distinct().withColumn("has_order", F.lit(True))
    lines = t.sales_order_lines.dropDuplicates(["salesorderkey", "line_number"]).select(
        "salesorderkey", "line_number", F.col("order_qty").alias("source_qty"), F.col("unit_price").alias("source_price"), F.lit(True).alias("has_line"))
    other_qty = ~F.col("order_qty").eqNullSafe(F.col("source_qty"))
    other_price = ~F.col("unit_price").eqNullSafe(F.col("source_price"))
    issue = (F.when(F.col("has_order").isNull(), "missing_order").when(F.col("has_line").isNull(), "missing_line")
             .when(other_qty & other_price, "quantity_and_price").when(other_qty, "quantity").when(other_price, "price"))
    known = F.col("has_order").isNotNull()
    return (exported.join(lines, ["salesorderkey", "line_number"], "left").join(orders, "salesorderkey", "left")
            .withColumn("issue", issue).where(F.col("issue").isNotNull())
            .select("export_number", "line_number", "salesorderkey", "issue", F.col("order_qty").alias("exported_qty"),
                    F.when(known, F.col("source_qty")).alias("source_qty"), F.col("unit_price").alias("exported_price"),
                    F.when(known, F.col("source_price")).alias("source_price")))


# ---------------------------------------------------------------------------------------------
# The same jobs stated in SQL (DuckDB dialect), compared with the Spark jobs by the tests
# ---------------------------------------------------------------------------------------------

ORDER_BACKLOG_DAILY_SQL = f"""
WITH o AS (SELECT *, lower(trim(status)) AS s FROM ({CURRENT_ORDERS_SQL})),
live AS (SELECT * FROM o WHERE s <> 'cancelled' AND NOT (s = 'shipped' AND ship_date IS NULL)),
days AS (SELECT unnest(generate_series(min(date_trunc('day', order_date)), max(date_trunc('day', order_date)), INTERVAL 1 DAY)) AS day FROM live)
SELECT CAST(day AS DATE) AS day, count(salesorderkey) AS open_orders,
       count(salesorderkey) FILTER (WHERE due_date < day + INTERVAL 1 DAY) AS overdue_orders
FROM days LEFT JOIN live ON order_date < day + INTERVAL 1 DAY AND (ship_date IS NULL OR ship_date >= day + INTERVAL 1 DAY)
GROUP BY 1
"""

RESELLER_EXPORT_RECONCILIATION_SQL = """
WITH e AS (SELECT DISTINCT ON (export_number, line_number) * FROM reseller_exports ORDER BY export_number, line_number, exported_at DESC),
l AS (SELECT DISTINCT ON (salesorderkey, line_number) * FROM sales_order_lines),
c AS (SELECT e.*, l.order_qty AS source_qty, l.unit_price AS source_price,
             CASE WHEN e.salesorderkey IS NULL OR e.salesorderkey NOT IN (SELECT salesorderkey FROM sales_orders) THEN 'missing_order'
                  WHEN l.line_number IS NULL THEN 'missing_line'
                  WHEN e.order_qty IS DISTINCT FROM l.order_qty AND e.unit_price IS DISTINCT FROM l.unit_price THEN 'quantity_and_price'
                  WHEN e.order_qty IS DISTINCT FROM l.order_qty THEN 'quantity'
                  WHEN e.unit_price IS DISTINCT FROM l.unit_price THEN 'price' END AS issue
      FROM e LEFT JOIN l ON l.salesorderkey = e.salesorderkey AND l.line_number = e.line_number)
SELECT export_number, line_number, salesorderkey, issue, order_qty AS exported_qty,
       CASE WHEN issue <> 'missing_order' THEN source_qty END AS source_qty, unit_price AS exported_price,
       CASE WHEN issue <> 'missing_order' THEN source_price END AS source_price
FROM c WHERE issue IS NOT NULL
"""
