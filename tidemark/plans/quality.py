"""Data-quality counters for the sales source tables, one number per named check.

Each table is counted in one pass for all of its checks; only the current version of each order needs a second look at the
orders. Repeated rows collapse to distinct ones with their number of copies. Tables that refer to each other meet as counts
per key, not in a join, so an order with very many lines or a customer with very many orders is spread over tasks.
Duplicates are counted over whole rows, not keys, so a load that breaks the "copies are identical" rule shows up here
instead of being hidden.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.orders import CURRENT_ORDERS_SQL, current_orders_of
from tidemark.sources.tables import Tables

CHECKS = (
    "order_rows_repeated", "order_versions_superseded", "line_rows_repeated", "lines_without_order",
    "lines_null_product", "lines_unknown_product", "lines_null_qty", "lines_negative_qty",
    "orders_null_customer", "orders_unknown_customer", "snapshots_negative_on_hand",
)


def _check(df: DataFrame, **values: Column) -> DataFrame:
    """A row ``(check, violations)`` for each name: its value summed up over ``df``."""
    sums = df.agg(*[F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias(name) for name, value in values.items()])
    return sums.unpivot([], list(values), "check", "violations")


def _copies(df: DataFrame) -> DataFrame:
    """Distinct rows of ``df`` with their number of copies ``_n``."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))


def _sums(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` of either table with the sums of all other columns, null for the table that lacks it."""
    both = left.unionByName(right, allowMissingColumns=True)
    return both.groupBy(key).agg(*[F.sum(c).alias(c) for c in both.columns if c != key])


def sales_data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of the known defects of the sales sources; all eleven checks always appear."""
    t = Tables(spark, tables_dir)
    orders, lines = t.sales_orders, t.sales_order_lines
    order, product, customer, qty = F.col("salesorderkey"), F.col("productkey"), F.col("customerkey"), F.col("order_qty")
    catalog = t.products.select("productkey").distinct().withColumn("known", F.lit(True))

    order_counts = _copies(orders).select(order, F.lit(1).alias("versions"), (F.col("_n") - 1).alias("order_rows_repeated"))
    line_counts = _copies(lines).join(catalog, "productkey", "left").select(
        order,
        F.lit(1).alias("lines"),
        (F.col("_n") - 1).alias("line_rows_repeated"),
        product.isNull().cast("int").alias("lines_null_product"),
        (product.isNotNull() & F.col("known").isNull()).cast("int").alias("lines_unknown_product"),
        qty.isNull().cast("int").alias("lines_null_qty"),
        (qty < 0).cast("int").alias("lines_negative_qty"),
    )
    by_order = _sums(order_counts, line_counts, "salesorderkey")
    by_customer = _sums(current_orders_of(orders).select(customer, F.lit(1).alias("orders")),
                        t.customer_accounts.select(customer, F.lit(1).alias("accounts")), "customerkey")
    return (
        _check(by_order,
               order_versions_superseded=F.col("versions") - 1,
               lines_without_order=F.when(F.col("versions").isNull() | order.isNull(), F.col("lines")),
               **{name: F.col(name) for name in CHECKS if name in by_order.columns})
        .unionByName(_check(by_customer,
                            orders_null_customer=F.when(customer.isNull(), F.col("orders")),
                            orders_unknown_customer=F.when(customer.isNotNull() & F.col("accounts").isNull(), F.col("orders"))))
        .unionByName(_check(t.inventory_snapshots.distinct(), snapshots_negative_on_hand=(F.col("units_on_hand") < 0).cast("int")))
    )


SALES_DATA_QUALITY_REPORT_SQL = f"""
WITH dl AS (SELECT DISTINCT * FROM sales_order_lines),
co AS ({CURRENT_ORDERS_SQL})
SELECT 'order_rows_repeated' AS "check",
       (SELECT count(*) FROM sales_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_orders)) AS violations
UNION ALL SELECT 'order_versions_superseded',
       (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_orders))
       - (SELECT count(DISTINCT salesorderkey) FROM sales_orders)
UNION ALL SELECT 'line_rows_repeated', (SELECT count(*) FROM sales_order_lines) - (SELECT count(*) FROM dl)
UNION ALL SELECT 'lines_without_order',
       (SELECT count(*) FROM dl WHERE salesorderkey NOT IN (SELECT salesorderkey FROM sales_orders))
UNION ALL SELECT 'lines_null_product', (SELECT count(*) FROM dl WHERE productkey IS NULL)
UNION ALL SELECT 'lines_unknown_product',
       (SELECT count(*) FROM dl WHERE productkey IS NOT NULL AND productkey NOT IN (SELECT productkey FROM products))
UNION ALL SELECT 'lines_null_qty', (SELECT count(*) FROM dl WHERE order_qty IS NULL)
UNION ALL SELECT 'lines_negative_qty', (SELECT count(*) FROM dl WHERE order_qty < 0)
UNION ALL SELECT 'orders_null_customer', (SELECT count(*) FROM co WHERE customerkey IS NULL)
UNION ALL SELECT 'orders_unknown_customer',
       (SELECT count(*) FROM co WHERE customerkey IS NOT NULL
          AND customerkey NOT IN (SELECT customerkey FROM customer_accounts WHERE customerkey IS NOT NULL))
UNION ALL SELECT 'snapshots_negative_on_hand',
       (SELECT count(*) FROM (SELECT DISTINCT * FROM inventory_snapshots) WHERE units_on_hand < 0)
"""
