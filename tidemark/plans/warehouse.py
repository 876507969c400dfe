"""The sales warehouse: a fact table of order lines and the dimension tables its keys lead to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.dimensions import CLEAN_SALESPERSONS_SQL, CLEAN_TERRITORIES_SQL, clean_salespersons, clean_territories
from tidemark.plans.orders import CLEAN_SALES_LINES_SQL, CUSTOMER_HISTORY_SQL, clean_sales_lines, customer_history
from tidemark.sinks.catalog import replace_table
from tidemark.sources.tables import Tables

#: The key of the row that every dimension has for lines whose own key is missing or unknown.
UNKNOWN = -1


def write_dimension(rows: DataFrame, table: str, key: str) -> DataFrame:
    """Replace a dimension table by ``rows`` and one row for unknown keys; returns the table."""
    unknown = rows.sparkSession.range(1).select(*[
        F.lit(UNKNOWN if field.name == key else None).cast(field.dataType).alias(field.name) for field in rows.schema])
    return replace_table(rows.where(F.col(key).isNotNull()).unionByName(unknown), table)


def version_in_force(versions: Column, at: Column) -> Column:
    """The last of the start times ``versions`` up to ``at``, or the first one if all are later."""
    return F.coalesce(F.array_max(F.filter(versions, lambda start: start <= at)), F.array_min(versions))


def sales_warehouse_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the dimension tables and the fact table, and return the fact table.

    Each dimension is joined as one row per key, so neither repeated keys nor the versions of a customer
    multiply a line.
    """
    customers = write_dimension(customer_history(spark, tables_dir), "dim_customer", "customerkey")
    dimensions = {
        "productkey": write_dimension(Tables(spark, tables_dir).products, "dim_product", "productkey"),
        "salesterritorykey": write_dimension(clean_territories(spark, tables_dir), "dim_territory", "salesterritorykey"),
        "employeekey": write_dimension(clean_salespersons(spark, tables_dir), "dim_salesperson", "employeekey"),
    }
    starts = (customers.where(F.col("valid_from").isNotNull()).groupBy("customerkey").agg(F.collect_set("valid_from").alias("starts")))
    lines = clean_sales_lines(spark, tables_dir).join(starts, "customerkey", "left")
    for key, table in dimensions.items():
        lines = lines.join(table.select(key).distinct().withColumn(f"known_{key}", F.lit(True)), key, "left")
    known = lambda key, found: F.when(found.isNotNull(), F.col(key)).otherwise(F.lit(UNKNOWN)).cast("bigint").alias(key)
    fact = lines.select(
        "salesorderkey", "line_number", F.to_date("order_date").alias("order_day"), known("customerkey", F.col("starts")),
        version_in_force(F.col("starts"), F.col("order_date")).alias("customer_valid_from"),
        *[known(key, F.col(f"known_{key}")) for key in dimensions], "order_qty", "net_amount")
    return replace_table(fact, "fact_sales")


#: The fact table stated in SQL (DuckDB dialect), compared with the Spark job by the tests.
SALES_WAREHOUSE_LOAD_SQL = f"""
WITH h AS ({CUSTOMER_HISTORY_SQL}),
first_version AS (SELECT customerkey, min(valid_from) AS valid_from FROM h GROUP BY 1)
SELECT l.salesorderkey, l.line_number, CAST(l.order_date AS DATE) AS order_day, coalesce(f.customerkey, -1) AS customerkey,
       coalesce(h.valid_from, f.valid_from) AS customer_valid_from,
       CASE WHEN l.productkey IN (SELECT productkey FROM products) THEN l.productkey ELSE -1 END AS productkey,
       CASE WHEN l.salesterritorykey IN (SELECT salesterritorykey FROM ({CLEAN_TERRITORIES_SQL})) THEN l.salesterritorykey ELSE -1 END AS salesterritorykey,
       CASE WHEN l.employeekey IN (SELECT employeekey FROM ({CLEAN_SALESPERSONS_SQL})) THEN l.employeekey ELSE -1 END AS employeekey,
       l.order_qty, l.net_amount
FROM ({CLEAN_SALES_LINES_SQL}) l LEFT JOIN first_version f ON f.customerkey = l.customerkey
LEFT JOIN h ON h.customerkey = l.customerkey AND h.valid_from <= l.order_date AND (h.valid_to IS NULL OR l.order_date < h.valid_to)
"""
