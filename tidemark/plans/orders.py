"""Current-state models of the sales source: orders, customers and the sales fact.

These three models feed almost every report, so they are built to be cheap to share:

* ``current_orders`` keeps the newest delivered version of each order (hash aggregate with
  map-side combine, see :mod:`tidemark.operators.latest`).
* ``clean_sales_lines`` deduplicates lines with a map-side-combined aggregate on
  ``(salesorderkey, line_number)`` -- so even an order holding a huge share of all lines is spread
  over tasks -- then joins the current orders; adaptive execution broadcasts the orders side when
  it is small and splits a skewed join partition when one order is hot.
* ``customer_current_state`` keeps the newest version of each customer and tidies it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark import settings
from tidemark.functions.text import nfc, tidy_email, tidy_label
from tidemark.operators.latest import latest_per_key
from tidemark.sinks.catalog import quote_identifier, replace_table
from tidemark.sources.tables import Tables
from tidemark.streaming.parts import PartTable, merge_keys, merge_newest

ORDER_COLUMNS = [
    "salesorderkey", "order_number", "customerkey", "employeekey", "salesterritorykey", "channel",
    "order_date", "due_date", "ship_date", "status", "currency", "freight", "loaded_at",
]

CUSTOMER_COLUMNS = [
    "customerkey", "first_name", "last_name", "email", "birth_date", "yearly_income", "segment",
    "address_line", "city", "country", "created_at", "updated_at",
]

#: What the sales fact takes from an order; fewer columns make picking the newest version cheaper.
FACT_ORDER_COLUMNS = [
    "salesorderkey", "customerkey", "employeekey", "salesterritorykey", "channel", "order_date", "status", "loaded_at",
]

SALES_LINE_COLUMNS = [
    "salesorderkey", "line_number", "productkey", "customerkey", "employeekey", "salesterritorykey",
    "channel", "order_date", "status", "order_qty", "unit_price", "discount", "net_amount",
]


# ---------------------------------------------------------------------------------------------
# DataFrame operators
# ---------------------------------------------------------------------------------------------

def current_orders_of(orders: DataFrame) -> DataFrame:
    """Newest delivered version (greatest ``loaded_at``) of every order, columns as given."""
    return latest_per_key(orders.select(*ORDER_COLUMNS), ["salesorderkey"], "loaded_at")


def tidy_customers(customers: DataFrame) -> DataFrame:
    """Names in NFC, e-mail trimmed/lower-cased/validated, segment trimmed and lower-cased."""
    return customers.select(
        "customerkey",
        nfc("first_name").alias("first_name"),
        nfc("last_name").alias("last_name"),
        tidy_email("email").alias("email"),
        "birth_date",
        "yearly_income",
        tidy_label("segment").alias("segment"),
        "address_line",
        "city",
        "country",
        "created_at",
        "updated_at",
    )


def customer_current_state_of(accounts: DataFrame) -> DataFrame:
    """Newest version (greatest ``updated_at``) of every customer, tidied.

    Tidying runs after the version pick so the Python NFC step sees one row per customer.
    """
    latest = latest_per_key(accounts.select(*CUSTOMER_COLUMNS), ["customerkey"], "updated_at")
    return tidy_customers(latest)


def clean_sales_lines_of(lines: DataFrame, current: DataFrame) -> DataFrame:
    """The sales fact: distinct lines of live orders that carry a quantity, with net amounts."""
    distinct_lines = (
        lines.select("salesorderkey", "line_number", "productkey", "order_qty", "unit_price",
                     "unit_price_discount")
        .where(F.col("order_qty").isNotNull())
        .dropDuplicates(["salesorderkey", "line_number"])
    )
    live_orders = (
        current.select("salesorderkey", "customerkey", "employeekey", "salesterritorykey", "channel",
                       "order_date", tidy_label("status").alias("status"))
        .where(F.col("status") != "cancelled")
    )
    discount = F.coalesce(F.col("unit_price_discount"), F.lit(0.0))
    joined = distinct_lines.join(live_orders, "salesorderkey", "inner")
    return joined.select(
        "salesorderkey",
        "line_number",
        "productkey",
        "customerkey",
        "employeekey",
        "salesterritorykey",
        "channel",
        "order_date",
        "status",
        "order_qty",
        "unit_price",
        discount.alias("discount"),
        (F.col("order_qty") * F.col("unit_price") * (F.lit(1.0) - discount)).alias("net_amount"),
    )


# ---------------------------------------------------------------------------------------------
# Published jobs
# ---------------------------------------------------------------------------------------------

def current_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the delivered orders into the table of current orders: the newest arrival of each order wins."""
    table = _target(spark, tables_dir, "orders")
    return merge_newest(Tables(spark, tables_dir).sales_orders.select(*ORDER_COLUMNS), table, table.next_version(), ["salesorderkey"], "loaded_at")


def customer_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the customer change feed into the table of current customers: one tidied record per customer."""
    table = _target(spark, tables_dir, "customers")
    return merge_newest(customer_current_state_of(Tables(spark, tables_dir).customer_accounts), table, table.next_version(), ["customerkey"], "updated_at")


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the customer change feed into a table of all versions with the period in which each was valid.

    A late version takes its place between its neighbours; a delivery without new versions changes nothing.
    """
    table = _target(spark, tables_dir, "customer_history")
    delivered = (Tables(spark, tables_dir).customer_accounts.select(*CUSTOMER_COLUMNS).dropDuplicates(["customerkey", "updated_at"])
                 .withColumnRenamed("updated_at", "valid_from"))
    order = Window.partitionBy("customerkey").orderBy("valid_from")

    def newer(rows: DataFrame, held: DataFrame | None) -> DataFrame:
        new = rows if held is None else rows.join(held.select("customerkey", "valid_from"), ["customerkey", "valid_from"], "left_anti")
        tidied = tidy_customers(new.withColumnRenamed("valid_from", "updated_at")).withColumnRenamed("updated_at", "valid_from")
        return tidied.withColumn("valid_to", F.lit(None).cast(tidied.schema["valid_from"].dataType)).withColumn("is_current", F.lit(None).cast("boolean"))

    def merged(rows: DataFrame) -> DataFrame:
        return rows.withColumn("valid_to", F.lead("valid_from").over(order)).withColumn("is_current", F.col("valid_to").isNull())

    return merge_keys(delivered, table, table.next_version(), ["customerkey"], newer, merged)


def _target(spark: SparkSession, tables_dir: str, name: str) -> PartTable:
    return PartTable(spark, settings.output_path(spark, "current", name, settings.source_tag(tables_dir)))


SALES_FACT_TABLE_KEY = "spark.tidemark.salesFactTable"
#: Table property that names the folder a fact table was derived from.
FACT_SOURCE = "tidemark.tablesDir"


def clean_sales_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales fact: distinct lines of non-cancelled current orders with net amounts.

    When the session names a materialised fact table in ``spark.tidemark.salesFactTable`` (the
    nightly refresh writes one, bucketed by order), reports on the same ``tables_dir`` read that table
    instead of re-deduplicating lines and re-picking order versions. Otherwise the fact is derived.
    """
    table = spark.conf.get(SALES_FACT_TABLE_KEY, None)
    if table and spark.catalog.tableExists(table):
        source = spark.sql(f"SHOW TBLPROPERTIES {quote_identifier(table)} ('{FACT_SOURCE}')").first()["value"]
        if source == settings.source_tag(tables_dir):
            return spark.table(table).select(*SALES_LINE_COLUMNS)
    return derive_sales_lines(spark, tables_dir)


def write_sales_fact(spark: SparkSession, table: str, tables_dir: str, buckets: int) -> DataFrame:
    """Derive the sales fact from its sources and write it as ``table``, bucketed by order."""
    fact = replace_table(derive_sales_lines(spark, tables_dir), table, bucket_by=(buckets, "salesorderkey"))
    spark.sql(f"ALTER TABLE {quote_identifier(table)} SET TBLPROPERTIES ('{FACT_SOURCE}' = '{settings.source_tag(tables_dir)}')")
    return fact


def derive_sales_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales fact from order lines and orders, whatever fact table the session names."""
    t = Tables(spark, tables_dir)
    current = latest_per_key(t.sales_orders.select(*FACT_ORDER_COLUMNS), ["salesorderkey"], "loaded_at")
    return clean_sales_lines_of(t.sales_order_lines, current)


# ---------------------------------------------------------------------------------------------
# The same models stated in SQL (DuckDB dialect): an independent statement the tests compare with
# ---------------------------------------------------------------------------------------------

CURRENT_ORDERS_SQL = """
SELECT salesorderkey, order_number, customerkey, employeekey, salesterritorykey, channel,
       order_date, due_date, ship_date, status, currency, freight, loaded_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY salesorderkey ORDER BY loaded_at DESC) AS rn
  FROM sales_orders
) WHERE rn = 1
"""

CLEAN_SALES_LINES_SQL = f"""
WITH current_orders AS ({CURRENT_ORDERS_SQL}),
lines AS (
  SELECT DISTINCT ON (salesorderkey, line_number) *
  FROM sales_order_lines WHERE order_qty IS NOT NULL
)
SELECT l.salesorderkey, l.line_number, l.productkey, o.customerkey, o.employeekey,
       o.salesterritorykey, o.channel, o.order_date, lower(trim(o.status)) AS status,
       l.order_qty, l.unit_price, coalesce(l.unit_price_discount, 0.0) AS discount,
       l.order_qty * l.unit_price * (1.0 - coalesce(l.unit_price_discount, 0.0)) AS net_amount
FROM lines l JOIN current_orders o USING (salesorderkey)
WHERE lower(trim(o.status)) <> 'cancelled'
"""

CUSTOMER_CURRENT_STATE_SQL = """
SELECT customerkey, nfc_normalize(first_name) AS first_name, nfc_normalize(last_name) AS last_name,
       CASE WHEN length(e) - length(replace(e, '@', '')) = 1 AND NOT regexp_matches(e, '\\s')
            THEN e END AS email,
       birth_date, yearly_income, lower(trim(segment)) AS segment, address_line, city, country,
       created_at, updated_at
FROM (
  SELECT *, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS e,
         row_number() OVER (PARTITION BY customerkey ORDER BY updated_at DESC) AS rn
  FROM customer_accounts
) WHERE rn = 1
"""

CUSTOMER_HISTORY_SQL = """
SELECT customerkey, nfc_normalize(first_name) AS first_name, nfc_normalize(last_name) AS last_name,
       CASE WHEN length(e) - length(replace(e, '@', '')) = 1 AND NOT regexp_matches(e, '\\s')
            THEN e END AS email,
       birth_date, yearly_income, lower(trim(segment)) AS segment, address_line, city, country,
       created_at, updated_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM (
  SELECT *, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS e,
         lead(updated_at) OVER (PARTITION BY customerkey ORDER BY updated_at) AS valid_to
  FROM (SELECT DISTINCT ON (customerkey, updated_at) * FROM customer_accounts)
)
"""
