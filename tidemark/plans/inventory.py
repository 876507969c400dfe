"""Stock position, stockout risk and inventory reports over weekly stock counts.

Stock counts are keyed by (warehouse, product, snapshot date). Per-position windows (previous count)
are bounded by the number of snapshot dates, since the key identifies a row; everything else is a
grouped aggregate that combines map-side, so a best-selling product never concentrates its lines.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import month_start, ts_literal
from tidemark.functions.names import normalize_header_names
from tidemark.functions.nulls import null_tokens_to_null
from tidemark.operators.latest import latest_per_key
from tidemark.plans.orders import CLEAN_SALES_LINES_SQL, clean_sales_lines
from tidemark.sinks.files import write_csv
from tidemark.sinks.runs import complete, new_run
from tidemark.sources.tables import Tables

AS_OF = "2024-07-01"
LOOKBACK_DAYS = 365
LEAD_DAYS = 30
SLOW_MOVING_DAYS = 180
POSITION_KEY = ["warehousekey", "productkey"]
SNAPSHOT_KEY = ["warehousekey", "productkey", "snapshot_date"]
RISK_COLUMNS = ["product_id", "on_hand", "units_sold", "days_of_cover", "risk"]


def _distinct_snapshots(t: Tables) -> DataFrame:
    return t.inventory_snapshots.dropDuplicates(SNAPSHOT_KEY)


def latest_stock_position_of(snapshots: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Most recent count before ``as_of`` of each (warehouse, product)."""
    counts = snapshots.where(F.col("snapshot_date") < F.lit(_dt.date.fromisoformat(as_of))).select(
        "warehousekey", "productkey", "snapshot_date", "units_on_hand", "unit_cost"
    )
    return latest_per_key(counts, POSITION_KEY, "snapshot_date")


def latest_stock_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current stock of each product in each warehouse from its latest weekly count."""
    return latest_stock_position_of(Tables(spark, tables_dir).inventory_snapshots)


def stockout_risk_of(products: DataFrame, positions: DataFrame, lines: DataFrame,
                     as_of: str = AS_OF, lookback: int = LOOKBACK_DAYS, lead: int = LEAD_DAYS) -> DataFrame:
    """High/Medium/Low risk per catalog product from days of cover (on hand / mean daily demand).

    Thresholds compare ``on_hand * lookback`` with ``lead * units_sold`` so exact boundaries are
    decided in integers-times-doubles rather than after a division.
    """
    end = _dt.date.fromisoformat(as_of)
    start = end - _dt.timedelta(days=lookback)
    on_hand = positions.groupBy("productkey").agg(F.sum("units_on_hand").cast("bigint").alias("on_hand"))
    sold = (
        lines.where((F.col("order_date") >= ts_literal(start.isoformat()))
                    & (F.col("order_date") < ts_literal(end.isoformat())))
        .groupBy("productkey").agg(F.sum("order_qty").cast("double").alias("units_sold"))
    )
    base = (products.select("productkey").join(on_hand, "productkey", "left")
            .join(sold, "productkey", "left"))
    oh = F.coalesce(F.col("on_hand"), F.lit(0).cast("bigint"))
    us = F.coalesce(F.col("units_sold"), F.lit(0.0))
    cover_x_demand = oh.cast("double") * F.lit(float(lookback))
    risk = (F.when(us <= 0, "Low")
            .when(cover_x_demand < F.lit(float(lead)) * us, "High")
            .when(cover_x_demand < F.lit(2.0 * lead) * us, "Medium")
            .otherwise("Low"))
    return base.select(
        F.col("productkey").alias("product_id"),
        oh.alias("on_hand"),
        us.alias("units_sold"),
        F.when(us > 0, oh / (us / F.lit(float(lookback)))).alias("days_of_cover"),
        risk.alias("risk"),
    )


def stockout_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stockout risk of every catalog product as of 2024-07-01 (365-day demand, 30-day lead)."""
    t = Tables(spark, tables_dir)
    return stockout_risk_of(t.products, latest_stock_position_of(t.inventory_snapshots),
                            clean_sales_lines(spark, tables_dir))


def stockout_risk_report(spark: SparkSession, tables_dir: str, level: str = "High") -> DataFrame:
    """Publish stockout predictions as ``stockout_predictions.csv`` and show the High-risk rows.

    The rows returned are read back from the published file: its header is normalised and the
    standard missing-value tokens become nulls, then ``risk`` is matched exactly (case-sensitive).
    """
    return publish_stockout_report(spark, stockout_risk(spark, tables_dir), level)


def publish_stockout_report(spark: SparkSession, risk: DataFrame, level: str = "High") -> DataFrame:
    """Write ``stockout_predictions.csv`` and return its rows at ``level`` as read back."""
    path = new_run(spark, "stockout_predictions.csv")
    write_csv(risk, path)
    complete(spark, path)
    raw = spark.read.options(header="true", quote='"', escape='"', multiLine="true",
                             ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
                             emptyValue="", inferSchema="false").csv(path)
    named = raw.toDF(*normalize_header_names(raw.columns))
    typed = named.select(
        F.col("product_id").cast("bigint").alias("product_id"),
        F.col("on_hand").cast("bigint").alias("on_hand"),
        null_tokens_to_null(F.col("units_sold")).cast("double").alias("units_sold"),
        null_tokens_to_null(F.col("days_of_cover")).cast("double").alias("days_of_cover"),
        null_tokens_to_null(F.col("risk")).alias("risk"),
    )
    return typed.where(F.col("risk") == F.lit(level))


def inventory_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and value on hand, units sold, turnover and High-risk share per product category."""
    t = Tables(spark, tables_dir)
    risk = stockout_risk(spark, tables_dir)
    joined = risk.join(t.products.select(F.col("productkey").alias("product_id"), "category",
                                         "standard_cost"), "product_id")
    per = joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("on_hand").cast("bigint").alias("units_on_hand"),
        F.sum(F.col("on_hand") * F.col("standard_cost")).alias("stock_value"),
        F.sum("units_sold").alias("units_sold"),
        F.avg((F.col("risk") == "High").cast("double")).alias("high_share"),
    )
    return per.select(
        "category", "products", "units_on_hand", "stock_value", "units_sold",
        F.when(F.col("units_on_hand") > 0, F.col("units_sold") / F.col("units_on_hand")).alias("turnover"),
        "high_share",
    )


def inventory_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly counts that disagree with previous count + goods in - goods out."""
    snaps = _distinct_snapshots(Tables(spark, tables_dir))
    w = Window.partitionBy(*POSITION_KEY).orderBy("snapshot_date")
    with_prev = snaps.withColumn("previous_on_hand", F.lag("units_on_hand").over(w)).withColumn(
        "_has_prev", F.lag(F.lit(True)).over(w)
    )
    expected = (F.col("previous_on_hand").cast("bigint") + F.col("units_in").cast("bigint")
                - F.col("units_out").cast("bigint"))
    out = with_prev.where(
        F.col("_has_prev") & F.col("previous_on_hand").isNotNull() & F.col("units_on_hand").isNotNull()
        & (F.col("units_on_hand").cast("bigint") != expected)
    )
    return out.select(
        "warehousekey", "productkey", "snapshot_date", "previous_on_hand", "units_in", "units_out",
        "units_on_hand", (F.col("units_on_hand").cast("bigint") - expected).alias("difference"),
    )


def reorder_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest stock positions below the product's reorder point, with the shortfall."""
    t = Tables(spark, tables_dir)
    positions = latest_stock_position_of(t.inventory_snapshots)
    joined = positions.join(t.products.select("productkey", "reorder_point"), "productkey")
    low = joined.where(F.col("units_on_hand").isNotNull() & F.col("reorder_point").isNotNull()
                       & (F.col("units_on_hand") < F.col("reorder_point")))
    return low.select("warehousekey", "productkey", "snapshot_date", "units_on_hand", "reorder_point",
                      (F.col("reorder_point") - F.col("units_on_hand")).alias("shortfall"))


def slow_moving_stock(spark: SparkSession, tables_dir: str, days: int = SLOW_MOVING_DAYS) -> DataFrame:
    """Products in stock with no positive sale in the last ``days`` days before 2024-07-01."""
    end = _dt.date.fromisoformat(AS_OF)
    start = end - _dt.timedelta(days=days)
    lines = clean_sales_lines(spark, tables_dir).where(
        (F.col("order_qty") > 0) & (F.col("order_date") < ts_literal(end.isoformat()))
        & F.col("productkey").isNotNull()
    )
    last_sold = lines.groupBy("productkey").agg(F.max(F.to_date("order_date")).alias("last_sold"))
    in_stock = stockout_risk(spark, tables_dir).where(F.col("on_hand") > 0).select(
        F.col("product_id").alias("productkey"), "on_hand"
    )
    joined = in_stock.join(last_sold, "productkey", "left")
    return joined.where(F.col("last_sold").isNull() | (F.col("last_sold") < F.lit(start))).select(
        "productkey", "on_hand", "last_sold"
    )


def stock_value_by_warehouse_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock value of each warehouse at its last count of every month."""
    snaps = _distinct_snapshots(Tables(spark, tables_dir))
    per_date = snaps.groupBy("warehousekey", "snapshot_date").agg(
        F.coalesce(F.sum(F.col("units_on_hand") * F.col("unit_cost")), F.lit(0.0)).alias("stock_value")
    )
    per_month = per_date.groupBy("warehousekey", month_start("snapshot_date").alias("Month")).agg(
        F.max(F.struct("snapshot_date", "stock_value")).alias("_last")
    )
    return per_month.select("warehousekey", "Month", F.col("_last.snapshot_date").alias("snapshot_date"),
                            F.col("_last.stock_value").alias("stock_value"))


# ---------------------------------------------------------------------------------------------
# The same jobs stated in SQL (DuckDB dialect), compared with the Spark jobs by the tests
# ---------------------------------------------------------------------------------------------

LATEST_STOCK_POSITION_SQL = """
SELECT warehousekey, productkey, snapshot_date, units_on_hand, unit_cost FROM (
  SELECT *, row_number() OVER (PARTITION BY warehousekey, productkey ORDER BY snapshot_date DESC) AS rn
  FROM inventory_snapshots WHERE snapshot_date < DATE '2024-07-01'
) WHERE rn = 1
"""

STOCKOUT_RISK_SQL = f"""
WITH lines AS ({CLEAN_SALES_LINES_SQL}),
pos AS ({LATEST_STOCK_POSITION_SQL}),
oh AS (SELECT productkey, CAST(sum(units_on_hand) AS BIGINT) AS on_hand FROM pos GROUP BY 1),
sold AS (SELECT productkey, CAST(sum(order_qty) AS DOUBLE) AS units_sold FROM lines
         WHERE order_date >= TIMESTAMP '2023-07-02' AND order_date < TIMESTAMP '2024-07-01' GROUP BY 1),
b AS (SELECT p.productkey AS product_id, coalesce(oh.on_hand, 0) AS on_hand,
             coalesce(sold.units_sold, 0.0) AS units_sold
      FROM products p LEFT JOIN oh USING (productkey) LEFT JOIN sold USING (productkey))
SELECT product_id, on_hand, units_sold,
       CASE WHEN units_sold > 0 THEN on_hand / (units_sold / 365.0) END AS days_of_cover,
       CASE WHEN units_sold <= 0 THEN 'Low' WHEN on_hand * 365.0 < 30.0 * units_sold THEN 'High'
            WHEN on_hand * 365.0 < 60.0 * units_sold THEN 'Medium' ELSE 'Low' END AS risk
FROM b
"""

STOCKOUT_RISK_REPORT_SQL = f"SELECT * FROM ({STOCKOUT_RISK_SQL}) WHERE risk = 'High'"

INVENTORY_KPIS_SQL = f"""
WITH r AS ({STOCKOUT_RISK_SQL})
SELECT category, count(*) AS products, CAST(sum(on_hand) AS BIGINT) AS units_on_hand,
       sum(on_hand * standard_cost) AS stock_value, sum(units_sold) AS units_sold,
       CASE WHEN sum(on_hand) > 0 THEN sum(units_sold) / sum(on_hand) END AS turnover,
       avg(CASE WHEN risk = 'High' THEN 1.0 ELSE 0.0 END) AS high_share
FROM r JOIN products p ON p.productkey = r.product_id GROUP BY 1
"""

INVENTORY_RECONCILIATION_SQL = """
WITH s AS (SELECT DISTINCT * FROM inventory_snapshots),
w AS (SELECT *, lag(units_on_hand) OVER (PARTITION BY warehousekey, productkey ORDER BY snapshot_date) AS prev,
             row_number() OVER (PARTITION BY warehousekey, productkey ORDER BY snapshot_date) AS rn
      FROM s)
SELECT warehousekey, productkey, snapshot_date, prev AS previous_on_hand, units_in, units_out, units_on_hand,
       CAST(units_on_hand AS BIGINT) - (CAST(prev AS BIGINT) + units_in - units_out) AS difference
FROM w WHERE rn > 1 AND prev IS NOT NULL AND units_on_hand IS NOT NULL
  AND CAST(units_on_hand AS BIGINT) <> CAST(prev AS BIGINT) + units_in - units_out
"""

REORDER_ALERTS_SQL = f"""
WITH pos AS ({LATEST_STOCK_POSITION_SQL})
SELECT warehousekey, productkey, snapshot_date, units_on_hand, reorder_point,
       reorder_point - units_on_hand AS shortfall
FROM pos JOIN products USING (productkey)
WHERE units_on_hand IS NOT NULL AND reorder_point IS NOT NULL AND units_on_hand < reorder_point
"""

SLOW_MOVING_STOCK_SQL = f"""
WITH lines AS ({CLEAN_SALES_LINES_SQL}),
r AS ({STOCKOUT_RISK_SQL}),
ls AS (SELECT productkey, max(CAST(order_date AS DATE)) AS last_sold FROM lines
       WHERE order_qty > 0 AND order_date < TIMESTAMP '2024-07-01' AND productkey IS NOT NULL GROUP BY 1)
SELECT r.product_id AS productkey, r.on_hand, ls.last_sold
FROM r LEFT JOIN ls ON ls.productkey = r.product_id
WHERE r.on_hand > 0 AND (ls.last_sold IS NULL OR ls.last_sold < DATE '2024-01-03')
"""

STOCK_VALUE_BY_WAREHOUSE_MONTHLY_SQL = """
WITH s AS (SELECT DISTINCT * FROM inventory_snapshots),
d AS (SELECT warehousekey, snapshot_date, coalesce(sum(units_on_hand * unit_cost), 0.0) AS stock_value
      FROM s GROUP BY 1, 2),
m AS (SELECT *, CAST(date_trunc('month', snapshot_date) AS DATE) AS Month,
             row_number() OVER (PARTITION BY warehousekey, date_trunc('month', snapshot_date)
                                ORDER BY snapshot_date DESC) AS rn FROM d)
SELECT warehousekey, Month, snapshot_date, stock_value FROM m WHERE rn = 1
"""
