"""How many different customers a territory had in any period, answered from small daily summaries.

Distinct counts can't be added up: a customer of two days counts once. So each day and territory keeps a sketch of its
customers (a few kilobytes at most), and sketches of any days and territories merge into the one of all
of them. The table is split by month, and corrected orders replace the summaries of their own day only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import settings
from tidemark.plans.orders import CLEAN_SALES_LINES_SQL, clean_sales_lines
from tidemark.streaming.parts import PartTable

#: Sketches with 2^14 cells are off by less than 1% in two of three cases, and by 5% practically never.
SKETCH_BITS = 14


def daily_reach(lines: DataFrame) -> DataFrame:
    """A sketch of the customers of each day and territory; ``digest`` tells whether they changed."""
    return (lines.where("customerkey IS NOT NULL").groupBy(F.to_date("order_date").alias("day"), "salesterritorykey")
            .agg(F.hll_sketch_agg("customerkey", SKETCH_BITS).alias("customers"),
                 F.bit_xor(F.xxhash64("salesorderkey", "line_number", "customerkey")).alias("digest")))


def keep_reach(table: PartTable, lines: DataFrame) -> DataFrame:
    """Bring the table of daily summaries up to date with the sales lines and return it."""
    held = table.read()
    fresh = daily_reach(lines).persist()
    try:
        month = F.date_format("day", "yyyy-MM")
        if held is None:
            return table.replace(fresh, month, [], table.next_version())
        key = ["day", "salesterritorykey", "digest"]
        changed = fresh.select(*key).exceptAll(held.select(*key)).union(held.select(*key).exceptAll(fresh.select(*key)))
        # As many as there are days, whatever was sold on them.
        days = [row.day for row in changed.select("day").distinct().collect()]
        if not days:
            return held
        months = sorted({day.isoformat()[:7] for day in days})
        kept = table.read(months).where(~F.col("day").isin(days))
        return table.replace(kept.unionByName(fresh.where(F.col("day").isin(days))), month, months, table.next_version())
    finally:
        fresh.unpersist()


def reach_of(summaries: DataFrame) -> DataFrame:
    """Different customers per month, year and overall, for each territory and for all together."""
    earliest = F.lit(summaries.agg(F.trunc(F.min("day"), "month")).first()[0]).cast("date")
    period = lambda name, start: F.struct(F.lit(name).alias("period"), start.alias("period_start"))
    periods = F.array(period("month", F.trunc("day", "month")), period("year", F.trunc("day", "year")), period("all", earliest))
    scopes = F.array(F.struct(F.lit(True).alias("whole"), F.lit(None).cast("long").alias("territory")),
                     F.struct(F.lit(False).alias("whole"), F.col("salesterritorykey").alias("territory")))
    rows = (summaries.select("salesterritorykey", "customers", F.inline(periods))
            .select("period", "period_start", "customers", F.inline(scopes)).where("whole OR territory IS NOT NULL"))
    return (rows.groupBy("period", "period_start", "territory").agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers"))
            .withColumnRenamed("territory", "salesterritorykey"))


def territory_customer_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of different customers per period and territory, read from daily summaries alone."""
    table = PartTable(spark, settings.output_path(spark, "current", "customer_reach", settings.source_tag(tables_dir)))
    return reach_of(keep_reach(table, clean_sales_lines(spark, tables_dir)))


#: The exact numbers (DuckDB dialect), from which the estimates may be off by a few percent.
EXACT_CUSTOMER_REACH_SQL = f"""
WITH l AS (SELECT CAST(order_date AS DATE) AS day, salesterritorykey, customerkey FROM ({CLEAN_SALES_LINES_SQL}) WHERE customerkey IS NOT NULL),
p AS (SELECT 'month' AS period, date_trunc('month', day) AS period_start, * FROM l
      UNION ALL SELECT 'year', date_trunc('year', day), * FROM l
      UNION ALL SELECT 'all', (SELECT date_trunc('month', min(day)) FROM l), * FROM l)
SELECT period, CAST(period_start AS DATE) AS period_start, salesterritorykey, count(DISTINCT customerkey) AS customers
FROM p WHERE salesterritorykey IS NOT NULL GROUP BY ALL
UNION ALL SELECT period, CAST(period_start AS DATE), NULL, count(DISTINCT customerkey) FROM p GROUP BY 1, 2
"""
