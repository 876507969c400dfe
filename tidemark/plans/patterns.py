"""Patterns over time: lasting shifts in territory sales, and which products customers come back for."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark import settings
from tidemark.plans.orders import CLEAN_SALES_LINES_SQL, clean_sales_lines
from tidemark.plans.sales import monthly_sales_by_territory
from tidemark.workers import ship_with_tasks

#: Cost of one more run, in units of the noise between neighbouring months times the log of the length.
RUN_COST = 3
#: A sequence counts if at least one customer in so many follows it, and at least two do.
CUSTOMERS_PER_FOLLOWER = 50

ship_with_tasks(__name__)


def level_runs(values: list[float], run_cost: float = RUN_COST) -> list[tuple[int, int]]:
    """The cheapest cut of a series into runs of one level each, as (first, after the last)."""
    n = len(values)
    noise = sum((b - a) ** 2 for a, b in zip(values, values[1:])) / (2 * (n - 1)) if n > 1 else 0.0
    if noise == 0:
        return [(0, n)]
    middle = sum(values) / n
    totals, squares = [0.0], [0.0]
    for value in values:
        totals.append(totals[-1] + value - middle)
        squares.append(squares[-1] + (value - middle) ** 2)
    each = run_cost * noise * math.log(n)
    # Cost, number of runs and start of the last run of the best cut of the first k values.
    best = [(0.0, 0, 0)]
    for end in range(1, n + 1):
        best.append(min((best[start][0] + squares[end] - squares[start] - (totals[end] - totals[start]) ** 2 / (end - start) + each, best[start][1] + 1, start)
                        for start in range(end)))
    runs, end = [], n
    while end:
        runs.append((best[end][2], end))
        end = best[end][2]
    return runs[::-1]


def sales_shifts_of(series: DataFrame) -> DataFrame:
    """Runs of months at one level, per territory. A territory's series has a row per month, so it fits a task."""

    def runs(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("Month")
        months, values = rows["Month"].tolist(), rows["Actual"].tolist()
        found, before = [], None
        for start, end in level_runs(values):
            level = sum(values[start:end]) / (end - start)
            found.append((rows["salesterritorykey"].iloc[0], months[start], months[end - 1], level, None if before is None else level - before))
            before = level
        return pd.DataFrame(found, columns=["salesterritorykey", "from_month", "to_month", "level", "change"])

    return series.groupBy("salesterritorykey").applyInPandas(
        runs, "salesterritorykey long, from_month date, to_month date, level double, change double")


def territory_sales_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months in which a territory's sales moved to a lasting new level."""
    return sales_shifts_of(monthly_sales_by_territory(spark, tables_dir))


def purchase_sequences_of(purchases: DataFrame, customers_per_follower: int = CUSTOMERS_PER_FOLLOWER) -> DataFrame:
    """Sequences of two and three products that enough customers bought one after another.

    ``purchases`` has ``customerkey``, ``productkey`` and ``order_date``. A customer follows a sequence if its last product was bought after the
    earliest time at which the rest was complete, so one time per customer and sequence is enough. A sequence
    is only extended while enough customers follow it.
    """
    settings.checkpoint_root(purchases.sparkSession)
    by_date = Window.partitionBy("customerkey", "productkey").orderBy("order_date")
    all_dates = by_date.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    bought = purchases.select("customerkey", "productkey", "order_date", F.row_number().over(by_date).alias("nth"),
                              F.min("order_date").over(all_dates).alias("first"), F.max("order_date").over(all_dates).alias("last")).checkpoint()
    spans = bought.where("nth = 1").select("customerkey", "productkey", "first", "last")
    n_customers = spans.agg(F.count_distinct("customerkey")).first()[0]
    enough = (F.col("customers") >= 2) & (F.col("customers") * customers_per_follower >= n_customers)
    singles = spans.groupBy(F.col("productkey").alias("p1")).agg(F.count("*").alias("customers")).where(enough).checkpoint()
    # Each of these products has its share of all customers, so more customers don't make them more.
    spans = spans.join(F.broadcast(singles), spans.productkey == singles.p1, "left_semi")

    followed = (spans.select("customerkey", F.col("productkey").alias("p1"), F.col("first").alias("done"))
                .join(spans.withColumnRenamed("productkey", "p2"), "customerkey").where("last > done"))
    pairs = followed.groupBy("p1", "p2").agg(F.count("*").alias("customers")).where(enough).checkpoint()
    followed = followed.join(pairs, ["p1", "p2"], "left_semi")
    # When was the second product first bought after the first? At its first purchase, if that came later.
    at_first = followed.where("first > done").select("customerkey", "p1", "p2", F.col("first").alias("done"))
    # Else at the next one: read backwards, the last purchase seen.
    events = (followed.where("first <= done")
              .select("customerkey", "p2", F.col("done").alias("at"), "p1", F.lit(None).cast(bought.schema["order_date"].dataType).alias("bought"))
              .unionByName(bought.where("order_date > first").join(F.broadcast(singles), bought.productkey == singles.p1, "left_semi")
                           .select("customerkey", F.col("productkey").alias("p2"), F.col("order_date").alias("at"),
                                   F.lit(None).cast("long").alias("p1"), F.col("order_date").alias("bought"))))
    back = Window.partitionBy("customerkey", "p2").orderBy(F.desc("at"), F.col("bought").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    later = events.withColumn("done", F.last("bought", ignorenulls=True).over(back)).where("p1 IS NOT NULL").select("customerkey", "p1", "p2", "done")
    triples = (at_first.unionByName(later).join(spans.select("customerkey", F.col("productkey").alias("p3"), "last"), "customerkey").where("last > done")
               .join(pairs.select(F.col("p1").alias("p2"), F.col("p2").alias("p3")), ["p2", "p3"], "left_semi")
               .groupBy("p1", "p2", "p3").agg(F.count("*").alias("customers")).where(enough))
    share = (F.col("customers") / F.col("all")).alias("continued")
    return (pairs.join(singles.withColumnRenamed("customers", "all"), "p1").select("p1", "p2", F.lit(None).cast("long").alias("p3"), "customers", share)
            .unionByName(triples.join(pairs.withColumnRenamed("customers", "all"), ["p1", "p2"]).select("p1", "p2", "p3", "customers", share))
            .toDF("first_product", "second_product", "third_product", "customers", "continued"))


def product_purchase_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which products customers come back for after which others."""
    lines = clean_sales_lines(spark, tables_dir).where("customerkey IS NOT NULL AND productkey IS NOT NULL AND order_qty > 0")
    return purchase_sequences_of(lines)


#: Purchase sequences stated in SQL (DuckDB dialect), compared with the Spark job by the tests.
PRODUCT_PURCHASE_SEQUENCES_SQL = f"""
WITH b AS (SELECT DISTINCT customerkey AS c, productkey AS p, order_date AS d FROM ({CLEAN_SALES_LINES_SQL})
           WHERE customerkey IS NOT NULL AND productkey IS NOT NULL AND order_qty > 0),
n AS (SELECT count(DISTINCT c) AS n FROM b),
s1 AS (SELECT p, count(DISTINCT c) AS customers FROM b GROUP BY 1),
f AS (SELECT b.* FROM b JOIN s1 USING (p), n WHERE customers >= 2 AND customers * 50 >= n),
two AS (SELECT DISTINCT x.c, x.p AS p1, y.p AS p2, y.d FROM f x JOIN f y ON x.c = y.c AND x.d < y.d),
s2 AS (SELECT p1, p2, count(DISTINCT c) AS customers FROM two GROUP BY 1, 2),
k2 AS (SELECT s2.* FROM s2, n WHERE customers >= 2 AND customers * 50 >= n),
s3 AS (SELECT p1, p2, f.p AS p3, count(DISTINCT f.c) AS customers
       FROM (SELECT two.c, p1, p2, min(d) AS d FROM two JOIN k2 USING (p1, p2) GROUP BY ALL) t JOIN f ON f.c = t.c AND f.d > t.d GROUP BY 1, 2, 3)
SELECT p1 AS first_product, p2 AS second_product, NULL::BIGINT AS third_product, k2.customers, k2.customers / s1.customers AS continued
FROM k2 JOIN s1 ON s1.p = p1
UNION ALL SELECT p1, p2, p3, s3.customers, s3.customers / k2.customers FROM s3 JOIN k2 USING (p1, p2), n WHERE s3.customers >= 2 AND s3.customers * 50 >= n
"""
