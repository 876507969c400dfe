"""What issued goods cost and how old the stock is, first in, first out.

Number the units of a stock position in the order they came in, and again in the order they went out: unit ``n`` out
is unit ``n`` in. So receipts and issues are both ranges of unit numbers, and cutting the numbers at the ends of
all ranges gives segments that have one receipt and one issue each. That takes a sort per position instead of a join of
receipts with issues. A position has one count a week, so its window stays small however much is stored.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.series import month_spine
from tidemark.plans.inventory import POSITION_KEY, SNAPSHOT_KEY
from tidemark.sources.tables import Tables

_EPOCH = _dt.date(1970, 1, 1)


def stock_segments(snapshots: DataFrame, products: DataFrame) -> DataFrame:
    """Per position, ``units`` with the day they were ``received`` at which ``cost`` and the day they were ``issued``.

    Units without a receipt were never covered; those without an issue are still there.
    """
    costs = products.select("productkey", "standard_cost")
    by_date = Window.partitionBy(*POSITION_KEY).orderBy("snapshot_date")
    units = lambda name: F.greatest(F.coalesce(F.col(name), F.lit(0)), F.lit(0)).cast("long")
    is_first = F.row_number().over(by_date) == 1
    moves = snapshots.dropDuplicates(SNAPSHOT_KEY).select(
        *SNAPSHOT_KEY, "unit_cost", F.when(is_first, units("units_on_hand")).otherwise(units("units_in")).alias("in"),
        F.when(is_first, 0).otherwise(units("units_out")).cast("long").alias("out")).join(costs, "productkey", "left")
    so_far = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = moves.withColumns({"all_in": F.sum("in").over(so_far), "all_out": F.sum("out").over(so_far)})
    receipt = F.struct(F.col("snapshot_date").alias("day"), F.coalesce("unit_cost", "standard_cost").alias("cost"))
    ends = totals.select(*POSITION_KEY, F.inline(F.array(
        F.struct(F.col("all_in").alias("end"), F.when(F.col("in") > 0, receipt).alias("receipt"), F.lit(None).cast("date").alias("issued")),
        F.struct(F.col("all_out").alias("end"), F.lit(None).cast("struct<day: date, cost: double>").alias("receipt"),
                 F.when(F.col("out") > 0, F.col("snapshot_date")).alias("issued")))))
    ends = ends.where("receipt IS NOT NULL OR issued IS NOT NULL")
    # Read backwards, the last receipt (issue) seen is the one whose range holds the units below.
    back = Window.partitionBy(*POSITION_KEY).orderBy(F.desc("end"), F.col("issued").asc_nulls_last())
    seen = back.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = ends.select(*POSITION_KEY, (F.col("end") - F.coalesce(F.lead("end").over(back), F.lit(0))).alias("units"),
                       F.last("receipt", ignorenulls=True).over(seen).alias("receipt"), F.last("issued", ignorenulls=True).over(seen).alias("issued"))
    return held.where("units > 0").select(*POSITION_KEY, "units", F.col("receipt.day").alias("received"), F.col("receipt.cost").alias("cost"), "issued")


def fifo_valuation_of(snapshots: DataFrame, products: DataFrame) -> DataFrame:
    """Issues, their cost, the closing stock, its value and its mean age, per position and month."""
    month = lambda day: F.trunc(day, "month")
    bounds = snapshots.groupBy(*POSITION_KEY).agg(month(F.min("snapshot_date")).alias("first"), month(F.max("snapshot_date")).alias("last"))
    total = lambda value, units: F.when(F.count_if(F.col(value).isNull() & F.col("received").isNotNull()) == 0, F.coalesce(F.sum(units), F.lit(0.0)))
    # One row for all units that came in one month and left in another; stock is looked at by month only.
    flows = (stock_segments(snapshots, products)
             .groupBy(*POSITION_KEY, month("received").alias("received"), month("issued").alias("issued")).agg(
                 F.sum("units").alias("units"), total("cost", F.col("units") * F.col("cost")).alias("value"),
                 F.sum(F.col("units") * F.datediff("received", F.lit(_EPOCH))).alias("days")))
    covered = F.col("received").isNotNull()
    issues = flows.where("issued IS NOT NULL").groupBy(*POSITION_KEY, F.col("issued").alias("Month")).agg(
        F.sum("units").alias("issued_units"), F.sum(F.when(~covered, F.col("units")).otherwise(0)).alias("uncovered_units"),
        total("value", F.when(covered, F.col("value"))).alias("cost_of_goods"), F.lit(True).alias("has_issues"))
    until = F.least(F.coalesce(F.add_months("issued", -1), F.col("last")), F.col("last"))
    stock = (flows.where(covered).join(bounds.select(*POSITION_KEY, "last"), POSITION_KEY).withColumn("until", until).where("received <= until")
             .select(*POSITION_KEY, "units", "value", "days", "received", F.explode(F.expr("sequence(received, until, INTERVAL 1 MONTH)")).alias("Month"))
             .groupBy(*POSITION_KEY, "Month").agg(F.sum("units").alias("closing_units"), total("value", "value").alias("closing_value"),
                                                  F.sum("days").alias("days"), F.lit(True).alias("has_stock")))
    age = (F.col("closing_units") * F.datediff(F.last_day("Month"), F.lit(_EPOCH)) - F.col("days")) / F.col("closing_units")
    count = lambda name: F.coalesce(name, F.lit(0).cast("long")).alias(name)
    value = lambda name, known: F.when(F.col(known).isNull(), 0.0).otherwise(F.col(name)).alias(name)
    keys = [*POSITION_KEY, "Month"]
    return (month_spine(bounds, "first", "last", POSITION_KEY).join(issues, keys, "left").join(stock, keys, "left").select(
        *keys, count("issued_units"), count("uncovered_units"), value("cost_of_goods", "has_issues"), count("closing_units"),
        value("closing_value", "has_stock"), age.alias("mean_age_days")))


def inventory_fifo_valuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost of goods issued and value and age of the stock, first in, first out, per warehouse, product and month."""
    t = Tables(spark, tables_dir)
    return fifo_valuation_of(t.inventory_snapshots, t.products)
