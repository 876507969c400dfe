"""Alarms for resellers that fall silent, from the order feed read as a stream.

Each micro-batch updates a table of first arrivals, one row per order, in which an earlier version read later takes the
place of a later one. The latest arrival of any order is the clock. A silence is a gap of ``silence_days`` after
an arrival that the clock has passed. So an alarm needs no further order of that reseller, one that a late row
disproves is gone, and a restart changes nothing.

Arrivals are counted per reseller and day before they are put in order, so a reseller with very many orders
is a few hundred rows a year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark import settings
from tidemark.operators.latest import earliest_per_key
from tidemark.sources.tables import table_path
from tidemark.streaming.parts import PartTable, merge_keys
from tidemark.streaming.sources import file_stream, source_generation
from tidemark.streaming.upsert import version_number

SILENCE_DAYS = 90
MIN_ORDERS = 5
ARRIVAL_COLUMNS = ["salesorderkey", "loaded_at", "last_loaded_at", "customerkey", "channel"]


def silences(arrivals: DataFrame, silence_days: int = SILENCE_DAYS, min_orders: int = MIN_ORDERS) -> DataFrame:
    """The silences among the first arrivals of all orders."""
    clock = F.lit(arrivals.agg(F.max("last_loaded_at").cast("string")).first()[0]).cast("timestamp_ntz")
    days = (arrivals.where((F.col("channel") == "Reseller") & F.col("customerkey").isNotNull())
            .groupBy("customerkey", F.to_date("loaded_at").alias("day"))
            .agg(F.count("*").alias("n"), F.min("loaded_at").alias("first"), F.max("loaded_at").alias("silent_since")))
    by_day = Window.partitionBy("customerkey").orderBy("day")
    known = days.select("customerkey", "silent_since", (F.col("silent_since") + F.expr(f"INTERVAL {silence_days} DAY")).alias("alarm_at"),
                        F.sum("n").over(by_day).alias("orders"), F.lead("first").over(by_day).alias("next"))
    return (known.where((F.col("orders") >= min_orders) & (F.col("next").isNull() | (F.col("next") > F.col("alarm_at"))))
            .where(F.col("alarm_at") <= clock).select("customerkey", "silent_since", "alarm_at", "orders"))


def silence_alarms(spark: SparkSession, source: str, target: str, checkpoint: str, silence_days: int = SILENCE_DAYS,
                   min_orders: int = MIN_ORDERS, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read what is new in the order feed at ``source`` and return all alarms that stand."""
    schema = spark.read.parquet(source).schema
    stream = file_stream(spark, source, schema, max_files_per_trigger=max_files_per_trigger)
    generation, checkpoint = source_generation(spark, source, checkpoint)
    table = PartTable(spark, target)

    def earliest(rows: DataFrame) -> DataFrame:
        """First version per order, with the last arrival of any version, which moves the clock."""
        last = rows.groupBy("salesorderkey").agg(F.max("last_loaded_at").alias("last_loaded_at"))
        return earliest_per_key(rows.drop("last_loaded_at"), ["salesorderkey"], "loaded_at").join(last, "salesorderkey").select(*ARRIVAL_COLUMNS)

    def newer(rows: DataFrame, held: DataFrame | None) -> DataFrame:
        found = earliest(rows)
        if held is None:
            return found
        known = held.select("salesorderkey", F.col("loaded_at").alias("known_first"), F.col("last_loaded_at").alias("known_last"))
        is_new = F.col("known_first").isNull() | (F.col("loaded_at") < F.col("known_first")) | (F.col("last_loaded_at") > F.col("known_last"))
        return found.join(known, "salesorderkey", "left").where(is_new).select(*ARRIVAL_COLUMNS)

    def update(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("last_loaded_at", F.col("loaded_at")).select(*ARRIVAL_COLUMNS)
        merge_keys(rows, table, version_number(generation, batch_id), ["salesorderkey"], newer, earliest)

    (stream.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())
    arrivals = table.read()
    if arrivals is None:
        arrivals = spark.read.parquet(source).withColumn("last_loaded_at", F.col("loaded_at")).select(*ARRIVAL_COLUMNS).limit(0)
    return silences(arrivals, silence_days, min_orders)


def reseller_silence_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resellers with at least five orders of whom no order arrived for 90 days."""
    source = table_path(tables_dir, "sales_orders")
    tag = settings.source_tag(source, settings.output_root(spark))
    return silence_alarms(spark, source, settings.output_path(spark, "streams", "silence_alarms", tag),
                          settings.checkpoint_path(spark, "streams", "silence_alarms", tag))


#: The standing alarms over a whole feed (DuckDB dialect), compared with the stream by the tests.
SILENCE_ALARMS_SQL = """
WITH f AS (SELECT DISTINCT ON (salesorderkey) * FROM sales_orders ORDER BY salesorderkey, loaded_at),
a AS (SELECT customerkey, loaded_at, count(*) OVER (PARTITION BY customerkey ORDER BY loaded_at) AS orders
      FROM f WHERE channel = 'Reseller' AND customerkey IS NOT NULL),
d AS (SELECT DISTINCT * FROM a),
n AS (SELECT *, lead(loaded_at) OVER (PARTITION BY customerkey ORDER BY loaded_at) AS next FROM d)
SELECT customerkey, loaded_at AS silent_since, loaded_at + INTERVAL 90 DAY AS alarm_at, orders FROM n
WHERE orders >= 5 AND (next IS NULL OR next > loaded_at + INTERVAL 90 DAY)
  AND loaded_at + INTERVAL 90 DAY <= (SELECT max(loaded_at) FROM sales_orders)
"""
