"""Structured Streaming jobs over the sales feeds and the landing log.

Every job reads its source as a file stream, keeps its progress in a checkpoint under the session's
checkpoint folder, writes to a target under the output folder, and runs until the available input is
processed (``availableNow``). Running it again resumes from the checkpoint: files already read are
not read again, and a micro-batch replayed after a failure rewrites the same output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidemark import settings
from tidemark.functions.dates import instant_utc_date, instant_wall_clock, wall_clock_as_instant
from tidemark.functions.nulls import null_tokens_to_null
from tidemark.operators.latest import latest_per_key
from tidemark.plans.orders import (
    CLEAN_SALES_LINES_SQL,
    CUSTOMER_COLUMNS,
    FACT_ORDER_COLUMNS,
    ORDER_COLUMNS,
    clean_sales_lines_of,
    tidy_customers,
)
from tidemark.sources.delimited import HEADER_RECORD, parse_csv_files
from tidemark.sources.tables import table_path
from tidemark.streaming.parts import PartTable, merge_newest
from tidemark.streaming.sources import exists, file_stream, source_generation
from tidemark.streaming.upsert import VersionedTable, upsert_stream, version_number

RESELLER_FILES = r"^Reseller_Sales_dirty_[^/]*\.csv$"
RESELLER_FIELDS = [
    "sales_order_number", "order_date", "customer_key", "product_key", "order_qty", "unit_price",
    "discount_pct", "ship_city", "sales_territory_key", "comment",
]


def _state(spark: SparkSession, job: str, source: str) -> tuple[str, str]:
    """Target and checkpoint folders of one job over one source and one output root.

    The checkpoint is keyed by the output root as well, so pointing a session at a new output
    folder starts a new stream instead of resuming one whose target is elsewhere.
    """
    tag = settings.source_tag(source, settings.output_root(spark))
    return settings.output_path(spark, "streams", job, tag), settings.checkpoint_path(spark, "streams", job, tag)


def _current_or_empty(spark: SparkSession, target: str, schema: StructType | str,
                      kind: type[VersionedTable] | type[PartTable] = VersionedTable) -> DataFrame:
    """The target's current version, or an empty frame of ``schema`` before the first batch."""
    current = kind(spark, target).read()
    return current if current is not None else spark.createDataFrame([], schema)


def _files_or_empty(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """Rows of a Parquet folder written by a stream, or an empty frame before it holds any."""
    if not exists(spark, target):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(target)


def _schema(spark: SparkSession, path: str) -> StructType:
    return spark.read.parquet(path).schema


# ---------------------------------------------------------------------------------------------
# Upserts
# ---------------------------------------------------------------------------------------------

def order_upsert(spark: SparkSession, source: str, target: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge the order feed at ``source`` into ``target``, newest ``loaded_at`` winning per order."""
    schema = _schema(spark, source)
    stream = file_stream(spark, source, schema, max_files_per_trigger=max_files_per_trigger)
    generation, checkpoint = source_generation(spark, source, checkpoint)
    upsert_stream(stream.select(*ORDER_COLUMNS), target, checkpoint, ["salesorderkey"], "loaded_at",
                  generation=generation).awaitTermination()
    return _current_or_empty(spark, target, StructType([schema[c] for c in ORDER_COLUMNS]), PartTable)


def customer_upsert(spark: SparkSession, source: str, target: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge the customer change feed into ``target``, newest ``updated_at`` winning, rows tidied."""
    schema = _schema(spark, source)
    stream = file_stream(spark, source, schema, max_files_per_trigger=max_files_per_trigger)
    generation, checkpoint = source_generation(spark, source, checkpoint)
    query = upsert_stream(stream.select(*CUSTOMER_COLUMNS), target, checkpoint, ["customerkey"], "updated_at",
                          prepare=tidy_customers, generation=generation)
    query.awaitTermination()
    return _current_or_empty(spark, target, StructType([schema[c] for c in CUSTOMER_COLUMNS]), PartTable)


def streaming_order_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current orders kept up to date from the order feed read as a stream."""
    source = table_path(tables_dir, "sales_orders")
    target, checkpoint = _state(spark, "current_orders", source)
    return order_upsert(spark, source, target, checkpoint)


def streaming_customer_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current customers kept up to date from the customer change feed read as a stream."""
    source = table_path(tables_dir, "customer_accounts")
    target, checkpoint = _state(spark, "current_customers", source)
    return customer_upsert(spark, source, target, checkpoint)


# ---------------------------------------------------------------------------------------------
# Windows
# ---------------------------------------------------------------------------------------------

def hourly_product_units(spark: SparkSession, source: str, target: str, checkpoint: str,
                         lateness: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines and units per product and arrival hour; exact repeats of a line count once.

    Without ``lateness`` no line is ever dropped as late and the dedup state keeps every line key;
    with it (e.g. ``"2 days"``) state older than the watermark is purged and later repeats dropped.
    """
    stream = file_stream(spark, source, _schema(spark, source), max_files_per_trigger=max_files_per_trigger)
    lines = stream.where(F.col("productkey").isNotNull())
    if lateness:
        lines = lines.withColumn("loaded_at", wall_clock_as_instant("loaded_at")).withWatermark("loaded_at", lateness).dropDuplicatesWithinWatermark(
            ["salesorderkey", "line_number"])
    else:
        lines = lines.dropDuplicates(["salesorderkey", "line_number"])
    hourly = lines.groupBy(F.window("loaded_at", "1 hour").alias("w"), "productkey").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("order_qty"), F.lit(0)).cast("bigint").alias("units"),
    ).select((instant_wall_clock("w.start") if lateness else F.col("w.start")).alias("window_start"), "productkey", "lines", "units")
    generation, checkpoint = source_generation(spark, source, checkpoint)
    table = VersionedTable(spark, target)
    query = (hourly.writeStream.outputMode("complete")
             .foreachBatch(lambda batch, batch_id: table.write(batch, version_number(generation, batch_id)))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return _current_or_empty(spark, target, "window_start TIMESTAMP_NTZ, productkey BIGINT, lines BIGINT, units BIGINT")


def streaming_hourly_product_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running hourly units and lines per product from order lines read as a stream."""
    source = table_path(tables_dir, "sales_order_lines")
    target, checkpoint = _state(spark, "hourly_product_units", source)
    return hourly_product_units(spark, source, target, checkpoint)


def late_order_counts(spark: SparkSession, source: str, target: str, checkpoint: str,
                      lateness: str = "2 days", max_files_per_trigger: int | None = None) -> DataFrame:
    """Orders per order day, dropping orders that arrive after the watermark has passed their day.

    Each order counts once (its first arrival within the watermark). The result holds closed days and, with what has
    arrived so far, days that are still open: each micro-batch replaces the counts of the days it changes.
    """
    stream = file_stream(spark, source, _schema(spark, source), max_files_per_trigger=max_files_per_trigger)
    orders = (stream.select("salesorderkey", wall_clock_as_instant("order_date").alias("event_time"))
              .withWatermark("event_time", lateness)
              .dropDuplicatesWithinWatermark(["salesorderkey"]))
    daily = (orders.groupBy(F.window("event_time", "1 day").alias("w")).agg(F.count(F.lit(1)).alias("orders"))
             .select(instant_utc_date(F.col("w.start")).alias("order_day"), "orders"))
    generation, checkpoint = source_generation(spark, source, checkpoint)
    # Days of a replaced file must not stay beside those of the new one.
    table = PartTable(spark, f"{target}/{generation}" if generation else target)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_newest(batch.withColumn("batch", F.lit(batch_id)), table, batch_id, ["order_day"], "batch")

    (daily.writeStream.outputMode("update").foreachBatch(merge)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())
    counts = table.read()
    return spark.createDataFrame([], "order_day DATE, orders BIGINT") if counts is None else counts.select("order_day", "orders")


def streaming_late_order_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per day from the order stream with a two-day watermark on the order date."""
    source = table_path(tables_dir, "sales_orders")
    target, checkpoint = _state(spark, "daily_order_counts", source)
    return late_order_counts(spark, source, target, checkpoint)


# ---------------------------------------------------------------------------------------------
# Two streams, one report
# ---------------------------------------------------------------------------------------------

REVENUE_LINE_COLUMNS = ["salesorderkey", "line_number", "productkey", "order_qty", "unit_price", "unit_price_discount"]


def daily_revenue_of(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders and revenue per day and channel from order versions and lines as delivered."""
    current = latest_per_key(orders, ["salesorderkey"], "loaded_at")
    return (clean_sales_lines_of(lines, current)
            .groupBy("salesorderkey", F.to_date("order_date").alias("order_day"), "channel").agg(F.sum("net_amount").alias("revenue"))
            .groupBy("order_day", "channel").agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue")))


def daily_revenue(spark: SparkSession, orders: str, lines: str, target: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep revenue per day and channel current from an order feed and a line feed, in any order of arrival.

    Each micro-batch is appended to a log of both feeds. Only the orders it touches are looked up there:
    what they gave before the batch is taken off the report and what they give now is added. The log is
    never rewritten, and the report has a row per day and channel. A replayed batch writes the same again.
    """
    sources = {"orders": (orders, FACT_ORDER_COLUMNS), "lines": (lines, REVENUE_LINE_COLUMNS)}
    schemas = {name: StructType([_schema(spark, path)[c] for c in columns]) for name, (path, columns) in sources.items()}
    feeds = [file_stream(spark, path, _schema(spark, path), max_files_per_trigger=max_files_per_trigger).select(
        *[(F.struct(*columns) if other == name else F.lit(None).cast(schemas[other])).alias(other) for other in sources])
        for name, (path, columns) in sources.items()]
    order_generation, checkpoint = source_generation(spark, orders, checkpoint)
    line_generation, checkpoint = source_generation(spark, lines, checkpoint)
    report = VersionedTable(spark, f"{target}/report")

    def logged(name: str) -> DataFrame:
        return spark.read.schema(StructType([*schemas[name], StructField("batch", LongType())])).parquet(f"{target}/{name}")

    def update(batch: DataFrame, batch_id: int) -> None:
        # Order files and line files are replaced independently; either makes later batches newer.
        number = version_number((order_generation << 15) + line_generation, batch_id)
        for name in sources:
            batch.where(F.col(name).isNotNull()).select(f"{name}.*").write.mode("overwrite").parquet(f"{target}/{name}/batch={number}")
        touched = (logged("orders").where(F.col("batch") == number).select("salesorderkey")
                   .union(logged("lines").where(F.col("batch") == number).select("salesorderkey")).distinct())
        changes = []
        for sign, known in ((-1, F.col("batch") < number), (1, F.col("batch") <= number)):
            found = daily_revenue_of(*[logged(name).where(known).join(touched, "salesorderkey", "left_semi") for name in sources])
            changes.append(found.select("order_day", "channel", (sign * F.col("orders")).alias("orders"), (sign * F.col("revenue")).alias("revenue")))
        held = report.read(before=number)
        rows = changes[0].unionByName(changes[1])
        report.write((rows if held is None else rows.unionByName(held)).groupBy("order_day", "channel")
                     .agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")).where("orders > 0"), number)

    query = (feeds[0].unionByName(feeds[1]).writeStream.foreachBatch(update)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return _current_or_empty(spark, report.path, "order_day DATE, channel STRING, orders BIGINT, revenue DOUBLE")


def streaming_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per day and channel, kept current while orders, corrections and lines arrive as streams."""
    orders, lines = table_path(tables_dir, "sales_orders"), table_path(tables_dir, "sales_order_lines")
    target, checkpoint = _state(spark, "daily_revenue", orders)
    return daily_revenue(spark, orders, lines, target, checkpoint)


DAILY_REVENUE_SQL = f"""
SELECT CAST(order_date AS DATE) AS order_day, channel, count(DISTINCT salesorderkey) AS orders, sum(net_amount) AS revenue
FROM ({CLEAN_SALES_LINES_SQL}) GROUP BY 1, 2
"""


# ---------------------------------------------------------------------------------------------
# Incremental landing ingest
# ---------------------------------------------------------------------------------------------

INGEST_COLUMNS = ["file_name", "record_no"] + RESELLER_FIELDS


def reseller_rows(files: DataFrame) -> DataFrame:
    """Records of reseller exports by position (ten text fields), tokens as nulls, long records dropped."""
    exports = files.where(F.col("file_name").rlike(RESELLER_FILES))
    parsed = parse_csv_files(exports, fail_long=False).where(
        F.col("error").isNull() & (F.col("record_no") > HEADER_RECORD)
        & (F.size("fields") <= len(RESELLER_FIELDS)))
    return parsed.select(
        "file_name", "record_no",
        *[null_tokens_to_null(F.try_element_at(F.col("fields"), F.lit(i + 1))).alias(n)
          for i, n in enumerate(RESELLER_FIELDS)],
    )


def ingest_landing_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Append the reseller exports of newly landed files to the Parquet table at ``target``.

    Each micro-batch overwrites only its own ``ingest_batch`` partition, so a replayed batch
    replaces its rows instead of adding them again.
    """
    stream = file_stream(spark, source, _schema(spark, source), max_files_per_trigger=max_files_per_trigger)

    def append(batch: DataFrame, batch_id: int) -> None:
        (reseller_rows(batch).withColumn("ingest_batch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("ingest_batch").parquet(target))

    # A replaced single file is one batch again and takes the place of the earlier one.
    _, checkpoint = source_generation(spark, source, checkpoint)
    query = (stream.select("file_name", "landed_at", "content").writeStream.foreachBatch(append)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    schema = ", ".join(["file_name STRING", "record_no INT"] + [f"{n} STRING" for n in RESELLER_FIELDS]
                       + ["ingest_batch INT"])
    return _files_or_empty(spark, target, schema).select(*INGEST_COLUMNS)


def incremental_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newly landed reseller exports picked up as a stream and appended to a Parquet table."""
    source = table_path(tables_dir, "landing_files")
    target, checkpoint = _state(spark, "reseller_ingest", source)
    return ingest_landing_stream(spark, source, target, checkpoint)
