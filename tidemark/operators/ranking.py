"""Global positions and running totals without funnelling all rows through one task.

A window with ``orderBy`` but no ``partitionBy`` moves every row into a single partition. Here the
rows are range-partitioned on the sort key instead; each range is numbered and summed locally, and
the per-range counts and sums (one row per range, so bounded by the partition count) are turned into
offsets that are added back. Ranges are contiguous in sort order, so this is exact. The sort key must
be a total order (end it with a unique column) for positions to be deterministic.

Positions are counted where a range lies after sorting. Only running sums need a window over the ranges, for which Spark
moves all rows a second time.

The locally numbered ranges are written once to the session's checkpoint folder: the offsets and
the final rows both read that copy, so the input is range-partitioned exactly once and chained calls
(several ranks of the same rows) do not re-plan each other's inputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark import settings


def with_global_position(
    df: DataFrame,
    order_by: Sequence[Column],
    position_col: str = "position",
    running_sums: dict[str, str] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based position in ``order_by`` order and optional running sums.

    ``running_sums`` maps an output column to the column it accumulates, inclusive of the current
    row and in the same order. The total number of rows is not needed by the caller's driver.
    """
    running_sums = running_sums or {}
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_by).withColumn("_range", F.spark_partition_id())

    if running_sums:
        local_window = Window.partitionBy("_range").orderBy(*order_by)
        cumulative = local_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        local = ranged.withColumn("_local_pos", F.row_number().over(local_window))
        for out, src in running_sums.items():
            local = local.withColumn(f"_local_{out}", F.sum(src).over(cumulative))
    else:
        # These ids hold the partition in their upper bits and count its rows from 0 in the lower 33.
        local = ranged.sortWithinPartitions(*order_by).withColumn(
            "_local_pos", F.monotonically_increasing_id() - F.shiftleft(F.col("_range").cast("long"), 33) + 1)
    settings.checkpoint_root(spark)
    local = local.checkpoint()

    # One row per range: counts and sums, turned into offsets of all earlier ranges.
    totals = local.groupBy("_range").agg(
        F.count(F.lit(1)).alias("_cnt"), *[F.sum(src).alias(f"_tot_{out}") for out, src in running_sums.items()]
    )
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_range",
        F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_off_pos"),
        *[F.sum(f"_tot_{out}").over(earlier).alias(f"_off_{out}") for out in running_sums],
    )
    joined = local.join(F.broadcast(offsets), "_range", "inner")
    result = joined.withColumn(position_col, F.col("_off_pos") + F.col("_local_pos"))
    for out in running_sums:
        result = result.withColumn(
            out, F.coalesce(F.col(f"_off_{out}"), F.lit(0).cast(result.schema[f"_local_{out}"].dataType))
            + F.col(f"_local_{out}")
        )
    helper_cols = ["_range", "_local_pos", "_off_pos"] + [
        c for out in running_sums for c in (f"_local_{out}", f"_off_{out}")
    ]
    return result.drop(*helper_cols)
