"""Monthly series: gap filling and a trend-plus-seasonality forecast.

Series are keyed by optional grouping columns (``by``) and a ``Month`` DATE column. Everything is
a grouped aggregate or an equi-join, so thousands of series (one per product or territory) fit in
one job: a fit is ``regr_slope``/``regr_intercept`` per group, the seasonal term an ``avg`` per
group and calendar month, and the month spine a per-group ``sequence``. The per-group rows are
bounded by the number of months in the window, never by the number of sales.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.dates import month_index


def _join_cond(left: str, right: str, cols: Sequence[str]) -> Column | None:
    """Null-safe equality of ``cols`` between two aliased frames."""
    cond = None
    for c in cols:
        part = F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
        cond = part if cond is None else cond & part
    return cond


def month_spine(bounds: DataFrame, first: str, last: str, by: Sequence[str] = (),
                month_col: str = "Month") -> DataFrame:
    """One row per group and month from ``first`` to ``last`` (inclusive) of each bounds row."""
    return bounds.select(
        *by,
        F.explode(F.sequence(F.col(first), F.col(last), F.expr("INTERVAL 1 MONTH"))).alias(month_col),
    )


def fill_month_gaps(series: DataFrame, value_cols: Sequence[str], by: Sequence[str] = (),
                    month_col: str = "Month") -> DataFrame:
    """Add zero rows for months missing between each group's first and last month."""
    by = list(by)
    bounds = series.groupBy(*by).agg(F.min(month_col).alias("_first"), F.max(month_col).alias("_last"))
    spine = month_spine(bounds, "_first", "_last", by, month_col)
    keys = by + [month_col]
    joined = spine.alias("s").join(series.alias("v"), _join_cond("s", "v", keys), "left")
    return joined.select(
        *[F.col(f"s.{k}").alias(k) for k in keys],
        *[F.coalesce(F.col(f"v.{c}"), F.lit(0).cast(series.schema[c].dataType)).alias(c)
          for c in value_cols],
    )


def trend_seasonal_forecast(
    series: DataFrame,
    value_col: str,
    cutoff: str | Column,
    horizon_last: str | Column,
    by: Sequence[str] = (),
    month_col: str = "Month",
    origin: tuple[int, int] = (2021, 1),
    forecast_col: str = "Forecast",
) -> DataFrame:
    """Least-squares trend plus mean monthly residual, fitted on months before ``cutoff``.

    ``series`` holds one row per group and month (gaps already filled). With ``t`` the months since
    ``origin``, each group gets ``trend(t) = intercept + slope * t`` fitted on its training months;
    the seasonal term of a calendar month is the mean of ``value - trend`` over that group's training
    months of that calendar month (0 if none); the forecast is their sum. A single training month
    gives a flat trend at its value. Output: one row per group with a training month and per month
    from its first month through ``horizon_last``, with the actual value (null where the series has
    no row) and the forecast. With ``by``, both dates may be expressions over the grouping columns.
    """
    by = list(by)
    if not by:
        return _single_series_forecast(series, value_col, cutoff, horizon_last, month_col, origin, forecast_col)
    cutoff, horizon_last = (F.lit(_dt.date.fromisoformat(day)) if isinstance(day, str) else day for day in (cutoff, horizon_last))
    t = month_index(month_col, *origin).cast("double")
    with_t = series.withColumn("_t", t)
    train = with_t.where(F.col(month_col) < cutoff)
    fit = train.groupBy(*by).agg(
        F.regr_slope(F.col(value_col), F.col("_t")).alias("_slope"),
        F.regr_intercept(F.col(value_col), F.col("_t")).alias("_icpt"),
        F.avg(value_col).alias("_mean"),
    )
    fit = fit.select(
        *by,
        F.coalesce("_slope", F.lit(0.0)).alias("_slope"),
        F.when(F.col("_slope").isNull(), F.col("_mean")).otherwise(F.col("_icpt")).alias("_icpt"),
    )
    first_all = series.groupBy(*by).agg(F.min(month_col).alias("_series_first"))
    fit = fit.join(first_all, by, "inner")

    resid = train.join(fit.select(*by, "_slope", "_icpt"), by, "inner")
    seasonal = resid.groupBy(*by, F.month(month_col).alias("_moy")).agg(
        F.avg(F.col(value_col) - (F.col("_icpt") + F.col("_slope") * F.col("_t"))).alias("_season")
    )

    spine = fit.select(
        *by, "_slope", "_icpt",
        F.explode(F.sequence(F.col("_series_first"), horizon_last, F.expr("INTERVAL 1 MONTH")))
        .alias(month_col),
    ).withColumn("_t", t).withColumn("_moy", F.month(month_col))
    with_season = spine.join(seasonal, by + ["_moy"], "left")
    actual = series.select(*by, month_col, F.col(value_col).alias("_actual"))
    out = with_season.join(actual, by + [month_col], "left")
    return out.select(
        *by,
        month_col,
        F.col("_actual").cast("double").alias(value_col),
        (F.col("_icpt") + F.col("_slope") * F.col("_t") + F.coalesce(F.col("_season"), F.lit(0.0)))
        .alias(forecast_col),
    )


def _single_series_forecast(series: DataFrame, value_col: str, cutoff: str, horizon_last: str,
                            month_col: str, origin: tuple[int, int], forecast_col: str) -> DataFrame:
    """One series: the fit is three numbers, so it is computed once and applied as literals."""
    spark = series.sparkSession
    cutoff_d = _dt.date.fromisoformat(cutoff)
    last_d = _dt.date.fromisoformat(horizon_last)
    t = month_index(month_col, *origin).cast("double")
    train = series.where(F.col(month_col) < F.lit(cutoff_d)).withColumn("_t", t)
    fit = train.agg(
        F.regr_slope(F.col(value_col), F.col("_t")).alias("slope"),
        F.regr_intercept(F.col(value_col), F.col("_t")).alias("icpt"),
        F.avg(value_col).alias("mean"),
    ).first()
    first = series.agg(F.min(month_col)).first()[0]
    schema = f"{month_col} DATE, {value_col} DOUBLE, {forecast_col} DOUBLE"
    if fit["mean"] is None or first is None:
        return spark.createDataFrame([], schema)
    slope = fit["slope"] if fit["slope"] is not None else 0.0
    icpt = fit["icpt"] if fit["slope"] is not None else fit["mean"]
    trend = F.lit(icpt) + F.lit(slope) * F.col("_t")
    seasonal = train.groupBy(F.month(month_col).alias("_moy")).agg(
        F.avg(F.col(value_col) - trend).alias("_season"))
    spine = spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last_d), F.expr("INTERVAL 1 MONTH"))).alias(month_col)
    ).withColumn("_t", t).withColumn("_moy", F.month(month_col))
    actual = series.select(month_col, F.col(value_col).cast("double").alias("_actual"))
    out = spine.join(seasonal, "_moy", "left").join(actual, month_col, "left")
    return out.select(
        month_col,
        F.col("_actual").alias(value_col),
        (trend + F.coalesce(F.col("_season"), F.lit(0.0))).alias(forecast_col),
    )
