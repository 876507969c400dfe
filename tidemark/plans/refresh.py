"""Nightly end-to-end refresh of the sales lake.

Order of steps: full landing ingest; clean dimensions; incremental upserts of orders and customers
(streams resume from their checkpoints, so a nightly run reads only newly delivered files);
publish the model views; materialise the sales fact once as a table bucketed by order; then
forecasts, model scores and stock risk, all computed from that table. Writing the fact cuts the
lineage: the five downstream steps read it instead of re-deduplicating lines and re-picking order
versions from the raw feeds each time, and a lost executor only recomputes from the written table.
Set ``spark.tidemark.salesFactTable=fact_sales_lines`` to let the other reports on the same tables read it as well.
The result is a step manifest: one row per published output with the rows it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans import dimensions, ingest, inventory, models, sales
from tidemark.plans.customers import customer_features_of
from tidemark.plans.orders import write_sales_fact
from tidemark.sinks.catalog import replace_table
from tidemark.sources.tables import Tables
from tidemark.streaming import jobs as streams

FACT_TABLE = "fact_sales_lines"


def daily_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the nightly refresh and return ``(step, output, rows)`` for every published output."""
    steps: list[tuple[str, str, int]] = []

    def record(step: str, output: str, df: DataFrame) -> None:
        steps.append((step, output, df.count()))

    record("ingest_landing_directory", "landing manifest", ingest.ingest_landing_directory(spark, tables_dir))
    record("clean_territories", "clean_territories", dimensions.clean_territories(spark, tables_dir))
    record("clean_salespersons", "clean_salespersons", dimensions.clean_salespersons(spark, tables_dir))
    record("clean_assignments", "clean_assignments", dimensions.clean_assignments(spark, tables_dir))
    record("reseller_sales_staging", "staging_reseller_sales", ingest.reseller_sales_staging(spark, tables_dir))
    record("streaming_order_upsert", "current orders", streams.streaming_order_upsert(spark, tables_dir))
    record("streaming_customer_upsert", "current customers", streams.streaming_customer_upsert(spark, tables_dir))
    for row in sales.staging_views(spark, tables_dir).collect():
        steps.append(("staging_views", row["view_name"], int(row["rows"])))

    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    fact = write_sales_fact(spark, FACT_TABLE, tables_dir, buckets)
    record("clean_sales_lines", FACT_TABLE, fact)

    record("sales_forecast", "monthly_forecast.csv",
           sales.publish_sales_forecast(spark, sales.sales_forecast_of(sales.monthly_sales_of(fact))))
    by_territory = sales.trend_seasonal_forecast(
        sales.monthly_sales_by_territory_of(fact), "Actual", sales.FORECAST_CUTOFF, sales.FORECAST_LAST_MONTH,
        by=["salesterritorykey"])
    record("sales_forecast_by_territory", "sales_forecast_by_territory", replace_table(by_territory, "sales_forecast_by_territory"))

    features = customer_features_of(sales.orders_of(fact.where("customerkey IS NOT NULL")))
    record("clv_predictions", "clv_predictions.csv", models.publish_clv_predictions(spark, features, tables_dir))
    record("churn_predictions", "churn_predictions", replace_table(models.churn_predictions_of(features), "churn_predictions"))

    t = Tables(spark, tables_dir)
    risk = inventory.stockout_risk_of(t.products, inventory.latest_stock_position_of(t.inventory_snapshots), fact)
    risk = replace_table(risk, "stockout_risk")
    record("stockout_risk", "stockout_risk", risk)
    record("stockout_risk_report", "stockout_predictions.csv", inventory.publish_stockout_report(spark, risk))
    return spark.createDataFrame(steps, "step STRING, output STRING, rows BIGINT")
