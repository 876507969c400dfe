import pytest
from oracle import assert_same_rows, duckdb_frame

from tidemark.plans import fulfilment, revenue

CASES = [
    (revenue.revenue_restatements, revenue.REVENUE_RESTATEMENTS_SQL, ["Month", "as_of"]),
    (revenue.revenue_in_usd, revenue.REVENUE_IN_USD_SQL, ["Month", "currency"]),
    (fulfilment.order_backlog_daily, fulfilment.ORDER_BACKLOG_DAILY_SQL, ["day"]),
    (fulfilment.reseller_export_reconciliation, fulfilment.RESELLER_EXPORT_RECONCILIATION_SQL, ["export_number", "line_number"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[case[0].__name__ for case in CASES])
@pytest.mark.parametrize("scale", ["tables_dir", "odd_tables_dir"])
def test_job_matches_sql(spark, request, scale, job, sql, keys):
    folder = request.getfixturevalue(scale)
    assert_same_rows(job(spark, folder), duckdb_frame(folder, sql), keys, 1e-9)


def test_revenue_without_rates(spark, tables_dir):
    landing = spark.createDataFrame([("Currency_Rates.json", "{broken")], "file_name string, content string").selectExpr(
        "*", "timestamp_ntz'2024-01-01' AS landed_at")
    assert revenue.currency_rates(landing).count() == revenue.currency_rates(landing.limit(0)).count() == 0
