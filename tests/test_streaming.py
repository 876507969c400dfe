import os
import tempfile
from collections import Counter
from datetime import datetime, timedelta

import pytest
from oracle import assert_same_rows, duckdb_frame
from pyspark.sql import functions as F

from tidemark.plans import orders
from tidemark.streaming import jobs


def _same(a, b):
    assert a.columns == b.columns
    key = lambda r: tuple((x is None, str(x)) for x in r)
    assert sorted(a.collect(), key=key) == sorted(b.collect(), key=key)


def _split(df, folder, column, parts):
    """Write ``df`` as ``parts`` Parquet files ordered by ``column``, newest file written first."""
    ranked = df.withColumn("_part", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(column)))
    paths = []
    for k in reversed(range(1, parts + 1)):
        path = os.path.join(folder, f"part{k}")
        ranked.where(F.col("_part") == k).drop("_part").write.mode("overwrite").parquet(path)
        paths.append(path)
    return paths


def _feed(spark, paths, dest):
    """Copy the given part folders' files into one feed folder."""
    for i, p in enumerate(paths):
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                os.link(os.path.join(p, name), os.path.join(dest, f"f{i:03d}-{name}"))


def test_order_upsert_resumes_and_ignores_older_versions(spark, tables_dir):
    work = tempfile.mkdtemp(prefix="stream-orders-")
    raw = spark.read.parquet(f"{tables_dir}/sales_orders.parquet")
    parts = _split(raw, os.path.join(work, "parts"), "loaded_at", 4)
    feed = os.path.join(work, "feed")
    os.makedirs(feed)
    target, checkpoint = os.path.join(work, "target"), os.path.join(work, "ck")
    _feed(spark, parts[:2], feed)  # the two newest parts arrive first
    jobs.order_upsert(spark, feed, target, checkpoint, max_files_per_trigger=1)
    _feed(spark, parts[2:], feed)  # older parts arrive after a stop
    got = jobs.order_upsert(spark, feed, target, checkpoint, max_files_per_trigger=1)
    _same(got, orders.current_orders(spark, tables_dir))
    again = jobs.order_upsert(spark, feed, target, checkpoint)  # nothing new
    _same(again, got)


def test_customer_upsert_matches_batch(spark, tables_dir):
    work = tempfile.mkdtemp(prefix="stream-customers-")
    raw = spark.read.parquet(f"{tables_dir}/customer_accounts.parquet")
    parts = _split(raw, os.path.join(work, "parts"), "updated_at", 3)
    feed = os.path.join(work, "feed")
    os.makedirs(feed)
    _feed(spark, parts, feed)
    got = jobs.customer_upsert(spark, feed, os.path.join(work, "t"), os.path.join(work, "ck"), 1)
    _same(got, orders.customer_current_state(spark, tables_dir))


def test_hourly_units_match_batch(spark, tables_dir):
    got = jobs.streaming_hourly_product_units(spark, tables_dir)
    lines = (spark.read.parquet(f"{tables_dir}/sales_order_lines.parquet")
             .where("productkey IS NOT NULL").dropDuplicates(["salesorderkey", "line_number"]))
    want = lines.groupBy(F.window("loaded_at", "1 hour").alias("w"), "productkey").agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("order_qty"), F.lit(0)).cast("bigint").alias("units"),
    ).select(F.col("w.start").alias("window_start"), "productkey", "lines", "units")
    _same(got, want)


def test_incremental_ingest_restarts_without_loss(spark, tables_dir):
    from tidemark.plans import ingest

    work = tempfile.mkdtemp(prefix="stream-landing-")
    landing = spark.read.parquet(f"{tables_dir}/landing_files.parquet")
    parts = _split(landing, os.path.join(work, "parts"), "landed_at", 3)[::-1]
    feed = os.path.join(work, "feed")
    os.makedirs(feed)
    target, checkpoint = os.path.join(work, "t"), os.path.join(work, "ck")
    _feed(spark, parts[:1], feed)
    jobs.ingest_landing_stream(spark, feed, target, checkpoint, 1)
    _feed(spark, parts[1:], feed)
    got = jobs.ingest_landing_stream(spark, feed, target, checkpoint, 1)
    want = jobs.reseller_rows(landing)
    _same(got, want)
    assert got.groupBy("file_name", "record_no").count().where("count > 1").count() == 0
    rows = ingest.reseller_records(landing)
    assert want.count() == rows.count()


def test_late_order_drop_counts_at_most_all_orders(spark, tables_dir):
    got = jobs.streaming_late_order_drop(spark, tables_dir)
    raw = spark.read.parquet(f"{tables_dir}/sales_orders.parquet")
    per_day = {r.d: r.n for r in raw.groupBy(F.to_date("order_date").alias("d"))
               .agg(F.count_distinct("salesorderkey").alias("n")).collect()}
    rows = got.collect()
    assert rows
    for r in rows:
        assert r.orders <= per_day[r.order_day]


def test_late_orders_are_dropped_and_open_days_reported(spark, tmp_path):
    """Made-up orders that arrive in three runs."""
    def run(number, *rows):
        values = ", ".join(f"({key}L, TIMESTAMP_NTZ'2024-03-{day:02d} 12:00:00')" for key, day in rows)
        spark.sql(f"SELECT * FROM VALUES {values} AS t(salesorderkey, order_date)").coalesce(1).write.mode("append").parquet(feed)
        found = jobs.late_order_counts(spark, feed, str(tmp_path / "target"), str(tmp_path / "checkpoint")).collect()
        return {row.order_day.day: row.orders for row in found}

    feed = str(tmp_path / "feed")
    assert run(1, (1, 1), (2, 1), (3, 9), (4, 10)) == {1: 2, 9: 1, 10: 1}
    # Order 5 is late by more than two days, 6 by less; 4 comes once more.
    assert run(2, (5, 2), (6, 9), (4, 10), (7, 12)) == {1: 2, 9: 2, 10: 1, 12: 1}
    assert run(3, (8, 9), (9, 12), (10, 20)) == {1: 2, 9: 2, 10: 1, 12: 2, 20: 1}


def test_late_orders_of_a_feed_in_order_of_arrival(spark, tables_dir, tmp_path):
    raw = spark.read.parquet(f"{tables_dir}/sales_orders.parquet").where("order_date IS NOT NULL").dropDuplicates(["salesorderkey"])
    parts = _split(raw, str(tmp_path / "parts"), F.struct("loaded_at", "salesorderkey"), 6)[::-1]
    feed, expected, newest = tmp_path / "feed", Counter(), datetime.min
    feed.mkdir()
    for number, part in enumerate(parts):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.link(os.path.join(part, name), feed / f"f{number}-{name}")
        got = jobs.late_order_counts(spark, str(feed), str(tmp_path / "target"), str(tmp_path / "checkpoint"))
        dates = [row.order_date for row in spark.read.parquet(part).select("order_date").collect()]
        expected.update(date.date() for date in dates if newest == datetime.min or date > newest - timedelta(days=2))
        newest = max(newest, *dates)
    assert {row.order_day: row.orders for row in got.collect()} == expected
    assert sum(expected.values()) < raw.count()


def test_streams_read_a_replaced_file(spark, tables_dir, small_tables_dir, tmp_path):
    import shutil

    def run(folder):
        for name in ("sales_orders", "sales_order_lines", "landing_files"):
            shutil.copyfile(f"{folder}/{name}.parquet", tmp_path / f"{name}.parquet")
        return [job(spark, str(tmp_path)) for job in (
            jobs.streaming_hourly_product_units, jobs.incremental_ingest, jobs.streaming_late_order_drop, jobs.streaming_order_upsert)]

    run(small_tables_dir)
    hourly, ingested, late, current = run(tables_dir)
    _same(hourly, jobs.streaming_hourly_product_units(spark, tables_dir))
    _same(ingested, jobs.incremental_ingest(spark, tables_dir))
    _same(late, jobs.streaming_late_order_drop(spark, tables_dir))
    both = spark.read.parquet(*[f"{folder}/sales_orders.parquet" for folder in (small_tables_dir, tables_dir)])
    _same(current, orders.current_orders_of(both))
    _same(jobs.streaming_order_upsert(spark, str(tmp_path)), current)


def test_hourly_units_with_bounded_lateness(spark, tables_dir, tmp_path):
    source = f"{tables_dir}/sales_order_lines.parquet"
    got = jobs.hourly_product_units(spark, source, str(tmp_path / "t"), str(tmp_path / "c"), lateness="2 days")
    _same(got, jobs.streaming_hourly_product_units(spark, tables_dir))


@pytest.mark.parametrize("scale", ["tables_dir", "odd_tables_dir"])
def test_daily_revenue_matches_sql(spark, request, scale):
    folder = request.getfixturevalue(scale)
    expected = duckdb_frame(folder, jobs.DAILY_REVENUE_SQL)
    assert_same_rows(jobs.streaming_daily_revenue(spark, folder), expected, ["order_day", "channel"])
    assert_same_rows(jobs.streaming_daily_revenue(spark, folder), expected, ["order_day", "channel"])


def test_daily_revenue_follows_corrections_in_any_order(spark, small_tables_dir, tmp_path):
    feeds = {}
    for name, column in (("sales_orders", "loaded_at"), ("sales_order_lines", "line_number")):
        parts = _split(spark.read.parquet(f"{small_tables_dir}/{name}.parquet"), str(tmp_path / name / "parts"), column, 3)
        feeds[name] = (tmp_path / name / "feed", parts)
        feeds[name][0].mkdir()

    def run():
        return jobs.daily_revenue(spark, *[str(feed) for feed, _ in feeds.values()], str(tmp_path / "t"), str(tmp_path / "c"), 1)

    # The newest order versions come first and the first lines last, with a stop in between.
    for feed, parts in feeds.values():
        _feed(spark, parts[:2], feed)
    run()
    for feed, parts in feeds.values():
        _feed(spark, parts[2:], feed)
    run()
    assert_same_rows(run(), duckdb_frame(small_tables_dir, jobs.DAILY_REVENUE_SQL), ["order_day", "channel"], 1e-7)
