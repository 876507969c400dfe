"""Stock value against a queue of units, customer reach against exact counts, and silences in a feed."""

from __future__ import annotations

import datetime as dt
import math
import os

import pyarrow.parquet as pq
import pytest
from oracle import assert_same_rows, duckdb_frame
from pyspark.sql import functions as F

from tidemark.plans import reach, valuation
from tidemark.streaming import alarms
from tidemark.streaming.parts import PartTable


def by_queue(folder: str) -> dict[tuple, tuple]:
    """Issue units one receipt at a time; later receipts serve what is still owed."""
    costs = {row["productkey"]: row["standard_cost"] for row in pq.read_table(f"{folder}/products.parquet").to_pylist()}
    positions = {}
    for row in pq.read_table(f"{folder}/inventory_snapshots.parquet").to_pylist():
        positions.setdefault((row["warehousekey"], row["productkey"]), {})[row["snapshot_date"]] = row
    month = lambda day: day.replace(day=1)
    after = lambda day: (day.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    units = lambda value: max(value or 0, 0)
    found = {}
    for key, counts in positions.items():
        days = sorted(counts)
        issued, uncovered, sold, stock = {}, {}, {}, {}
        queue, owed = [], []
        for k, day in enumerate(days):
            row = counts[day]
            cost = costs.get(key[1]) if row["unit_cost"] is None else row["unit_cost"]
            queue.append([day, units(row["units_in"] if k else row["units_on_hand"]), cost])
            out = units(row["units_out"]) if k else 0
            issued[month(day)] = issued.get(month(day), 0) + out
            owed.append([month(day), out])
            while owed and queue:
                n = min(owed[0][1], queue[0][1])
                if n:
                    sold.setdefault(owed[0][0], []).append((n, queue[0][2]))
                owed[0][1] -= n
                queue[0][1] -= n
                if not owed[0][1]:
                    owed.pop(0)
                elif not queue[0][1]:
                    queue.pop(0)
            stock[month(day)] = [tuple(held) for held in queue if held[1]]
        for when, n in owed:
            uncovered[when] = uncovered.get(when, 0) + n
        value = lambda parts: None if any(cost is None for _, cost in parts) else sum(n * cost for n, cost in parts)
        at, held = month(days[0]), []
        while at <= month(days[-1]):
            held = stock.get(at, held)
            n, last = sum(n for _, n, _ in held), after(at) - dt.timedelta(days=1)
            found[(*key, at)] = (issued.get(at, 0), uncovered.get(at, 0), value(sold.get(at, [])), n, value([(n, cost) for _, n, cost in held]),
                                 sum(n * (last - day).days for day, n, _ in held) / n if n else None)
            at = after(at)
    return found


@pytest.mark.parametrize("scale", ["tables_dir", "odd_tables_dir"])
def test_valuation_equals_a_queue_per_position(spark, request, scale):
    folder = request.getfixturevalue(scale)
    expected = by_queue(folder)
    rows = valuation.inventory_fifo_valuation(spark, folder).collect()
    assert len(rows) == len(expected)
    for row in rows:
        for a, b in zip(tuple(row)[3:], expected[tuple(row)[:3]]):
            assert a == b or None not in (a, b) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6), (row, expected[tuple(row)[:3]])


def test_units_issued_before_they_came(spark):
    count = lambda day, on_hand, came, went, cost=None: (1, 5, dt.date.fromisoformat(day), on_hand, came, went, cost)
    snapshots = spark.createDataFrame(
        [count("2024-01-05", 4, 99, 99, 2.0), count("2024-01-12", 0, 0, 10), count("2024-03-08", 1, 7, -3, 3.0), count("2024-03-08", 1, 7, -3, 3.0),
         count("2024-05-03", 0, 5, None)], "warehousekey long, productkey long, snapshot_date date, units_on_hand int, units_in int, units_out int, unit_cost double")
    products = spark.createDataFrame([(5, None)], "productkey long, standard_cost double")
    rows = sorted(tuple(row)[2:] for row in valuation.fifo_valuation_of(snapshots, products).collect())
    assert [(day.month, *rest) for day, *rest in rows] == [
        (1, 10, 0, 4 * 2.0 + 6 * 3.0, 0, 0.0, None), (2, 0, 0, 0.0, 0, 0.0, None), (3, 0, 0, 0.0, 1, 3.0, 23.0), (4, 0, 0, 0.0, 1, 3.0, 53.0),
        (5, 0, 0, 0.0, 6, None, (84 + 5 * 28) / 6)]


@pytest.mark.parametrize("scale", ["tables_dir", "odd_tables_dir"])
def test_reach_is_close_to_exact_counts(spark, request, scale):
    folder = request.getfixturevalue(scale)
    exact = {(row.period, row.period_start.date(), None if math.isnan(row.salesterritorykey) else int(row.salesterritorykey)): row.customers
             for row in duckdb_frame(folder, reach.EXACT_CUSTOMER_REACH_SQL).astype({"salesterritorykey": float}).itertuples()}
    for _ in range(2):
        found = {tuple(row)[:3]: row.approx_customers for row in reach.territory_customer_reach(spark, folder).collect()}
        assert found.keys() == exact.keys()
        assert all(abs(found[key] - exact[key]) <= 0.05 * exact[key] for key in exact)


def test_a_changed_day_replaces_its_own_summaries(spark, tmp_path):
    sale = lambda order, day, customer, territory=1: (order, 1, customer, territory, day)
    lines = lambda rows: spark.createDataFrame(rows, "salesorderkey long, line_number int, customerkey long, salesterritorykey long, order_date string")
    sales = [sale(k, f"2024-0{1 + k % 3}-0{5 + k % 2}", k % 7, k % 4 or None) for k in range(40)]
    table = PartTable(spark, str(tmp_path))
    reach.keep_reach(table, lines(sales))
    before, held = table.commit()["folders"], sorted(table.read().where("day != '2024-02-05'").collect(), key=str)
    found = reach.reach_of(reach.keep_reach(table, lines([*sales, sale(99, "2024-02-05", 1000), sale(100, "2025-01-01", None)])))
    after = table.commit()["folders"]
    assert [month for month in after if after[month] != before[month]] == ["2024-02"]
    assert sorted(table.read().where("day != '2024-02-05'").collect(), key=str) == held
    assert found.where("period = 'all' AND salesterritorykey IS NULL").first().approx_customers == 8
    reach.keep_reach(table, lines([row for row in sales if row[4] < "2024-03"]))
    assert sorted(table.commit()["folders"]) == ["2024-01", "2024-02"]


@pytest.mark.parametrize("scale", ["tables_dir", "odd_tables_dir"])
def test_silences_match_sql(spark, request, scale):
    folder = request.getfixturevalue(scale)
    expected = duckdb_frame(folder, alarms.SILENCE_ALARMS_SQL)
    for _ in range(2):
        assert_same_rows(alarms.reseller_silence_alarms(spark, folder), expected, ["customerkey", "silent_since"])


def test_silences_come_and_go_as_orders_arrive(spark, tmp_path):
    """A made-up feed: reseller 1 stops in January, reseller 2 goes on, and a late file holds one more order of reseller 1."""
    feed = str(tmp_path / "feed")
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)

    def deliver(rows):
        table = spark.createDataFrame(rows, "salesorderkey long, customerkey long, channel string, loaded_at timestamp_ntz")
        table.coalesce(1).write.mode("append").parquet(feed)

    def run():
        found = alarms.silence_alarms(spark, feed, str(tmp_path / "t"), str(tmp_path / "c"), max_files_per_trigger=1)
        return sorted((row.customerkey, (row.silent_since - day(0)).days, row.orders) for row in found.collect())

    deliver([(k, 1, "Reseller", day(k)) for k in range(6)] + [(50, None, "Reseller", day(3)), (51, 1, "Online", day(20))])
    assert run() == []
    deliver([(10 + k, 2, "Reseller", day(20 * k)) for k in range(5)])
    assert run() == []
    # A new version of an old order moves the clock but is no arrival.
    deliver([(5, 1, "Reseller", day(96))])
    assert run() == run() == [(1, 5, 6)]
    deliver([(60, 1, "Reseller", day(40))])
    assert run() == []
    deliver([(61, 3, "Online", day(400))])
    assert run() == [(1, 40, 7), (2, 80, 5)]
