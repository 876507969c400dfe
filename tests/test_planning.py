"""Plans and patterns against SQL, least squares and searches of all possibilities."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import math
import random

import numpy as np
import pytest
from oracle import assert_same_rows, duckdb_frame

from tidemark.operators.single_edits import one_edit_apart
from tidemark.plans import dimensions, inventory, patterns, planning, sales


@pytest.mark.parametrize("scale", ["tables_dir", "odd_tables_dir"])
@pytest.mark.parametrize("job,sql,keys", [
    (planning.backlog_allocation, planning.BACKLOG_ALLOCATION_SQL, ["salesorderkey", "line_number"]),
    (patterns.product_purchase_sequences, patterns.PRODUCT_PURCHASE_SEQUENCES_SQL, ["first_product", "second_product", "third_product"]),
], ids=["backlog_allocation", "product_purchase_sequences"])
def test_matches_sql(spark, request, scale, job, sql, keys):
    folder = request.getfixturevalue(scale)
    expected = duckdb_frame(folder, sql)
    assert len(expected)
    assert_same_rows(job(spark, folder), expected, keys)


def test_purchase_sequences_read_purchases_once(spark, tmp_path):
    # made-up purchases on few days: products bought again, twice on a day, and without a date
    draw = random.Random(5)
    rows = [(draw.randrange(30), draw.randrange(4), draw.choice([None, *range(1, 9)])) for _ in range(400)] + [(40, 9, None), (41, 9, None)]
    days = [(who, product, day and dt.datetime(2024, 1, day)) for who, product, day in rows]
    spark.createDataFrame(days * 2, "customerkey long, productkey long, order_date timestamp_ntz").write.parquet(f"{tmp_path}/purchases")
    bought = {(who, product): sorted({d for w, p, d in rows if (w, p) == (who, product) and d}) for who, product, _ in rows}
    customers = {who for who, _ in bought}

    def followers(*products):
        # After each product, go on from the earliest day on which it could be bought.
        day = dict.fromkeys(customers, 0)
        for product in products:
            day = {who: later[0] for who, since in day.items() if (later := [d for d in bought.get((who, product), []) if d > since])}
        return len(day)

    buyers = {p: len({who for who, product in bought if product == p}) for _, p in bought}
    enough = lambda n: n >= 2 and n * 2 >= len(customers)
    pairs = {(p, q, None): (n, n / buyers[p]) for p in buyers for q in buyers if enough(buyers[p]) and enough(buyers[q]) and enough(n := followers(p, q))}
    triples = {(p, q, r): (n, n / pairs[p, q, None][0]) for p, q, _ in pairs for r in buyers if (q, r, None) in pairs and enough(n := followers(p, q, r))}
    found = patterns.purchase_sequences_of(spark.read.parquet(f"{tmp_path}/purchases"), customers_per_follower=2)
    assert triples and {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()} == pairs | triples
    assert "parquet" not in found._jdf.queryExecution().executedPlan().toString()


def test_reconciled_values_are_the_least_squares_solution(spark):
    draw = random.Random(2)
    month = dt.date(2024, 1, 1)
    sizes = {"a": 3, "b": 1, "c": 5}
    rows = [("product", category, 10 * k + i, month, draw.uniform(-5, 50)) for k, (category, n) in enumerate(sizes.items()) for i in range(n)]
    rows += [("category", category, None, month, draw.uniform(0, 100)) for category in sizes] + [("total", None, None, month, draw.uniform(50, 300))]
    adds_up = np.array([[float(p == q) for q in rows[:9]] for p in rows[:9]] + [[float(q[1] == c[1]) for q in rows[:9]] for c in rows[9:12]] + [[1.0] * 9])
    expected = adds_up @ np.linalg.lstsq(adds_up, np.array([row[4] for row in rows]), rcond=None)[0]
    table = spark.createDataFrame(rows, "level string, category string, productkey long, Month date, base_units double")
    found = {tuple(row)[:3]: row.forecast_units for row in planning.reconciled(table).collect()}
    assert np.allclose([found[row[:3]] for row in rows], expected)


def test_reconciled_forecast_adds_up(spark, tables_dir):
    rows = planning.reconciled_demand_forecast(spark, tables_dir).collect()
    own = {(r.productkey, r.Month): r.forecast_units for r in sales.product_demand_forecast(spark, tables_dir).collect()}
    products = [r for r in rows if r.level == "product"]
    assert {(r.productkey, r.Month) for r in products} == own.keys()
    assert all(abs(r.base_units - own[r.productkey, r.Month]) < 1e-4 for r in products)
    for r in rows:
        parts = [p.forecast_units for p in products if p.Month == r.Month and (r.category is None or p.category == r.category)]
        if r.level != "product":
            assert abs(sum(parts) - r.forecast_units) < 1e-4 * (len(parts) + 1)


def test_purchase_plan_covers_the_need(spark, tables_dir):
    rows = planning.purchase_plan(spark, tables_dir).collect()
    catalog = {r.productkey: r for r in spark.read.parquet(f"{tables_dir}/products.parquet").collect()}
    stock = {r.product_id: r.on_hand for r in inventory.stockout_risk(spark, tables_dir).collect()}
    waiting = {r[0]: r[1] for r in planning.open_lines(spark, tables_dir).groupBy("productkey").sum("order_qty").collect()}
    assert {r.productkey for r in rows} == {k for k, p in catalog.items() if p.sell_end is None or p.sell_end >= dt.date(2024, 7, 1)}
    for r in rows:
        need = r.demand_units + r.open_units + (catalog[r.productkey].safety_stock or 0) - r.on_hand
        assert (r.on_hand, r.open_units, r.order_units) == (stock[r.productkey], waiting.get(r.productkey, 0), max(0, math.ceil(need)))
        assert math.isclose(r.order_cost, r.order_units * catalog[r.productkey].standard_cost)
    assert sum(r.order_units > 0 for r in rows) > 10


def test_runs_are_the_cheapest_of_all_cuts():
    draw = random.Random(3)
    for _ in range(60):
        n = draw.randint(1, 9)
        values = [draw.choice([0, 0, 50]) + draw.uniform(0, draw.choice([0, 5])) for _ in range(n)]
        noise = sum((b - a) ** 2 for a, b in zip(values, values[1:])) / (2 * (n - 1)) if n > 1 else 0

        def cost(runs):
            spread = sum(sum((v - sum(values[a:b]) / (b - a)) ** 2 for v in values[a:b]) for a, b in runs)
            return spread + 3 * noise * math.log(n) * len(runs)

        cuts = [[0, *inner, n] for k in range(n) for inner in itertools.combinations(range(1, n), k)]
        best = min((round(cost(list(zip(cut, cut[1:]))), 6), len(cut)) for cut in cuts)
        found = patterns.level_runs(values)
        assert (round(cost(found), 6), len(found) + 1) == best
        assert [k for a, b in found for k in range(a, b)] == list(range(n))


def test_planted_shifts_are_found(spark, tables_dir):
    months = [dt.date(2021 + k // 12, k % 12 + 1, 1) for k in range(36)]
    level = lambda k: 100.0 if k < 10 else 300.0 if k < 25 else 180.0
    table = spark.createDataFrame([(7, month, level(k) + k % 3) for k, month in enumerate(months)] + [(8, months[0], 5.0)], "salesterritorykey long, Month date, Actual double")
    found = sorted((r.salesterritorykey, months.index(r.from_month), months.index(r.to_month), r.change is None) for r in patterns.sales_shifts_of(table).collect())
    assert found == [(7, 0, 9, True), (7, 10, 24, False), (7, 25, 35, False), (8, 0, 0, True)]
    runs = patterns.territory_sales_shifts(spark, tables_dir).collect()
    covered = sum((r.to_month.year - r.from_month.year) * 12 + r.to_month.month - r.from_month.month + 1 for r in runs)
    assert covered == sales.monthly_sales_by_territory(spark, tables_dir).count()


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def test_single_edits_equal_a_comparison_of_all_pairs(spark, tables_dir):
    words = sorted({"".join(word) for n in range(4) for word in itertools.product("ab\t", repeat=n)} | {"é", "😀a", "a😀"})
    rare, real = (spark.createDataFrame([(word,) for word in words[k::2]], f"{name} string") for k, name in enumerate(("t", "c")))
    found = {tuple(row) for row in one_edit_apart(rare, real, "t", "c").collect()}
    assert found == {(a, b) for a in words[::2] for b in words[1::2] if one_apart(a, b)}

    known = dimensions.repair_transpositions(spark, tables_dir).collect()
    expected = []
    for row in known:
        if row.status == "unmatched":
            near = [r.record for r in known if r.status == "real" and r.dataset == row.dataset and one_apart(r.record, row.record)]
            status = "repaired" if len(near) == 1 else "ambiguous" if near else "unmatched"
            expected.append((row.dataset, row.record, row.support, near[0] if len(near) == 1 else row.record, status))
    assert sorted(map(tuple, dimensions.repair_single_edits(spark, tables_dir).collect())) == sorted(expected)


def test_surplus_and_missing_characters_are_repaired(spark, tmp_path):
    """A made-up file: one territory four times, and once each with a surplus tab, a missing letter and another territory's name."""
    header = "SalesTerritoryKey\tRegion\tCountry\tGroup"
    real = "1\tNorthwest\tUnited States\tNorth America"
    records = [real] * 4 + [real + "\t", real.replace("west", "wst"), "2\tNowhere\tUnited States\tNorth America"]
    content = json.dumps([{header: record} for record in records])
    landed = spark.createDataFrame([("Region_dirty.json", dt.datetime(2024, 1, 1), content)], "file_name string, landed_at timestamp_ntz, content string")
    landed.write.parquet(str(tmp_path / "landing_files.parquet"))
    found = {row.record: (row.repaired, row.status) for row in dimensions.repair_single_edits(spark, str(tmp_path)).collect()}
    assert found == {records[4]: (real, "repaired"), records[5]: (real, "repaired"), records[6]: (records[6], "unmatched")}
