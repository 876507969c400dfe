import json
import re
from collections import Counter

import pytest

from tidemark.plans import dimensions, orders

PATTERNS = {
    "territory": r"^Region_dirty\.json$",
    "salesperson": r"^Salesperson_dirty_[^/]*\.json$",
    "assignment": r"^SalespersonRegion_dirty_[^/]*\.json$",
}


def _records(spark, folder):
    out = []
    for row in spark.read.parquet(f"{folder}/landing_files.parquet").collect():
        for ds, pat in PATTERNS.items():
            if re.match(pat, row.file_name):
                try:
                    items = json.loads(row.content)
                except ValueError:
                    continue
                for i, obj in enumerate(items):
                    (header, record), = obj.items()
                    out.append((ds, row.file_name, i, header, None if record is None else record.strip(" ")))
    return out


def _repairs(records, min_support=3):
    support = {}
    for ds, _, _, _, rec in records:
        if rec is not None:
            support.setdefault(ds, Counter())[rec] += 1
    result = {}
    for ds, counts in support.items():
        real = {r for r, c in counts.items() if c >= min_support}
        for rec, c in counts.items():
            if rec in real:
                result[(ds, rec)] = (c, rec, "real")
                continue
            cands = {rec[:p] + rec[p + 1] + rec[p] + rec[p + 2:] for p in range(len(rec) - 1)} & real
            if len(cands) == 1:
                result[(ds, rec)] = (c, next(iter(cands)), "repaired")
            else:
                result[(ds, rec)] = (c, rec, "ambiguous" if cands else "unmatched")
    return result


def _int(text, bits):
    if text is None or not re.fullmatch(r"-?[0-9]+", text):
        return None
    v = int(text)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def _clean(records, ds):
    fields = dimensions.FIELDS[ds]
    required = dimensions.REQUIRED[ds]
    fixes = _repairs(records)
    accepted, rejected = set(), {}
    for d, fname, no, _, rec in records:
        if d != ds:
            continue
        if rec is not None:
            rec = fixes[(ds, rec)][1]
        parts = rec.split("\t") if rec is not None else []
        raw = {n: parts[i] if i < len(parts) else None for i, (n, _) in enumerate(fields)}
        typed = {n: (_int(raw[n], 32) if t == "int" else _int(raw[n], 64) if t == "bigint" else raw[n])
                 for n, t in fields}
        if rec is None or rec == "":
            rejected[(fname, no)] = "blank"
        elif any(raw[n] in (None, "") for n in required):
            rejected[(fname, no)] = "missing_required"
        elif any(raw[n] is not None and typed[n] is None for n, t in fields if t != "string"):
            rejected[(fname, no)] = "bad_type"
        else:
            accepted.add(tuple(typed[n] for n, _ in fields))
    return accepted, rejected


@pytest.fixture(scope="module", params=["tables_dir", "odd_tables_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_trim_keeps_tabs_and_rows(spark, folder):
    got = {(r.file_name, r.record_no): r.record for r in dimensions.trim_values(spark, folder).collect()}
    want = {(f, n): rec for _, f, n, _, rec in _records(spark, folder)}
    assert got == want


def test_repair_matches_brute_force(spark, folder):
    got = {(r.dataset, r.record): (r.support, r.repaired, r.status)
           for r in dimensions.repair_transpositions(spark, folder).collect()}
    assert got == _repairs(_records(spark, folder))


def test_deduplicate_counts(spark, folder):
    got = {(r.dataset, r.record): r.support for r in dimensions.deduplicate_records(spark, folder).collect()}
    want = Counter((ds, rec) for ds, _, _, _, rec in _records(spark, folder) if rec is not None)
    assert got == dict(want)


@pytest.mark.parametrize("ds,job", [("territory", dimensions.clean_territories),
                                    ("salesperson", dimensions.clean_salespersons),
                                    ("assignment", dimensions.clean_assignments)])
def test_clean_tables_match_brute_force(spark, folder, ds, job):
    accepted, rejected = _clean(_records(spark, folder), ds)
    got = {tuple(r) for r in job(spark, folder).collect()}
    assert got == accepted
    table = dimensions.TABLES[ds][1]
    quarantined = {(r.file_name, r.record_no): r.reject_reason for r in spark.table(table).collect()}
    assert quarantined == rejected


def test_cast_and_quarantine_rows(spark, folder):
    rows = dimensions.cast_and_quarantine(spark, folder).collect()
    records = [r for r in _records(spark, folder) if r[0] == "salesperson"]
    assert len(rows) == len(records)
    by_key = {(r.file_name, r.record_no): r for r in rows}
    for _, f, n, _, rec in records:
        r = by_key[(f, n)]
        if rec is None or rec == "":
            assert r.reject_reason == "blank"
        elif r.reject_reason is None:
            assert r.employeekey == int(rec.split("\t")[0])


def test_unpack_pads_and_drops(spark, folder):
    rows = dimensions.unpack_delimited(spark, folder).collect()
    records = _records(spark, folder)
    assert len(rows) == sum(len(h.split("\t")) for _, _, _, h, _ in records)
    first = {(r.file_name, r.record_no, r.field_no): r for r in rows}
    for ds, f, n, h, rec in records[:200]:
        parts = rec.split("\t") if rec is not None else []
        for i, name in enumerate(h.split("\t")):
            r = first[(f, n, i + 1)]
            assert r.field_name == name.lower()
            assert r.value == (parts[i] if i < len(parts) else None)


def test_orphans_and_coverage(spark, folder):
    records = _records(spark, folder)
    assignments, _ = _clean(records, "assignment")
    people = {r[0] for r in _clean(records, "salesperson")[0]}
    places = _clean(records, "territory")[0]
    place_keys = {p[0] for p in places}
    want = {}
    for e, t in assignments:
        m = ("both" if e not in people and t not in place_keys else "salesperson" if e not in people
             else "territory" if t not in place_keys else None)
        if m:
            want[(e, t)] = m
    got = {(r.employeekey, r.salesterritorykey): r.missing for r in dimensions.orphan_keys(spark, folder).collect()}
    assert got == want
    groups = {}
    for e, t in assignments:
        if e in people:
            for key, _, _, g in places:
                if key == t:
                    groups.setdefault(g, set()).add((e, t))
    cov = {r.group: (r.territories, r.salespersons, r.assignments)
           for r in dimensions.territory_coverage(spark, folder).collect()}
    assert cov == {g: (len({t for _, t in s}), len({e for e, _ in s}), len(s)) for g, s in groups.items()}


def test_orders_outside_assignment(spark, tables_dir):
    records = _records(spark, tables_dir)
    assignments, _ = _clean(records, "assignment")
    got = {r.salesorderkey: r for r in dimensions.orders_outside_assignment(spark, tables_dir).collect()}
    for o in orders.current_orders(spark, tables_dir).collect():
        if o.employeekey is None or o.salesterritorykey is None:
            assert o.salesorderkey not in got
            continue
        outside = (o.employeekey, o.salesterritorykey) not in assignments
        assert (o.salesorderkey in got) == outside
        if outside:
            assert got[o.salesorderkey].assigned_territories == len({t for e, t in assignments if e == o.employeekey})


def test_sales_by_territory_group_matches_brute_force(spark, tables_dir):
    records = _records(spark, tables_dir)
    places = {}
    for key, _, country, group in _clean(records, "territory")[0]:
        best = places.get(key)
        places[key] = min(best, (group, country)) if best else (group, country)
    want = {}
    for r in orders.clean_sales_lines(spark, tables_dir).collect():
        group, country = places.get(r.salesterritorykey, (None, None))
        cell = want.setdefault((group, country, r.order_date.year), [0.0, set()])
        cell[0] += r.net_amount
        cell[1].add(r.salesorderkey)
    got = {(r.group, r.country, r.year): (r.revenue, r.orders)
           for r in dimensions.sales_by_territory_group(spark, tables_dir).collect()}
    assert got.keys() == want.keys()
    for k, (rev, orders_) in want.items():
        assert abs(got[k][0] - rev) <= 1e-6 * max(1.0, abs(rev)) and got[k][1] == len(orders_)


def test_salesperson_territory_compliance_matches_brute_force(spark, tables_dir):
    assignments, _ = _clean(_records(spark, tables_dir), "assignment")
    want = {}
    for r in orders.clean_sales_lines(spark, tables_dir).collect():
        if r.employeekey is None or r.salesterritorykey is None:
            continue
        key = (r.employeekey, r.order_date.date().replace(day=1))
        cell = want.setdefault(key, [0.0, 0.0])
        cell[0 if (r.employeekey, r.salesterritorykey) in assignments else 1] += r.net_amount
    got = {(r.employeekey, r.Month): (r.revenue_inside, r.revenue_outside, r.outside_share)
           for r in dimensions.salesperson_territory_compliance(spark, tables_dir).collect()}
    assert got.keys() == want.keys()
    for k, (i, o) in want.items():
        gi, go, share = got[k]
        assert abs(gi - i) <= 1e-6 * max(1, abs(i)) and abs(go - o) <= 1e-6 * max(1, abs(o))
        if i + o != 0:
            assert abs(share - o / (i + o)) <= 1e-9


@pytest.mark.parametrize("job,sql,keys", [
    (dimensions.trim_values, dimensions.TRIM_VALUES_SQL, ["file_name", "record_no"]),
    (dimensions.deduplicate_records, dimensions.DEDUPLICATE_RECORDS_SQL, ["dataset", "record"]),
    (dimensions.unpack_delimited, dimensions.UNPACK_DELIMITED_SQL, ["file_name", "record_no", "field_no"]),
    (dimensions.cast_and_quarantine, dimensions.CAST_AND_QUARANTINE_SQL, ["file_name", "record_no"]),
    (dimensions.repair_transpositions, dimensions.REPAIR_TRANSPOSITIONS_SQL, ["dataset", "record"]),
], ids=["trim_values", "deduplicate_records", "unpack_delimited", "cast_and_quarantine", "repair_transpositions"])
def test_packed_jobs_match_sql(spark, folder, job, sql, keys):
    from oracle import assert_same_rows, duckdb_frame

    assert_same_rows(job(spark, folder), duckdb_frame(folder, sql), keys)


@pytest.mark.parametrize("job,sql,keys", [
    (dimensions.clean_territories, dimensions.CLEAN_TERRITORIES_SQL, ["salesterritorykey", "region", "country", "group"]),
    (dimensions.clean_salespersons, dimensions.CLEAN_SALESPERSONS_SQL, ["employeekey", "employeeid", "salesperson"]),
    (dimensions.clean_assignments, dimensions.CLEAN_ASSIGNMENTS_SQL, ["employeekey", "salesterritorykey"]),
    (dimensions.orphan_keys, dimensions.ORPHAN_KEYS_SQL, ["employeekey", "salesterritorykey"]),
    (dimensions.territory_coverage, dimensions.TERRITORY_COVERAGE_SQL, ["group"]),
    (dimensions.orders_outside_assignment, dimensions.ORDERS_OUTSIDE_ASSIGNMENT_SQL, ["salesorderkey"]),
    (dimensions.sales_by_territory_group, dimensions.SALES_BY_TERRITORY_GROUP_SQL, ["group", "country", "year"]),
    (dimensions.salesperson_territory_compliance, dimensions.SALESPERSON_TERRITORY_COMPLIANCE_SQL,
     ["employeekey", "Month"]),
], ids=["clean_territories", "clean_salespersons", "clean_assignments", "orphan_keys", "territory_coverage",
        "orders_outside_assignment", "sales_by_territory_group", "salesperson_territory_compliance"])
def test_dimension_tables_match_sql(spark, folder, job, sql, keys):
    from oracle import assert_same_rows, duckdb_frame

    assert_same_rows(job(spark, folder), duckdb_frame(folder, sql), keys)
