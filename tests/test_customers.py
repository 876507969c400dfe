import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tidemark.operators.components import connected_components


def _brute_force_clusters(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_link = {}
    for node, link in pairs:
        parent.setdefault(node, node)
        if link is not None:
            by_link.setdefault(link, []).append(node)
    for nodes in by_link.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for node in {n for n, link in pairs if link is not None}:
        groups.setdefault(find(node), set()).add(node)
    out = {}
    for members in groups.values():
        if len(members) >= 2:
            for m in members:
                out[m] = (min(members), len(members))
    return out


def test_components_follow_chains(spark):
    # made-up accounts: 5-4-3 chained through two addresses, 9 alone, 7 and 8 sharing one
    edges = spark.createDataFrame(
        [(5, "a"), (4, "a"), (4, "b"), (3, "b"), (9, "z"), (7, "c"), (8, "c"), (8, None)],
        "node long, link string",
    )
    got = {r.node: r.component for r in connected_components(edges, "node", "link").collect()}
    assert got == {3: 3, 4: 3, 5: 3, 9: 9, 7: 7, 8: 7}


def test_components_long_chain_converges(spark):
    # made-up chain of 64 accounts, each sharing an address with the next one
    edges = [(i, f"m{i}") for i in range(64)] + [(i + 1, f"m{i}") for i in range(63)] + [(500, "solo")]
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame(edges, "node long, link string"), "node", "link").collect()}
    assert got == {**{i: 0 for i in range(64)}, 500: 500}


def _sales_tables(folder, orders):
    """Made-up orders with a line each, every row delivered twice: (customer, day, price)."""
    at = dt.datetime(2024, 8, 1)
    order_rows = [{"salesorderkey": k, "order_number": f"SO{k}", "customerkey": who, "employeekey": 1, "salesterritorykey": 1, "channel": "web",
                   "order_date": day and dt.datetime.fromisoformat(day), "due_date": at, "ship_date": at, "status": "shipped", "currency": "USD",
                   "freight": 1.0, "loaded_at": at} for k, (who, day, _) in enumerate(orders)]
    line_rows = [{"salesorderkey": k, "line_number": 1, "productkey": 1, "order_qty": 1, "unit_price": price, "unit_price_discount": None, "loaded_at": at}
                 for k, (_, _, price) in enumerate(orders)]
    kinds = {"order_qty": pa.int32(), "unit_price": pa.float64(), "unit_price_discount": pa.float64(), "freight": pa.float64(), "line_number": pa.int32()}
    texts, times = {"order_number", "channel", "status", "currency"}, {"order_date", "due_date", "ship_date", "loaded_at"}
    for name, rows in (("sales_orders", order_rows), ("sales_order_lines", line_rows)):
        schema = pa.schema([(c, pa.string() if c in texts else pa.timestamp("us") if c in times else kinds.get(c, pa.int64())) for c in rows[0]])
        pq.write_table(pa.Table.from_pylist(rows * 2, schema), f"{folder}/{name}.parquet")
