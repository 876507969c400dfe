"""Compare a Spark result with the same question asked of DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

TABLES = [
    "landing_files", "products", "warehouses", "customer_accounts", "sales_orders",
    "sales_order_lines", "inventory_snapshots", "reseller_exports",
]


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if not isinstance(v, (list, tuple, dict)) and not hasattr(v, "__len__") or isinstance(v, str):
        try:
            if pd.isna(v):
                return None
        except (TypeError, ValueError):
            pass
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime.combine(v, dt.time())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in frame[columns].astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-6)
    return a == b


def assert_same_rows(result: DataFrame, expected: pd.DataFrame, keys: list[str], rel: float = 1e-9):
    """Rows equal as multisets (after sorting by ``keys``), numbers within ``rel``."""
    got = result.toPandas()
    columns = list(result.columns)
    assert sorted(columns) == sorted(expected.columns), (columns, list(expected.columns))
    key_idx = [columns.index(k) for k in keys]
    skey = lambda r: tuple((x is None, str(x)) for x in (r[i] for i in key_idx))
    g = sorted(_rows(got, columns), key=skey)
    e = sorted(_rows(expected, columns), key=skey)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    for rg, re_ in zip(g, e):
        for name, a, b in zip(columns, rg, re_):
            assert _close(a, b, rel), f"column {name}: {a!r} != {b!r} in row {rg} vs {re_}"
