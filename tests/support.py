"""Helpers shared by the tests: DuckDB reference runs and row comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "supplier_master", "product_master", "store_master", "loyalty_members", "pos_transactions",
    "stock_snapshots", "product_returns", "run_events", "load_volumes", "events",
)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{source_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(source_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return ("~null",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        if math.isinf(v):
            return ("f", "inf" if v > 0 else "-inf")
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, int):
        return ("i", v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("t", v.isoformat())
    return ("s", str(v))


def normalized(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, ref_cols, ref_rows, ignore=()):
    """Compare a Spark result with reference rows as multisets (order ignored)."""
    cols = [c for c in spark_df.columns if c not in ignore]
    assert [c for c in ref_cols if c not in ignore] == cols, (ref_cols, spark_df.columns)
    idx = [ref_cols.index(c) for c in cols]
    got = normalized(tuple(r[c] for c in cols) for r in spark_df.collect())
    want = normalized(tuple(r[i] for i in idx) for r in ref_rows)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference:\n got  {g}\n want {w}"
