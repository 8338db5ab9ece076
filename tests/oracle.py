"""Compare a Spark DataFrame with a DuckDB query, row for row, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

from loopline.plans.reference import TABLES


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def cell(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.tz_localize("UTC") if v.tzinfo is None else v.tz_convert("UTC")
        return ("T", v.value // 1000)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        delta = v - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        return ("T", (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds)
    if isinstance(v, dt.date):
        return ("D", v.isoformat())
    if isinstance(v, (bool, np.bool_)):
        return ("B", bool(v))
    if isinstance(v, (int, np.integer, float, np.floating)):
        return ("N", float(v))
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return ("L", tuple(cell(x) for x in v))
    return ("S", str(v))


def rows_of(columns, rows):
    return sorted((tuple(cell(v) for v in r) for r in rows), key=repr)


def assert_same(df, con, sql: str) -> int:
    """Assert that ``df`` and the DuckDB query return the same columns and rows."""
    rel = con.sql(sql)
    expected_cols = list(rel.columns)
    assert df.columns == expected_cols, (df.columns, expected_cols)
    got = rows_of(df.columns, [tuple(r) for r in df.collect()])
    want = rows_of(expected_cols, rel.fetchall())
    if got != want:
        g, w = set(got), set(want)
        raise AssertionError(f"{len(got)} vs {len(want)} rows; only spark: {sorted(g - w, key=repr)[:3]}; "
                             f"only reference: {sorted(w - g, key=repr)[:3]}")
    return len(got)
