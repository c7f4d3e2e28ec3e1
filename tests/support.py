"""Helpers shared by the tests: data location, DuckDB views and result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

RACING_TABLES = ("circuits", "constructors", "drivers", "races", "results", "qualifying",
                 "pit_stops", "lap_times")


def data_dir(scale: str) -> str:
    """Folder of one scale, under TEST_DATA_DIR (no default: the variable must be set)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_over(folder: str, tables=RACING_TABLES) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((2, repr(v)))
    return tuple(out)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(got_rows, expected_rows, label: str = "") -> None:
    """Multiset equality of rows, ignoring order, with a small tolerance for doubles."""
    got, exp = normalized(got_rows), normalized(expected_rows)
    assert len(got) == len(exp), f"{label}: {len(got)} rows, expected {len(exp)}"
    for i, (g, e) in enumerate(zip(got, exp)):
        assert len(g) == len(e) and all(_close(x, y) for x, y in zip(g, e)), (
            f"{label}: row {i} differs:\n got      {g}\n expected {e}")


def assert_matches_sql(df, con, sql: str, label: str = "") -> None:
    """The Spark frame has the SQL result's column names and rows."""
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    expected = cur.fetchall()
    assert df.columns == names, f"{label}: columns {df.columns} != {names}"
    assert_same_rows(df.collect(), expected, label)
