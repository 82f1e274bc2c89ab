"""Result comparison helpers: Spark DataFrames against DuckDB or Python rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from quotestar.sources.tables import table_path

TABLES = ("quote_stage", "quote_archives", "load_runs")


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run `sql` on DuckDB over the tables of `root`, registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return list(df.columns), [tuple(r) for r in df.collect()]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _sortable(row: tuple):
    out = []
    for v in row:
        if v is None:
            out.append((1, ""))
        elif isinstance(v, (int, float, Decimal)) and not isinstance(v, bool):
            out.append((0, f"{float(v):+030.6f}"))
        else:
            out.append((0, str(v)))
    return tuple(out)


def assert_same_rows(actual, expected, float_tol: float = 1e-9, ordered: bool = False) -> None:
    """Compare (columns, rows) pairs; floats with a relative tolerance."""
    a_cols, a_rows = actual
    e_cols, e_rows = expected
    assert list(a_cols) == list(e_cols), (a_cols, e_cols)
    a = [tuple(_norm(v) for v in r) for r in a_rows]
    e = [tuple(_norm(v) for v in r) for r in e_rows]
    if not ordered:
        a = sorted(a, key=_sortable)
        e = sorted(e, key=_sortable)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for ra, re_ in zip(a, e):
        for ca, ce, name in zip(ra, re_, a_cols):
            if isinstance(ca, float) or isinstance(ce, float):
                assert (ca is None) == (ce is None), (name, ra, re_)
                if ca is not None:
                    assert math.isclose(float(ca), float(ce), rel_tol=float_tol, abs_tol=float_tol), (name, ra, re_)
            else:
                assert ca == ce, (name, ra, re_)
