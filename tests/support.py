"""Helpers for comparing Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["store_orders", "wine_samples", "purchase_feed", "sales_feed", "product_catalog", "partners"]


def data_dir(scale: str) -> str:
    """The folder of one scale (``sf0.001``, ``sf0.01``, ``odd``) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 4)))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def compare_rows(got_cols, got, want_cols, want, rel=1e-6, abs_=1e-6) -> list[str]:
    """Problems found comparing two row sets (empty when they match as multisets)."""
    problems = []
    if list(got_cols) != list(want_cols):
        problems.append(f"columns differ: {list(got_cols)} vs {list(want_cols)}")
        return problems
    g = sorted([tuple(_norm(v) for v in r) for r in got], key=_sort_key)
    w = sorted([tuple(_norm(v) for v in r) for r in want], key=_sort_key)
    if len(g) != len(w):
        problems.append(f"row counts differ: {len(g)} vs {len(w)}")
    for a, b in zip(g, w):
        if not all(_close(x, y, rel, abs_) for x, y in zip(a, b)):
            problems.append(f"first differing row: {a} vs {b}")
            break
    return problems


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_matches_sql(df, sql: str, tables_dir: str, rel=1e-6, abs_=1e-6) -> None:
    gc, g = spark_rows(df)
    wc, w = duck_rows(sql, tables_dir)
    problems = compare_rows(gc, g, wc, w, rel, abs_)
    assert not problems, "\n".join(problems)
