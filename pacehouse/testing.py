"""Helpers to check a Spark result against reference SQL run in DuckDB.

The reference SQL of a query reads the raw feeds as views named after the
tables. `duckdb_result` runs it over the Parquet files of a landing folder, and
`compare_frames` compares two results as multisets of rows, with a small
tolerance for doubles.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import pandas as pd

FEED_TABLES = ["media_channels", "media_campaigns", "booking_extracts", "ad_spend_daily",
               "spend_file_lines"]


def duckdb_result(sql: str, base_dir: str) -> pd.DataFrame:
    import duckdb

    con = duckdb.connect()
    try:
        for name in FEED_TABLES:
            path = os.path.join(base_dir, f"{name}.parquet")
            if os.path.exists(path):
                con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        return con.execute(sql).fetchdf()
    finally:
        con.close()


def _norm(value):
    if value is None or value is pd.NA:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if value is pd.NaT:
        return None
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return dt.datetime.combine(value, dt.time())
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        try:
            return value.item()
        except (ValueError, AttributeError):
            return value
    return value


def _rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row: tuple) -> tuple:
    out = []
    for v in row:
        if v is None:
            out.append((1, "", 0))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((0, "num", round(float(v), 6)))
        else:
            out.append((0, type(v).__name__, v))
    return tuple(out)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-9)
    return a == b


def compare_frames(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> list[str]:
    """Differences between two results compared as multisets of rows (empty when equal)."""
    problems = []
    if list(actual.columns) != list(expected.columns):
        problems.append(f"columns differ: {list(actual.columns)} vs {list(expected.columns)}")
        return problems
    if len(actual) != len(expected):
        problems.append(f"row counts differ: {len(actual)} vs {len(expected)}")
    a = sorted(_rows(actual), key=_key)
    e = sorted(_rows(expected), key=_key)
    for ra, re_ in zip(a, e):
        if len(ra) != len(re_) or not all(_close(x, y, rel) for x, y in zip(ra, re_)):
            problems.append(f"first differing row: {ra} vs {re_}")
            break
    return problems
