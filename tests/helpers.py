"""Comparison of a Spark result with a DuckDB cross-check query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd
from decimal import Decimal

TABLES = (
    "topic_records", "bronze_user_events", "bronze_products", "bronze_weather_data", "bronze_api_logs",
    "bronze_user_posts", "customer_updates", "reprocessing_queue", "quality_audit_log",
)


def data_dir(name: str) -> str:
    """Folder ``name`` (sf0.001, sf0.01, odd, ...) below TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows (native Python values) of ``sql`` over the tables of ``source_dir``."""
    con = duckdb.connect()
    con.execute(f"SET TimeZone = '{os.environ.get('CROSS_CHECK_TIMEZONE', 'UTC')}'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    rows = cur.fetchall()
    return [d[0] for d in cur.description], rows


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) if math.isfinite(v) else v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(_norm(x, digits) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def spark_rows(df) -> list[tuple]:
    """Collect a Spark DataFrame as plain Python tuples (UTC-naive timestamps)."""
    out = []
    for row in df.collect():
        vals = []
        for v in row:
            if isinstance(v, dt.datetime) and v.tzinfo is None:
                # Spark returns local wall-clock times; convert through the epoch to UTC.
                v = dt.datetime.fromtimestamp(v.timestamp(), dt.timezone.utc).replace(tzinfo=None)
            vals.append(v)
        out.append(tuple(vals))
    return out


def _sort_key(row):
    return tuple((x is None, f"{x:.6g}" if isinstance(x, float) else str(x)) for x in row)


def normalize(rows, digits: int = 12) -> list[tuple]:
    """Rows as plain values (UTC-naive times, floats to ``digits`` decimals), in a stable order."""
    normed = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(normed, key=_sort_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b




def assert_rows_close(got_rows, want_rows) -> None:
    """Same multiset of rows, floats equal up to a relative 1e-9."""
    got, want = normalize(got_rows), normalize(want_rows)
    assert len(got) == len(want), f"{len(got)} rows != {len(want)} expected"
    for g, w in zip(got, want):
        assert _close(g, w), f"first difference:\n got  {g}\n want {w}"


def assert_same(spark_df, source_dir: str, sql: str, digits: int = 12) -> int:
    """Assert that ``spark_df`` and the DuckDB query return the same multiset of rows."""
    columns, expected = duckdb_rows(source_dir, sql)
    assert list(spark_df.columns) == columns, (spark_df.columns, columns)
    got = normalize(spark_rows(spark_df), digits)
    want = normalize(expected, digits)
    assert len(got) == len(want), f"{len(got)} rows != {len(want)} expected"
    for g, w in zip(got, want):
        assert _close(g, w), f"first difference:\n got  {g}\n want {w}"
    return len(got)
