"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["sensor_messages", "reading_store", "status_docs", "wearers", "offset_commits", "detector_settings", "history_keys"]


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.tz_convert(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if type(v).__name__ == "NaTType":
        return None
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _key_part(x):
    if x is None:
        return (1, "", 0.0)
    if isinstance(x, bool):
        return (0, "b", float(x))
    if isinstance(x, (int, float)):
        return (0, "n", round(float(x), 6))
    if isinstance(x, tuple):
        return (0, "t", tuple(_key_part(y) for y in x))
    return (0, type(x).__name__, x)


def _key(row):
    return tuple(_key_part(x) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def mismatches(spark_rows: list[tuple], ref_rows: list[tuple]) -> int:
    """Number of positions that differ after sorting both sides (0 means equal)."""
    if len(spark_rows) != len(ref_rows):
        return abs(len(spark_rows) - len(ref_rows)) + 1
    a = sorted(spark_rows, key=_key)
    b = sorted(ref_rows, key=_key)
    return sum(0 if _close(x, y) else 1 for x, y in zip(a, b))
