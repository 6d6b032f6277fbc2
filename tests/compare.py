"""Comparing a Spark result with rows computed another way."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["log_records", "offset_snapshots", "bandwidth_cells", "member_cells", "port_bandwidth",
          "family_changes"]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return ("~null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("~nan",)
        return round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC") if v.tzinfo else v.tz_localize("UTC")
        return int(v.value // 1000)
    if hasattr(v, "timestamp") and hasattr(v, "tzinfo") and hasattr(v, "hour"):
        import datetime as dt
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(round(v.timestamp() * 1_000_000))
    return v


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=repr)


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    sa, sb = pd.Series(a, dtype=object).value_counts(), pd.Series(b, dtype=object).value_counts()
    only_a = [k for k in sa.index if sa[k] != sb.get(k, 0)][:limit]
    only_b = [k for k in sb.index if sb[k] != sa.get(k, 0)][:limit]
    return f"spark-only {only_a}\nsql-only {only_b}\nsizes {len(a)} vs {len(b)}"
