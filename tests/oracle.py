"""Compare a Spark result with a DuckDB query over the same stored tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "employees", "departments", "positions", "assignments", "rooms", "room_amenities", "bookings",
    "booking_approvals", "room_access_log", "system_logs", "unlock_requests", "access_permissions",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        items = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_norm(x) for x in items)
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return int(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, [tuple(_norm(v) for v in row) for row in rel.fetchall()]


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def compare(df, con, sql: str) -> str | None:
    """None when both sides hold the same rows (as multisets), else a short report."""
    scols, srows = rows_of_spark(df)
    dcols, drows = rows_of_duck(con, sql)
    if scols != dcols:
        return f"columns differ: spark {scols} duckdb {dcols}"
    srows.sort(key=_key)
    drows.sort(key=_key)
    if srows == drows:
        return None
    sset, dset = pd.Series(srows).value_counts(), pd.Series(drows).value_counts()
    only_s = [r for r in sset.index if sset[r] != dset.get(r, 0)][:3]
    only_d = [r for r in dset.index if dset[r] != sset.get(r, 0)][:3]
    return f"rows differ: spark {len(srows)} duckdb {len(drows)}; spark-side {only_s}; duckdb-side {only_d}"
