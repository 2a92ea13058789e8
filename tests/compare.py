"""Bag comparison of a Spark DataFrame with the rows of a DuckDB query."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ("board_events", "stations", "landing_files", "run_requests")


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "timestamp") and not isinstance(v, (int, float, str)):
        try:
            return round(v.timestamp(), 3)
        except (TypeError, ValueError, OSError):
            return str(v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return list(df.columns), [tuple(r) for r in rows]


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(df, root: str, sql: str, max_show: int = 5) -> str | None:
    """None when equal as bags (column names must match too), else a message."""
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(root, sql)
    if scols != dcols:
        return f"columns differ: spark={scols} duck={dcols}"
    a, b = bag(srows), bag(drows)
    if a == b:
        return None
    only_s = list((a - b).elements())[:max_show]
    only_d = list((b - a).elements())[:max_show]
    return (f"rows differ: spark={sum(a.values())} duck={sum(b.values())}\n"
            f"  only spark: {only_s}\n  only duck: {only_d}")
