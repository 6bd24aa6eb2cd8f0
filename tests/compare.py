"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW \"{f[:-8]}\" AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float)):
        f = float(v)
        return None if math.isnan(f) else round(f, 6)
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalised(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def compare(df, sql: str, tables_dir: str) -> str | None:
    """None when equal; otherwise a short description of the first difference."""
    cols, expected = duckdb_rows(sql, tables_dir)
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        return f"columns differ: {df.columns} vs {cols}"
    got = normalised([tuple(r) for r in df.collect()])
    want = normalised(expected)
    if len(got) != len(want):
        return f"row counts differ: {len(got)} vs {len(want)}"
    for a, b in zip(got, want):
        if a != b:
            return f"first difference: {a} vs {b}"
    return None
