"""Comparing a Spark DataFrame with a DuckDB result as a multiset of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

STORE = (
    "prop_class",
    "prop_string_value",
    "prop_value",
    "prop_unique_ctx",
    "prop_link",
    "audit_app",
    "audit_entry",
)


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in STORE:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    rows = rel.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0)
                 for x in row)


def normalized(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark_result, duck_result, limit: int = 5) -> str:
    scols, srows = spark_result
    dcols, drows = duck_result
    problems = []
    if list(scols) != list(dcols):
        problems.append(f"columns differ: spark {scols} duckdb {dcols}")
    a, b = normalized(srows), normalized(drows)
    if a != b:
        from collections import Counter

        ca, cb = Counter(a), Counter(b)
        only_s = list((ca - cb).elements())[:limit]
        only_d = list((cb - ca).elements())[:limit]
        problems.append(
            f"rows differ: spark {len(a)} duckdb {len(b)}; only spark {only_s}; only duckdb {only_d}"
        )
    return "\n".join(problems)
