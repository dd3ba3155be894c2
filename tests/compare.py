"""Compare a Spark job's rows with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("holding_rows", "upload_lines", "extract_files", "field_layouts", "branches", "offer_outcomes")


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def differences(spark_df, folder: str, sql: str, limit: int = 5):
    """Rows only in Spark and rows only in DuckDB (column order taken from Spark)."""
    cols, drows = duck_rows(folder, sql)
    srows = [tuple(r[c] for c in cols) for r in spark_df.select(*cols).collect()]
    a, b = normalized(srows), normalized(drows)
    sa, sb = {}, {}
    for r in a:
        sa[r] = sa.get(r, 0) + 1
    for r in b:
        sb[r] = sb.get(r, 0) + 1
    only_spark = [r for r in sa if sa[r] != sb.get(r, 0)]
    only_duck = [r for r in sb if sb[r] != sa.get(r, 0)]
    return len(a), len(b), only_spark[:limit], only_duck[:limit]
