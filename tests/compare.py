"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

from cohortkit.sources.schemas import SOURCE_TABLES


def data_root(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits) + 0.0
    if isinstance(v, (datetime.date, datetime.datetime)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalize(rows, digits: int = 6) -> list[tuple]:
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_key)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(df, root: str, sql: str, digits: int = 6) -> str | None:
    """None when equal, else a short description of the first differences."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(root, sql)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: spark={s_cols} duckdb={d_cols}"
    a, b = normalize(s_rows, digits), normalize(d_rows, digits)
    if a == b:
        return None
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_s = list((ca - cb).elements())[:5]
    only_d = list((cb - ca).elements())[:5]
    return f"rows spark={len(a)} duckdb={len(b)}; only spark: {only_s}; only duckdb: {only_d}"
