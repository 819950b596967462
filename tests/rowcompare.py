"""Comparing a Spark result with a DuckDB result, row for row."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("bi_users", "bi_databases", "bi_datasets", "bi_charts", "bi_query_log")


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else "") for x in row)


def canonical(rows):
    out = [tuple(_canon(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def duckdb_rows(sql: str, sf_dir: str, columns: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf_dir, t + '.parquet')}')")
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    rows = res.fetchall()
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rows]


def _close(a, b) -> bool:
    if a == b:
        return True
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-9)
    return False


def _rough(row):
    return tuple((x is None, f"{x:.5g}" if isinstance(x, float) else str(x)) for x in row)


def diff(spark_df, sql: str, sf_dir: str, limit: int = 5):
    """Return a description of the differences ('' when the results are equal).

    Floats are compared with a relative tolerance of 1e-8.
    """
    columns = spark_df.columns
    left = sorted(canonical([tuple(r) for r in spark_df.collect()]), key=_rough)
    right = sorted(canonical(duckdb_rows(sql, sf_dir, columns)), key=_rough)
    if len(left) == len(right) and all(len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
                                       for a, b in zip(left, right)):
        return ""
    ls, rs = set(left), set(right)
    only_l = [r for r in left if r not in rs][:limit]
    only_r = [r for r in right if r not in ls][:limit]
    return (f"spark {len(left)} rows, duckdb {len(right)} rows\n columns {columns}\n"
            f" only spark: {only_l}\n only duckdb: {only_r}")
