"""Running a job and its reference SQL over the same tables, and comparing the rows."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for p in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(p)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("n", format(v.normalize(), "f"))
    if isinstance(v, float):
        return ("n", repr(round(v, 9)))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(norm(x) for x in v))
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, norm(x)) for k, x in v.items())))
    if v is None:
        return ("null",)
    return (type(v).__name__, v)


def rows_of_spark(df):
    return sorted(tuple(norm(v) for v in r) for r in df.collect())


def rows_of_sql(con, sql, columns):
    rel = con.sql(sql)
    got = rel.fetchall()
    names = [c for c in rel.columns]
    assert names == columns, (names, columns)
    return sorted(tuple(norm(v) for v in r) for r in got)
