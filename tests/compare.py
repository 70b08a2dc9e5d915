"""Comparing a Spark result with the same result stated as SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
from decimal import Decimal

import duckdb

JSON_COLUMNS = {"raw_data"}


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with one view per Parquet table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, column: str):
    if value is None:
        return None
    if column in JSON_COLUMNS and isinstance(value, str):
        parsed = json.loads(value, parse_float=Decimal, parse_int=Decimal)
        return json.dumps(parsed, sort_keys=True, default=lambda d: str(d.normalize()))
    if isinstance(value, Decimal):
        return value.normalize() if value != 0 else Decimal(0)
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, list):
        return tuple(_norm(v, column) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def rows_of_spark(df, columns):
    return sorted((tuple(_norm(r[c], c) for c in columns) for r in df.collect()), key=_key)


def rows_of_sql(con, sql: str, columns):
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for r in rel.fetchall():
        d = dict(zip(names, r))
        out.append(tuple(_norm(d[c], c) for c in columns))
    return sorted(out, key=_key)


def assert_same(df, con, sql: str, columns=None) -> None:
    """The Spark DataFrame and the SQL give the same multiset of rows over ``columns``."""
    columns = columns or df.columns
    got = rows_of_spark(df, columns)
    want = rows_of_sql(con, sql, columns)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    for g, w in zip(got, want):
        assert g == w, f"first difference:\n spark {g}\n sql   {w}"
