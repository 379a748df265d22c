"""Compare Spark results with DuckDB statements of the same reports."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from auditspark.sources.tables import TABLE_SCHEMAS


def duck_connection(data_dir: str):
    con = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, repr(v) if v is not None else "") for v in row)


def normalise(rows):
    out = [tuple(_norm_value(v) for v in row) for row in rows]
    return sorted(out, key=_key)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql):
    return con.execute(sql).fetchall()


def assert_same(df, con, sql, ordered: bool = False):
    got = spark_rows(df)
    want = duck_rows(con, sql)
    cols = con.execute(sql).description
    assert len(df.columns) == len(cols), (df.columns, [c[0] for c in cols])
    if ordered:
        g = [tuple(_norm_value(v) for v in r) for r in got]
        w = [tuple(_norm_value(v) for v in r) for r in want]
    else:
        g, w = normalise(got), normalise(want)
    if g != w:
        gs, ws = set(g), set(w)
        only_g = [r for r in g if r not in ws][:5]
        only_w = [r for r in w if r not in gs][:5]
        raise AssertionError(
            f"rows differ: spark {len(g)} duckdb {len(w)}\n"
            f"only in spark: {only_g}\nonly in duckdb: {only_w}"
        )
