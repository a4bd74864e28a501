"""Compare a Spark result with DuckDB SQL over the same landed tables."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math

import duckdb

TABLES = ["log_uploads", "binlog_entries", "sku_info", "base_province"]


def duck(folder: str):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def norm(v, json_cols_value=False):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    return v


def spark_rows(df, json_cols=()):
    cols = df.columns
    out = []
    for r in df.collect():
        d = r.asDict(recursive=True)
        out.append(tuple(norm(json.loads(d[c])) if c in json_cols and d[c] is not None
                         else norm(d[c]) for c in cols))
    return cols, out


def duck_rows(folder, sql, cols, json_cols=()):
    res = duck(folder).sql(sql)
    names = res.columns
    assert list(names) == list(cols), (names, cols)
    out = []
    for row in res.fetchall():
        out.append(tuple(norm(json.loads(v)) if c in json_cols and v is not None else norm(v)
                         for c, v in zip(names, row)))
    return out


def assert_same(df, folder, sql, json_cols=()):
    cols, got = spark_rows(df, json_cols)
    want = duck_rows(folder, sql, cols, json_cols)
    def key(r):
        return tuple((x is None, str(x)) for x in r)

    got_s, want_s = sorted(got, key=key), sorted(want, key=key)
    if got_s != want_s:
        missing = [r for r in want_s if r not in got_s][:5]
        extra = [r for r in got_s if r not in want_s][:5]
        raise AssertionError(f"{len(got_s)} rows vs {len(want_s)} expected; "
                             f"missing {missing}; unexpected {extra}")
