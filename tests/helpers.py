"""Comparison helpers: run reference SQL in DuckDB and compare bags of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

SOURCE_TABLES = (
    "pay_transactions",
    "acquisition_details",
    "user_base_fact",
    "risk_indicators",
    "fc_usage_base_static",
    "app_events",
)


def duck(sql: str, source_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(source_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v + 0.0, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalise(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_bag(spark_df, duck_result, float_tol: float = 0.0101):
    cols, expected = duck_result
    assert list(spark_df.columns) == list(cols), (spark_df.columns, cols)
    got = normalise(spark_df.collect())
    want = normalise(expected)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        if g == w:
            continue
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert abs(a - b) <= float_tol, (g, w)
            else:
                assert a == b, (g, w)


def assert_same_sequence(spark_df, duck_result, sort_columns):
    """Rows come in the same order on the given sort columns."""
    cols, rows = duck_result
    idx = [cols.index(c) for c in sort_columns]
    got = [tuple(_norm(r[c]) for c in sort_columns) for r in spark_df.collect()]
    want = [tuple(_norm(r[i]) for i in idx) for r in rows]
    assert got == want
