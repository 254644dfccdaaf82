"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLE_NAMES = [
    "generation_raw", "prices_raw", "generation_wide", "price_extracts", "bidding_zones", "production_types",
    "fx_rates_raw", "ipi_raw", "nace_labels", "api_payloads", "generation_archive", "price_archive",
]


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLE_NAMES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _coarse(x):
    if isinstance(x, float):
        return float(f"{x:.6g}")
    if isinstance(x, tuple):
        return tuple(_coarse(y) for y in x)
    return x


def sort_key(row):
    return tuple((x is None, repr(type(x)), repr(_coarse(x))) for x in row)


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=sort_key)


def duck_rows(con, sql):
    return sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=sort_key)


def assert_same(df, con, sql):
    got, want = spark_rows(df), duck_rows(con, sql)
    cols = df.columns
    dcols = [d[0] for d in con.execute(sql).description]
    assert cols == dcols, f"columns differ: {cols} vs {dcols}"
    bad = [(g, w) for g, w in zip(got, want) if not close(g, w)]
    if len(got) != len(want) or bad:
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; first differences: {bad[:3]}")
