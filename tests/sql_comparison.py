"""Compares a DataFrame with what DuckDB returns for SQL over the same tables."""

from __future__ import annotations

import math

import duckdb

TABLES = ("fhv_trip_records", "green_trip_records", "yellow_trip_records", "taxi_zones", "zone_positions")


def duck(source_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def same_rows(actual, expected, rel=1e-9):
    """Multiset equality with a relative tolerance on floats."""
    key = lambda r: tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 4)) for x in r)
    a = sorted(actual, key=key)
    e = sorted([tuple(_norm(x) for x in r) for r in expected], key=key)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, (float, int)) and y is not None:
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), (ra, re_)
            else:
                assert x == y, (ra, re_)


def check_against_sql(df, source_dir: str, sql: str):
    names, expected = duck(source_dir, sql)
    assert df.columns == names, (df.columns, names)
    same_rows(rows_of(df), expected)
