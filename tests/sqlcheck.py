"""Compare a Spark result with defining SQL run by DuckDB over the same Parquet tables."""

import math
import os

import duckdb

TABLES = ("areas", "sites", "staff", "site_feed", "staff_feed", "feed_lines")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is not None, str(type(v)), v if v is not None else 0) for v in row)


def rows_of(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same(df, con, sql: str, ordered: bool = True):
    got = rows_of(df)
    cur = con.execute(sql)
    expected = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    names = [d[0] for d in cur.description]
    assert list(df.columns) == names, (df.columns, names)
    if not ordered:
        got, expected = sorted(got, key=_key), sorted(expected, key=_key)
    assert len(got) == len(expected), (len(got), len(expected))
    for i, (g, e) in enumerate(zip(got, expected)):
        assert g == e, (i, g, e)
