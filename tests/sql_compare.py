"""Compare a DataFrame with what a DuckDB statement returns over the same tables."""

import collections
import math
import os

import duckdb

TABLES = [
    "business_units",
    "accounts",
    "products",
    "prices",
    "validation_rules",
    "validation_runs",
    "validation_results",
    "suggestion_responses",
]


def norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def duck_rows(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        if os.path.exists(f"{folder}/{t}.parquet"):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def bag(rows):
    return collections.Counter(tuple(norm(x) for x in r) for r in rows)


def assert_same_rows(df, folder, sql):
    got = bag(df.collect())
    exp = bag(duck_rows(folder, sql))
    assert got == exp, (list((got - exp).items())[:5], list((exp - got).items())[:5])
