"""Comparing a Spark job with its reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

ARCHIVE = ("circuits", "constructors", "finish_status", "drivers", "races", "race_results", "qualifying")


def duck_query(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in ARCHIVE:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x), places) for x in v.toArray())
    return v


def normalised(rows, places: int = 9) -> Counter:
    return Counter(tuple(_norm(v, places) for v in row) for row in rows)


def assert_matches_sql(df: DataFrame, source_dir: str, sql: str, places: int = 9) -> None:
    """The job's rows equal the SQL's rows as a multiset, columns by name, floats rounded."""
    cols, expected = duck_query(source_dir, sql)
    assert list(df.columns) == cols, f"columns differ: {df.columns} vs {cols}"
    got = normalised(df.collect(), places)
    want = normalised(expected, places)
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(f"rows differ; expected but absent {missing}; present but unexpected {extra}")
