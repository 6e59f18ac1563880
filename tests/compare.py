"""Compare a Spark result with the SQL stating its result, run by DuckDB over the same tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

INPUT_TABLES = (
    "senate_returns",
    "partylist_returns",
    "precinct_results",
    "ballot_headers",
    "region_lookup",
    "region_boundaries",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def rows_of(df: DataFrame) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def assert_matches_sql(df: DataFrame, sql: str, root: str) -> None:
    """Same column names and the same rows as a multiset."""
    rel = duck(root).sql(sql)
    assert df.columns == list(rel.columns), (df.columns, rel.columns)
    expected = Counter(tuple(_norm(v) for v in row) for row in rel.fetchall())
    actual = rows_of(df)
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, (
        f"missing {len(missing)}: {list(missing)[:5]}; extra {len(extra)}: {list(extra)[:5]}"
    )


def schema_of(df: DataFrame) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
