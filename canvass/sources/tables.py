"""Access to the stored input tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``:
``senate_returns``, ``partylist_returns``, ``precinct_results``,
``ballot_headers``, ``region_lookup`` and ``region_boundaries``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SENATE_RETURNS = "senate_returns"
PARTYLIST_RETURNS = "partylist_returns"
PRECINCT_RESULTS = "precinct_results"
BALLOT_HEADERS = "ballot_headers"
REGION_LOOKUP = "region_lookup"
REGION_BOUNDARIES = "region_boundaries"

WIDE_SOURCES: tuple[str, ...] = (SENATE_RETURNS, PARTYLIST_RETURNS)


def table_path(root: str, name: str) -> str:
    """Where a table is stored in a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def table_glob(root: str, name: str) -> str:
    """A path pattern that matches exactly ``<name>.parquet``, a file or a folder.

    File streams need a folder or a pattern rather than a single file; the
    bracketed last letter makes a pattern that matches only the table itself,
    whether it is one Parquet file or a folder of part files.
    """
    path = table_path(root, name)
    return path[:-1] + "[" + path[-1] + "]"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table; projections and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(root, name))


def senate_returns(spark: SparkSession, root: str) -> DataFrame:
    """Wide senate returns."""
    return read_table(spark, root, SENATE_RETURNS)


def partylist_returns(spark: SparkSession, root: str) -> DataFrame:
    """Wide party-list returns."""
    return read_table(spark, root, PARTYLIST_RETURNS)


def wide_returns(spark: SparkSession, root: str, source: str) -> DataFrame:
    """One of the two wide tables, by name."""
    if source not in WIDE_SOURCES:
        raise ValueError(f"unknown wide source {source!r}; use one of {WIDE_SOURCES}")
    return read_table(spark, root, source)


def precinct_results(spark: SparkSession, root: str) -> DataFrame:
    """Long scraped results."""
    return read_table(spark, root, PRECINCT_RESULTS)


def ballot_headers(spark: SparkSession, root: str) -> DataFrame:
    """Header text of the wide vote columns."""
    return read_table(spark, root, BALLOT_HEADERS)


def region_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Display names of the region codes."""
    return read_table(spark, root, REGION_LOOKUP)


def region_boundaries(spark: SparkSession, root: str) -> DataFrame:
    """The region boundary document."""
    return read_table(spark, root, REGION_BOUNDARIES)
