"""Profiles of the input tables: counts, column profiles and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.operators import profile
from canvass.sources import tables


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each source table."""
    return profile.row_counts(
        {
            name: tables.read_table(spark, root, name)
            for name in (tables.SENATE_RETURNS, tables.PARTYLIST_RETURNS, tables.PRECINCT_RESULTS)
        }
    )


def column_profile(
    spark: SparkSession, root: str, source: str = tables.SENATE_RETURNS
) -> DataFrame:
    """Type, present and NULL counts of every column of one table, most NULLs first."""
    return profile.column_profile(tables.read_table(spark, root, source)).orderBy(
        F.col("null_count").desc(), F.col("column_name")
    )


def geo_distinct_counts(
    spark: SparkSession, root: str, source: str = tables.SENATE_RETURNS
) -> DataFrame:
    """Distinct place names at each level of the hierarchy."""
    return profile.geo_distinct_counts(
        tables.read_table(spark, root, source),
        with_barangays=source != tables.PRECINCT_RESULTS,
    )


def distinct_regions(
    spark: SparkSession, root: str, source: str = tables.SENATE_RETURNS
) -> DataFrame:
    """Region values present in a wide table, NULL included."""
    return profile.distinct_values(tables.wide_returns(spark, root, source), "region")


def precincts_per_region(
    spark: SparkSession, root: str, source: str = tables.SENATE_RETURNS
) -> DataFrame:
    """Wide rows (machines) per region value."""
    return profile.group_counts(tables.wide_returns(spark, root, source), "region", "precinct_count")


def rows_per_position(spark: SparkSession, root: str) -> DataFrame:
    """Raw long rows per position, local races included."""
    return profile.group_counts(tables.precinct_results(spark, root), "Position", "row_count")


def precinct_coverage(spark: SparkSession, root: str, baseline: int | None = None) -> DataFrame:
    """Distinct long-result precincts against the wide machine count."""
    return profile.precinct_coverage(
        tables.precinct_results(spark, root), tables.senate_returns(spark, root), baseline
    )


def distinct_precincts_per_region(spark: SparkSession, root: str) -> DataFrame:
    """Distinct precinct codes per region value of the raw long results."""
    return profile.distinct_precincts_per_region(tables.precinct_results(spark, root))


def sample_per_position(spark: SparkSession, root: str) -> DataFrame:
    """One representative raw row per position."""
    return profile.sample_per_position(tables.precinct_results(spark, root))


def preview_rows(
    spark: SparkSession, root: str, source: str = tables.SENATE_RETURNS, n: int = 10
) -> DataFrame:
    """The first n rows of a wide table by machine number, for a quick look."""
    return profile.preview_rows(tables.wide_returns(spark, root, source), "machineId", n)


# SQL stating what each query above returns (DuckDB, input tables registered as
# views under their names); the tests compare the queries with it.

ROW_COUNTS_SQL = """
SELECT 'senate_returns' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM senate_returns
UNION ALL SELECT 'partylist_returns', CAST(count(*) AS BIGINT) FROM partylist_returns
UNION ALL SELECT 'precinct_results', CAST(count(*) AS BIGINT) FROM precinct_results
"""

COLUMN_PROFILE_SQL = """
WITH t AS (SELECT column_name, lower(column_type) AS sql_type
           FROM (DESCRIBE SELECT * FROM senate_returns)),
c AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM senate_returns) ON COLUMNS(*)
      INTO NAME column_name VALUE non_null),
n AS (SELECT count(*) AS total FROM senate_returns)
SELECT t.column_name, CASE t.sql_type WHEN 'varchar' THEN 'string' ELSE t.sql_type END
         AS data_type,
       CAST(c.non_null AS BIGINT) AS non_null, CAST(n.total - c.non_null AS BIGINT) AS null_count
FROM t JOIN c ON c.column_name = t.column_name, n
"""

GEO_DISTINCT_COUNTS_SQL = """
SELECT CAST(count(DISTINCT region) AS BIGINT) AS regions,
       CAST(count(DISTINCT province) AS BIGINT) AS provinces,
       CAST(count(DISTINCT municipality) AS BIGINT) AS municipalities,
       CAST(count(DISTINCT barangay) AS BIGINT) AS barangays
FROM senate_returns
"""

DISTINCT_REGIONS_SQL = "SELECT DISTINCT region FROM senate_returns"

PRECINCTS_PER_REGION_SQL = """
SELECT region, CAST(count(*) AS BIGINT) AS precinct_count FROM senate_returns GROUP BY region
"""

ROWS_PER_POSITION_SQL = """
SELECT Position, CAST(count(*) AS BIGINT) AS row_count FROM precinct_results GROUP BY Position
"""

PRECINCT_COVERAGE_SQL = """
WITH a AS (SELECT CAST(count(DISTINCT Precinct_Code) AS BIGINT) AS d FROM precinct_results),
b AS (SELECT CAST(count(DISTINCT machineId) AS BIGINT) AS m FROM senate_returns)
SELECT a.d AS distinct_precincts, b.m AS baseline, a.d - b.m AS delta FROM a, b
"""

DISTINCT_PRECINCTS_PER_REGION_SQL = """
SELECT Region, CAST(count(DISTINCT Precinct_Code) AS BIGINT) AS precinct_count
FROM precinct_results GROUP BY Region
"""

SAMPLE_PER_POSITION_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY Position ORDER BY
      Precinct_Code ASC NULLS FIRST, Candidate_Name ASC NULLS FIRST, Scraped_At ASC NULLS FIRST,
      Region ASC NULLS FIRST, Province ASC NULLS FIRST, Municipality ASC NULLS FIRST,
      Party ASC NULLS FIRST, Votes ASC NULLS FIRST, Total_Votes ASC NULLS FIRST,
      Total_Voters ASC NULLS FIRST, Percentage ASC NULLS FIRST) AS _rn
  FROM precinct_results WHERE Position IS NOT NULL
)
SELECT Position, Candidate_Name, Region, Province, Municipality, Precinct_Code, Party, Votes,
       Total_Votes, Total_Voters, Percentage
FROM r WHERE _rn = 1
"""

PREVIEW_ROWS_SQL = "SELECT * FROM senate_returns ORDER BY machineId LIMIT 10"
