"""Warehouse models and their checks, built from a data folder.

``Models`` builds each model on first use, so a query pays only for the
models it reads. When dimensions or facts are needed, the cleaned stage is
materialised once and shared, so the latest-scrape deduplication runs once
per query rather than once per consumer; dimensions are materialised too,
since their ids need a stable partitioning. Everything else stays lazy.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.operators import quality, rankings, results, wide
from canvass.operators import warehouse as wh
from canvass.plans.contests import PARTYLIST_RANKINGS_SQL, SENATE_RANKINGS_SQL
from canvass.session import materialize_table
from canvass.sources import tables


class Models:
    """Lazily built warehouse models over the tables of one data folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @cached_property
    def stage_results(self) -> DataFrame:
        return wh.stage_long(tables.precinct_results(self.spark, self.root))

    @cached_property
    def shared_stage(self) -> DataFrame:
        """The cleaned stage written once for the dimensions and facts that read it."""
        return materialize_table(self.stage_results, "stage_results")

    @cached_property
    def stage_ballots(self) -> DataFrame:
        return wh.stage_ballots(tables.senate_returns(self.spark, self.root))

    @cached_property
    def dim_precinct(self) -> DataFrame:
        return wh.dim_precinct(self.shared_stage)

    @cached_property
    def dim_candidate(self) -> DataFrame:
        return wh.dim_candidate(self.shared_stage)

    @cached_property
    def fact_votes(self) -> DataFrame:
        return wh.fact_votes(self.shared_stage, self.dim_precinct, self.dim_candidate)

    @cached_property
    def fact_ballots(self) -> DataFrame:
        return wh.fact_ballots(self.stage_ballots, self.dim_precinct)

    def star(self) -> wh.StarSchema:
        return wh.StarSchema(
            stage_results=self.shared_stage,
            stage_ballots=self.stage_ballots,
            dim_precinct=self.dim_precinct,
            dim_candidate=self.dim_candidate,
            fact_votes=self.fact_votes,
            fact_ballots=self.fact_ballots,
        )


def stage_results(spark: SparkSession, root: str) -> DataFrame:
    """The nine analytic columns of the cleaned long results."""
    return Models(spark, root).stage_results


def stage_ballots(spark: SparkSession, root: str) -> DataFrame:
    """Machine key, geography and ballot measures of the domestic senate rows."""
    return Models(spark, root).stage_ballots


def senate_votes_long(spark: SparkSession, root: str) -> DataFrame:
    """Domestic senate vote cells as (machine, candidate, votes) rows."""
    return wide.votes_long(
        tables.senate_returns(spark, root),
        tables.ballot_headers(spark, root),
        tables.SENATE_RETURNS,
    )


def partylist_votes_long(spark: SparkSession, root: str) -> DataFrame:
    """Domestic party-list vote cells as (machine, list, votes) rows."""
    return wide.votes_long(
        tables.partylist_returns(spark, root),
        tables.ballot_headers(spark, root),
        tables.PARTYLIST_RETURNS,
    )


def dim_precinct(spark: SparkSession, root: str) -> DataFrame:
    """Precinct dimension with dense surrogate ids (reads the stage once, unshared)."""
    return wh.dim_precinct(Models(spark, root).stage_results)


def dim_candidate(spark: SparkSession, root: str) -> DataFrame:
    """Candidate dimension with dense surrogate ids (reads the stage once, unshared)."""
    return wh.dim_candidate(Models(spark, root).stage_results)


def fact_votes(spark: SparkSession, root: str) -> DataFrame:
    """Vote fact: staged rows with precinct and candidate ids."""
    return Models(spark, root).fact_votes


def fact_ballots(spark: SparkSession, root: str) -> DataFrame:
    """Ballot fact: domestic machine measures with the precinct id."""
    return Models(spark, root).fact_ballots


def overview_stats(spark: SparkSession, root: str) -> DataFrame:
    """Total votes, precincts and candidates of the warehouse (ids are not needed)."""
    return wh.staged_overview(Models(spark, root).shared_stage)


def coverage_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Domestic machines per region and how many the long results cover.

    The cleaned results keep a row for every raw national (precinct, name)
    key, so their precinct codes are those of the raw national rows.
    """
    codes = results.national_contests(tables.precinct_results(spark, root)).select(
        F.col("Precinct_Code").alias("PRECINCT_CODE")
    )
    return wh.coverage_by_region(Models(spark, root).stage_ballots, codes)


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of the required warehouse columns."""
    return wh.check_not_null(Models(spark, root).star())


#: Columns that identify rows of the warehouse.
SURROGATE_KEYS = (("dim_precinct", "PRECINCT_ID"), ("dim_candidate", "CANDIDATE_ID"))


def check_unique(
    spark: SparkSession, root: str, columns: Sequence[tuple[str, str]] = SURROGATE_KEYS
) -> DataFrame:
    """Values that occur more than once in columns that should identify rows.

    Each column is named by a warehouse model or an input table and its column.
    """
    models = Models(spark, root)

    def table(name: str) -> DataFrame:
        return getattr(models, name) if hasattr(Models, name) else tables.read_table(spark, root, name)

    return quality.repeated_keys([(name, table(name), column) for name, column in columns])


def orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    """Fact ids with no dimension row."""
    return wh.orphan_keys(Models(spark, root).star())


def warehouse_audit(spark: SparkSession, root: str) -> DataFrame:
    """Pass-or-fail checks of the finished warehouse."""
    m = Models(spark, root)
    headers = tables.ballot_headers(spark, root)
    senate = rankings.senate_rankings(tables.senate_returns(spark, root), headers)
    partylist = rankings.partylist_rankings(tables.partylist_returns(spark, root), headers)
    return wh.warehouse_audit(m.star(), senate, partylist)


# SQL stating what each query above returns (DuckDB, input tables registered as
# views under their names); the tests compare the queries with it.

CLEANED_LONG_CTE = """
national AS (
  SELECT * FROM precinct_results WHERE Position IN ('Senator', 'Party List')
),
preferred AS (
  SELECT *, row_number() OVER (
      PARTITION BY Precinct_Code, Candidate_Name
      ORDER BY Scraped_At DESC NULLS LAST, Votes DESC NULLS LAST,
               Total_Votes DESC NULLS LAST, Source ASC NULLS LAST,
               Year DESC NULLS LAST, Election_Type DESC NULLS LAST, Region DESC NULLS LAST,
               Province DESC NULLS LAST, Municipality DESC NULLS LAST,
               Barangay DESC NULLS LAST, Position DESC NULLS LAST, Party DESC NULLS LAST,
               Total_Voters DESC NULLS LAST, Percentage DESC NULLS LAST, Contest_ID DESC NULLS LAST,
               Candidate_ID DESC NULLS LAST) AS _rn
  FROM national
),
cleaned AS (
  SELECT Year AS YEAR, Election_Type AS ELECTION_TYPE, Region AS REGION,
         Province AS PROVINCE, Municipality AS MUNICIPALITY, Barangay AS BARANGAY,
         Precinct_Code AS PRECINCT_CODE, Candidate_Name AS CANDIDATE_NAME,
         Position AS POSITION, Party AS PARTY, Votes AS VOTES, Total_Votes AS TOTAL_VOTES,
         Total_Voters AS TOTAL_VOTERS, Percentage AS PERCENTAGE, Scraped_At AS SCRAPED_AT,
         Source AS SOURCE
  FROM preferred WHERE _rn = 1
)"""

STAGE_CTE = (
    CLEANED_LONG_CTE
    + """,
stage AS (
  SELECT PRECINCT_CODE, REGION, PROVINCE, MUNICIPALITY, BARANGAY,
         CANDIDATE_NAME, POSITION, PARTY, VOTES
  FROM cleaned
),
ballots AS (
  SELECT machineId AS MACHINE_ID, region AS REGION, province AS PROVINCE,
         municipality AS MUNICIPALITY, barangay AS BARANGAY,
         registeredVoters AS REGISTERED_VOTERS, actualVoters AS ACTUAL_VOTERS,
         validBallot AS VALID_BALLOT, overVotes AS OVER_VOTES, underVotes AS UNDER_VOTES,
         obtainedVotes AS OBTAINED_VOTES
  FROM senate_returns WHERE region IS NOT NULL AND region NOT IN ('OAV', 'LAV')
),
dim_p AS (
  SELECT CAST(row_number() OVER (ORDER BY PRECINCT_CODE ASC NULLS FIRST,
           REGION ASC NULLS FIRST, PROVINCE ASC NULLS FIRST,
           MUNICIPALITY ASC NULLS FIRST, BARANGAY ASC NULLS FIRST) AS BIGINT) AS PRECINCT_ID,
         PRECINCT_CODE, REGION, PROVINCE, MUNICIPALITY, BARANGAY
  FROM (SELECT DISTINCT PRECINCT_CODE, REGION, PROVINCE, MUNICIPALITY, BARANGAY FROM stage)
),
dim_c AS (
  SELECT CAST(row_number() OVER (ORDER BY CANDIDATE_NAME ASC NULLS FIRST,
           POSITION ASC NULLS FIRST, PARTY ASC NULLS FIRST) AS BIGINT) AS CANDIDATE_ID,
         CANDIDATE_NAME, POSITION, PARTY
  FROM (SELECT DISTINCT CANDIDATE_NAME, POSITION, PARTY FROM stage)
),
fact_v AS (
  SELECT p.PRECINCT_ID, c.CANDIDATE_ID, s.VOTES
  FROM stage s
  LEFT JOIN dim_p p ON p.PRECINCT_CODE = s.PRECINCT_CODE
  LEFT JOIN dim_c c ON c.CANDIDATE_NAME = s.CANDIDATE_NAME
),
fact_b AS (
  SELECT p.PRECINCT_ID, b.REGISTERED_VOTERS, b.ACTUAL_VOTERS, b.VALID_BALLOT,
         b.OVER_VOTES, b.UNDER_VOTES, b.OBTAINED_VOTES
  FROM ballots b LEFT JOIN dim_p p ON p.PRECINCT_CODE = b.MACHINE_ID
)"""
)


def _with(select: str) -> str:
    return "WITH " + STAGE_CTE + "\n" + select


STAGE_RESULTS_SQL = _with("SELECT * FROM stage")
STAGE_BALLOTS_SQL = _with("SELECT * FROM ballots")
DIM_PRECINCT_SQL = _with("SELECT * FROM dim_p")
DIM_CANDIDATE_SQL = _with("SELECT * FROM dim_c")
FACT_VOTES_SQL = _with("SELECT * FROM fact_v")
FACT_BALLOTS_SQL = _with("SELECT * FROM fact_b")

OVERVIEW_STATS_SQL = _with(
    """SELECT CAST(coalesce((SELECT sum(VOTES) FROM fact_v), 0) AS BIGINT) AS total_votes,
       CAST((SELECT count(*) FROM dim_p) AS BIGINT) AS precincts,
       CAST((SELECT count(*) FROM dim_c) AS BIGINT) AS candidates"""
)

COVERAGE_BY_REGION_SQL = _with(
    """SELECT REGION, CAST(count(*) AS BIGINT) AS machines,
       CAST(count(*) FILTER (WHERE MACHINE_ID IN (SELECT PRECINCT_CODE FROM stage)) AS BIGINT)
         AS covered,
       CAST(count(*) - count(*) FILTER (WHERE MACHINE_ID IN (SELECT PRECINCT_CODE FROM stage))
            AS BIGINT) AS uncovered
FROM ballots GROUP BY REGION"""
)

CHECK_NOT_NULL_SQL = _with(
    """SELECT * , null_count = 0 AS passed FROM (
  SELECT 'dim_precinct' AS table_name, 'PRECINCT_ID' AS column_name,
         CAST(count(*) FILTER (WHERE PRECINCT_ID IS NULL) AS BIGINT) AS null_count FROM dim_p
  UNION ALL SELECT 'dim_precinct', 'PRECINCT_CODE',
         CAST(count(*) FILTER (WHERE PRECINCT_CODE IS NULL) AS BIGINT) FROM dim_p
  UNION ALL SELECT 'dim_candidate', 'CANDIDATE_ID',
         CAST(count(*) FILTER (WHERE CANDIDATE_ID IS NULL) AS BIGINT) FROM dim_c
  UNION ALL SELECT 'dim_candidate', 'CANDIDATE_NAME',
         CAST(count(*) FILTER (WHERE CANDIDATE_NAME IS NULL) AS BIGINT) FROM dim_c
  UNION ALL SELECT 'fact_votes', 'PRECINCT_ID',
         CAST(count(*) FILTER (WHERE PRECINCT_ID IS NULL) AS BIGINT) FROM fact_v
  UNION ALL SELECT 'fact_votes', 'CANDIDATE_ID',
         CAST(count(*) FILTER (WHERE CANDIDATE_ID IS NULL) AS BIGINT) FROM fact_v
  UNION ALL SELECT 'fact_votes', 'VOTES',
         CAST(count(*) FILTER (WHERE VOTES IS NULL) AS BIGINT) FROM fact_v
)"""
)

CHECK_UNIQUE_SQL = _with(
    """SELECT 'dim_precinct' AS table_name, 'PRECINCT_ID' AS column_name,
       PRECINCT_ID AS value, CAST(count(*) AS BIGINT) AS n FROM dim_p
WHERE PRECINCT_ID IS NOT NULL GROUP BY PRECINCT_ID HAVING count(*) > 1
UNION ALL
SELECT 'dim_candidate', 'CANDIDATE_ID', CANDIDATE_ID, CAST(count(*) AS BIGINT) FROM dim_c
WHERE CANDIDATE_ID IS NOT NULL GROUP BY CANDIDATE_ID HAVING count(*) > 1"""
)

ORPHAN_KEYS_SQL = _with(
    """SELECT 'fact_votes' AS fact_table, 'PRECINCT_ID' AS column_name, PRECINCT_ID AS value,
       CAST(count(*) AS BIGINT) AS rows
FROM fact_v WHERE PRECINCT_ID IS NOT NULL AND PRECINCT_ID NOT IN (SELECT PRECINCT_ID FROM dim_p)
GROUP BY PRECINCT_ID
UNION ALL
SELECT 'fact_votes', 'CANDIDATE_ID', CANDIDATE_ID, CAST(count(*) AS BIGINT)
FROM fact_v WHERE CANDIDATE_ID IS NOT NULL
  AND CANDIDATE_ID NOT IN (SELECT CANDIDATE_ID FROM dim_c)
GROUP BY CANDIDATE_ID
UNION ALL
SELECT 'fact_ballots', 'PRECINCT_ID', PRECINCT_ID, CAST(count(*) AS BIGINT)
FROM fact_b WHERE PRECINCT_ID IS NOT NULL AND PRECINCT_ID NOT IN (SELECT PRECINCT_ID FROM dim_p)
GROUP BY PRECINCT_ID"""
)


def _votes_long_sql(table: str) -> str:
    return f"""
SELECT c.machineId AS MACHINE_ID, upper(replace(h.header, '.', '')) AS CANDIDATE_NAME,
       c.votes AS VOTES
FROM (SELECT * FROM {table} WHERE region IS NOT NULL AND region NOT IN ('OAV', 'LAV'))
     UNPIVOT (votes FOR column_name IN (COLUMNS('^v[0-9]+$'))) c
JOIN ballot_headers h ON h.source = '{table}' AND h.column_name = c.column_name
"""


SENATE_VOTES_LONG_SQL = _votes_long_sql("senate_returns")
PARTYLIST_VOTES_LONG_SQL = _votes_long_sql("partylist_returns")


def _warehouse_audit_sql() -> str:
    return (
        "WITH "
        + STAGE_CTE
        + ",\nsenate AS ("
        + SENATE_RANKINGS_SQL
        + "),\npartylist AS ("
        + PARTYLIST_RANKINGS_SQL
        + """),
checks AS (
  SELECT 'winners' AS check_name,
         CAST((SELECT count(*) FROM senate WHERE WINNER) AS DOUBLE) AS observed
  UNION ALL SELECT 'seats_total',
         CAST((SELECT coalesce(sum(SEATS), 0) FROM partylist) AS DOUBLE)
  UNION ALL SELECT 'senate_share_sum',
         (SELECT sum(CAST(round(VOTE_PERCENTAGE * 100) AS BIGINT)) / 100.0 FROM senate)
  UNION ALL SELECT 'negative_fact_votes',
         CAST((SELECT count(*) FROM fact_v WHERE VOTES < 0) AS DOUBLE)
  UNION ALL SELECT 'negative_ballot_values',
         CAST((SELECT count(*) FROM fact_b WHERE REGISTERED_VOTERS < 0 OR ACTUAL_VOTERS < 0
               OR VALID_BALLOT < 0) AS DOUBLE)
  UNION ALL SELECT 'fact_votes_rows',
         CAST((SELECT count(*) FROM fact_v) - (SELECT count(*) FROM stage) AS DOUBLE)
  UNION ALL SELECT 'fact_ballots_rows',
         CAST((SELECT count(*) FROM fact_b) - (SELECT count(*) FROM ballots) AS DOUBLE)
)
SELECT check_name, observed,
       CASE check_name WHEN 'winners' THEN observed = 12
                       WHEN 'seats_total' THEN observed <= 63
                       WHEN 'senate_share_sum' THEN coalesce(abs(observed - 100) <= 0.1, false)
                       ELSE observed = 0 END AS passed
FROM checks
"""
    )


WAREHOUSE_AUDIT_SQL = _warehouse_audit_sql()
