"""Batch jobs: clean the sources, land raw rows, and build the warehouse.

Each job validates before it writes (one aggregation pass counts every gate
rule), writes once, and reads its output back to report what was written.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.config import DEFAULT_RULES, ElectionRules
from canvass.operators import quality, rankings, results, wide
from canvass.operators import warehouse as wh
from canvass.operators.columns import headers_upper
from canvass.operators.frames import union_all
from canvass.operators.ids import dense_ids
from canvass.plans.contests import PARTYLIST_RANKINGS_SQL, SENATE_RANKINGS_SQL
from canvass.plans.warehouse import CLEANED_LONG_CTE, STAGE_CTE
from canvass.session import work_path
from canvass.sources import boundaries, landing, parquet, snapshots, tables
from canvass.streaming import upsert

log = logging.getLogger(__name__)


@dataclass
class WriteReport:
    """What a cleaning job wrote: row counts, schema and number of part files."""

    path: str
    rows: int
    schema: str
    files: int = 0
    rows_before: int | None = None
    rows_removed: int | None = None


def clean_wide_job(
    wide_df: DataFrame,
    output_root: str,
    rules: ElectionRules = DEFAULT_RULES,
    compression: str | None = None,
) -> DataFrame:
    """Validate, rename, split by voting mode and write a wide source.

    Fails with ``ValidationError`` before writing when a gate rule is
    violated. Rows are not deduplicated. Returns the audit of the written
    output: (VOTING_MODE, rows) for all four modes.
    """
    quality.check_gate(wide_df, rules)
    cleaned = wide.tag_voting_mode(wh.clean_wide(wide_df, rules))
    parquet.write_by_mode(cleaned, output_root, compression)
    written = parquet.read_all_modes(wide_df.sparkSession, output_root)
    log.info("wide source written to %s", output_root)
    return parquet.mode_counts(written)


def clean_long_job(
    long_df: DataFrame,
    output_path: str,
    rules: ElectionRules = DEFAULT_RULES,
    compression: str | None = None,
) -> tuple[DataFrame, WriteReport]:
    """Clean the long results and replace the dataset at ``output_path``.

    Keeps the national contests, validates them (failing before any write),
    keeps each precinct-candidate's latest scrape, drops the unreliable ids
    and upper-cases the column names. Returns the read-back dataset and a
    report of rows before, kept and removed.
    """
    national = results.national_contests(long_df, rules)
    before = quality.check_gate(national, rules)
    cleaned = wh.clean_long(long_df, rules)
    parquet.write_parquet(cleaned, output_path, compression)
    written = long_df.sparkSession.read.parquet(output_path)
    kept = written.count()
    report = WriteReport(
        path=output_path,
        rows=kept,
        schema=written.schema.simpleString(),
        files=len(parquet.written_files(written)),
        rows_before=before,
        rows_removed=before - kept,
    )
    log.info(
        "long results written to %s: %d rows before, %d kept, %d removed, %d files",
        output_path, before, kept, before - kept, report.files,
    )
    return written, report


def land_long_results(
    long_df: DataFrame, landing_path: str, fmt: str = "parquet"
) -> DataFrame:
    """Append every long row to the landing table and return the table."""
    landing.land_append(long_df, landing_path, fmt)
    return landing.landing_scan(long_df.sparkSession, landing_path, fmt)


#: The models that a warehouse offers its readers.
WAREHOUSE_MODELS = (
    "stage_results",
    "stage_ballots",
    "dim_precinct",
    "dim_candidate",
    "fact_votes",
    "fact_ballots",
    "senate_votes_long",
    "partylist_votes_long",
    "senate_rankings",
    "partylist_rankings",
)
#: Kept beside them for refreshes: the cleaned results, and every surrogate id ever given.
CLEANED_RESULTS = "clean_results"
PRECINCT_IDS = "precinct_ids"
CANDIDATE_IDS = "candidate_ids"


def open_warehouse(
    spark: SparkSession, work_root: str, database: str = "canvass", models: Sequence[str] = WAREHOUSE_MODELS
) -> None:
    """Name the models of the warehouse under ``work_root`` in this session's catalog.

    Whatever session built it, all models are of its newest tested version, and
    names that stood for another warehouse are replaced. A missing model fails
    with its name before anything is named.
    """
    snapshots.open_models(spark, work_root, database, models)


class WarehouseCheckError(RuntimeError):
    """A warehouse model failed a check; the message names the check."""


def _fail_if_any(df: DataFrame, message: str) -> None:
    if df.limit(1).count():
        raise WarehouseCheckError(message)


def _name_stage(version: snapshots.NewVersion, cleaned_long: DataFrame) -> DataFrame:
    """Name ``stage_results`` over the stored cleaned results, of which it is some columns."""
    staged = wh.stage_results(cleaned_long)
    version.add("stage_results", version.path(CLEANED_RESULTS), staged)
    return staged


def build_warehouse_job(
    spark: SparkSession,
    senate_df: DataFrame,
    partylist_df: DataFrame,
    long_df: DataFrame,
    headers: DataFrame,
    work_root: str,
    database: str = "canvass",
    rules: ElectionRules = DEFAULT_RULES,
) -> DataFrame:
    """Clean the three sources, build and store every model, then test them.

    The models form a new version of the warehouse under ``work_root``. Readers
    get it, all at once, when every test has passed; until then, and after a
    failure, they keep the version before. Fails before the facts when a
    precinct code has two geography tuples or a candidate name two (position,
    party) pairs, and after storing when a not-null, unique, relationship or
    mart check fails. Returns (table_name, row_count) per stored model.
    """
    version = snapshots.NewVersion(spark, work_root, database)

    def cleaned(name: str) -> str:
        return f"{version.root}/{version.path(name)}"

    clean_wide_job(senate_df, cleaned("clean_senate_returns"), rules).collect()
    clean_wide_job(partylist_df, cleaned("clean_partylist_returns"), rules).collect()
    cleaned_long, _ = clean_long_job(long_df, cleaned(CLEANED_RESULTS), rules)
    version.add(CLEANED_RESULTS, version.path(CLEANED_RESULTS), cleaned_long)
    senate_clean = spark.read.parquet(cleaned("clean_senate_returns")).drop(wide.MODE_COLUMN)
    partylist_clean = spark.read.parquet(cleaned("clean_partylist_returns")).drop(wide.MODE_COLUMN)
    try:
        staged = _name_stage(version, cleaned_long)
        version.store("stage_ballots", wh.stage_ballots(senate_clean, rules))
        precincts = version.store("dim_precinct", wh.dim_precinct(staged), "PRECINCT_ID")
        candidates = version.store("dim_candidate", wh.dim_candidate(staged))
        # So far the ids ever given are those of the dimensions.
        version.add(PRECINCT_IDS, version.path("dim_precinct"), precincts)
        version.add(CANDIDATE_IDS, version.path("dim_candidate"), candidates)
        for name, df, source in (
            ("senate_votes_long", senate_clean, tables.SENATE_RETURNS),
            ("partylist_votes_long", partylist_clean, tables.PARTYLIST_RETURNS),
        ):
            version.store(name, wide.votes_long(df, headers, source, rules))
        version.store("senate_rankings", rankings.senate_rankings(senate_clean, headers, rules=rules))
        version.store("partylist_rankings", rankings.partylist_rankings(partylist_clean, headers, rules=rules))
        return _finish_version(version, rules)
    finally:
        version.close()


def _finish_version(version: snapshots.NewVersion, rules: ElectionRules) -> DataFrame:
    """Build the facts from the stored stages and dimensions, test all models and publish them."""
    spark = version.spark

    def stored(name: str) -> DataFrame:
        return snapshots.read_model(spark, version.root, version.models[name])

    staged, ballots = stored("stage_results"), stored("stage_ballots")
    precincts, candidates = stored("dim_precinct"), stored("dim_candidate")
    _fail_if_any(
        quality.repeated_values(precincts, "PRECINCT_CODE"),
        "a precinct code has more than one geography tuple",
    )
    _fail_if_any(
        quality.repeated_values(candidates, "CANDIDATE_NAME"),
        "a candidate name has more than one (position, party) pair",
    )
    star = wh.StarSchema(
        stage_results=staged,
        stage_ballots=ballots,
        dim_precinct=precincts,
        dim_candidate=candidates,
        fact_votes=version.store("fact_votes", wh.fact_votes(staged, precincts, candidates), "PRECINCT_ID"),
        fact_ballots=version.store("fact_ballots", wh.fact_ballots(ballots, precincts)),
    )
    _fail_if_any(
        wh.check_not_null(star).where(~F.col("passed")), "a required warehouse column holds NULL"
    )
    _fail_if_any(wh.check_unique_ids(star), "a surrogate id is repeated")
    _fail_if_any(wh.orphan_keys(star), "a fact id has no dimension row")
    audit = wh.warehouse_audit(star, stored("senate_rankings"), stored("partylist_rankings"), rules)
    failed = [r["check_name"] for r in audit.where(~F.col("passed")).collect()]
    if failed:
        raise WarehouseCheckError(f"warehouse checks failed: {failed}")
    version.publish()
    open_warehouse(spark, version.root, version.database)
    log.info("warehouse %s built, checked and published", version.root)
    counts = [
        stored(name).agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        for name in WAREHOUSE_MODELS
    ]
    return union_all(counts)


def _merge_results(stored: DataFrame, new_long_df: DataFrame, rules: ElectionRules) -> DataFrame:
    """The preferred row per precinct and candidate of the cleaned results and new raw ones.

    The new rows need no deduplication of their own, as one choice is made among all.
    """
    arrived = headers_upper(results.drop_unreliable_ids(results.national_contests(new_long_df, rules)))
    return results.latest_scrape(stored.unionByName(arrived))


def _extend_ids(given: DataFrame, current: DataFrame, id_col: str) -> tuple[DataFrame, DataFrame]:
    """Every id ever given with those for new tuples added, and the dimension of current tuples."""
    columns = [c for c in given.columns if c != id_col]
    current = current.select(*columns).distinct()
    renamed = current.select(*[F.col(c).alias(f"_{c}") for c in columns])
    known = given.select(*[F.col(c).alias(f"_{c}") for c in columns])
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns])
    highest = given.agg(F.coalesce(F.max(id_col), F.lit(0))).first()[0]
    new = dense_ids(current.join(known, same, "left_anti"), columns, id_col)
    every = given.unionByName(new.withColumn(id_col, F.col(id_col) + highest))
    return every, every.join(renamed, same, "left_semi")


def refresh_warehouse_job(
    spark: SparkSession,
    new_long_df: DataFrame,
    work_root: str,
    database: str = "canvass",
    rules: ElectionRules = DEFAULT_RULES,
) -> DataFrame:
    """Bring a stored warehouse up to date with newly scraped results.

    The new rows pass the same gate as in a build and are merged with the stored
    cleaned results, so the models equal those built from all rows so far,
    however they were split and whether or not some arrive again. Precincts and
    candidates keep their surrogate ids, even if they vanish and return. Models
    of the wide returns are taken over without a copy. Every test of the build
    runs before readers get the new version; if one fails they keep the old.
    Returns (table_name, row_count) per model.
    """
    before = snapshots.read_manifest(spark, work_root)
    if CLEANED_RESULTS not in before:
        raise snapshots.MissingModelError(CLEANED_RESULTS, work_root)
    quality.check_gate(results.national_contests(new_long_df, rules), rules)
    version = snapshots.NewVersion(spark, work_root, database)
    try:
        for name in ("stage_ballots", "senate_votes_long", "partylist_votes_long", "senate_rankings", "partylist_rankings"):
            version.keep(before[name])
        old = snapshots.read_model(spark, work_root, before[CLEANED_RESULTS])
        merged = version.store(CLEANED_RESULTS, _merge_results(old, new_long_df, rules))
        staged = _name_stage(version, merged)
        for ids, dimension, id_col, bucket in (
            (PRECINCT_IDS, "dim_precinct", "PRECINCT_ID", "PRECINCT_ID"),
            (CANDIDATE_IDS, "dim_candidate", "CANDIDATE_ID", None),
        ):
            every, current = _extend_ids(snapshots.read_model(spark, work_root, before[ids]), staged, id_col)
            version.store(ids, every)
            version.store(dimension, current, bucket)
        return _finish_version(version, rules)
    finally:
        version.close()


# Analyses over a data folder that run the jobs into fresh scratch folders.


def wide_split_audit(
    spark: SparkSession, root: str, source: str = tables.SENATE_RETURNS
) -> DataFrame:
    """Rows per voting mode of a cleaned wide source, as written by the cleaning job."""
    return clean_wide_job(
        tables.wide_returns(spark, root, source), work_path(spark, f"clean-{source}")
    )


def clean_wide_results(
    spark: SparkSession, root: str, source: str = tables.SENATE_RETURNS
) -> DataFrame:
    """The cleaned wide rows of one source, all voting modes, as written and read back."""
    out = work_path(spark, f"clean-{source}")
    clean_wide_job(tables.wide_returns(spark, root, source), out).collect()
    return parquet.read_all_modes(spark, out)


def clean_long_results(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned long results, as written and read back by the cleaning job."""
    written, _ = clean_long_job(
        tables.precinct_results(spark, root), work_path(spark, "clean-precinct_results")
    )
    return written


def land_results(spark: SparkSession, root: str) -> DataFrame:
    """The landing table after one append of the long results into an empty target."""
    return land_long_results(
        tables.precinct_results(spark, root), work_path(spark, "landing-precinct_results")
    )


def replace_landed_returns(
    spark: SparkSession, root: str, source: str = tables.SENATE_RETURNS
) -> DataFrame:
    """The landing table of a wide source after a load and its rerun: every row once."""
    path = work_path(spark, f"landing-{source}")
    for _ in range(2):
        landing.land_replace(tables.wide_returns(spark, root, source), path)
    return landing.landing_scan(spark, path)


def landing_contest_rows(spark: SparkSession, root: str) -> DataFrame:
    """Land the long results, then load only the national-contest rows back.

    The contest filter is pushed to the landing table's scan, as a cleaning
    job reads it; the table lies clustered by contest, so local races are skipped.
    """
    path = work_path(spark, "landing-contests")
    landing.land_clustered(tables.precinct_results(spark, root), path)
    return landing.landing_scan_contests(spark, path, list(DEFAULT_RULES.national_contests))


def load_region_boundaries(spark: SparkSession, root: str) -> DataFrame:
    """Boundary features keyed by region name, matched to region codes."""
    return boundaries.region_features(
        tables.region_boundaries(spark, root), tables.region_lookup(spark, root)
    )


def build_warehouse(
    spark: SparkSession, root: str, database: str = "canvass", work_root: str | None = None
) -> DataFrame:
    """Build, store and test the warehouse from a data folder; row count per model.

    The models are kept under ``work_root``, where a later run replaces them,
    or in the work folder when none is given.
    """
    return build_warehouse_job(
        spark,
        tables.senate_returns(spark, root),
        tables.partylist_returns(spark, root),
        tables.precinct_results(spark, root),
        tables.ballot_headers(spark, root),
        work_root or work_path(spark, "warehouse"),
        database,
    )


def scrape_upsert_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the long results into a fresh upsert target and return the final table."""
    base = work_path(spark, "upsert")
    query = upsert.start_upsert(
        spark,
        tables.table_glob(root, tables.PRECINCT_RESULTS),
        f"{base}/target",
        f"{base}/checkpoint",
    )
    query.awaitTermination()
    return upsert.read_target(spark, f"{base}/target")


# SQL stating what each query above returns (DuckDB, input tables registered as
# views under their names); the tests compare the queries with it.


LAND_LONG_RESULTS_SQL = "SELECT * FROM precinct_results"

REPLACE_LANDED_RETURNS_SQL = "SELECT * FROM senate_returns"

WIDE_SPLIT_AUDIT_SQL = """
SELECT m.VOTING_MODE, CAST(count(s.machineId) AS BIGINT) AS rows
FROM (SELECT unnest(['domestic', 'oav', 'lav', 'unknown']) AS VOTING_MODE) m
LEFT JOIN senate_returns s ON m.VOTING_MODE = CASE WHEN s.region IS NULL THEN 'unknown'
  WHEN s.region = 'OAV' THEN 'oav' WHEN s.region = 'LAV' THEN 'lav' ELSE 'domestic' END
GROUP BY m.VOTING_MODE
"""

CLEAN_LONG_JOB_SQL = "WITH " + CLEANED_LONG_CTE + "\nSELECT * FROM cleaned"

SCRAPE_UPSERT_STREAM_SQL = CLEAN_LONG_JOB_SQL

LOAD_REGION_BOUNDARIES_SQL = """
WITH f AS (SELECT unnest(features) AS feature FROM region_boundaries)
SELECT f.feature.properties.REGION AS geo_name, l.region_code
FROM f LEFT JOIN region_lookup l ON l.geo_name = f.feature.properties.REGION
"""

BUILD_WAREHOUSE_JOB_SQL = (
    "WITH "
    + STAGE_CTE
    + ",\nsenate AS ("
    + SENATE_RANKINGS_SQL
    + "),\npartylist AS ("
    + PARTYLIST_RANKINGS_SQL
    + """),
senate_long AS (
  SELECT * FROM (SELECT * FROM senate_returns WHERE region IS NOT NULL
                 AND region NOT IN ('OAV', 'LAV'))
  UNPIVOT (votes FOR column_name IN (COLUMNS('^v[0-9]+$')))
),
partylist_long AS (
  SELECT * FROM (SELECT * FROM partylist_returns WHERE region IS NOT NULL
                 AND region NOT IN ('OAV', 'LAV'))
  UNPIVOT (votes FOR column_name IN (COLUMNS('^v[0-9]+$')))
)
SELECT 'stage_results' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM stage
UNION ALL SELECT 'stage_ballots', CAST(count(*) AS BIGINT) FROM ballots
UNION ALL SELECT 'dim_precinct', CAST(count(*) AS BIGINT) FROM dim_p
UNION ALL SELECT 'dim_candidate', CAST(count(*) AS BIGINT) FROM dim_c
UNION ALL SELECT 'fact_votes', CAST(count(*) AS BIGINT) FROM fact_v
UNION ALL SELECT 'fact_ballots', CAST(count(*) AS BIGINT) FROM fact_b
UNION ALL SELECT 'senate_votes_long', CAST(count(*) AS BIGINT) FROM senate_long
UNION ALL SELECT 'partylist_votes_long', CAST(count(*) AS BIGINT) FROM partylist_long
UNION ALL SELECT 'senate_rankings', CAST(count(*) AS BIGINT) FROM senate
UNION ALL SELECT 'partylist_rankings', CAST(count(*) AS BIGINT) FROM partylist
"""
)

CLEAN_WIDE_JOB_SQL = """
SELECT region AS REGION, province AS PROVINCE, municipality AS MUNICIPALITY,
       barangay AS BARANGAY, machineId AS MACHINE_ID, registeredVoters AS REGISTERED_VOTERS,
       actualVoters AS ACTUAL_VOTERS, validBallot AS VALID_BALLOT, overVotes AS OVER_VOTES,
       underVotes AS UNDER_VOTES, validVotes AS VALID_VOTES, obtainedVotes AS OBTAINED_VOTES,
       COLUMNS('^v[0-9]+$'),
       CASE WHEN region IS NULL THEN 'unknown' WHEN region = 'OAV' THEN 'oav'
            WHEN region = 'LAV' THEN 'lav' ELSE 'domestic' END AS VOTING_MODE
FROM senate_returns
"""

LANDING_CONTEST_ROWS_SQL = (
    "SELECT * FROM precinct_results WHERE Position IN ('Senator', 'Party List')"
)
