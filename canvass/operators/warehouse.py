"""The star schema: staged inputs, dimensions, facts and their checks.

Two lineages meet here. Rankings come from the wide returns; regional
analysis comes from the cleaned long results through ``fact_votes``.
``fact_ballots`` is the one place where wide machines meet long precincts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.config import DEFAULT_RULES, ElectionRules
from canvass.operators import quality, results, wide
from canvass.operators.columns import headers_upper, rename_all, clean_header
from canvass.operators.ids import dense_ids
from canvass.operators.frames import side_by_side, union_all

STAGE_RESULTS_COLUMNS: tuple[str, ...] = (
    "PRECINCT_CODE",
    "REGION",
    "PROVINCE",
    "MUNICIPALITY",
    "BARANGAY",
    "CANDIDATE_NAME",
    "POSITION",
    "PARTY",
    "VOTES",
)

BALLOT_MEASURES: tuple[str, ...] = (
    "REGISTERED_VOTERS",
    "ACTUAL_VOTERS",
    "VALID_BALLOT",
    "OVER_VOTES",
    "UNDER_VOTES",
    "OBTAINED_VOTES",
)

PRECINCT_COLUMNS: tuple[str, ...] = (
    "PRECINCT_CODE",
    "REGION",
    "PROVINCE",
    "MUNICIPALITY",
    "BARANGAY",
)

CANDIDATE_COLUMNS: tuple[str, ...] = ("CANDIDATE_NAME", "POSITION", "PARTY")


def clean_long(long_df: DataFrame, rules: ElectionRules = DEFAULT_RULES) -> DataFrame:
    """National contests, latest scrape per key, ids dropped, names upper-cased."""
    national = results.national_contests(long_df, rules)
    kept = results.latest_scrape(national)
    return headers_upper(results.drop_unreliable_ids(kept))


def clean_wide(wide_df: DataFrame, rules: ElectionRules = DEFAULT_RULES) -> DataFrame:
    """Wide returns with UPPER_SNAKE metadata names (machineId -> MACHINE_ID).

    Vote columns keep their names: they are the keys of the header table.
    """
    meta = set(rules.wide_metadata)
    return rename_all(wide_df, lambda c: clean_header(c) if c in meta else c)


def stage_results(cleaned_long: DataFrame) -> DataFrame:
    """The nine analytic columns of the cleaned long results."""
    return cleaned_long.select(*STAGE_RESULTS_COLUMNS)


def stage_long(long_df: DataFrame, rules: ElectionRules = DEFAULT_RULES) -> DataFrame:
    """``stage_results`` straight from the raw long results.

    Equal to staging the output of ``clean_long``, but the deduplication
    carries only the columns the stage returns (see ``latest_scrape``).
    """
    national = results.national_contests(long_df, rules)
    upper = {c.upper(): c for c in national.columns}
    keep = [upper[c] for c in STAGE_RESULTS_COLUMNS]
    kept = results.latest_scrape(national, keep=keep)
    return kept.select(*[F.col(upper[c]).alias(c) for c in STAGE_RESULTS_COLUMNS])


def stage_ballots(wide_df: DataFrame, rules: ElectionRules = DEFAULT_RULES) -> DataFrame:
    """Machine key, geography and six ballot measures of the domestic wide rows."""
    cleaned = clean_wide(wide_df, rules)
    domestic = wide.domestic_rows(cleaned, rules)
    return domestic.select(
        F.col("MACHINE_ID"),
        "REGION",
        "PROVINCE",
        "MUNICIPALITY",
        "BARANGAY",
        *BALLOT_MEASURES,
    )


def dim_precinct(staged: DataFrame) -> DataFrame:
    """Distinct precinct code and geography tuples, numbered in their sort order."""
    tuples = staged.select(*PRECINCT_COLUMNS).distinct()
    return dense_ids(tuples, PRECINCT_COLUMNS, "PRECINCT_ID")


def dim_candidate(staged: DataFrame) -> DataFrame:
    """Distinct (name, position, party) tuples, numbered in their sort order."""
    tuples = staged.select(*CANDIDATE_COLUMNS).distinct()
    return dense_ids(tuples, CANDIDATE_COLUMNS, "CANDIDATE_ID")


def fact_votes(staged: DataFrame, precincts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Each staged row with its precinct and candidate ids (NULL when unmatched).

    A precinct has a row for each of its candidates, so the dimensions, narrowed to
    key and id, are sent to the staged rows instead of shuffling these.
    """
    p = precincts.select("PRECINCT_CODE", "PRECINCT_ID")
    c = candidates.select("CANDIDATE_NAME", "CANDIDATE_ID")
    return (
        staged.select("PRECINCT_CODE", "CANDIDATE_NAME", "VOTES")
        .join(F.broadcast(p), "PRECINCT_CODE", "left")
        .join(F.broadcast(c), "CANDIDATE_NAME", "left")
        .select("PRECINCT_ID", "CANDIDATE_ID", "VOTES")
    )


def fact_ballots(ballots: DataFrame, precincts: DataFrame) -> DataFrame:
    """Domestic machine measures with the precinct id; NULL where no precinct matches."""
    p = precincts.select("PRECINCT_CODE", "PRECINCT_ID")
    joined = ballots.join(p, ballots["MACHINE_ID"] == p["PRECINCT_CODE"], "left")
    return joined.select("PRECINCT_ID", *BALLOT_MEASURES)


@dataclass
class StarSchema:
    """The warehouse models built from one set of inputs."""

    stage_results: DataFrame
    stage_ballots: DataFrame
    dim_precinct: DataFrame
    dim_candidate: DataFrame
    fact_votes: DataFrame
    fact_ballots: DataFrame


def build_star(
    long_df: DataFrame, senate_df: DataFrame, rules: ElectionRules = DEFAULT_RULES
) -> StarSchema:
    """Stage the inputs and build dimensions and facts."""
    staged = stage_results(clean_long(long_df, rules))
    ballots = stage_ballots(senate_df, rules)
    precincts = dim_precinct(staged)
    candidates = dim_candidate(staged)
    return StarSchema(
        stage_results=staged,
        stage_ballots=ballots,
        dim_precinct=precincts,
        dim_candidate=candidates,
        fact_votes=fact_votes(staged, precincts, candidates),
        fact_ballots=fact_ballots(ballots, precincts),
    )


def overview_stats(votes: DataFrame, precincts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Total fact votes (0 if none), precinct count and candidate count."""
    total = votes.agg(F.coalesce(F.sum("VOTES"), F.lit(0)).cast("long").alias("total_votes"))
    p = precincts.agg(F.count(F.lit(1)).alias("precincts"))
    c = candidates.agg(F.count(F.lit(1)).alias("candidates"))
    return side_by_side(total, p, c)


def staged_overview(staged: DataFrame) -> DataFrame:
    """``overview_stats`` from the staged rows, without assigning ids.

    Each staged row appears in the vote fact once per matching precinct
    tuple and candidate tuple (once when none matches), so the fact's vote
    total is the staged votes weighted by those match counts. Votes are summed
    per precinct code before they meet the precincts.
    """
    precinct_tuples = staged.select(*PRECINCT_COLUMNS).distinct()
    candidate_tuples = staged.select(*CANDIDATE_COLUMNS).distinct()
    p_fan = precinct_tuples.groupBy("PRECINCT_CODE").agg(F.count(F.lit(1)).alias("_p"))
    c_fan = (
        candidate_tuples.groupBy("CANDIDATE_NAME").agg(F.count(F.lit(1)).alias("_c"))
    )
    per_code = (
        staged.select("PRECINCT_CODE", "CANDIDATE_NAME", "VOTES")
        .join(F.broadcast(c_fan), "CANDIDATE_NAME", "left")
        .groupBy("PRECINCT_CODE")
        .agg(F.sum(F.col("VOTES") * F.coalesce(F.col("_c"), F.lit(1))).alias("_votes"))
    )
    weighted = per_code.join(p_fan, "PRECINCT_CODE", "left").select(
        (F.col("_votes") * F.coalesce(F.col("_p"), F.lit(1))).alias("_weighted")
    )
    total = weighted.agg(
        F.coalesce(F.sum("_weighted"), F.lit(0)).cast("long").alias("total_votes")
    )
    p = precinct_tuples.agg(F.count(F.lit(1)).alias("precincts"))
    c = candidate_tuples.agg(F.count(F.lit(1)).alias("candidates"))
    return side_by_side(total, p, c)


def coverage_by_region(ballots: DataFrame, staged: DataFrame) -> DataFrame:
    """Per region: domestic machines, those the long results cover, and the rest.

    Ballot rows are first counted per (region, machine), so repeated copies
    of one machine collapse before the join with the covered codes.
    """
    per_machine = ballots.groupBy("REGION", "MACHINE_ID").agg(F.count(F.lit(1)).alias("_rows"))
    codes = staged.select(F.col("PRECINCT_CODE")).distinct().withColumn("_covered", F.lit(True))
    joined = per_machine.join(
        codes, per_machine["MACHINE_ID"] == codes["PRECINCT_CODE"], "left"
    )
    per_region = joined.groupBy("REGION").agg(
        F.sum("_rows").alias("machines"),
        F.coalesce(F.sum(F.when(F.col("_covered"), F.col("_rows"))), F.lit(0)).alias("covered"),
    )
    return per_region.select(
        "REGION",
        F.col("machines").cast("long").alias("machines"),
        F.col("covered").cast("long").alias("covered"),
        (F.col("machines") - F.col("covered")).cast("long").alias("uncovered"),
    )


NOT_NULL_COLUMNS: tuple[tuple[str, str], ...] = (
    ("dim_precinct", "PRECINCT_ID"),
    ("dim_precinct", "PRECINCT_CODE"),
    ("dim_candidate", "CANDIDATE_ID"),
    ("dim_candidate", "CANDIDATE_NAME"),
    ("fact_votes", "PRECINCT_ID"),
    ("fact_votes", "CANDIDATE_ID"),
    ("fact_votes", "VOTES"),
)


def check_not_null(star: StarSchema) -> DataFrame:
    """NULL counts of the required warehouse columns, with pass flags."""
    tables = {
        "dim_precinct": star.dim_precinct,
        "dim_candidate": star.dim_candidate,
        "fact_votes": star.fact_votes,
    }
    parts = []
    for table_name, table in tables.items():
        cols = [c for t, c in NOT_NULL_COLUMNS if t == table_name]
        parts.append(quality.null_counts(table, table_name, cols))
    return union_all(parts)


def check_unique_ids(star: StarSchema) -> DataFrame:
    """Surrogate ids held by more than one dimension row (empty when ids are unique)."""
    return quality.repeated_keys(
        [("dim_precinct", star.dim_precinct, "PRECINCT_ID"), ("dim_candidate", star.dim_candidate, "CANDIDATE_ID")]
    )


def orphan_keys(star: StarSchema) -> DataFrame:
    """Non-NULL fact ids with no dimension row, per relationship."""
    return (
        quality.orphans(
            star.fact_votes, "PRECINCT_ID", star.dim_precinct, "PRECINCT_ID", "fact_votes"
        )
        .unionByName(
            quality.orphans(
                star.fact_votes, "CANDIDATE_ID", star.dim_candidate, "CANDIDATE_ID", "fact_votes"
            )
        )
        .unionByName(
            quality.orphans(
                star.fact_ballots, "PRECINCT_ID", star.dim_precinct, "PRECINCT_ID", "fact_ballots"
            )
        )
    )


def warehouse_audit(
    star: StarSchema,
    senate_ranked: DataFrame,
    partylist_ranked: DataFrame,
    rules: ElectionRules = DEFAULT_RULES,
) -> DataFrame:
    """One pass-or-fail row per warehouse check, with the observed value.

    Every model is aggregated once; the checks are made from those single rows.
    """
    rows = F.count(F.lit(1))
    negative_ballot = (
        (F.col("REGISTERED_VOTERS") < 0) | (F.col("ACTUAL_VOTERS") < 0) | (F.col("VALID_BALLOT") < 0)
    )
    # Shares are summed in exact hundredths, so the total does not depend on order.
    hundredths = F.sum(F.round(F.col("VOTE_PERCENTAGE") * 100).cast("long"))
    measured = side_by_side(
        star.fact_votes.agg(rows.alias("votes"), F.count_if(F.col("VOTES") < 0).alias("negative_votes")),
        star.stage_results.agg(rows.alias("staged_votes")),
        star.fact_ballots.agg(rows.alias("ballots"), F.count_if(negative_ballot).alias("negative_ballots")),
        star.stage_ballots.agg(rows.alias("staged_ballots")),
        senate_ranked.agg(F.count_if("WINNER").alias("winners"), (hundredths / F.lit(100.0)).alias("share")),
        partylist_ranked.agg(F.coalesce(F.sum("SEATS"), F.lit(0)).alias("seats")),
    )
    lost_votes = F.col("votes") - F.col("staged_votes")
    lost_ballots = F.col("ballots") - F.col("staged_ballots")
    checks = {
        "winners": (F.col("winners"), F.col("winners") == rules.senate_winners),
        "seats_total": (F.col("seats"), F.col("seats") <= rules.max_seats),
        "senate_share_sum": (
            F.col("share"), F.coalesce(F.abs(F.col("share") - 100) <= 0.1, F.lit(False)),
        ),
        "negative_fact_votes": (F.col("negative_votes"), F.col("negative_votes") == 0),
        "negative_ballot_values": (F.col("negative_ballots"), F.col("negative_ballots") == 0),
        "fact_votes_rows": (lost_votes, lost_votes == 0),
        "fact_ballots_rows": (lost_ballots, lost_ballots == 0),
    }
    return measured.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("check_name"),
                        observed.cast("double").alias("observed"),
                        passed.alias("passed"),
                    )
                    for name, (observed, passed) in checks.items()
                ]
            )
        )
    )
