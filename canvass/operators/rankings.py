"""Contest totals, rankings, winners, seats and result tables.

Rankings run over one row per candidate, so their unpartitioned windows see
at most as many rows as the ballot has candidates, however large the
returns are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canvass.config import DEFAULT_RULES, ElectionRules
from canvass.functions import names, numeric
from canvass.operators import wide


def rank_by_total(
    df: DataFrame,
    name_col: str,
    total_col: str,
    rank_col: str,
    pct_col: str,
) -> DataFrame:
    """Number rows 1..N by total descending, then name ascending; add the vote share.

    The share is 100 * total / (sum of totals), rounded half up to 2 places.
    """
    order = Window.orderBy(F.col(total_col).desc(), F.col(name_col).asc())
    everything = Window.partitionBy()
    return df.withColumn(rank_col, F.row_number().over(order).cast("long")).withColumn(
        pct_col, numeric.percent(F.col(total_col), F.sum(total_col).over(everything))
    )


def _domestic_contest(
    wide_df: DataFrame, headers: DataFrame, source: str, rules: ElectionRules
) -> DataFrame:
    domestic = wide.domestic_rows(wide_df, rules)
    sums = wide.labelled_sums(domestic, headers, source, rules)
    return sums.where(F.col("total").isNotNull()).select(
        names.contest_label("header").alias("CANDIDATE_NAME"),
        F.col("total").alias("TOTAL_VOTES"),
    )


def senate_rankings(
    wide_df: DataFrame,
    headers: DataFrame,
    source: str = "senate_returns",
    rules: ElectionRules = DEFAULT_RULES,
) -> DataFrame:
    """Rank senate candidates by domestic votes; the top ``senate_winners`` win."""
    ranked = rank_by_total(
        _domestic_contest(wide_df, headers, source, rules),
        "CANDIDATE_NAME",
        "TOTAL_VOTES",
        "RANK",
        "VOTE_PERCENTAGE",
    )
    return ranked.select(
        "RANK",
        "CANDIDATE_NAME",
        "TOTAL_VOTES",
        "VOTE_PERCENTAGE",
        (F.col("RANK") <= rules.senate_winners).alias("WINNER"),
    )


def partylist_rankings(
    wide_df: DataFrame,
    headers: DataFrame,
    source: str = "partylist_returns",
    rules: ElectionRules = DEFAULT_RULES,
) -> DataFrame:
    """Rank party lists by domestic votes, with seats from the rank tiers."""
    ranked = rank_by_total(
        _domestic_contest(wide_df, headers, source, rules),
        "CANDIDATE_NAME",
        "TOTAL_VOTES",
        "RANK",
        "VOTE_PERCENTAGE",
    )
    return ranked.select(
        "RANK",
        "CANDIDATE_NAME",
        "TOTAL_VOTES",
        "VOTE_PERCENTAGE",
        numeric.seats_for_rank("RANK", rules.seat_tiers).alias("SEATS"),
    )


def partylist_rankings_all_modes(
    wide_df: DataFrame,
    headers: DataFrame,
    source: str = "partylist_returns",
    rules: ElectionRules = DEFAULT_RULES,
) -> DataFrame:
    """Rank every party list over all rows (absentee modes and NULL regions too)."""
    sums = wide.labelled_sums(wide_df, headers, source, rules).select(
        names.strip_dots("header").alias("partylist"),
        F.coalesce(F.col("total"), F.lit(0)).cast("long").alias("total_votes"),
    )
    ranked = rank_by_total(sums, "partylist", "total_votes", "rank", "vote_percentage")
    seats = numeric.seats_for_rank("rank", rules.seat_tiers)
    return ranked.select(
        "partylist",
        "total_votes",
        "rank",
        "vote_percentage",
        seats.alias("seats"),
        (seats > 0).alias("qualified"),
    )


def wide_totals(
    wide_df: DataFrame, headers: DataFrame, source: str, rules: ElectionRules = DEFAULT_RULES
) -> DataFrame:
    """Total of every candidate column over all rows; NULL when a column is all NULL."""
    return wide.labelled_sums(wide_df, headers, source, rules).select(
        names.strip_dots("header").alias("Candidate_Name"),
        F.col("total").alias("wide_total"),
    )


def stack_candidate_totals(
    wide_df: DataFrame,
    headers: DataFrame,
    source: str = "senate_returns",
    rules: ElectionRules = DEFAULT_RULES,
) -> DataFrame:
    """Each column's header exactly as stored, with its total over all rows."""
    return wide.labelled_sums(wide_df, headers, source, rules).select(
        F.col("header").alias("candidate"), F.col("total").alias("total_votes")
    )


def top_candidates(
    wide_df: DataFrame,
    headers: DataFrame,
    k: int = 12,
    source: str = "senate_returns",
    rules: ElectionRules = DEFAULT_RULES,
) -> DataFrame:
    """The k candidates with the most votes over all rows, ranked 1..k."""
    totals = wide.labelled_sums(wide_df, headers, source, rules).where(
        F.col("total").isNotNull()
    )
    order = Window.orderBy(F.col("total_votes").desc(), F.col("candidate").asc())
    ranked = totals.select(
        names.strip_dots("header").alias("candidate"), F.col("total").alias("total_votes")
    ).withColumn("rank", F.row_number().over(order).cast("long"))
    return ranked.where(F.col("rank") <= k).select("rank", "candidate", "total_votes")


def senate_winners(rankings: DataFrame) -> DataFrame:
    """The winners of a senate ranking, with display name and party."""
    name, party = names.senate_name_party("CANDIDATE_NAME")
    return rankings.where(F.col("WINNER")).select(
        "RANK",
        name.alias("DISPLAY_NAME"),
        party.alias("PARTY"),
        "TOTAL_VOTES",
    )


def qualified_parties(rankings: DataFrame) -> DataFrame:
    """Party lists of a ranking that win at least one seat, with display names."""
    return rankings.where(F.col("SEATS") > 0).select(
        "RANK",
        names.display_name("CANDIDATE_NAME").alias("DISPLAY_NAME"),
        "TOTAL_VOTES",
        "SEATS",
    )


def seat_summary(rankings: DataFrame) -> DataFrame:
    """Lists on the ballot, lists that win seats, and seats given."""
    return rankings.agg(
        F.count(F.lit(1)).alias("parties"),
        F.count_if(F.col("SEATS") > 0).alias("qualified"),
        F.coalesce(F.sum("SEATS"), F.lit(0)).cast("long").alias("seats_total"),
    )


def senate_results_report(rankings: DataFrame) -> DataFrame:
    """The senate ranking as a results table with display labels."""
    name, party = names.senate_name_party("CANDIDATE_NAME")
    return rankings.select(
        "RANK",
        name.alias("DISPLAY_NAME"),
        party.alias("PARTY"),
        "TOTAL_VOTES",
        numeric.thousands_label("TOTAL_VOTES").alias("VOTES_LABEL"),
        "VOTE_PERCENTAGE",
        numeric.percent_label("VOTE_PERCENTAGE").alias("PCT_LABEL"),
        F.when(F.col("WINNER"), F.lit("Winner"))
        .otherwise(F.lit(numeric.EM_DASH))
        .alias("STATUS"),
    )


def partylist_results_report(rankings: DataFrame) -> DataFrame:
    """The party-list ranking as a results table with display labels."""
    return rankings.select(
        "RANK",
        names.display_name("CANDIDATE_NAME").alias("DISPLAY_NAME"),
        "TOTAL_VOTES",
        numeric.thousands_label("TOTAL_VOTES").alias("VOTES_LABEL"),
        "VOTE_PERCENTAGE",
        numeric.percent_label("VOTE_PERCENTAGE").alias("PCT_LABEL"),
        "SEATS",
        numeric.count_label("SEATS").alias("SEATS_LABEL"),
    )
