"""Operators on the long scraped results: contest filter and latest-scrape dedup.

The same (Precinct_Code, Candidate_Name) can be scraped many times, and one
machine may hold a large share of all rows. A scrape reads a precinct's whole
page, so its candidates are noted as a set, and the newest set of a precinct
tells which rows stay and which are outdated; neither are moved. Only rows that
it leaves open are compared with each other. Among them the first row of a window
is kept; since only that row is asked for, every task drops all but its own best
row of a key before the shuffle, and a hot key never gathers in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canvass.config import DEFAULT_RULES, ElectionRules
from canvass.operators.frames import side_by_side

RESULT_KEY: tuple[str, str] = ("Precinct_Code", "Candidate_Name")
UNRELIABLE_IDS: tuple[str, str] = ("Contest_ID", "Candidate_ID")


def national_contests(df: DataFrame, rules: ElectionRules = DEFAULT_RULES) -> DataFrame:
    """Rows of the two national contests; the filter reaches the Parquet scan."""
    position = "POSITION" if "POSITION" in df.columns else "Position"
    return df.where(F.col(position).isin(list(rules.national_contests)))


def scrape_preference(df: DataFrame) -> list[Column]:
    """Sort order that puts the preferred scrape of a key first.

    Greatest Scraped_At (text order), then greatest Votes, then greatest
    Total_Votes, then the smallest Source with NULL last.
    """
    names = {c.upper(): F.col(c) for c in df.columns}
    latest = [names[c].desc_nulls_last() for c in ("SCRAPED_AT", "VOTES", "TOTAL_VOTES")]
    return [*latest, names["SOURCE"].asc_nulls_last()]


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of every ``key`` in ``order``.

    Whole rows are sorted and shuffled only for values of the first key column
    that hold some key more than once. These are found by hashes, two longs a
    row; keys whose hashes collide only send more rows through the comparison.
    At most one number per precinct is broadcast.
    """
    place = F.xxhash64(key[0])
    repeated = (
        df.groupBy(place.alias("_repeated"), F.hash(*key).alias("_rest"))
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where("_rows > 1")
        .select("_repeated")
        .distinct()
    )
    same = place == F.col("_repeated")
    best = Window.partitionBy(*key).orderBy(*order)
    rivals = df.join(F.broadcast(repeated), same, "left_semi")
    chosen = rivals.withColumn("_place", F.row_number().over(best)).where("_place = 1").drop("_place")
    return df.join(F.broadcast(repeated), same, "left_anti").unionByName(chosen)


#: Words of 64 bits in a set of names; rows of names beyond them are always compared.
SET_WORDS = 6


def _with_bits(df: DataFrame, name: str) -> DataFrame:
    """``df`` with a bit of its own for each of the most frequent names, spread over the words."""
    names = df.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("_name")).count()
    number = F.row_number().over(Window.orderBy("_name")) - 1
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), number % 64)
    words = [F.when(F.shiftright(number, 6) == i, bit).otherwise(0).alias(f"_bit{i}") for i in range(SET_WORDS)]
    frequent = names.orderBy(F.desc("count"), "_name").limit(64 * SET_WORDS).select("_name", *words)
    return df.join(F.broadcast(frequent), F.col(name) == F.col("_name"), "left")


def newest_per_key(df: DataFrame, key: tuple[str, str], newest: str, order: Sequence[Column]) -> DataFrame:
    """The first row of every ``key`` in an ``order`` that begins with the greatest ``newest``, NULL last.

    The names (second key column) that a place (first one) has at its newest time
    are a set of bits. If it counts as many names as rows, these rows stay; older
    rows of a name in the set go. Only the other rows are compared. At most one set
    per place is broadcast, and none for places seen once without repeats.
    """
    place, name = key
    rows = _with_bits(df, name)
    bits, sets = ([f"{kind}{i}" for i in range(SET_WORDS)] for kind in ("_bit", "_set"))
    seen = (
        rows.where("_name IS NOT NULL")
        .groupBy(F.col(place).alias("_place"), F.col(newest).alias("_newest"))
        .agg(F.count(F.lit(1)).alias("_rows"), *[F.bit_or(b).alias(s) for b, s in zip(bits, sets)])
    )
    different = reduce(add, [F.bit_count(s) for s in sets])
    last = (
        seen.groupBy("_place")
        .agg(F.max(F.struct("_newest", "_rows", *sets)).alias("_last"), F.count(F.lit(1)).alias("_times"))
        .select("_place", "_times", "_last.*")
        .select("_place", "_newest", *sets, "_times", (F.col("_rows") == different).alias("_whole"))
        .where("_times > 1 OR NOT _whole")
        .drop("_times")
    )
    placed = rows.join(F.broadcast(last), F.col(place).eqNullSafe(F.col("_place")), "left")
    in_last = reduce(or_, [F.col(b).bitwiseAND(F.col(s)) != 0 for b, s in zip(bits, sets)])
    fate = (
        F.when(F.col("_name").isNull(), "compare")
        .when(F.col("_whole").isNull(), "keep")
        .when(F.col(newest).eqNullSafe(F.col("_newest")), F.when(F.col("_whole"), "keep").otherwise("compare"))
        .when(~in_last, "compare")
    )
    best = Window.partitionBy(*key).orderBy(*order)
    compared = placed.where(fate == "compare").select(*df.columns)
    chosen = compared.withColumn("_first", F.row_number().over(best)).where("_first = 1").drop("_first")
    return placed.where(fate == "keep").select(*df.columns).unionByName(chosen)


def latest_scrape(
    df: DataFrame, key: Sequence[str] | None = None, keep: Sequence[str] | None = None
) -> DataFrame:
    """Keep one row per key: the preferred (latest) scrape.

    Ties left after the preference are broken by the remaining columns in
    table order, greatest first, so the result is the same on every run and
    every partitioning. With ``keep``, only the key and those columns are
    returned; columns after the last kept one could only choose between rows
    whose returned values are equal, and are not read.
    """
    upper = {c.upper(): c for c in df.columns}
    if key is None:
        key = (upper["PRECINCT_CODE"], upper["CANDIDATE_NAME"])
    ranked = {upper[c] for c in ("SCRAPED_AT", "VOTES", "TOTAL_VOTES")}
    rest = [c for c in df.columns if c not in key and c not in ranked]
    outputs = list(df.columns)
    if keep is not None:
        outputs = [c for c in df.columns if c in key or c in keep]
        kept_rest = [i for i, c in enumerate(rest) if c in keep]
        rest = rest[: kept_rest[-1] + 1] if kept_rest else []
    order = [*scrape_preference(df), *[F.col(c).desc_nulls_last() for c in rest]]
    if len(key) == 2:
        return newest_per_key(df, tuple(key), upper["SCRAPED_AT"], order).select(*outputs)
    return first_per_key(df, key, order).select(*outputs)


def drop_unreliable_ids(df: DataFrame) -> DataFrame:
    """Drop Contest_ID and Candidate_ID, which are always 0."""
    return df.drop(*[c for c in df.columns if c.upper() in {u.upper() for u in UNRELIABLE_IDS}])


def dedup_counts(df: DataFrame, rules: ElectionRules = DEFAULT_RULES) -> DataFrame:
    """Rows of the national contests before deduplication, keys kept, rows removed."""
    national = national_contests(df, rules)
    before = national.agg(F.count(F.lit(1)).alias("rows_before"))
    kept = (
        national.select(*RESULT_KEY)
        .distinct()
        .agg(F.count(F.lit(1)).alias("rows_kept"))
    )
    both = side_by_side(before, kept)
    return both.select(
        "rows_before",
        "rows_kept",
        (F.col("rows_before") - F.col("rows_kept")).alias("rows_removed"),
    )
