"""Operators on wide returns: one row per counting machine, one column per candidate.

Totals are summed before anything is unpivoted: one aggregation pass gives
one row of sums, which then becomes one row per candidate. Unpivoting first
would multiply the rows by the number of candidates only to sum them again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.config import DEFAULT_RULES, ElectionRules
from canvass.functions import regions
from canvass.functions.names import contest_label
from canvass.operators.columns import col, clean_header
from canvass.operators.frames import union_all

MODE_COLUMN = "VOTING_MODE"

# Columns handled per scan. Above 100 output fields Spark turns off both
# whole-stage code generation and the vectorized Parquet reader, so wide
# tables are summed and unpivoted in column chunks below that limit; each
# chunk scans only its own columns.
COLUMN_CHUNK = 90


def chunks(columns: Sequence[str], size: int = COLUMN_CHUNK) -> list[list[str]]:
    """Split columns into consecutive groups of at most ``size``."""
    return [list(columns[i : i + size]) for i in range(0, len(columns), size)] or [[]]


def metadata_columns(rules: ElectionRules = DEFAULT_RULES) -> set[str]:
    """Metadata names in raw and cleaned spelling, plus the voting-mode tag."""
    raw = set(rules.wide_metadata)
    return raw | {clean_header(c) for c in raw} | {MODE_COLUMN}


def vote_columns(df: DataFrame, rules: ElectionRules = DEFAULT_RULES) -> list[str]:
    """The candidate columns of a wide table: every column that is not metadata."""
    meta = metadata_columns(rules)
    return [c for c in df.columns if c not in meta]


def region_column(df: DataFrame) -> str:
    """The region column's name in raw, cleaned or long spelling."""
    for name in ("region", "REGION", "Region"):
        if name in df.columns:
            return name
    raise ValueError(f"no region column among {df.columns}")


def domestic_rows(df: DataFrame, rules: ElectionRules = DEFAULT_RULES) -> DataFrame:
    """Rows of a real region: region not NULL and not an absentee mode (NIR kept)."""
    return df.where(regions.is_domestic(region_column(df), rules.absentee_modes))


def tag_voting_mode(df: DataFrame) -> DataFrame:
    """Add VOTING_MODE: 'domestic', 'oav', 'lav', or 'unknown' for a NULL region."""
    return df.withColumn(MODE_COLUMN, regions.voting_mode(region_column(df)))


def split_voting_modes(df: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The OAV rows, the LAV rows and the domestic rows; NULL regions are in none."""
    tagged = tag_voting_mode(df)
    mode = F.col(MODE_COLUMN)
    return (
        tagged.where(mode == "oav").drop(MODE_COLUMN),
        tagged.where(mode == "lav").drop(MODE_COLUMN),
        tagged.where(mode == "domestic").drop(MODE_COLUMN),
    )


def header_labels(headers: DataFrame, source: str, columns: Sequence[str]) -> DataFrame:
    """(column_name, header) of one wide source, broadcast for joining.

    Restricting to the table's own vote columns bounds the rows by the
    table's width, and (source, column_name) is unique, so the broadcast
    side cannot grow with the data.
    """
    return F.broadcast(
        headers.where(
            (F.col("source") == F.lit(source)) & F.col("column_name").isin(list(columns))
        ).select("column_name", "header")
    )


def column_sums(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: (column_name, total), the sum of its non-NULL cells.

    A column with no non-NULL cell has a NULL total.
    """
    parts = []
    for part in chunks(columns):
        sums = df.agg(*[F.sum(col(c)).alias(c) for c in part])
        parts.append(sums.unpivot([], [col(c) for c in part], "column_name", "total"))
    return union_all(parts)


def labelled_sums(
    df: DataFrame, headers: DataFrame, source: str, rules: ElectionRules = DEFAULT_RULES
) -> DataFrame:
    """(column_name, header, total) for every vote column of a wide table."""
    columns = vote_columns(df, rules)
    sums = column_sums(df, columns)
    labels = header_labels(headers, source, columns)
    return sums.join(labels, "column_name", "left").select(
        "column_name",
        F.coalesce(F.col("header"), F.col("column_name")).alias("header"),
        "total",
    )


def grouped_column_sums(
    df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """(key, column_name, total) per key value and column; NULL key rows kept apart."""
    parts = []
    for part in chunks(columns):
        sums = df.groupBy(col(key).alias(key)).agg(*[F.sum(col(c)).alias(c) for c in part])
        parts.append(sums.unpivot([col(key)], [col(c) for c in part], "column_name", "total"))
    return union_all(parts)


def unpivot_votes(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    name_col: str = "column_name",
    value_col: str = "VOTES",
) -> DataFrame:
    """One row per input row and vote column with a non-NULL cell."""
    parts = [
        df.unpivot([col(key)], [col(c) for c in part], name_col, value_col)
        for part in chunks(columns)
    ]
    return union_all(parts).where(F.col(value_col).isNotNull())


def least_of(columns: Sequence[Column]) -> Column:
    """Smallest non-NULL value among the columns (NULL if all are NULL)."""
    if not columns:
        return F.lit(None).cast("long")
    if len(columns) == 1:
        return columns[0]
    return F.least(*columns)


def votes_long(
    wide_df: DataFrame,
    headers: DataFrame,
    source: str,
    rules: ElectionRules = DEFAULT_RULES,
) -> DataFrame:
    """(MACHINE_ID, CANDIDATE_NAME, VOTES): one row per domestic row and non-NULL cell.

    CANDIDATE_NAME is the column's header without dots, upper-cased. It is made once
    for each column, before the labels meet the cells.
    """
    machine = "machineId" if "machineId" in wide_df.columns else "MACHINE_ID"
    columns = vote_columns(wide_df, rules)
    cells = unpivot_votes(domestic_rows(wide_df, rules), machine, columns)
    labels = header_labels(headers, source, columns).select("column_name", contest_label("header").alias("_label"))
    return cells.join(labels, "column_name", "left").select(
        col(machine).alias("MACHINE_ID"),
        F.coalesce(F.col("_label"), contest_label("column_name")).alias("CANDIDATE_NAME"),
        F.col("VOTES"),
    )
