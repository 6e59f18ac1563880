"""Validation rules and data-quality checks.

A comparison with NULL is never a violation, so NULL cells pass every rule.
All rules of a gate are counted in one aggregation pass over the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canvass.config import DEFAULT_RULES, ElectionRules
from canvass.functions import regions
from canvass.operators import results, wide
from canvass.operators.columns import col
from canvass.operators.frames import side_by_side, union_all


class ValidationError(ValueError):
    """Raised by a gate when a rule is violated; carries the rule and its count."""

    def __init__(self, rule: str, violations: int):
        super().__init__(f"validation rule {rule!r} failed on {violations} rows")
        self.rule = rule
        self.violations = violations


def bigint_columns(df: DataFrame) -> list[str]:
    """Names of the 64-bit integer columns."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.LongType)]


def any_negative(columns: Sequence[str]) -> Column:
    """True when some listed column is below 0; NULL cells are skipped."""
    return wide.least_of([col(c) for c in columns]) < 0


def negative_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows holding a negative value in any listed (by default any BIGINT) column."""
    columns = bigint_columns(df) if columns is None else list(columns)
    if not columns:
        return df.limit(0)
    return df.where(any_negative(columns))


def negative_row_count(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: negative_rows, the number of rows with a negative listed column."""
    if not columns:
        return df.agg(F.lit(0).cast("long").alias("negative_rows"))
    return df.agg(F.count_if(any_negative(columns)).cast("long").alias("negative_rows"))


def _first_present(df: DataFrame, *names: str) -> str | None:
    for name in names:
        if name in df.columns:
            return name
    return None


def turnout_rule(df: DataFrame) -> Column:
    """Wide rows: actual voters above registered; long rows: votes above voters.

    Raw and cleaned column spellings are both accepted.
    """
    voters = _first_present(df, "Total_Voters", "TOTAL_VOTERS")
    if voters:
        votes = _first_present(df, "Votes", "VOTES")
        return col(votes) > col(voters)
    actual = _first_present(df, "actualVoters", "ACTUAL_VOTERS")
    registered = _first_present(df, "registeredVoters", "REGISTERED_VOTERS")
    return col(actual) > col(registered)


def turnout_violations(df: DataFrame) -> DataFrame:
    """Wide rows reporting more voters who voted than registered voters."""
    return df.where(F.col("actualVoters") > F.col("registeredVoters")).select(
        "machineId", "region", "registeredVoters", "actualVoters"
    )


def votes_exceed_voters(df: DataFrame, rules: ElectionRules = DEFAULT_RULES) -> DataFrame:
    """National-contest long rows where a candidate's votes exceed the machine's voters."""
    national = results.national_contests(df, rules)
    return national.where(F.col("Votes") > F.col("Total_Voters")).select(
        "Precinct_Code", "Candidate_Name", "Position", "Scraped_At", "Votes", "Total_Voters"
    )


GATE_RULES: tuple[str, ...] = ("negative", "turnout", "region")


def gate_counts(df: DataFrame, rules: ElectionRules = DEFAULT_RULES) -> DataFrame:
    """One row: violations of each gate rule, and the number of rows checked.

    negative: some BIGINT cell below 0; turnout: see ``turnout_rule``;
    region: a non-NULL region that is not a valid code. One pass.
    """
    region = wide.region_column(df)
    return df.agg(
        F.count_if(any_negative(bigint_columns(df))).cast("long").alias("negative"),
        F.count_if(turnout_rule(df)).cast("long").alias("turnout"),
        F.count_if(regions.is_unknown_region(region, rules.region_codes))
        .cast("long")
        .alias("region"),
        F.count(F.lit(1)).alias("rows"),
    )


def gate_report(df: DataFrame, rules: ElectionRules = DEFAULT_RULES) -> DataFrame:
    """(rule, rule_order, violations) for the three gate rules, in gate order."""
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(rule).alias("rule"),
                    F.lit(order).cast("int").alias("rule_order"),
                    F.col(rule).alias("violations"),
                )
                for order, rule in enumerate(GATE_RULES, start=1)
            ]
        )
    )
    return gate_counts(df, rules).select(rows)


def check_gate(df: DataFrame, rules: ElectionRules = DEFAULT_RULES) -> int:
    """Run the gate; raise ``ValidationError`` for the first violated rule.

    Returns the number of rows checked. Only single numbers reach the driver.
    Wide tables are first looked through in column chunks, which Spark reads
    and compares much faster; rows are counted over all columns together only
    when a chunk holds a negative cell.
    """
    first, *others = wide.chunks(bigint_columns(df))
    if others:
        chunks = [df.agg(F.count_if(any_negative(c)).alias(f"_negative{i}")) for i, c in enumerate([first, *others])]
        narrow = [c for c in df.columns if c not in set(wide.vote_columns(df, rules))]
        counts = gate_counts(df.select(*[col(c) for c in narrow]), rules).first()
        if not any(side_by_side(*chunks).first()) and not any(counts[rule] for rule in GATE_RULES):
            return counts["rows"]
    counts = gate_counts(df, rules).first()
    for rule in GATE_RULES:
        if counts[rule]:
            raise ValidationError(rule, counts[rule])
    return counts["rows"]


def enforce_gate(report: DataFrame) -> dict[str, int]:
    """Raise ``ValidationError`` for the first rule, in order, with violations."""
    counts = {r["rule"]: r["violations"] for r in report.collect()}
    for rule in GATE_RULES:
        if counts.get(rule, 0):
            raise ValidationError(rule, counts[rule])
    return counts


def unknown_regions(df: DataFrame, rules: ElectionRules = DEFAULT_RULES) -> DataFrame:
    """Region values that are not valid codes, with the number of rows of each."""
    region = wide.region_column(df)
    return (
        df.where(regions.is_unknown_region(region, rules.region_codes))
        .groupBy(F.col(region).alias("region"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def valid_codes(spark: SparkSession, rules: ElectionRules = DEFAULT_RULES) -> DataFrame:
    """The valid region codes as a one-column table (a fixed, small list)."""
    return spark.createDataFrame([(c,) for c in rules.region_codes], "missing_region string")


def missing_regions(df: DataFrame, rules: ElectionRules = DEFAULT_RULES) -> DataFrame:
    """Valid codes that no row carries.

    The observed side is the distinct valid codes present, at most one row
    per code, so it is broadcast with a proven bound.
    """
    region = wide.region_column(df)
    present = (
        df.where(F.col(region).isin(list(rules.region_codes)))
        .select(F.col(region).alias("missing_region"))
        .distinct()
    )
    codes = valid_codes(df.sparkSession, rules)
    return codes.join(F.broadcast(present), "missing_region", "left_anti")


def inconsistent_totals(df: DataFrame, rules: ElectionRules = DEFAULT_RULES) -> DataFrame:
    """(Precinct_Code, Position) groups whose non-NULL Total_Votes are not constant."""
    national = results.national_contests(df, rules)
    groups = national.groupBy("Precinct_Code", "Position").agg(
        F.min("Total_Votes").alias("min_total_votes"),
        F.max("Total_Votes").alias("max_total_votes"),
        F.count(F.lit(1)).alias("row_count"),
    )
    return groups.where(F.col("min_total_votes") != F.col("max_total_votes"))


def duplicate_keys(df: DataFrame, rules: ElectionRules = DEFAULT_RULES) -> DataFrame:
    """National (Precinct_Code, Candidate_Name) keys with more than one row, and row_count."""
    national = results.national_contests(df, rules)
    return (
        national.groupBy(*results.RESULT_KEY)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def duplicate_groups(df: DataFrame, rules: ElectionRules = DEFAULT_RULES) -> DataFrame:
    """Repeated national keys with their row count and distinct scrape times.

    Rows are first reduced to (key, scrape time, rows), so each group's list
    holds distinct times only, however often a time repeats.
    """
    national = results.national_contests(df, rules)
    per_time = national.groupBy(*results.RESULT_KEY, "Scraped_At").agg(
        F.count(F.lit(1)).alias("n")
    )
    groups = per_time.groupBy(*results.RESULT_KEY).agg(
        F.sum("n").alias("row_count"),
        F.sort_array(F.collect_list("Scraped_At")).alias("scraped_at_values"),
    )
    return groups.where(F.col("row_count") > 1).select(
        "Precinct_Code", "Candidate_Name", "row_count", "scraped_at_values"
    )


def violation_samples(
    violations: DataFrame, order: Sequence[Column], k: int = 5, total_name: str = "total"
) -> DataFrame:
    """The first k violations in ``order``, each with the number of all violations.

    The top k comes from a distributed top-k; the count is a one-row
    aggregate; they meet in a window over at most k + 1 rows. Adds
    ``sample_rank`` (1..k) and ``total_name``.
    """
    top = violations.orderBy(*order).limit(k).withColumn("_sample", F.lit(True))
    total = violations.agg(F.count(F.lit(1)).alias(total_name))
    both = top.unionByName(total, allowMissingColumns=True)
    everything = Window.partitionBy()
    samples = both.withColumn(total_name, F.max(total_name).over(everything)).where(
        F.col("_sample")
    )
    return samples.withColumn(
        "sample_rank", F.row_number().over(Window.orderBy(*order)).cast("int")
    ).drop("_sample")


def duplicate_samples(
    df: DataFrame, k: int = 5, rules: ElectionRules = DEFAULT_RULES
) -> DataFrame:
    """The k most repeated national keys, with the number of all repeated keys."""
    order = [
        F.col("row_count").desc(),
        F.col("Precinct_Code").asc(),
        F.col("Candidate_Name").asc(),
    ]
    samples = violation_samples(duplicate_keys(df, rules), order, k, "total_groups")
    return samples.select(
        "sample_rank", "total_groups", "Precinct_Code", "Candidate_Name", "row_count"
    )


def null_counts(table: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """(table_name, column_name, null_count, passed) for each required column."""
    counts = table.agg(
        *[F.count_if(col(c).isNull()).cast("long").alias(f"_n{i}") for i, c in enumerate(columns)]
    )
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(table_name).alias("table_name"),
                    F.lit(c).alias("column_name"),
                    F.col(f"_n{i}").alias("null_count"),
                )
                for i, c in enumerate(columns)
            ]
        )
    )
    return counts.select(rows).withColumn("passed", F.col("null_count") == 0)


def repeated_values(table: DataFrame, column: str) -> DataFrame:
    """(value, n) for each non-NULL value of the column held by more than one row."""
    return (
        table.where(col(column).isNotNull())
        .groupBy(col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def repeated_keys(columns: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """(table_name, column_name, value, n) for repeated non-NULL values of columns that identify rows.

    Each column is given as its table's name, the table and the column's name,
    and is checked on its own.
    """
    return union_all(
        [
            repeated_values(table, column).select(
                F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "value", "n"
            )
            for name, table, column in columns
        ]
    )


def orphans(
    child: DataFrame, child_column: str, parent: DataFrame, parent_column: str, child_name: str
) -> DataFrame:
    """(fact_table, column_name, value, rows) for non-NULL child keys missing in the parent."""
    keys = (
        child.where(col(child_column).isNotNull())
        .groupBy(col(child_column).alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    parents = parent.select(col(parent_column).alias("value"))
    missing = keys.join(parents, "value", "left_anti")
    return missing.select(
        F.lit(child_name).alias("fact_table"),
        F.lit(child_column).alias("column_name"),
        "value",
        "rows",
    )
