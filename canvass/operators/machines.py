"""Checks and comparisons of voting machines over the wide returns.

Rows of a wide table with one machine number are copies and count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.config import DEFAULT_RULES, ElectionRules
from canvass.functions.names import strip_dots
from canvass.operators import wide
from canvass.operators.columns import col
from canvass.operators.frames import union_all

_NEIGHBOURHOOD = ("region", "province", "municipality")


def _cell_sums(wide_df: DataFrame, rules: ElectionRules) -> DataFrame:
    """Voters, reported votes and the sum, maximum and blanks of each machine's vote cells.

    Columns are read in chunks; each chunk's copies collapse before they are added up.
    """
    measures = ["registeredVoters", "actualVoters", "obtainedVotes"]
    parts = [
        wide_df.select(
            "machineId", F.lit(number).alias("_chunk"), *measures,
            reduce(add, [F.coalesce(col(c), F.lit(0)) for c in part], F.lit(0).cast("long")).alias("_sum"),
            F.greatest(*[col(c) for c in part], F.lit(None).cast("long")).alias("_most"),
            reduce(add, [col(c).isNull().cast("long") for c in part]).alias("_blanks"),
        )
        for number, part in enumerate(wide.chunks(wide.vote_columns(wide_df, rules)))
    ]
    values = [*measures, "_sum", "_most", "_blanks"]
    once = union_all(parts).groupBy("machineId", "_chunk").agg(*[F.max(v).alias(v) for v in values])
    return once.groupBy("machineId").agg(
        *[F.max(m).alias(m) for m in measures],
        F.sum("_sum").alias("_sum"), F.max("_most").alias("_most"), F.sum("_blanks").alias("_blanks"),
    )


def returns_audit(
    senate: DataFrame, partylist: DataFrame, rules: ElectionRules = DEFAULT_RULES
) -> DataFrame:
    """Every machine's violated rules, within a table and between the two.

    ``sum``: the reported votes differ from the sum of the cells; ``excess``: a
    cell exceeds the voters who voted; ``single``: the other table lacks the
    machine; ``registered`` and ``actual``: the tables disagree on voters.
    """
    values = ["registeredVoters", "actualVoters", "obtainedVotes", "_sum", "_most", "_blanks"]
    sides = {
        name: _cell_sums(df, rules).select("machineId", F.struct(*values).alias(name))
        for name, df in (("senate_returns", senate), ("partylist_returns", partylist))
    }
    both = sides["senate_returns"].join(sides["partylist_returns"], "machineId", "full")

    def finding(source: str, rule: str, violated, expected, found):
        return F.when(
            violated,
            F.struct(
                F.lit(source).alias("SOURCE"), F.lit(rule).alias("RULE"), expected.alias("EXPECTED"),
                found.alias("FOUND"), F.col(f"{source}._blanks").alias("BLANKS"),
            ),
        )

    nothing = F.lit(None).cast("long")
    findings = []
    for source, other in (("senate_returns", "partylist_returns"), ("partylist_returns", "senate_returns")):
        own = {v: F.col(f"{source}.{v}") for v in values}
        findings += [
            finding(source, "sum", own["obtainedVotes"] != own["_sum"], own["obtainedVotes"], own["_sum"]),
            finding(source, "excess", own["_most"] > own["actualVoters"], own["actualVoters"], own["_most"]),
            finding(source, "single", F.col(source).isNotNull() & F.col(other).isNull(), nothing, nothing),
        ]
    for rule, measure in (("registered", "registeredVoters"), ("actual", "actualVoters")):
        expected, found = F.col(f"senate_returns.{measure}"), F.col(f"partylist_returns.{measure}")
        findings.append(finding("partylist_returns", rule, expected != found, expected, found))
    return both.select(F.col("machineId").alias("MACHINE_ID"), F.inline(F.array_compact(F.array(*findings))))


def machine_outliers(
    wide_df: DataFrame, headers: DataFrame, source: str, rules: ElectionRules = DEFAULT_RULES
) -> DataFrame:
    """How far each machine's vote shares lie from those of the other machines in its municipality.

    ``DISTANCE`` is 0 for equal shares and 1 for no common candidate;
    ``CANDIDATE`` departs most. Shares are compared as whole-number cross
    products, so ties are exact.
    """
    columns = wide.vote_columns(wide_df, rules)
    # At most one short label per vote column reaches the driver.
    labels = dict(wide.header_labels(headers, source, columns).collect())
    names = {c: labels.get(c, c).replace(".", "") for c in columns}
    machines = wide_df.select(
        "machineId", *_NEIGHBOURHOOD, *[F.coalesce(col(c), F.lit(0)).alias(c) for c in columns]
    ).dropDuplicates(["machineId"])
    places = machines.groupBy(*[F.col(p).alias(f"_{p}") for p in _NEIGHBOURHOOD]).agg(
        F.count(F.lit(1)).alias("_machines"), *[F.sum(col(c)).alias(f"_{c}") for c in columns]
    )
    same = [F.col(p).eqNullSafe(F.col(f"_{p}")) for p in _NEIGHBOURHOOD]
    own = reduce(add, [col(c) for c in columns])
    rest = reduce(add, [F.col(f"_{c}") for c in columns]) - own
    summed = machines.join(places, same).select("*", own.alias("_own"), rest.alias("_rest"))
    gaps = [
        F.abs(col(c) * F.col("_rest") - (F.col(f"_{c}") - col(c)) * F.col("_own")).alias(c)
        for c in sorted(columns, key=names.__getitem__)
    ]
    compared = summed.select("machineId", "_machines", "_own", "_rest", F.array(*gaps).alias("_gaps"))
    known = (F.col("_own") > 0) & (F.col("_rest") > 0)
    total = F.aggregate("_gaps", F.lit(0.0), lambda a, g: a + g)
    ordered = F.array(*[F.lit(n) for n in sorted(names.values())])
    return compared.select(
        F.col("machineId").alias("MACHINE_ID"),
        (F.col("_machines") - 1).alias("NEIGHBOURS"),
        F.when(known, total / (2.0 * F.col("_own") * F.col("_rest"))).alias("DISTANCE"),
        F.when(known, F.get(ordered, (F.array_position("_gaps", F.array_max("_gaps")) - 1).cast("int"))).alias("CANDIDATE"),
    )


_SUMS = "senator int, party_list int, n long, x double, y double, xx double, yy double, xy double, x_low double, x_high double, y_low double, y_high double"
#: Machines compared at a time inside a task.
_STEP = 128


def _pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over a partition's machines for every pair of a senate and a party-list column."""
    totals: np.ndarray | None = None
    for batch in batches:
        for start in range(0, len(batch), _STEP):
            part = batch.slice(start, _STEP)
            x, y = (
                np.array([[np.nan if v is None else v for v in row] for row in part.column(c).to_pylist()], dtype="float64")
                for c in ("x", "y")
            )
            has_x, has_y = ~np.isnan(x), ~np.isnan(y)
            x0, y0 = np.nan_to_num(x), np.nan_to_num(y)
            a, b = has_x.astype(float), has_y.astype(float)
            sums = np.stack([a.T @ b, x0.T @ b, a.T @ y0, (x0**2).T @ b, a.T @ (y0**2), x0.T @ y0])
            both = has_x[:, :, None] & has_y[:, None, :]
            ends = [
                edge(np.where(both, side, empty), axis=0)
                for side in (x0[:, :, None], y0[:, None, :])
                for edge, empty in ((np.min, np.inf), (np.max, -np.inf))
            ]
            new = np.concatenate([sums, np.stack(ends)])
            if totals is None:
                totals = new
            else:
                totals[:6] += new[:6]
                totals[[6, 8]] = np.minimum(totals[[6, 8]], new[[6, 8]])
                totals[[7, 9]] = np.maximum(totals[[7, 9]], new[[7, 9]])
    if totals is not None:
        senators, lists = np.indices(totals.shape[1:])
        columns = [senators.ravel().astype("int32"), lists.ravel().astype("int32"), totals[0].ravel().astype("int64")]
        columns += [t.ravel() for t in totals[1:]]
        yield pa.record_batch([pa.array(c) for c in columns], names=[c.split()[0] for c in _SUMS.split(", ")])


def ticket_affinity(
    senate: DataFrame, partylist: DataFrame, headers: DataFrame, rules: ElectionRules = DEFAULT_RULES
) -> DataFrame:
    """Correlation of every senate candidate's and party list's share of voters over all machines.

    Each partition adds up its machines for all pairs at once; only one row per
    pair and partition is shuffled. ``CORRELATION`` is NULL where fewer than two
    machines count or a share is the same on all of them.

    Both sides of the machines' join hold every vote cell, and lie by machine
    already. Size estimates take an array for a single cell, so the join is told
    to merge them; it would broadcast a whole table otherwise.
    """
    columns = [wide.vote_columns(df, rules) for df in (senate, partylist)]

    def machines(df: DataFrame, cells: str, names: list[str], *more: str) -> DataFrame:
        return df.select("machineId", *more, F.array(*[col(c) for c in names]).alias(cells)).dropDuplicates(["machineId"])

    def shares(cells: str):
        return F.transform(cells, lambda v: v / F.col("actualVoters"))

    both = (
        machines(senate, "_senate", columns[0], "actualVoters").where("actualVoters > 0")
        .join(machines(partylist, "_lists", columns[1]).hint("merge"), "machineId")
        .select(shares("_senate").alias("x"), shares("_lists").alias("y"))
    )
    names = [c.split()[0] for c in _SUMS.split(", ")]
    ends = {"x_low": F.min, "y_low": F.min, "x_high": F.max, "y_high": F.max}
    pairs = both.mapInArrow(_pair_sums, _SUMS).groupBy("senator", "party_list").agg(
        *[ends.get(n, F.sum)(n).alias(n) for n in names[2:]]
    )
    n = F.col("n")
    spread = F.sqrt(F.col("xx") - F.col("x") * F.col("x") / n) * F.sqrt(F.col("yy") - F.col("y") * F.col("y") / n)
    varied = (n > 1) & (F.col("x_low") < F.col("x_high")) & (F.col("y_low") < F.col("y_high"))
    found = pairs.select(
        "senator", "party_list", "n",
        F.when(varied, (F.col("xy") - F.col("x") * F.col("y") / n) / spread).alias("CORRELATION"),
    )
    # Every pair is listed, also where no machine counts for it; labels are as many as vote columns.
    labels = [dict(wide.header_labels(headers, s, c).collect()) for s, c in zip(("senate_returns", "partylist_returns"), columns, strict=True)]
    senators, lists = (F.array(*[F.lit(known.get(c, c)) for c in own]) for known, own in zip(labels, columns, strict=True))
    every = (
        senate.sparkSession.range(len(columns[0])).select(F.col("id").cast("int").alias("senator"))
        .select("senator", F.explode(F.sequence(F.lit(0), F.lit(len(columns[1]) - 1))).alias("party_list"))
    )
    return every.join(found, ["senator", "party_list"], "left").select(
        strip_dots(F.get(senators, "senator")).alias("SENATOR"), strip_dots(F.get(lists, "party_list")).alias("PARTY_LIST"),
        F.coalesce("n", F.lit(0).cast("long")).alias("MACHINES"), "CORRELATION",
    )
