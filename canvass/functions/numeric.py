"""Exact percentages, seat tiers and display labels.

Percentages are rounded half up from the exact integer ratio, so Spark,
SQL engines and reruns agree to the last digit: 100 * a / b to p places is
floor((2 * 100 * 10^p * a + b) / (2 * b)) / 10^p, computed in decimals
and returned as a double.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

EM_DASH = "—"


def _col(c: Column | str | int) -> Column:
    """A column by name, a Column as is, or a literal number."""
    if isinstance(c, str):
        return F.col(c)
    return c if isinstance(c, Column) else F.lit(c)


def _half_up(part: Column, whole: Column, scale: int) -> Column:
    """``scale * part / whole`` rounded half up to a whole number, exactly; ``whole`` is not 0.

    The floor of (2 * scale * part + whole) / (2 * whole), in decimals of 38 digits.
    """
    sign = F.when(whole < 0, F.lit(-1)).otherwise(F.lit(1))
    part, whole = (c.cast("decimal(20,0)") * sign.cast("decimal(1,0)") for c in (part, whole))
    above = (part * F.lit(2 * scale).cast("decimal(12,0)") + whole).cast("decimal(38,0)")
    below = (whole * F.lit(2).cast("decimal(1,0)")).cast("decimal(38,0)")
    return F.call_function("div", above - F.pmod(above, below), below)


def percent(part: Column | str, whole: Column | str, places: int = 2) -> Column:
    """100 * part / whole rounded half up to ``places``; NULL when whole is 0 or NULL."""
    return percent_units(part, whole, places).cast("double") / F.lit(float(10**places))


def percent_or_zero(part: Column | str, whole: Column | str, places: int = 2) -> Column:
    """Like ``percent`` but 0.0 when the whole is 0 (used for shares of a candidate)."""
    return F.coalesce(percent(part, whole, places), F.lit(0.0))


def seats_for_rank(rank: Column | str, tiers: Sequence[tuple[int, int]]) -> Column:
    """Seats won at a rank, from (last rank, seats) tiers in ascending rank order."""
    rank = _col(rank)
    expr = None
    for last_rank, seats in tiers:
        cond = rank <= F.lit(last_rank)
        expr = F.when(cond, F.lit(seats)) if expr is None else expr.when(cond, F.lit(seats))
    if expr is None:
        return F.lit(0).cast("int")
    return expr.otherwise(F.lit(0)).cast("int")


def thousands_label(c: Column | str) -> Column:
    """Whole number with ',' between groups of three digits: 1234567 -> '1,234,567'."""
    return F.format_number(_col(c), 0)


def percent_label(c: Column | str) -> Column:
    """Percentage with two decimals and a '%' sign; NULL stays NULL."""
    c = _col(c)
    return F.when(c.isNotNull(), F.format_string("%.2f%%", c))


def count_label(c: Column | str) -> Column:
    """Positive counts as digits, anything else as an em dash."""
    c = _col(c)
    return F.when(c > 0, c.cast("string")).otherwise(F.lit(EM_DASH))


def percent_units(part: Column | str, whole: Column | str, places: int = 2) -> Column:
    """The rounded percentage in units of 10^-places, as a long (NULL when whole is 0).

    Summing these integers is exact and independent of summation order.
    """
    part, whole = _col(part), _col(whole)
    return F.when(whole != 0, _half_up(part, whole, 100 * 10**places))


def millions_label(c: Column | str, places: int = 2) -> Column:
    """Votes in millions with ``places`` decimals and an 'M': 12345678 -> '12.35M'.

    The value is rounded half up from the exact count before formatting.
    """
    c = _col(c).cast("long")
    scale = 10**places
    units = _half_up(c, F.lit(1_000_000), scale)
    return F.when(
        c.isNotNull(), F.format_string(f"%.{places}fM", units.cast("double") / F.lit(float(scale)))
    )
