"""Region codes: validity, voting modes, display names and abbreviations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.config import ABSENTEE_MODES, REGION_ABBREVIATIONS, REGION_CODES


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_unknown_region(c: Column | str, codes: Sequence[str] = REGION_CODES) -> Column:
    """True for a non-NULL region that is not exactly one of the valid codes."""
    c = _col(c)
    return c.isNotNull() & ~c.isin(list(codes))


def is_domestic(c: Column | str, absentee: Sequence[str] = ABSENTEE_MODES) -> Column:
    """True for a non-NULL region that is not an absentee voting mode (NIR included)."""
    c = _col(c)
    return c.isNotNull() & ~c.isin(list(absentee))


def voting_mode(c: Column | str) -> Column:
    """'oav', 'lav', 'unknown' (NULL region) or 'domestic'."""
    c = _col(c)
    return (
        F.when(c.isNull(), F.lit("unknown"))
        .when(c == F.lit("OAV"), F.lit("oav"))
        .when(c == F.lit("LAV"), F.lit("lav"))
        .otherwise(F.lit("domestic"))
    )


VOTING_MODES: tuple[str, ...] = ("domestic", "oav", "lav", "unknown")


def abbreviation(c: Column | str) -> Column:
    """Short form of the two long region names, otherwise the code itself."""
    c = _col(c)
    expr = None
    for name, short in REGION_ABBREVIATIONS.items():
        cond = c == F.lit(name)
        expr = F.when(cond, F.lit(short)) if expr is None else expr.when(cond, F.lit(short))
    return expr.otherwise(c)


def region_names(lookup: DataFrame) -> DataFrame:
    """Code, boundary name and short name of every region in the lookup."""
    return lookup.select("region_code", "geo_name", "short_name")
