"""Column-name handling for headers that carry data.

Wide headers hold dots, commas, brackets and non-ASCII letters, so every
reference to a column by name goes through ``quoted``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.config import CLEAN_HEADERS


def quoted(name: str) -> str:
    """Backtick-quote a column name so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """A column reference by literal name (dots and spaces allowed)."""
    return F.col(quoted(name))


def rename_all(df: DataFrame, rename: Callable[[str], str]) -> DataFrame:
    """Rename every column; fail if two columns end up with one name."""
    names = [rename(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} both become {new!r}")
        seen[new] = old
    return df.toDF(*names)


def without_dots(name: str) -> str:
    """The name with every '.' removed."""
    return name.replace(".", "")


def clean_header(name: str) -> str:
    """The cleaned spelling declared for a metadata column; other names in upper case."""
    return CLEAN_HEADERS.get(name, name.upper())


def strip_header_dots(df: DataFrame) -> DataFrame:
    """Remove every '.' from every column name."""
    return rename_all(df, without_dots)


def headers_snake_upper(df: DataFrame) -> DataFrame:
    """Give every column its cleaned spelling."""
    return rename_all(df, clean_header)


def headers_upper(df: DataFrame) -> DataFrame:
    """Upper-case every column name, inserting nothing."""
    return rename_all(df, str.upper)


def select_existing(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select columns by literal name."""
    return df.select(*[col(n) for n in names])
