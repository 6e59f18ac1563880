"""Candidate label handling.

Ballot labels look like ``7. DOE, J. JR. (ABC)``: a ballot number, the name
and, for senators, the party in brackets. Wide headers lose their dots while
long results keep them, so the two sides are compared by ``match_key``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that Python's str.split() and str.strip() treat as
# whitespace: ASCII controls, information separators, and Unicode spaces.
WHITESPACE = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# A ballot number: digits, optionally followed by dots ("7", "7.", "12..").
_BALLOT_NUMBER = r"^\p{Nd}+\.*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_dots(c: Column | str) -> Column:
    """Remove every '.' from the text."""
    return F.translate(_col(c), ".", "")


def match_key(c: Column | str) -> Column:
    """Key that matches a wide header with a long candidate name: no dots, upper case."""
    return F.upper(strip_dots(c))


def contest_label(c: Column | str) -> Column:
    """Label used by the ranking marts: the header without dots, upper-cased."""
    return F.upper(strip_dots(c))


def trim_space(c: Column | str) -> Column:
    """Trim any Unicode whitespace at both ends."""
    return F.regexp_replace(_col(c), rf"^{WHITESPACE}+|{WHITESPACE}+$", "")


def collapse_space(c: Column | str) -> Column:
    """Turn every whitespace run into one space and trim the ends."""
    return trim_space(F.regexp_replace(_col(c), rf"{WHITESPACE}+", " "))


def display_name(c: Column | str) -> Column:
    """Drop a leading ballot number.

    The text is trimmed. If the part before the first space, trailing dots
    removed, is all digits and more text follows, the result is that text
    with whitespace runs collapsed; otherwise the trimmed text is returned
    unchanged, so '22 1ABC' gives '1ABC' while '12' and '1.DOE' stay.
    """
    text = trim_space(c)
    space_at = F.instr(text, " ")
    first = F.substring_index(text, " ", 1)
    rest = F.substr(text, space_at + F.lit(1))
    numbered = (space_at > 0) & first.rlike(_BALLOT_NUMBER)
    return F.when(numbered, collapse_space(rest)).otherwise(text)


def split_party(c: Column | str) -> tuple[Column, Column]:
    """Split the party, a last pair of brackets that ends the text, off a display name.

    Returns (name, party). The party opens at the first '(' after any earlier
    ')'. Without such a pair, or with nothing in it, the text is the name and the
    party is ''.
    """
    text = _col(c)
    ended = trim_space(text)
    inside = F.substr(ended, F.lit(1), F.length(ended) - 1)
    last = F.substring_index(inside, ")", -1)
    opening = F.instr(last, "(")
    party = F.substr(last, opening + 1)
    name = F.substr(inside, F.lit(1), F.length(inside) - F.length(party) - 1)
    found = ended.endswith(")") & (opening > 0) & (F.length(party) > 0)
    return (
        F.when(found, collapse_space(name)).otherwise(text),
        F.when(found, trim_space(party)).otherwise(F.lit("")),
    )


def senate_name_party(c: Column | str) -> tuple[Column, Column]:
    """Display name and party of a senate label: number dropped, party split off."""
    return split_party(display_name(c))
