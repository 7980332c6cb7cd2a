"""Text expressions: whitespace, blank-run splitting and key cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Whitespace characters stripped from line ends: blank, tab, LF, CR, VT, FF,
# the four ASCII separators, NEL and no-break space.
WHITESPACE = " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing whitespace of any kind (CR included).

    Spark's ``trim`` removes blanks only; files carry CR and tabs too. A
    ``btrim`` over an explicit set is linear, unlike a regular expression
    anchored at the end, which rescans every blank run of padded lines.
    """
    return F.btrim(col, F.lit(WHITESPACE))


def collapse_ws(col: Column) -> Column:
    """Collapse runs of whitespace to one blank and strip the ends."""
    return strip_ws(F.regexp_replace(col, r"\s+", " "))


def split_blank_runs(col: Column) -> Column:
    """Split a stripped line on runs of two or more blanks."""
    return F.split(col, r"\s{2,}")


def leading_ws_count(col: Column) -> Column:
    """Number of leading whitespace characters of a line."""
    return F.length(col) - F.length(F.ltrim(col, F.lit(WHITESPACE)))


def blank_to_null(col: Column) -> Column:
    return F.when(strip_ws(col) == "", F.lit(None)).otherwise(col)


def collapse_commas(col: Column) -> Column:
    """Replace every run of commas by one comma."""
    return F.regexp_replace(col, ",{2,}", ",")


def normalised_key(col: Column) -> Column:
    """A text join key compared loosely: lower-cased, '^' removed, NULL as ''."""
    return F.coalesce(F.regexp_replace(F.lower(col), r"\^", ""), F.lit(""))


def sort_code_digits(col: Column) -> Column:
    """A bank sort code with its separators (dashes, blanks) removed."""
    return F.regexp_replace(col, r"[-\s]", "")


def digits_to_long(col: Column) -> Column:
    """A reference cast to a number only when it is all digits, else NULL."""
    return F.when(col.rlike(r"^[0-9]+$"), col.try_cast("bigint"))


def arn_bin(col: Column) -> Column:
    """Characters 2 to 7 of an acquirer reference number (the acquirer's BIN)."""
    return F.substring(col, 2, 6)
