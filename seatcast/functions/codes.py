"""String expressions over codes, distances and route keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number after commas are removed: optional sign, digits with an
# optional fraction, optional exponent.  Words such as NaN or Infinity are not numbers.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Unicode white space and separators (tabs, no-break and ideographic spaces).
BLANK_RUN = r"\p{IsWhite_Space}+"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_blank(col: Column | str) -> Column:
    """True for null, empty or white-space-only text."""
    c = _c(col)
    return c.isNull() | c.rlike(r"^\p{IsWhite_Space}*\z")


def clean_miles(col: Column | str) -> Column:
    """'1,811' -> 1811.0; null when null, empty or not a number after trimming."""
    text = F.regexp_replace(F.regexp_replace(_c(col), ",", ""), r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "")
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def directed_route(orig: Column | str, dest: Column | str) -> Column:
    return F.concat(_c(orig), _c(dest))


def undirected_route(orig: Column | str, dest: Column | str) -> Column:
    """The two codes in ascending (code point) order, joined without a separator."""
    o, d = _c(orig), _c(dest)
    return F.concat(F.least(o, d), F.greatest(o, d))


def normalize_request(col: Column | str) -> Column:
    """Collapse white-space runs to one space, trim the ends and upper-case."""
    collapsed = F.regexp_replace(_c(col), BLANK_RUN, " ")
    return F.upper(F.regexp_replace(collapsed, r"^ | $", ""))


def pad_array(arr: Column | str, length: int | Column, fill: float | int) -> Column:
    """Right-pad an array to ``length`` with ``fill``; longer arrays are kept whole."""
    a = _c(arr)
    n = length if isinstance(length, Column) else F.lit(length)
    missing = F.greatest(n - F.size(a), F.lit(0))
    return F.concat(a, F.array_repeat(F.lit(fill), missing))
