"""Quarter arithmetic as native Column expressions.

A quarter is labelled ``'Qn YYYY'`` and ordered by its ordinal
``qidx = year * 4 + n``.  Every helper here returns a ``Column`` so that it
stays inside whole-stage code generation; nothing is evaluated in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A well-formed label: 'Q', a quarter number 1-4, one space, a four-digit year.
LABEL_PATTERN = r"^Q[1-4] [0-9]{4}\z"

# Days per quarter number 1-4, leap years ignored.
QUARTER_DAYS = (90, 91, 92, 92)

# Base date of the numeric time position, and the divisor applied to seconds.
TIME_BASE_DATE = "2003-01-01"
TIME_DIVISOR = 100_000.0

# Regime breakpoints: the collapse starts in Q4 2019 and recovery in Q3 2021.
COLLAPSE_START = 2019 * 4 + 4
RECOVERY_START = 2021 * 4 + 3


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_valid_label(label: Column | str) -> Column:
    """True when the label has the form 'Qn YYYY' with n in 1-4 (null gives false)."""
    return F.coalesce(_c(label).rlike(LABEL_PATTERN), F.lit(False))


def label_year(label: Column | str) -> Column:
    return F.substring(_c(label), 4, 4).cast("int")


def label_quarter(label: Column | str) -> Column:
    return F.substring(_c(label), 2, 1).cast("int")


def qidx_of(year: Column | str, quarter: Column | str) -> Column:
    return (_c(year) * 4 + _c(quarter)).cast("int")


def label_qidx(label: Column | str) -> Column:
    """Ordinal of a valid label; only apply to rows that passed ``is_valid_label``."""
    return qidx_of(label_year(label), label_quarter(label))


def qidx_year(qidx: Column | str) -> Column:
    return F.floor((_c(qidx) - 1) / 4).cast("int")


def qidx_quarter(qidx: Column | str) -> Column:
    return (F.pmod(_c(qidx) - 1, F.lit(4)) + 1).cast("int")


def qidx_label(qidx: Column | str) -> Column:
    """Format an ordinal back to 'Qn YYYY'."""
    return F.format_string("Q%d %d", qidx_quarter(qidx), qidx_year(qidx))


def shift_label(qidx: Column | str, k: int | Column) -> Column:
    """Label of the quarter k steps after ``qidx``, with year carry."""
    step = k if isinstance(k, Column) else F.lit(k)
    return qidx_label(_c(qidx) + step)


def quarter_days(quarter: Column | str) -> Column:
    return F.element_at(F.array(*[F.lit(d) for d in QUARTER_DAYS]), _c(quarter)).cast("int")


def first_day(year: Column | str, quarter: Column | str) -> Column:
    return F.make_date(_c(year), _c(quarter) * 3 - 2, F.lit(1))


def time_offset(year: Column | str, quarter: Column | str, base: str = TIME_BASE_DATE) -> Column:
    """Seconds from ``base`` to the quarter's first day, over 100,000 (leap days counted)."""
    days = F.datediff(first_day(year, quarter), F.to_date(F.lit(base)))
    return days.cast("double") * 86400.0 / TIME_DIVISOR


def quarter_flags(quarter: Column | str, prefix: str = "q") -> list[Column]:
    """Four 0/1 indicator columns, always all four."""
    return [(_c(quarter) == k).cast("int").alias(f"{prefix}{k}") for k in range(1, 5)]


def regime(qidx: Column | str, collapse_start: int = COLLAPSE_START,
           recovery_start: int = RECOVERY_START) -> Column:
    """1 before the collapse, 2 during it, 3 from the recovery on."""
    q = _c(qidx)
    return (F.when(q < collapse_start, 1).when(q < recovery_start, 2).otherwise(3)).cast("int")


def label_to_qidx_literal(label: str) -> int:
    """Driver-side helper for settings given as labels, e.g. 'Q1 2023' -> 8093."""
    text = label.strip()
    if len(text) != 7 or text[0] != "Q" or text[1] not in "1234" or text[2] != " " or not text[3:].isdigit():
        raise ValueError(f"not a quarter label: {label!r}")
    return int(text[3:]) * 4 + int(text[1])


def qidx_to_label_literal(qidx: int) -> str:
    i = qidx - 1
    return f"Q{i % 4 + 1} {i // 4}"
