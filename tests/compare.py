"""Compare a Spark result with a DuckDB result by values, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math

# Doubles are compared after rounding to this many significant digits.
SIG_DIGITS = 9


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{SIG_DIGITS}g}")
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-7, abs_tol=1e-9)
    return a == b


def diff(spark_rows, duck_rows, limit: int = 5) -> list[str]:
    """Differences between two row sets; empty when they agree."""
    a, b = normalise(spark_rows), normalise(duck_rows)
    problems = []
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)}, duckdb {len(b)}")
    for x, y in zip(a, b):
        if not (len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y))):
            problems.append(f"spark {x}\n duckdb {y}")
            if len(problems) >= limit:
                break
    return problems
