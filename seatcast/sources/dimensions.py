"""Checks on dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """A dimension table holds a key more than once."""


def require_unique(df: DataFrame, keys: list[str], name: str) -> None:
    """Fail when any key value occurs twice; a distributed count, only offenders reach the driver."""
    dupes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).limit(5).collect()
    if dupes:
        shown = ", ".join(str(tuple(r[k] for k in keys)) for r in dupes)
        raise DuplicateKeyError(f"{name} repeats key {keys}: {shown}")
