"""Distributed ranks, dense codes and exact quantiles.

A global window (``row_number().over(Window.orderBy(...))``) or the ``percentile``
aggregate moves a whole group into one task.  Here the rows are range-partitioned
and sorted across tasks instead, materialised in the checkpoint folder so the
partitioning is fixed, and each row's position is its partition's offset plus
its place inside the partition.  Only one row per partition reaches a broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatcast.session import broadcast_if_small, cut_lineage

# monotonically_increasing_id() keeps the record number in the lower 33 bits.
_RECORD_BITS = 33


def global_positions(df: DataFrame, order_cols: list[str], pos_col: str = "pos",
                     rows_col: str | None = None) -> DataFrame:
    """Add the 0-based position of each row in the total order of ``order_cols``.

    With ``rows_col``, a row stands for that many equal rows and gets the position of
    the first of them.
    """
    weight = F.lit(1).cast("long") if rows_col is None else F.col(rows_col)
    ordered = cut_lineage(df.orderBy(*order_cols))
    tagged = ordered.select("*", F.spark_partition_id().alias("_pid"),
                            F.monotonically_increasing_id().alias("_mid"), weight.alias("_w"))
    counts = tagged.groupBy("_pid").agg(F.sum("_w").alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    if rows_col is None:
        inside = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _RECORD_BITS)
    else:
        inside = F.sum("_w").over(Window.partitionBy("_pid").orderBy("_mid")) - F.col("_w")
    placed = tagged.withColumn("_inside", inside)
    return placed.join(F.broadcast(offsets), "_pid").select(
        *df.columns, (F.col("_off") + F.col("_inside")).cast("long").alias(pos_col))


def dense_codes(values: DataFrame, value_col: str, code_col: str = "code",
                group_cols: list[str] | None = None) -> DataFrame:
    """0-based code of each distinct value in ascending order, per group."""
    groups = list(group_cols or [])
    distinct = values.select(*groups, value_col).filter(F.col(value_col).isNotNull()).distinct()
    ranked = global_positions(distinct, groups + [value_col], "_pos")
    if not groups:
        return ranked.select(value_col, F.col("_pos").cast("int").alias(code_col))
    starts = ranked.groupBy(*groups).agg(F.min("_pos").alias("_start"))
    return ranked.join(broadcast_if_small(starts), groups).select(
        *groups, value_col, (F.col("_pos") - F.col("_start")).cast("int").alias(code_col))


def exact_quantiles(df: DataFrame, value_col: str, probs: list[float],
                    group_cols: list[str] | None = None) -> DataFrame:
    """Interpolated quantiles of non-null values per group (position q * (n - 1), 0-based).

    Returns one row per group with a column ``q_<k>`` per probability, in the
    order given.  Equal to pandas ``quantile`` and DuckDB ``quantile_cont``.  Rows are
    counted per distinct value first, so only distinct values are sorted.
    """
    groups = list(group_cols or [])
    vals = df.select(*groups, F.col(value_col).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    counted = vals.groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_rows"))
    ranked = global_positions(counted, groups + ["_v"], "_first", rows_col="_rows")
    stats = ranked.groupBy(*groups).agg(F.min("_first").alias("_start"), F.sum("_rows").alias("_n"))
    targets = stats.select(*groups, "_start", "_n", F.posexplode(F.array(*[F.lit(float(p)) for p in probs]))
                           .alias("_k", "_q"))
    targets = targets.withColumn("_rn", F.col("_q") * (F.col("_n") - 1)) \
        .withColumn("_lo", F.floor("_rn").cast("long")).withColumn("_hi", F.ceil("_rn").cast("long"))
    wanted = targets.select(*groups, "_k", "_rn", "_lo", "_hi",
                            F.explode(F.array_distinct(F.array("_lo", "_hi"))).alias("_off"),
                            (F.col("_start")).alias("_start"))
    wanted = wanted.withColumn("_pos", F.col("_start") + F.col("_off"))
    held = (F.col("_pos") >= F.col("_first")) & (F.col("_pos") < F.col("_first") + F.col("_rows"))
    wanted = broadcast_if_small(wanted)
    hits = (ranked.join(wanted, groups) if groups else ranked.crossJoin(wanted)).filter(held)
    per_q = hits.groupBy(*groups, "_k", "_rn", "_lo", "_hi").agg(
        F.max(F.when(F.col("_off") == F.col("_lo"), F.col("_v"))).alias("_vlo"),
        F.max(F.when(F.col("_off") == F.col("_hi"), F.col("_v"))).alias("_vhi"))
    cut = F.when(F.col("_lo") == F.col("_hi"), F.col("_vlo")) \
        .otherwise(F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * (F.col("_rn") - F.col("_lo")))
    per_q = per_q.select(*groups, "_k", cut.alias("_cut"))
    wide = per_q.groupBy(*groups).pivot("_k", list(range(len(probs)))).agg(F.first("_cut"))
    return wide.select(*groups, *[F.col(str(k)).alias(f"q_{k}") for k in range(len(probs))])


def approx_quantiles(df: DataFrame, value_col: str, probs: list[float],
                     group_cols: list[str] | None = None, accuracy: int = 10_000) -> DataFrame:
    """Quantiles from a mergeable sketch; rank error at most n / accuracy."""
    groups = list(group_cols or [])
    agg = df.groupBy(*groups).agg(
        F.percentile_approx(F.col(value_col).cast("double"), [float(p) for p in probs], accuracy).alias("_qs"))
    return agg.select(*groups, *[F.col("_qs")[k].alias(f"q_{k}") for k in range(len(probs))])


def label_by_cuts(value: Column, cuts: list[Column], labels: list[str]) -> Column:
    """The first label whose inclusive upper cut holds ``value``; the last label otherwise."""
    expr = None
    for c, lab in zip(cuts, labels[:-1]):
        expr = F.when(value <= c, lab) if expr is None else expr.when(value <= c, lab)
    return F.when(value.isNotNull(), expr.otherwise(labels[-1]))
