"""Accuracy, interval and loss operators over forecast rows.

Input rows carry ``run_id``, the series, ``year``/``quarter`` of the target,
``seats`` (the settled schedule, 0 when none), ``pred`` and ``std``.  Groups are
runs, series or horizons; all aggregates are partial-aggregatable, and per-run
constants (a run's first quarter) are small aggregates joined back by broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatcast.functions import quarters
from seatcast.session import broadcast_if_small
from seatcast.sources.schemas import SERIES

RUN_SERIES = ["run_id", *SERIES]
BANDS = (1, 5, 10, 20)
# Floor of the denominator in horizon error percentages.
MIN_ACTUAL = 1e-9
# Two-sided 95% normal quantile.
Z95 = 1.96


def with_qidx(rows: DataFrame) -> DataFrame:
    return rows.withColumn("qidx", quarters.qidx_of("year", "quarter"))


def ape(seats: Column | str = "seats", pred: Column | str = "pred") -> Column:
    """Absolute percentage error; null when the prediction is null or the actual is 0."""
    s = F.col(seats) if isinstance(seats, str) else seats
    p = F.col(pred) if isinstance(pred, str) else pred
    return F.when(s != 0, F.abs(s - p) / s * 100)


def floored_ape(seats: str = "seats", pred: str = "pred") -> Column:
    return F.abs(F.col(seats) - F.col(pred)) / F.greatest(F.col(seats), F.lit(MIN_ACTUAL)) * 100


def prediction_interval(rows: DataFrame, z: float = Z95) -> DataFrame:
    """``lower`` and ``upper`` = pred -/+ z * std, not clipped."""
    return rows.withColumn("lower", F.col("pred") - z * F.col("std")) \
               .withColumn("upper", F.col("pred") + z * F.col("std"))


def horizon_label(rows: DataFrame) -> DataFrame:
    """Horizon = quarter ordinal minus the run's first ordinal, plus 1; and the target label."""
    r = with_qidx(rows)
    first = r.groupBy("run_id").agg(F.min("qidx").alias("_first"))
    out = r.join(broadcast_if_small(first), "run_id")
    return out.withColumn("horizon", (F.col("qidx") - F.col("_first") + 1).cast("int")) \
              .withColumn("target_label", quarters.qidx_label("qidx")).drop("_first")


def nonzero_targets(rows: DataFrame) -> DataFrame:
    """Series of each backtest run whose every row has scheduled seats other than 0."""
    back = rows.filter(F.col("mode") == "backtest")
    agg = back.groupBy(*RUN_SERIES).agg(
        F.count(F.lit(1)).alias("n_targets"),
        F.sum(F.when(F.col("seats") == 0, 1).otherwise(0)).alias("_zeros"))
    return agg.filter(F.col("_zeros") == 0).select(*RUN_SERIES, F.col("n_targets").cast("bigint"))


def error_table(rows: DataFrame, keys: list[str], pct: Column, fraction: bool = True) -> DataFrame:
    """MAE, RMSE, MAPE, mean spread and error bands per group of ``keys``."""
    err = F.col("pred") - F.col("seats")
    scale = 1.0 if fraction else 100.0
    prefix = "band_" if fraction else "pct_"
    rows = rows.withColumn("_pct", pct)
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg("_pct").alias("mape"),
        F.avg("std").alias("mean_std"),
        *[(F.avg(F.coalesce((F.col("_pct") < b).cast("double"), F.lit(0.0))) * scale).alias(f"{prefix}{b}")
          for b in BANDS])


def horizon_errors(rows: DataFrame) -> DataFrame:
    """Backtest accuracy per run and horizon over series with no zero target."""
    labelled = horizon_label(rows).filter((F.col("mode") == "backtest") & F.col("pred").isNotNull())
    keep = labelled.join(nonzero_targets(rows).select(*RUN_SERIES), RUN_SERIES, "left_semi")
    out = error_table(keep, ["run_id", "horizon"], floored_ape())
    return out.select("run_id", "horizon", F.col("n").cast("bigint"), "mae", "rmse", "mape", "mean_std",
                      *[f"band_{b}" for b in BANDS])


def compare_runs(runs: DataFrame, naive: DataFrame) -> DataFrame:
    """Errors of each backtest run over the targets that every run predicted.

    ``naive`` has the seats to measure against, by series and ``qidx``.  A target counts if all
    runs have a prediction and non-zero seats for it and ``naive`` knows it, so a run that
    leaves out hard routes gains nothing.  ``skill`` is the share of the naive error avoided.
    """
    back = with_qidx(runs.filter(F.col("mode") == "backtest"))
    n_runs = back.agg(F.countDistinct("run_id")).first()[0]
    usable = back.filter(F.col("pred").isNotNull() & (F.col("seats") != 0))
    target = [*SERIES, "qidx"]
    by_all = usable.groupBy(*target).agg(F.countDistinct("run_id").alias("n")).filter(F.col("n") == n_runs)
    judged = usable.join(by_all.join(naive.filter("naive is not null"), target).select(*target, "naive"), target)
    away = F.abs(F.col("seats") - F.col("pred"))
    out = judged.groupBy("run_id", "trial").agg(
        F.count("*").alias("n"), F.avg(away).alias("mae"), F.sqrt(F.avg(away * away)).alias("rmse"),
        F.avg(away / F.col("seats") * 100).alias("mape"), F.avg(F.abs(F.col("seats") - F.col("naive"))).alias("naive_mae"))
    return out.withColumn("skill", F.when(F.col("naive_mae") != 0, 1 - F.col("mae") / F.col("naive_mae")))


def best_routes(rows: DataFrame, year: int = 2023, quarters_in: tuple[int, ...] = (1, 2, 3, 4),
                threshold: float = 5.0) -> DataFrame:
    """Series a backtest run predicted within ``threshold`` percent in every selected quarter."""
    sel = rows.filter((F.col("mode") == "backtest") & (F.col("year") == year) & F.col("quarter").isin(*quarters_in))
    ok = F.coalesce(ape() < threshold, F.lit(False))
    agg = sel.groupBy(*RUN_SERIES).agg(F.min(ok.cast("int")).alias("_all"))
    return agg.filter(F.col("_all") == 1).select(*RUN_SERIES)


def route_mean_error(rows: DataFrame, year: int = 2023) -> DataFrame:
    """Each backtest row of the year with its series' mean percentage error in the run."""
    sel = rows.filter((F.col("mode") == "backtest") & (F.col("year") == year)).withColumn("ape", ape())
    w = Window.partitionBy(*RUN_SERIES)
    return sel.select(*RUN_SERIES, "year", "quarter", "ape", F.avg("ape").over(w).alias("route_mape"))


def nest_forecasts(rows: DataFrame) -> DataFrame:
    """One time-ordered list of (qidx, seats, pred, std) per run and series."""
    r = with_qidx(rows)
    point = F.struct(F.col("qidx").cast("int").alias("qidx"), "seats", "pred", "std")
    agg = r.groupBy(*RUN_SERIES).agg(F.sort_array(F.collect_list(point)).alias("points"))
    return agg.select(*RUN_SERIES, F.size("points").cast("int").alias("n_points"), "points")


def loss_mse(rows: DataFrame, keys: list[str] = ["run_id"]) -> DataFrame:
    r = rows.filter(F.col("pred").isNotNull())
    err = F.col("pred") - F.col("seats")
    return r.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("loss"))


# Floor of the variance in the Gaussian loss.
MIN_VARIANCE = 1e-6


def loss_gaussian_nll(rows: DataFrame, keys: list[str] = ["run_id"]) -> DataFrame:
    r = rows.filter(F.col("pred").isNotNull() & F.col("std").isNotNull())
    v = F.greatest(F.col("std") * F.col("std"), F.lit(MIN_VARIANCE))
    err = F.col("pred") - F.col("seats")
    return r.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg(0.5 * (F.log(v) + err * err / v)).alias("loss"))


# Weight of the penalty on negative predictions.
NEGATIVE_PENALTY = 1e-5


def loss_penalized_mse(rows: DataFrame, keys: list[str] = ["run_id"], weight: float = NEGATIVE_PENALTY) -> DataFrame:
    r = rows.filter(F.col("pred").isNotNull())
    err = F.col("pred") - F.col("seats")
    return r.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        (F.avg(err * err) + weight * F.avg(F.greatest(-F.col("pred"), F.lit(0.0)))).alias("loss"))
