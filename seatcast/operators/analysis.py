"""Route analysis: fold directions, count competitors, classify and score segments.

Class thresholds are quantiles over a whole trial.  They are computed with
``exact_quantiles`` (a distributed sort and rank, never one task per trial) or,
for very large inputs, with the mergeable ``percentile_approx`` sketch, and the
one-row-per-trial cut table is broadcast back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatcast.functions import codes, quarters
from seatcast.operators.forecasts import BANDS, ape
from seatcast.operators.ranking import approx_quantiles, exact_quantiles, label_by_cuts
from seatcast.session import broadcast_if_small, store_once
from seatcast.sources.schemas import SERIES

ROUTE_KEY = ["trial", "carrier", "route", "qidx"]
SIZE_LABELS = ["tiny", "small", "large", "super"]
SIZE_PROBS = [0.25, 0.5, 0.75]
COMPETITION_LABELS = ["Few", "Gen", "High"]
COMPETITION_PROBS = [0.33, 0.66]
SEGMENT_METRICS = ["mae", "rmse", "mape", "pct_1", "pct_5", "pct_10", "pct_20", "avg_std"]


def union_history(backtests: DataFrame, history: DataFrame,
                  steps: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Stack each trial's backtest forecasts on the seat history before its first target.

    ``backtests`` has trial, series, qidx, seats, pred, std; ``history`` has series,
    qidx, seats.  History is repeated once per trial: the trial list (one row per
    trial, a handful of rows) is gathered and attached as a literal array.

    ``steps`` are done on the stacked rows.  They must treat each trial and quarter by itself,
    as folding directions and counting competitors do.  History and forecasts of a trial share
    no quarter, so history goes through the steps once, before it is repeated.
    """
    firsts = backtests.groupBy("trial").agg(F.min("qidx").alias("first_qidx")).collect()
    fc = backtests.filter(F.col("pred").isNotNull())
    forecast_rows = steps(fc.select("trial", *SERIES, F.col("qidx").cast("int").alias("qidx"), "seats", "pred", "std",
                                    F.lit(True).alias("is_forecast")))
    if not firsts:
        return forecast_rows
    trials = F.array(*[F.struct(F.lit(r["trial"]).cast("int").alias("trial"),
                                F.lit(r["first_qidx"]).cast("int").alias("first_qidx")) for r in firsts])
    once = steps(history.select(F.lit(0).alias("trial"), *SERIES, F.col("qidx").cast("int").alias("qidx"), "seats",
                                F.lit(None).cast("double").alias("pred"), F.lit(None).cast("double").alias("std"),
                                F.lit(False).alias("is_forecast"))).drop("trial")
    hist_rows = once.select("*", F.explode(trials).alias("_t")).filter(F.col("qidx") < F.col("_t.first_qidx"))
    return forecast_rows.unionByName(hist_rows.withColumn("trial", F.col("_t.trial")).drop("_t"))


def with_route(rows: DataFrame) -> DataFrame:
    return rows.withColumn("route", codes.undirected_route("orig", "dest"))


def undirected_mean(rows: DataFrame) -> DataFrame:
    """Fold both directions into one row per trial, carrier, route and quarter by averaging."""
    return with_route(rows).groupBy(*ROUTE_KEY).agg(
        F.avg("seats").alias("seats"), F.avg("pred").alias("pred"), F.avg("std").alias("std"),
        F.max(F.col("is_forecast").cast("int")).cast("boolean").alias("is_forecast"))


def undirected_sum(rows: DataFrame) -> DataFrame:
    """As ``undirected_mean`` but seats are summed; the prediction stays a mean and ``pred_sum`` is added."""
    return with_route(rows).groupBy(*ROUTE_KEY).agg(
        F.sum("seats").alias("seats"), F.avg("pred").alias("pred"), F.sum("pred").alias("pred_sum"),
        F.avg("std").alias("std"))


def route_competitors(folded: DataFrame) -> DataFrame:
    """Distinct carriers on the same undirected route and quarter, the row's own included."""
    w = Window.partitionBy("trial", "route", "qidx")
    return folded.withColumn("competitors", F.size(F.collect_set("carrier").over(w)).cast("bigint"))


def _cuts(df: DataFrame, value: str, probs: list[float], approximate: bool) -> DataFrame:
    fn = approx_quantiles if approximate else exact_quantiles
    return broadcast_if_small(fn(df, value, probs, ["trial"]))


def competition_class(rows: DataFrame, approximate: bool = False) -> DataFrame:
    """'Few', 'Gen' or 'High' by the trial's 0.33 and 0.66 quantiles of competitor counts."""
    cuts = _cuts(rows, "competitors", COMPETITION_PROBS, approximate)
    out = rows.join(cuts, "trial", "left")
    label = label_by_cuts(F.col("competitors"), [F.col("q_0"), F.col("q_1")], COMPETITION_LABELS)
    return out.withColumn("competition_level", label).drop("q_0", "q_1")


def size_class(rows: DataFrame, approximate: bool = False) -> DataFrame:
    """'tiny', 'small', 'large' or 'super' by the trial's quartiles of non-null seats."""
    cuts = _cuts(rows, "seats", SIZE_PROBS, approximate)
    out = rows.join(cuts, "trial", "left")
    label = label_by_cuts(F.col("seats"), [F.col("q_0"), F.col("q_1"), F.col("q_2")], SIZE_LABELS)
    return out.withColumn("market_size", label).drop("q_0", "q_1", "q_2")


def classify_routes(counted: DataFrame, approximate: bool = False) -> DataFrame:
    """Competition level, size class and quarter label on each row of ``route_competitors``.

    The rows feed two quantile passes and the labelling, so they are written once
    and read back rather than recomputed for each.
    """
    rows = store_once(counted, "folded-routes")
    out = size_class(competition_class(rows, approximate), approximate)
    return out.withColumn("quarter_label", quarters.qidx_label("qidx"))


def segment_errors(analysed: DataFrame) -> DataFrame:
    """Accuracy per trial, quarter, competition class and size class, in percentage bands."""
    rows = analysed.filter(F.col("is_forecast") & F.col("pred").isNotNull()).withColumn("_ape", ape())
    err = F.col("pred") - F.col("seats")
    out = rows.groupBy("trial", "qidx", "competition_level", "market_size").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col("seats") == 0).cast("long")).alias("n_zero"),
        F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg("_ape").alias("mape"),
        *[(F.avg(F.coalesce((F.col("_ape") < b).cast("double"), F.lit(0.0))) * 100).alias(f"pct_{b}")
          for b in BANDS],
        F.avg("std").alias("avg_std"))
    return out.select("trial", F.col("qidx").cast("int"), "competition_level", "market_size",
                      F.col("n").cast("bigint"), F.col("n_zero").cast("bigint"), "mae", "rmse", "mape",
                      *[f"pct_{b}" for b in BANDS], "avg_std")


def segment_pairs() -> list[str]:
    return [f"{c.lower()}_{s}" for c in COMPETITION_LABELS for s in SIZE_LABELS]


def segment_pivot(segments: DataFrame) -> DataFrame:
    """Metrics as rows and competition-size pairs as columns, averaged over quarters."""
    pairs = segment_pairs()
    long = segments.select(
        "trial", F.concat(F.lower("competition_level"), F.lit("_"), F.col("market_size")).alias("pair"),
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                            for m in SEGMENT_METRICS])).alias("_m")).select("trial", "pair", "_m.*")
    wide = long.groupBy("trial", "metric").pivot("pair", pairs).agg(F.avg("value"))
    return wide.select("trial", "metric", *[F.col(p).cast("double").alias(p) for p in pairs])
