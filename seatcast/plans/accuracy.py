"""Accuracy and route-analysis jobs over forecast rows (``forecast_runs``)."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.functions import codes
from seatcast.operators import analysis as ana
from seatcast.operators import forecasts as fc
from seatcast.plans.context import Prepared
from seatcast.session import broadcast_if_small, work_dir
from seatcast.sources import stores
from seatcast.sources.schemas import SERIES
from seatcast.sources.tables import ReportTables

RUN_KEYS = ["run_id", *SERIES, "year", "quarter"]


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ReportTables(spark, data_dir).forecast_runs


def horizon_label(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fc.horizon_label(_runs(spark, data_dir))
    return out.select("run_id", *SERIES, "qidx", "horizon", "target_label", "seats", "pred", "std")


def percentage_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return _runs(spark, data_dir).select(*RUN_KEYS, fc.ape().alias("ape"))


def prediction_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.prediction_interval(_runs(spark, data_dir)).select(*RUN_KEYS, "pred", "lower", "upper")


def nonzero_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.nonzero_targets(_runs(spark, data_dir))


def horizon_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.horizon_errors(_runs(spark, data_dir))


def best_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.best_routes(_runs(spark, data_dir))


def route_mean_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.route_mean_error(_runs(spark, data_dir))


def nest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.nest_forecasts(_runs(spark, data_dir))


def loss_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.loss_mse(_runs(spark, data_dir))


def loss_gaussian_nll(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.loss_gaussian_nll(_runs(spark, data_dir))


def loss_penalized_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.loss_penalized_mse(_runs(spark, data_dir))


def backtest_rows(runs: DataFrame) -> DataFrame:
    """Backtest forecast rows with the target quarter ordinal."""
    return fc.with_qidx(runs.filter(F.col("mode") == "backtest")).select(
        "trial", *SERIES, "qidx", "seats", "pred", "std")


def _history(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    p = Prepared(spark, data_dir)
    return backtest_rows(p.tables.forecast_runs), p.seats.select(*SERIES, "qidx", "seats")


def union_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return ana.union_history(*_history(spark, data_dir))


def counted_routes(rows: DataFrame) -> DataFrame:
    """Both directions of a route folded, with the number of carriers on it."""
    return ana.route_competitors(ana.undirected_mean(rows))


def _folded(spark: SparkSession, data_dir: str) -> DataFrame:
    return ana.union_history(*_history(spark, data_dir), steps=ana.undirected_mean)


def undirected_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return _folded(spark, data_dir)


def undirected_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    return ana.union_history(*_history(spark, data_dir), steps=ana.undirected_sum)


def route_competitors(spark: SparkSession, data_dir: str) -> DataFrame:
    return ana.union_history(*_history(spark, data_dir), steps=counted_routes).select(*ana.ROUTE_KEY, "competitors")


def competition_class(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = ana.competition_class(ana.union_history(*_history(spark, data_dir), steps=counted_routes))
    return rows.select(*ana.ROUTE_KEY, "competitors", "competition_level")


def size_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return ana.size_class(_folded(spark, data_dir)).select(*ana.ROUTE_KEY, "seats", "market_size")


def size_class_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return ana.size_class(_folded(spark, data_dir), approximate=True).select(*ana.ROUTE_KEY, "seats", "market_size")


ANALYSED_COLUMNS = [*ana.ROUTE_KEY, "quarter_label", "seats", "pred", "std", "is_forecast", "competitors",
                    "competition_level", "market_size"]


def classify_runs(runs: DataFrame, panel: DataFrame) -> DataFrame:
    """Backtest rows of forecast runs stacked on the seat history, folded and classified."""
    history = panel.select(*SERIES, "qidx", "seats")
    counted = ana.union_history(backtest_rows(runs), history, steps=counted_routes)
    return ana.classify_routes(counted).select(*ANALYSED_COLUMNS)


def analysed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Prepared(spark, data_dir)
    return classify_runs(p.tables.forecast_runs, p.seats)


def segment_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return ana.segment_errors(analysed_rows(spark, data_dir))


def segment_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return ana.segment_pivot(ana.segment_errors(analysed_rows(spark, data_dir)))


def write_analysis(analysed: DataFrame, runs: DataFrame, out_dir: str, run_tag: str) -> None:
    """Write analysed rows, segment errors and best routes per trial.

    The analysed rows are written once; segment errors are computed from this
    run's written rows (read back with the run tag, so only its partitions are read).
    """
    stores.write_per_trial(analysed, f"{out_dir}/analysed_rows", run_tag, trials=runs)
    written = analysed.sparkSession.read.parquet(f"{out_dir}/analysed_rows") \
        .filter(F.col("run_tag") == run_tag).drop("run_tag")
    stores.write_per_trial(ana.segment_errors(written), f"{out_dir}/segment_errors", run_tag, trials=runs)
    trials = runs.filter(F.col("mode") == "backtest").select("run_id", "trial").distinct()
    best = fc.best_routes(runs).join(broadcast_if_small(trials), "run_id")
    stores.write_per_trial(best, f"{out_dir}/best_routes", run_tag, trials=runs)


def directed_analysis_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The analysis with both directions of a route kept apart; writes its rows and segment errors per trial."""
    out_dir = out_dir or work_dir(spark, "directed-analysis")
    runs = _runs(spark, data_dir)
    counted = ana.union_history(*_history(spark, data_dir), steps=lambda rows: ana.route_competitors(
        rows.withColumn("route", codes.directed_route("orig", "dest"))))
    analysed = ana.classify_routes(counted).select(
        "trial", *SERIES, "route", "qidx", "quarter_label", "seats", "pred", "std", "is_forecast", "competitors",
        "competition_level", "market_size")
    write_analysis(analysed, runs, out_dir, stores.new_run_tag())
    return stores.read_per_trial(spark, f"{out_dir}/analysed_rows").select(*analysed.columns).orderBy(
        "carrier", "route", "qidx", "trial")


def compare_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of every backtest run on the forecasts that all of them made, against last year's seats."""
    p = Prepared(spark, data_dir)
    year_before = p.seats.select(*SERIES, (F.col("qidx") + 4).alias("qidx"), F.col("seats").alias("naive"))
    return fc.compare_runs(p.tables.forecast_runs, year_before)


def analysis_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole analysis: classify folded route rows, write the three reports per trial, return the rows in order."""
    out_dir = out_dir or work_dir(spark, "analysis")
    p = Prepared(spark, data_dir)
    runs = p.tables.forecast_runs
    analysed = classify_runs(runs, p.seats)
    run_tag = stores.new_run_tag()
    write_analysis(analysed, runs, out_dir, run_tag)
    rows = stores.read_per_trial(spark, f"{out_dir}/analysed_rows")
    return rows.select(*ANALYSED_COLUMNS).orderBy("carrier", "route", "qidx", "trial")
