"""Window-sample jobs: history lengths, training, backtest and forecast samples, gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.operators import windows as win
from seatcast.plans.context import Prepared
from seatcast.sources.schemas import SERIES

WINDOW_COLUMNS = [*SERIES, "anchor_qidx", "first_qidx", "input_seats", "known_seats", "target_seats"]
SAMPLE_COLUMNS = [*SERIES, "anchor_qidx", "input_seats", "known_seats", "target_seats"]


def min_history(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Prepared(spark, data_dir)
    return p.history


def training_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stride-one samples of ten input, two known and three target quarters."""
    return Prepared(spark, data_dir).training_windows().select(*WINDOW_COLUMNS)


def contiguous_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training samples whose fifteen rows are consecutive quarters."""
    p = Prepared(spark, data_dir)
    return win.contiguous_windows(p.training_windows(), p.settings).select(*WINDOW_COLUMNS)


def attach_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward seats of each eligible series for its backtest and forecast target quarters."""
    return Prepared(spark, data_dir).targets


def backtest_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Prepared(spark, data_dir).backtest_windows().select(*SAMPLE_COLUMNS)


def forecast_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Prepared(spark, data_dir).forecast_windows().select(*SAMPLE_COLUMNS)


def find_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return win.find_gaps(Prepared(spark, data_dir).perf_current)


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Prepared(spark, data_dir)
    return win.fill_gaps(p.seats.select(*SERIES, "qidx", "seats"))


def pad_history(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Prepared(spark, data_dir)
    return win.pad_history(p.perf_current, p.settings)


def window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample counts of each kind, for checking a data folder at a glance."""
    p = Prepared(spark, data_dir)
    parts = [
        p.training_windows().select(F.lit("training").alias("kind")),
        win.contiguous_windows(p.training_windows(), p.settings).select(F.lit("contiguous").alias("kind")),
        p.backtest_windows().select(F.lit("backtest").alias("kind")),
        p.forecast_windows().select(F.lit("forecast").alias("kind")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.groupBy("kind").agg(F.count(F.lit(1)).alias("n"))
