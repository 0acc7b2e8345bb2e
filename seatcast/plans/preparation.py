"""Feature preparation jobs: the panel, its dimension joins and its fitted state.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame.
``feature_panel`` is the whole preparation: raw reports and dimensions to the
scaled panel of numeric, categorical and calendar features.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.functions import codes, quarters
from seatcast.operators import features as feat
from seatcast.operators import panel as panel_ops
from seatcast.operators import windows as win
from seatcast.plans.context import Prepared
from seatcast.sources.schemas import SERIES
from seatcast.sources.tables import ReportTables

KEYS = ["qidx", *SERIES]
POPULATION = ["g1_o", "g2_o", "log_pop_o", "g1_d", "g2_d", "log_pop_d"]
COORDINATES = ["orig_lat", "orig_lon", "dest_lat", "dest_lon"]
MARKET = ["competitors", "share", "market_size"]
# The 35 numeric model features; categorical ones are in features.CATEGORICAL.
NUMERIC_FEATURES = [*feat.SCALED_FEATURES, *POPULATION, *COORDINATES, "if_hub", *MARKET]


def market_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seats, competitors, passenger share and market size per carrier, route and quarter."""
    return Prepared(spark, data_dir).panel.select(
        "quarter_label", "qidx", *SERIES, "seats", "competitors", "share", "market_size")


def impute_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule capacity with gaps filled from performance rates."""
    return Prepared(spark, data_dir).joined.select(*KEYS, "flights", "seats", "asms", "imputed")


def clean_miles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct route-distance text and its number."""
    t = ReportTables(spark, data_dir)
    texts = t.perf_reports.select(F.col("miles").alias("miles_text")).filter(F.col("miles_text").isNotNull()).distinct()
    return texts.select("miles_text", codes.clean_miles("miles_text").alias("miles"))


def quarter_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every well-formed quarter label in the report tables, described."""
    t = ReportTables(spark, data_dir)
    labels = t.perf_reports.select("quarter_label").unionByName(t.sched_history.select("quarter_label")) \
        .unionByName(t.sched_forward.select("quarter_label")).unionByName(t.report_batches.select("quarter_label"))
    return panel_ops.quarter_table(labels)


def regime_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Before (1), during (2) or after (3) the travel collapse, per reported quarter."""
    q = Prepared(spark, data_dir).perf_current.select("quarter_label", "qidx").distinct()
    return q.select("quarter_label", "qidx", quarters.regime("qidx").alias("regime"))


def join_population(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Prepared(spark, data_dir)
    out = panel_ops.join_population(p.perf_current.select(*KEYS), p.tables.airport_pop)
    return out.select(*KEYS, "g1_o", "g2_o", "log_pop_o", "state_o", "g1_d", "g2_d", "log_pop_d", "state_d")


def join_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Prepared(spark, data_dir)
    out = panel_ops.join_coordinates(p.perf_current.select(*KEYS), p.tables.airport_coords,
                                     p.tables.airport_coords_extra)
    return out.select(*KEYS, *COORDINATES)


def unknown_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Prepared(spark, data_dir)
    return panel_ops.unknown_airports(p.perf_current, p.tables.airport_coords, p.tables.airport_coords_extra)


def hub_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Prepared(spark, data_dir)
    return panel_ops.hub_flag(p.perf_current.select(*KEYS), p.tables.carrier_profiles).select(*KEYS, "if_hub")


def carrier_type(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Prepared(spark, data_dir)
    return panel_ops.carrier_type_table(p.perf_current, p.tables.carrier_profiles)


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.fit_vocabulary(Prepared(spark, data_dir).perf_current)


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Prepared(spark, data_dir)
    vocab = feat.fit_vocabulary(p.perf_current)
    return feat.encode_categories(p.perf_current.select(*KEYS), vocab) \
        .select(*KEYS, "al_code", "orig_code", "dest_code")


def _category_inputs(p: Prepared) -> DataFrame:
    rows = p.training_rows(p.perf_current).select(*KEYS, "year")
    rows = panel_ops.carrier_type(rows, p.tables.carrier_profiles)
    return panel_ops.join_population(rows, p.tables.airport_pop)


def category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Prepared(spark, data_dir)
    return feat.category_profile(feat.fit_vocabulary(p.perf_current), _category_inputs(p))


def time_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel_ops.time_offsets(Prepared(spark, data_dir).perf_current)


def fit_standard_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation of the 21 report features over training rows."""
    p = Prepared(spark, data_dir)
    return feat.fit_standard_scaler(p.training_rows(p.joined))


def _time_scaler(p: Prepared) -> DataFrame:
    return feat.fit_time_scaler(panel_ops.time_offsets(p.training_rows(p.perf_current)))


def fit_time_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    return _time_scaler(Prepared(spark, data_dir))


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seats and time scaled with statistics fitted on training rows."""
    p = Prepared(spark, data_dir)
    stats = feat.scaler_values(feat.fit_standard_scaler(p.training_rows(p.joined), ["seats"]))
    t = _time_scaler(p).collect()[0]
    rows = feat.standardize(p.joined.select(*KEYS, "year", "quarter", "seats"), stats, ["seats"])
    offset = quarters.time_offset("year", "quarter")
    return rows.select(*KEYS, "seats_scaled",
                       feat.scale_time(offset, F.lit(t["min_offset"]), F.lit(t["max_offset"])).alias("time_scaled"))


def split_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training end, forecast-history start and backtest-history start for S = 0 and S = 2."""
    p = Prepared(spark, data_dir)
    rows = []
    for skip in (0, 2):
        b = win.split_boundaries(p.last, win.WindowSettings(skip=skip))
        rows.append((skip, quarters.qidx_to_label_literal(b.train_end), quarters.qidx_to_label_literal(b.forecast_start),
                     quarters.qidx_to_label_literal(b.backtest_start)))
    return spark.createDataFrame(rows, "skip int, train_end string, forecast_start string, backtest_start string")


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Prepared(spark, data_dir)
    b = p.bounds
    rows = p.perf_current
    return rows.select(*KEYS, ((F.col("year") >= p.settings.start_year) & (F.col("qidx") <= b.train_end)).alias("in_train"),
                       (F.col("qidx") >= b.forecast_start).alias("in_test"))


@dataclass
class FittedState:
    """Everything fitted on training rows that scoring needs again."""

    vocabulary: DataFrame
    categories: DataFrame
    scaler: DataFrame
    time_scaler: DataFrame


def fit_state(p: Prepared, wide: DataFrame) -> FittedState:
    train = p.training_rows(wide)
    # The vocabulary is sorted and stored once; the category profile reads the stored codes.
    vocabulary = feat.fit_vocabulary(wide)
    return FittedState(
        vocabulary=vocabulary,
        categories=feat.category_profile(vocabulary, train),
        scaler=feat.fit_standard_scaler(train, NUMERIC_FEATURES),
        time_scaler=feat.fit_time_scaler(panel_ops.time_offsets(train)))


def wide_panel(p: Prepared) -> DataFrame:
    """The unscaled panel with every dimension joined."""
    t = p.tables
    rows = panel_ops.join_population(p.panel, t.airport_pop)
    rows = panel_ops.join_coordinates(rows, t.airport_coords, t.airport_coords_extra)
    rows = panel_ops.hub_flag(rows, t.carrier_profiles)
    rows = panel_ops.carrier_type(rows, t.carrier_profiles)
    return rows.withColumn("regime", quarters.regime("qidx"))


def scaled_panel(wide: DataFrame, state: FittedState) -> DataFrame:
    """Encode categories, add calendar flags and time, and standardise the numeric features."""
    stats = feat.scaler_values(state.scaler)
    t = state.time_scaler.collect()[0]
    rows = feat.encode_categories(wide, state.vocabulary)
    rows = feat.standardize(rows, stats, NUMERIC_FEATURES)
    offset = quarters.time_offset("year", "quarter")
    return rows.select(
        "quarter_label", "year", "quarter", *KEYS, "regime", *quarters.quarter_flags("quarter"),
        "al_code", "orig_code", "dest_code", F.col("al_type").cast("int").alias("al_type_code"), "al_type",
        "state_o", "state_d", "seats", *[f"{f}_scaled" for f in NUMERIC_FEATURES],
        offset.alias("offset"),
        feat.scale_time(offset, F.lit(t["min_offset"]), F.lit(t["max_offset"])).alias("time_scaled"))


def feature_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole preparation: current reports, dimensions, fitted state, scaled panel."""
    p = Prepared(spark, data_dir)
    wide = wide_panel(p)
    return scaled_panel(wide, fit_state(p, wide))
