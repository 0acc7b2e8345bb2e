"""Global multi-horizon seat forecaster on Spark ML.

The mean is one ridge ``LinearRegression`` over all series and horizons (the
features are interacted with the horizon), fitted on changes relative to a route's
size so that large and small routes share the model.  The spread is a regression of the log squared
cross-fitted residual on the inputs, so it is positive and varies with the
input; a single scale factor then calibrates its 95% interval on the same
residuals.  Fitting is distributed: each pass over the rows is one aggregate of their weighted
products, and only these, the coefficients and one calibration constant reach the driver.
"""

from __future__ import annotations

import functools
import json
from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.models import features as mf
from seatcast.models.moments import equal_points
from seatcast.operators.windows import WindowSettings
from seatcast.session import store_once
from seatcast.sources.schemas import SERIES

KEYS = [*SERIES, "anchor_qidx"]
SEED = 42
RIDGE = 1e-4
# Squared residuals are floored before their logarithm is taken.
MIN_SQUARED_RESIDUAL = 1e-8
# The mean is refitted this often, each row weighing less the further it lies from the last fit.
REWEIGHTINGS = 2
MIN_RESIDUAL = 0.02
Z95 = 1.96
# Folds of the cross-fitted residuals that calibrate the spread.
FOLDS = 2


@dataclass
class ForecastSettings:
    """Model settings that a grid search may vary."""

    reg_param: float = RIDGE
    elastic_net: float = 0.0
    # Target coverage of the calibration residuals.  They span the whole history,
    # collapse quarters included, whose tails are heavier than a normal period's;
    # calibrating them to 90% covers about 95% of a settled backtest.
    coverage: float = 0.90
    seed: int = SEED

    def as_dict(self) -> dict:
        return dict(self.__dict__)


def purge_before(windows: DataFrame, first_target: int, settings: WindowSettings) -> DataFrame:
    """Windows whose every row precedes ``first_target`` (no overlap with the quarters scored later)."""
    return windows.filter(F.col("last_target_qidx") < first_target)


def training_rows(windows: DataFrame, settings: WindowSettings, keys: list[str] | None = None) -> DataFrame:
    return mf.with_vector(mf.change_label(mf.horizon_rows(windows, settings, keys)), settings)


def compact_rows(windows: DataFrame, settings: WindowSettings, keys: list[str] | None = None) -> DataFrame:
    """Training rows without what ``labelled`` works out again, to be stored for several passes."""
    rows = mf.horizon_rows(windows, settings, keys).filter(F.col("target").isNotNull())
    return rows.drop(*mf.SEASONS)


def labelled(rows: DataFrame) -> DataFrame:
    """``compact_rows`` with all features, the label and its first weight."""
    return mf.change_label(mf.with_seasons(rows))


def _linear(fs: ForecastSettings) -> LinearRegression:
    return LinearRegression(featuresCol="features", labelCol="label", predictionCol="ratio", weightCol="weight",
                            fitIntercept=False, standardization=False, regParam=fs.reg_param,
                            elasticNetParam=fs.elastic_net, solver="normal" if fs.elastic_net == 0 else "auto")


def _ratio(model: LinearRegressionModel, settings: WindowSettings) -> F.Column:
    return mf.linear(model.coefficients.toArray(), mf.vector_slots(settings))


def _points(rows: DataFrame, weight: F.Column, settings: WindowSettings, groups: list[str]) -> DataFrame:
    """A small table on which the mean is fitted as on all of ``rows``."""
    points = equal_points(rows, [*groups, "horizon", "season"], [*mf.CHANGES, "label"], weight)
    return mf.with_vector(mf.with_seasons(points), settings)


def _absolute(model: LinearRegressionModel, settings: WindowSettings) -> F.Column:
    """Weights with which the next fit lowers absolute errors in seats, not squared ones."""
    return F.col("size") / F.greatest(F.abs(F.col("label") - _ratio(model, settings)), F.lit(MIN_RESIDUAL))


def _fit_mean(rows: DataFrame, settings: WindowSettings, fs: ForecastSettings) -> LinearRegressionModel:
    """Least absolute deviations by reweighted least squares: collapses and restarts do not bend the fit."""
    model = _linear(fs).fit(_points(rows, F.col("weight"), settings, []))
    for _ in range(REWEIGHTINGS):
        model = _linear(fs).fit(_points(rows, _absolute(model, settings), settings, []))
    return model


def _pred() -> F.Column:
    return F.greatest(F.col("base") + F.col("size") * F.col("ratio"), F.lit(0.0))


def _spread(fs: ForecastSettings) -> LinearRegression:
    """Log-variance regression: the log squared residual on the spread inputs."""
    return LinearRegression(featuresCol="spread_features", labelCol="log_sq_resid", predictionCol="log_variance",
                            weightCol="weight", fitIntercept=False, standardization=False, regParam=fs.reg_param,
                            solver="normal")


def _log_variance(model: LinearRegressionModel, settings: WindowSettings) -> F.Column:
    return mf.linear(model.coefficients.toArray(), mf.spread_vector_slots(settings))


@dataclass
class SeatForecaster:
    """A fitted forecaster: mean model, optional spread model and its calibration factor."""

    mean: LinearRegressionModel
    spread: LinearRegressionModel | None
    spread_scale: float | None
    settings: WindowSettings
    fit_settings: ForecastSettings

    def predict(self, windows: DataFrame) -> DataFrame:
        """One row per window and horizon: keys, horizon, target quarter, seats (raw target), pred, std."""
        target_q = F.col("anchor_qidx") + self.settings.skip + F.col("horizon")
        return self.score(mf.horizon_rows(windows, self.settings)).select(
            *KEYS, "horizon", target_q.cast("int").alias("target_qidx"), "seats", "pred", "std")

    def score(self, rows: DataFrame) -> DataFrame:
        """Rows with features, with the raw target as ``seats``, and ``pred`` and ``std``."""
        out = rows.withColumn("ratio", _ratio(self.mean, self.settings)).withColumn("pred", _pred())
        std = F.lit(None).cast("double")
        if self.spread is not None:
            out = mf.spread_inputs(out)
            std = F.lit(self.spread_scale) * F.col("size") * F.exp(_log_variance(self.spread, self.settings) / 2)
        return out.withColumn("std", std).withColumnRenamed("target", "seats")

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """The fitted parameters as a table: model, horizon, feature and value.

        Mean coefficients act on changes relative to a route's size and spread coefficients on the log
        variance; the spread's calibration factor is the row with feature ``scale``.
        The table has a few rows per horizon, whatever the data size.
        """
        rows = [("mean", h, f, float(v))
                for (h, f), v in zip(mf.vector_slots(self.settings), self.mean.coefficients.toArray())]
        if self.spread is not None:
            rows += [("spread", h, f, float(v))
                     for (h, f), v in zip(mf.spread_vector_slots(self.settings), self.spread.coefficients.toArray())]
            rows.append(("spread", None, "scale", float(self.spread_scale)))
        return spark.createDataFrame(rows, "model string, horizon int, feature string, value double")

    def save(self, path: str) -> None:
        self.mean.save(f"{path}/mean")
        if self.spread is not None:
            self.spread.save(f"{path}/spread")
        meta = {"spread_scale": self.spread_scale, "window": self.settings.__dict__,
                "fit": self.fit_settings.as_dict()}
        spark = SparkSession.getActiveSession()
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.parquet(f"{path}/meta")

    @staticmethod
    def load(path: str) -> "SeatForecaster":
        spark = SparkSession.getActiveSession()
        meta = json.loads(spark.read.parquet(f"{path}/meta").collect()[0]["meta"])
        spread = LinearRegressionModel.load(f"{path}/spread") if meta["spread_scale"] is not None else None
        return SeatForecaster(LinearRegressionModel.load(f"{path}/mean"), spread, meta["spread_scale"],
                              WindowSettings(**meta["window"]), ForecastSettings(**meta["fit"]))


def fit_point(windows: DataFrame, settings: WindowSettings = WindowSettings(),
              fs: ForecastSettings = ForecastSettings()) -> SeatForecaster:
    """Mean model only, fitted on every usable window and horizon."""
    model = _fit_mean(labelled(store_once(compact_rows(windows, settings), "training-rows")), settings, fs)
    return SeatForecaster(model, None, None, settings, fs)


def fold_rows(windows: DataFrame, settings: WindowSettings = WindowSettings(), seed: int = SEED) -> DataFrame:
    """Training rows with the cross-fitting fold of their series (a hash of the key and the seed).

    They are written once and read back, since every fit reads them several times.  The last
    target quarter stays with them, so fits as of an earlier quarter can share them.
    """
    rows = compact_rows(windows, settings, [*KEYS, "last_target_qidx"]).withColumn(
        "fold", F.pmod(F.xxhash64(*SERIES, F.lit(seed)), F.lit(FOLDS)).cast("int"))
    return labelled(store_once(rows.drop(*KEYS), "training-rows"))


def fit_gaussian(windows: DataFrame, settings: WindowSettings = WindowSettings(),
                 fs: ForecastSettings = ForecastSettings()) -> SeatForecaster:
    """``fit_rows`` on windows."""
    return fit_rows(fold_rows(windows, settings, fs.seed), settings, fs)


def fit_rows(rows: DataFrame, settings: WindowSettings = WindowSettings(),
             fs: ForecastSettings = ForecastSettings()) -> SeatForecaster:
    """Mean and calibrated, input-dependent spread from the rows of ``fold_rows``.

    Residuals come from cross-fitting: series are split in two folds by a hash of
    their key, and each fold is scored by a mean fitted on the other, so every
    residual is out of sample.  A log-variance model learns the squared residual from
    the inputs (in logs), and one scale factor sets the empirical coverage of
    ``pred +/- 1.96 std`` over all folds to ``coverage``.  The final mean is
    fitted on every window.
    """
    mean = _fit_mean(rows, settings, fs)
    points = _points(rows, _absolute(mean, settings), settings, ["fold"])
    parts = []
    for k in range(FOLDS):
        other = _linear(fs).fit(points.filter(F.col("fold") != k))
        parts.append(rows.filter(F.col("fold") == k).withColumn("ratio", _ratio(other, settings)))
    resid = mf.spread_inputs(functools.reduce(DataFrame.unionByName, parts)).withColumn(
        "log_sq_resid", F.log(F.greatest((F.col("label") - F.col("ratio")) ** 2, F.lit(MIN_SQUARED_RESIDUAL))))
    inputs = [*mf.SPREAD_CHANGES, "log_size_over_10", "log_sq_resid"]
    equal = equal_points(resid, ["horizon"], inputs, F.lit(1.0)).withColumn("intercept", F.lit(1.0))
    spread = _spread(fs).fit(mf.spread_vector(equal, settings))
    z = F.abs(F.col("target") - _pred()) / (F.col("size") * F.exp(_log_variance(spread, settings) / 2))
    q = resid.agg(F.percentile_approx(z, fs.coverage, 10_000)).collect()[0][0]
    scale = float(q) / Z95 if q else 1.0
    return SeatForecaster(mean, spread, scale, settings, fs)


def last_seats_regression(windows: DataFrame, settings: WindowSettings = WindowSettings()) -> DataFrame:
    """Per horizon, ordinary least squares of the target on the window's last input seat."""
    x = F.element_at("input_seats", settings.input_len)
    rows = windows.select(x.alias("x"), F.posexplode("target_seats").alias("_h", "y")) \
        .filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    agg = rows.groupBy((F.col("_h") + 1).cast("int").alias("horizon")).agg(
        F.count(F.lit(1)).alias("n"), F.var_pop("x").alias("_vx"),
        F.regr_slope("y", "x").alias("_slope"), F.regr_intercept("y", "x").alias("_icpt"))
    ok = F.col("_vx") > 0
    return agg.select("horizon", F.col("n").cast("bigint"), F.when(ok, F.col("_slope")).alias("slope"),
                      F.when(ok, F.col("_icpt")).alias("intercept"))


def score_last_seats(windows: DataFrame, coefficients: DataFrame, settings: WindowSettings = WindowSettings()) -> DataFrame:
    """Predictions of the one-feature regression, one row per window and horizon."""
    x = F.element_at("input_seats", settings.input_len)
    rows = windows.select(*KEYS, x.alias("x"), F.posexplode("target_seats").alias("_h", "seats")) \
        .withColumn("horizon", (F.col("_h") + 1).cast("int")).drop("_h")
    joined = rows.join(F.broadcast(coefficients.select("horizon", "slope", "intercept")), "horizon", "left")
    return joined.select(*KEYS, "horizon",
                         (F.col("anchor_qidx") + settings.skip + F.col("horizon")).cast("int").alias("target_qidx"),
                         "seats", (F.col("intercept") + F.col("slope") * F.col("x")).alias("pred"))


def ensemble(windows: DataFrame, score_on: DataFrame, members: int = 5, fraction: float = 0.8,
             settings: WindowSettings = WindowSettings(), fs: ForecastSettings = ForecastSettings()) -> DataFrame:
    """Mean and sample deviation of ``members`` point fits, each on its own seeded sample of windows.

    The training rows are written once, with a mark for each member that takes them.
    """
    def taken(m: int) -> F.Column:
        return F.pmod(F.xxhash64(*KEYS, F.lit(fs.seed + m)), F.lit(1_000_000)) < int(fraction * 1_000_000)

    marks = {f"member_{m}": taken(m) for m in range(members)}
    rows = labelled(store_once(compact_rows(windows, settings).withColumns(marks).drop(*KEYS), "training-rows"))
    score_on = store_once(score_on, "scored-windows")
    preds = None
    for m in range(members):
        seeded = ForecastSettings(**{**fs.as_dict(), "seed": fs.seed + m})
        member = SeatForecaster(_fit_mean(rows.filter(f"member_{m}"), settings, seeded), None, None, settings, seeded)
        scored = member.predict(score_on).withColumn("member", F.lit(m))
        preds = scored if preds is None else preds.unionByName(scored)
    return preds.groupBy(*KEYS, "horizon", "target_qidx").agg(
        F.first("seats").alias("seats"), F.avg("pred").alias("pred"), F.stddev_samp("pred").alias("std"))
