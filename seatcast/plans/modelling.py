"""Model jobs: fit, save, score, evaluate, ensemble, resume and tune the seat forecaster.

Each public function takes ``(spark, data_dir)``.  Models train on windows whose
rows all precede the last reported quarter T (the first backtest target), so
backtest scores never see their own targets.
"""

from __future__ import annotations

import functools
import itertools
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.functions import quarters
from seatcast.models import features as mf
from seatcast.models import forecaster as fm
from seatcast.operators import features as feat
from seatcast.operators import forecasts as fc
from seatcast.operators import windows as win
from seatcast.plans import accuracy, preparation
from seatcast.plans.context import Prepared
from seatcast.session import store_once, work_dir
from seatcast.sources import stores
from seatcast.sources.schemas import SERIES

KEYS = [*SERIES, "anchor_qidx"]
SCORE_COLUMNS = [*KEYS, "horizon", "target_qidx", "seats", "pred"]


def model_windows(p: Prepared) -> DataFrame:
    """Training windows whose rows all precede the first backtest target."""
    return fm.purge_before(p.training_windows(), p.bounds.last, p.settings)


def last_seats_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per horizon, the least-squares line from a window's last input seats to its target."""
    return fm.last_seats_regression(Prepared(spark, data_dir).training_windows())


def latest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-feature regression scored on backtest windows, keeping the latest anchor per series and quarter."""
    p = Prepared(spark, data_dir)
    coefficients = fm.last_seats_regression(model_windows(p), p.settings)
    scored = fm.score_last_seats(p.backtest_windows(), coefficients, p.settings)
    return win.latest_forecast(scored, value_cols=("seats", "pred"))


def _panel_codes(p: Prepared, state: preparation.FittedState, wide: DataFrame) -> DataFrame:
    seat_mean, seat_scale = feat.scaler_values(state.scaler)["seats"]
    coded = feat.encode_categories(wide, state.vocabulary)
    return coded.select(*SERIES, F.col("qidx").alias("anchor_qidx"), "al_code", "orig_code", "dest_code",
                        F.col("al_type").cast("int").alias("al_type_code"), "state_o", "state_d",
                        F.lit(seat_mean).alias("seat_mean"), F.lit(seat_scale).alias("seat_scale"))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One model input vector per training window, from the fitted categories and seat scaler."""
    p = Prepared(spark, data_dir)
    wide = preparation.wide_panel(p)
    state = preparation.fit_state(p, wide)
    vectors = mf.assemble_features(p.training_windows(), _panel_codes(p, state, wide), p.settings)
    return vectors.select(*KEYS, vector_to_array("features").alias("features"))


def fit_point_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point forecasts of every backtest window and horizon from one global fit."""
    p = Prepared(spark, data_dir)
    model = fm.fit_point(model_windows(p), p.settings)
    return model.predict(p.backtest_windows()).select(*SCORE_COLUMNS)


def fit_gaussian_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts with calibrated spreads for every backtest window and horizon."""
    p = Prepared(spark, data_dir)
    model = fm.fit_gaussian(model_windows(p), p.settings)
    return model.predict(p.backtest_windows()).select(*SCORE_COLUMNS, "std")


def model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the calibrated forecaster per horizon and feature, and its spread scale, for audit."""
    p = Prepared(spark, data_dir)
    return fm.fit_gaussian(model_windows(p), p.settings).coefficients(spark)


def ensemble_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of five seeded point fits on the backtest windows."""
    p = Prepared(spark, data_dir)
    out = fm.ensemble(model_windows(p), p.backtest_windows(), members=5, settings=p.settings)
    return out.select(*SCORE_COLUMNS, "std")


def in_sample_errors(scored: DataFrame) -> DataFrame:
    """Per horizon over rows with a target: errors and fraction bands, zero targets kept."""
    rows = scored.filter(F.col("seats").isNotNull())
    out = fc.error_table(rows, ["horizon"], fc.floored_ape())
    return out.select("horizon", F.col("n").cast("bigint"), "mae", "rmse", "mape", "mean_std",
                      *[f"band_{b}" for b in fc.BANDS])


def fit_and_evaluate(p: Prepared) -> tuple[fm.SeatForecaster, DataFrame]:
    """The model of ``model_windows`` and its errors over every training window, from one stored table of rows."""
    rows = fm.fold_rows(p.training_windows(), p.settings)
    model = fm.fit_rows(fm.purge_before(rows, p.bounds.last, p.settings), p.settings)
    return model, in_sample_errors(model.score(rows))


def evaluate_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error table of the calibrated forecaster over every training window, per horizon."""
    return fit_and_evaluate(Prepared(spark, data_dir))[1]


def save_state(state: preparation.FittedState, path: str) -> None:
    for name in ("vocabulary", "categories", "scaler", "time_scaler"):
        getattr(state, name).write.mode("errorifexists").parquet(f"{path}/{name}")


def load_state(spark: SparkSession, path: str) -> preparation.FittedState:
    return preparation.FittedState(*[spark.read.parquet(f"{path}/{name}")
                                     for name in ("vocabulary", "categories", "scaler", "time_scaler")])


def train(p: Prepared, out_dir: str) -> DataFrame:
    """Prepare features, fit state on training rows and save it, fit and save the model, write in-sample errors."""
    wide = preparation.wide_panel(p)
    state = preparation.fit_state(p, wide)
    save_state(state, f"{out_dir}/state")
    model, errors = fit_and_evaluate(p)
    model.save(f"{out_dir}/model")
    errors.write.mode("errorifexists").parquet(f"{out_dir}/in_sample_errors")
    return p.spark.read.parquet(f"{out_dir}/in_sample_errors")


def train_forecaster(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole training job; returns the in-sample error table per horizon."""
    p = Prepared(spark, data_dir)
    errors = train(p, out_dir or work_dir(spark, "training"))
    return errors


def load_for_scoring(p: Prepared, model_dir: str | None = None) -> fm.SeatForecaster:
    """Load a saved model and check the saved vocabulary covers every current series.

    Without ``model_dir`` it is the model trained on the same report files, which is trained
    and kept for later jobs if there is none yet.
    """
    model_dir = model_dir or p.trained(lambda folder: train(p, folder))
    state = load_state(p.spark, f"{model_dir}/state")
    feat.encode_categories(p.seats.select(*SERIES).distinct(), state.vocabulary) \
        .agg(F.count(F.lit(1))).collect()
    return fm.SeatForecaster.load(f"{model_dir}/model")


def score_windows(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score the forecast windows with a saved calibrated model."""
    p = Prepared(spark, data_dir)
    model = load_for_scoring(p, model_dir)
    return model.predict(p.forecast_windows()).select(*SCORE_COLUMNS, "std")


def _latest_by_quarter(scored: DataFrame) -> DataFrame:
    latest = win.latest_forecast(scored)
    return latest.select(*SERIES, quarters.qidx_year("target_qidx").alias("year"),
                         quarters.qidx_quarter("target_qidx").alias("quarter"), "seats", "pred", "std")


def backtest_forecasts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       model_dir: str | None = None) -> DataFrame:
    """Whole backtest: score recent windows with the saved model and report accuracy.

    Writes horizon errors (series with a zero target left out), the forecast
    table, and the analysis reports; returns the forecast table.
    """
    p = Prepared(spark, data_dir)
    out_dir = out_dir or work_dir(spark, "backtest")
    model = load_for_scoring(p, model_dir)
    table = _latest_by_quarter(model.predict(p.backtest_windows()))
    table.write.mode("errorifexists").parquet(f"{out_dir}/forecasts")
    table = spark.read.parquet(f"{out_dir}/forecasts")
    runs = table.select(F.lit(1).cast("bigint").alias("run_id"), F.lit(1).alias("trial"),
                        F.lit("backtest").alias("mode"), *SERIES, "year", "quarter", "seats", "pred", "std")
    fc.horizon_errors(runs).write.mode("errorifexists").parquet(f"{out_dir}/horizon_errors")
    analysed = accuracy.classify_runs(runs, p.seats)
    accuracy.write_analysis(analysed, runs, f"{out_dir}/analysis", stores.new_run_tag())
    return table


def forecast_next_quarters(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           model_dir: str | None = None) -> DataFrame:
    """Whole forecast: seats for the three quarters after the known schedule, with 95% intervals."""
    p = Prepared(spark, data_dir)
    out_dir = out_dir or work_dir(spark, "forecast")
    model = load_for_scoring(p, model_dir)
    table = _latest_by_quarter(model.predict(p.forecast_windows()))
    table = fc.prediction_interval(table).select(*SERIES, "year", "quarter", "pred", "std", "lower", "upper")
    table.write.mode("errorifexists").parquet(f"{out_dir}/forecasts")
    return spark.read.parquet(f"{out_dir}/forecasts")


# Boosting rounds of each stage of the resumable fit, and steps per loss block.
STAGE_ROUNDS = 10
LOSS_BLOCK = 5


def fit_stages(rows: DataFrame, path: str, stages: int, rounds: int = STAGE_ROUNDS,
               start: list[GBTRegressionModel] | None = None, seed: int = fm.SEED) -> list[GBTRegressionModel]:
    """Boost the ratio label in stages of ``rounds`` trees, each fitted on the previous stages' residual.

    Every stage is saved under ``path/stage-<k>`` as it finishes, so a stopped fit
    resumes from the saved stages; tree building checkpoints its own lineage.
    """
    models = list(start or [])
    for k in range(len(models), len(models) + stages):
        current = _residual(rows, models)
        gbt = GBTRegressor(featuresCol="features", labelCol="residual", predictionCol="stage_pred",
                           maxIter=rounds, maxDepth=3, stepSize=0.1, seed=seed + k, checkpointInterval=5)
        model = gbt.fit(current)
        model.save(f"{path}/stage-{k + 1}")
        models.append(model)
    return models


def boosting_rows(p: Prepared) -> DataFrame:
    """Features and label of every training row, written once: each stage reads them several times."""
    return store_once(fm.training_rows(model_windows(p), p.settings).select("features", "label"), "boosting-rows")


def load_stages(path: str, count: int) -> list[GBTRegressionModel]:
    return [GBTRegressionModel.load(f"{path}/stage-{k + 1}") for k in range(count)]


def _residual(rows: DataFrame, models: list[GBTRegressionModel]) -> DataFrame:
    out = rows.withColumn("residual", F.col("label"))
    for m in models:
        out = m.transform(out).withColumn("residual", F.col("residual") - F.col("stage_pred")).drop("stage_pred")
    return out


def _stage_losses(rows: DataFrame, models: list[GBTRegressionModel]) -> DataFrame:
    """Training loss after every boosting round of every stage: (epoch, step, loss)."""
    spark = rows.sparkSession
    records = []
    for k, m in enumerate(models):
        current = _residual(rows, models[:k])
        losses = m.evaluateEachIteration(current, "squared")
        records += [(k + 1, step + 1, float(v)) for step, v in enumerate(losses)]
    return spark.createDataFrame(records, "epoch int, step int, loss double")


def checkpoint_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit two stages, stop, reload the saved stages and resume for one more; report each stage's loss."""
    p = Prepared(spark, data_dir)
    rows = boosting_rows(p)
    path = work_dir(spark, "stages")
    fit_stages(rows, path, stages=2)
    resumed = fit_stages(rows, path, stages=1, start=load_stages(path, 2))
    losses = _stage_losses(rows, resumed)
    return losses.groupBy("epoch").agg(F.count(F.lit(1)).alias("rounds"), F.min("loss").alias("final_loss")) \
        .withColumn("saved_as", F.concat(F.lit(path + "/stage-"), F.col("epoch").cast("string")))


def loss_curve(spark: SparkSession, data_dir: str, block: int = LOSS_BLOCK) -> DataFrame:
    """Mean training loss per full block of ``block`` rounds in each stage of a staged fit."""
    p = Prepared(spark, data_dir)
    rows = boosting_rows(p)
    models = fit_stages(rows, work_dir(spark, "curve"), stages=2)
    losses = _stage_losses(rows, models)
    blocks = losses.groupBy("epoch", F.floor((F.col("step") - 1) / block).cast("int").alias("block")).agg(
        F.count(F.lit(1)).alias("steps"), F.avg("loss").alias("mean_loss"))
    return blocks.filter(F.col("steps") == block)


# Candidate settings laid over the base settings, one trial per combination, and
# how many trials are fitted at the same time.
GRID = {"reg_param": [1e-4, 1e-2], "coverage": [0.9, 0.95]}
GRID_PARALLELISM = 4


def grid_search(spark: SparkSession, data_dir: str, grid: dict | None = None,
                parallelism: int = GRID_PARALLELISM) -> DataFrame:
    """Fit and backtest every combination of candidate settings; keep each trial's accuracy per horizon.

    Trials are independent, so up to ``parallelism`` of them are submitted at once
    from driver threads (as Spark ML's tuners do); each trial's jobs are distributed
    as usual, and the small jobs of one trial overlap with another's.
    """
    p = Prepared(spark, data_dir)
    grid = grid or GRID
    backtests = store_once(p.backtest_windows(), "backtest-windows")
    names = sorted(grid)
    trials = list(enumerate(itertools.product(*[grid[n] for n in names]), start=1))
    # Every trial fits on the same rows (the seed is not searched).
    shared = fm.fold_rows(model_windows(p), p.settings, fm.ForecastSettings().seed)

    def run(item: tuple[int, tuple]) -> DataFrame:
        trial, values = item
        settings = fm.ForecastSettings(**dict(zip(names, values)))
        model = fm.fit_rows(shared, p.settings, settings)
        scored = _latest_by_quarter(model.predict(backtests))
        runs = scored.select(F.lit(trial).cast("bigint").alias("run_id"), F.lit(trial).alias("trial"),
                             F.lit("backtest").alias("mode"), *SERIES, "year", "quarter", "seats", "pred", "std")
        errors = fc.horizon_errors(runs).withColumn("trial", F.lit(trial)) \
            .withColumn("settings", F.lit(str(settings.as_dict())))
        return store_once(errors, "trial-errors")

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(trials)))) as pool:
        parts = list(pool.map(inheritable_thread_target(spark)(run), trials))
    results = functools.reduce(DataFrame.unionByName, parts)
    return results.select("trial", "settings", "horizon", "n", "mae", "rmse", "mape", "mean_std",
                          *[f"band_{b}" for b in fc.BANDS])
