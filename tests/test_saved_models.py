"""Jobs that score with a saved model start no fit."""

from __future__ import annotations

from seatcast.models import forecaster as fm
from seatcast.plans import modelling


def test_scoring_with_a_saved_model_fits_nothing(spark, small_dir, tmp_path, monkeypatch):
    modelling.train_forecaster(spark, small_dir, str(tmp_path / "trained"))
    shared = sorted(map(tuple, modelling.score_windows(spark, small_dir).collect()))

    def fit(*_):
        raise AssertionError("a fit was started")

    for name in ("fit_gaussian", "fit_rows"):
        monkeypatch.setattr(fm, name, fit)
    given = modelling.score_windows(spark, small_dir, str(tmp_path / "trained"))
    assert sorted(map(tuple, given.collect())) == shared
    # Later jobs over the same files find the model that the first one left.
    assert modelling.forecast_next_quarters(spark, small_dir).count() == len(shared)
    assert modelling.backtest_forecasts(spark, small_dir).count() > 0
