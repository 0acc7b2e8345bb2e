"""Fits gather sums over their rows, so what they store and hand to an estimator stays small."""

from __future__ import annotations

import numpy as np
from pyspark.ml.regression import LinearRegression
from seatcast.models import forecaster as fm
from tests.test_shared_rows import SETTINGS, _windows


def test_estimators_get_a_small_table_and_find_the_same_model(spark, monkeypatch):
    windows, given, fit = _windows(spark), [], LinearRegression.fit
    rows = fm.training_rows(windows, SETTINGS)
    whole = fm._linear(fm.ForecastSettings()).fit(rows).coefficients.toArray()
    monkeypatch.setattr(fm, "REWEIGHTINGS", 0)
    monkeypatch.setattr(LinearRegression, "fit", lambda self, df, *more: given.append(df.count()) or fit(self, df, *more))
    model = fm.fit_gaussian(windows, SETTINGS)
    assert np.allclose(model.mean.coefficients.toArray(), whole, rtol=1e-6, atol=1e-8)
    # Two points per value, for each horizon, season and fold at most.
    assert max(given) <= 2 * 4 * SETTINGS.horizon * 4 * fm.FOLDS
