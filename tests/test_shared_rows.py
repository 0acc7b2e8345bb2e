"""Jobs that read the same derived rows several times build them once."""

from __future__ import annotations

import pytest
from seatcast.models import forecaster as fm
from seatcast.operators import windows as win
from seatcast.plans import modelling

SETTINGS = win.WindowSettings(start_year=2000)


def _windows(spark):
    rows = [("AB", f"S{s}", "ZZZ", 8041 + q, 2010, 100.0 * (s + 1) + 7 * (q % 4) + q) for s in range(12) for q in range(20)]
    panel = spark.createDataFrame(rows, "carrier string, orig string, dest string, qidx int, year int, seats double")
    b = win.Boundaries(last=9999, train_end=9999, forecast_start=0, backtest_start=0)
    return win.training_windows(panel, b, SETTINGS)


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


class Stopped(Exception):
    pass


@pytest.mark.parametrize("job", [modelling.checkpoint_resume, modelling.loss_curve])
def test_staged_fits_read_stored_rows(spark, small_dir, monkeypatch, job):
    def fit(rows, *args, **more):
        assert "Window" not in _plan(rows)
        raise Stopped

    monkeypatch.setattr(modelling, "fit_stages", fit)
    with pytest.raises(Stopped):
        job(spark, small_dir)


def test_ensemble_members_share_training_rows(spark, monkeypatch):
    stored, store = [], fm.store_once
    monkeypatch.setattr(fm, "store_once", lambda df, name: stored.append(name) or store(df, name))
    windows = _windows(spark)
    out = fm.ensemble(windows, windows, members=3, settings=SETTINGS)
    assert stored.count("training-rows") == 1
    assert out.count() == windows.count() * SETTINGS.horizon
    assert out.filter("std > 0").count() > 0
