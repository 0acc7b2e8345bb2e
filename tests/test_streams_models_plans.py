"""Request streams, model checks on a planted signal, and physical-plan checks.

Requests and series below are made up for the tests.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from seatcast.models import forecaster as fm
from seatcast.operators import windows as win
from seatcast.plans.context import Prepared
from seatcast.sources import reports
from seatcast.sources.schemas import TREND_REQUESTS
from seatcast.streaming import route_trend as trend


def _panel(spark, n_quarters=12):
    rows = []
    for q in range(n_quarters):
        rows.append(("LV", "FZH", "YPK", 8081 + q, 1000.0 + q))
        rows.append(("LV", "YPK", "FZH", 8081 + q, 2000.0 + q))
        rows.append(("CN", "ZNH", "QYZ", 8081 + q, 3000.0 + q))
    rows += [("CN", "AAA", "BBB", 8081 + q, 1.0) for q in range(5)]
    return spark.createDataFrame(rows, "carrier string, orig string, dest string, qidx int, seats double")


REQUESTS = [
    (1, " lv\t,\tFzhypk　"),          # odd spaces, lower case
    (2, "LV YPK-FZH trailing junk"),           # no comma, hyphen, reversed, junk after the route
    (3, "cn, znh qyz"),                        # space inside the route
    (4, "CN, AAABBB"),                         # fewer than 10 matching rows
    (5, "XX, FZHYPK"),                         # unknown carrier
    (6, "LV, FZH"),                            # a lone airport
    (7, "LV,FZHYPK" + " ." * 500),             # very long trailing junk
]


def _requests(spark):
    import datetime as dt
    return spark.createDataFrame([(i, dt.datetime(2023, 5, 1), t) for i, t in REQUESTS], TREND_REQUESTS)


def test_request_parsing(spark):
    parsed = {r["request_id"]: (r["carrier"], r["route"]) for r in trend.parse_requests(_requests(spark)).collect()}
    assert parsed[1] == ("LV", "FZHYPK")
    assert parsed[3] == ("CN", "QYZZNH")
    assert parsed[6][1] is None
    assert parsed[7][1] is None


def test_route_trend_rows_and_positions(spark):
    out = trend.route_trend(_requests(spark), _panel(spark)).collect()
    by_request = {}
    for r in out:
        by_request.setdefault(r["request_id"], []).append(r)
    assert set(by_request) == {1, 3}
    rows = sorted(by_request[1], key=lambda r: r["position"])
    assert len(rows) == 24 and [r["position"] for r in rows] == list(range(1, 25))
    assert rows[0]["orig"] == "FZH" and rows[1]["orig"] == "YPK"


def test_route_trend_stream_equals_batch(spark, tmp_path):
    requests_dir = tmp_path / "requests"
    _requests(spark).write.parquet(str(requests_dir))
    panel = _panel(spark)
    query = trend.start_route_trend_stream(spark, str(requests_dir), panel, str(tmp_path / "answers"),
                                           str(tmp_path / "stream-checkpoint"))
    query.awaitTermination(120)
    streamed = spark.read.parquet(str(tmp_path / "answers")).select(*trend.OUTPUT_COLUMNS).collect()
    batch = trend.route_trend(_requests(spark), panel).collect()
    assert sorted(streamed) == sorted(batch)


def _planted(spark, n_series=60, n_quarters=40, seed=7):
    """Series with a yearly pattern and noise; the last quarters are held out."""
    rng = random.Random(seed)
    season = [1.0, 1.15, 1.25, 0.9]
    rows = []
    for s in range(n_series):
        level = rng.uniform(1e3, 1e5)
        growth = rng.uniform(-0.01, 0.02)
        for q in range(n_quarters):
            qidx = 8041 + q
            value = level * (1 + growth) ** q * season[(qidx - 1) % 4] * math.exp(rng.gauss(0, 0.03))
            rows.append(("AB", f"S{s:02d}", "ZZZ", qidx, 2010, value))
    return spark.createDataFrame(rows, "carrier string, orig string, dest string, qidx int, year int, seats double")


def test_model_beats_last_known_and_covers(spark, tmp_path):
    settings = win.WindowSettings(start_year=2000)
    panel = _planted(spark)
    b = win.Boundaries(last=9999, train_end=9999, forecast_start=0, backtest_start=0)
    windows = win.training_windows(panel, b, settings)
    cut = 8041 + 30
    train = windows.filter(F.col("anchor_qidx") + 5 < cut)
    test = windows.filter(F.col("anchor_qidx") >= cut)
    model = fm.fit_gaussian(train, settings)
    scored = model.predict(test).join(test.select("carrier", "orig", "dest", "anchor_qidx",
                                                  F.element_at("known_seats", 2).alias("last")),
                                      ["carrier", "orig", "dest", "anchor_qidx"])
    by_h = scored.groupBy("horizon").agg(
        F.avg(F.abs(F.col("seats") - F.col("pred"))).alias("mae"),
        F.avg(F.abs(F.col("seats") - F.col("last"))).alias("naive"),
        F.avg((F.abs(F.col("seats") - F.col("pred")) <= 1.96 * F.col("std")).cast("double")).alias("cover"),
        F.min("std").alias("min_std")).collect()
    for r in by_h:
        assert r["mae"] < r["naive"]
        assert r["min_std"] > 0
        assert 0.8 <= r["cover"] <= 1.0
    path = str(tmp_path / "model")
    model.save(path)
    again = fm.SeatForecaster.load(path).predict(test)
    first = model.predict(test)
    key = ["carrier", "orig", "dest", "anchor_qidx", "horizon"]
    a = {tuple(r[k] for k in key): (r["pred"], r["std"]) for r in first.collect()}
    b2 = {tuple(r[k] for k in key): (r["pred"], r["std"]) for r in again.collect()}
    assert a.keys() == b2.keys()
    assert all(math.isclose(a[k][0], b2[k][0]) and math.isclose(a[k][1], b2[k][1]) for k in a)


def test_same_seed_same_predictions(spark):
    settings = win.WindowSettings(start_year=2000)
    b = win.Boundaries(last=9999, train_end=9999, forecast_start=0, backtest_start=0)
    windows = win.training_windows(_planted(spark, n_series=20, n_quarters=25), b, settings)
    p1 = sorted(r["pred"] for r in fm.fit_point(windows, settings).predict(windows).collect())
    p2 = sorted(r["pred"] for r in fm.fit_point(windows, settings).predict(windows).collect())
    assert p1 == p2


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plans_stay_in_the_jvm(spark, small_dir):
    p = Prepared(spark, small_dir)
    plan = _plan(p.panel)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Python" not in _plan(p.training_windows())


def test_stored_current_table_prunes_years_and_columns(spark, small_dir, tmp_path):
    p = Prepared(spark, small_dir)
    path = str(tmp_path / "current")
    reports.write_current(p.perf_current, path)
    read = spark.read.parquet(path).filter(F.col("year") == 2020).select("qidx", "carrier", "seats_per_day")
    plan = _plan(read)
    assert "PartitionFilters: [isnotnull(year" in plan and "= 2020)" in plan
    assert "load_factor" not in plan


def test_market_window_is_partitioned(spark, small_dir):
    plan = _plan(Prepared(spark, small_dir).panel)
    assert "SinglePartition" not in plan


def test_window_counts_equal_each_sample_table(spark, small_dir):
    from seatcast.plans import samples
    counts = {r["kind"]: r["n"] for r in samples.window_counts(spark, small_dir).collect()}
    assert counts == {
        "training": samples.training_windows(spark, small_dir).count(),
        "contiguous": samples.contiguous_windows(spark, small_dir).count(),
        "backtest": samples.backtest_windows(spark, small_dir).count(),
        "forecast": samples.forecast_windows(spark, small_dir).count(),
    }


def test_grid_trials_in_parallel_equal_one_at_a_time(spark, small_dir):
    from seatcast.plans import modelling
    grid = {"reg_param": [1e-4, 1e-1], "coverage": [0.9]}
    key = ["trial", "horizon"]

    def table(parallelism):
        out = modelling.grid_search(spark, small_dir, grid, parallelism=parallelism)
        return {tuple(r[k] for k in key): r.asDict() for r in out.collect()}

    together, alone = table(2), table(1)
    assert together.keys() == alone.keys()
    assert {k[0] for k in together} == {1, 2}
    for k, row in together.items():
        for col, value in row.items():
            if isinstance(value, float):
                assert math.isclose(value, alone[k][col], rel_tol=1e-9, abs_tol=1e-12), (k, col)
            else:
                assert value == alone[k][col], (k, col)


def test_analysis_report_writes_segment_errors_of_its_rows(spark, small_dir, tmp_path):
    from seatcast.plans import accuracy
    from seatcast.sources import stores
    out = str(tmp_path / "analysis")
    returned = accuracy.analysis_report(spark, small_dir, out_dir=out)
    written_rows = stores.read_per_trial(spark, f"{out}/analysed_rows").select(*returned.columns)
    assert sorted(written_rows.collect()) == sorted(returned.collect())
    key = ["trial", "qidx", "competition_level", "market_size"]
    written = {tuple(r[k] for k in key): r.asDict()
               for r in stores.read_per_trial(spark, f"{out}/segment_errors").collect()}
    direct = {tuple(r[k] for k in key): r.asDict() for r in accuracy.segment_errors(spark, small_dir).collect()}
    assert written.keys() == direct.keys() and written
    for k, row in direct.items():
        for col, value in row.items():
            if isinstance(value, float):
                assert math.isclose(value, written[k][col], rel_tol=1e-9, abs_tol=1e-9), (k, col)
            else:
                assert value == written[k][col], (k, col)
