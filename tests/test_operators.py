"""Hand-worked cases and properties of the operators, on small tables built here.

All codes, quarters and figures below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from seatcast.functions import codes, quarters
from seatcast.operators import analysis as ana
from seatcast.operators import forecasts as fc
from seatcast.operators import panel as panel_ops
from seatcast.operators import ranking
from seatcast.operators import windows as win
from seatcast.sources import dimensions, reports, stores
from seatcast.sources.schemas import PERF_REPORTS, REPORT_BATCHES, SCHEDULE


def test_quarter_arithmetic(spark):
    df = spark.createDataFrame([("Q1 2004",), ("Q4 2023",), ("Q3 2019",)], "quarter_label string")
    rows = {r["quarter_label"]: r for r in df.select(
        "quarter_label", quarters.label_qidx("quarter_label").alias("qidx"),
        quarters.time_offset(quarters.label_year("quarter_label"), quarters.label_quarter("quarter_label")).alias("o"),
        quarters.shift_label(quarters.label_qidx("quarter_label"), 1).alias("next")).collect()}
    assert rows["Q1 2004"]["qidx"] == 8017
    assert math.isclose(rows["Q1 2004"]["o"], 315.36)
    assert rows["Q4 2023"]["next"] == "Q1 2024"
    assert quarters.label_to_qidx_literal("Q1 2023") == 8093
    assert quarters.qidx_to_label_literal(8093) == "Q1 2023"


def test_label_validation_and_regime(spark):
    labels = ["Q1 2020", "Q5 2020", "q1 2020", " Q1 2020", None, "Q3 2019", "Q4 2019", "Q2 2021", "Q3 2021"]
    df = spark.createDataFrame([(x,) for x in labels], "l string")
    valid = [r[0] for r in df.select(quarters.is_valid_label("l")).collect()]
    assert valid == [True, False, False, False, False, True, True, True, True]
    reg = df.filter(quarters.is_valid_label("l")).select(quarters.regime(quarters.label_qidx("l"))).collect()
    assert [r[0] for r in reg] == [2, 1, 2, 2, 3]


def test_clean_miles(spark):
    df = spark.createDataFrame([("1,200",), (" 2,927 ",), ("abc",), ("",), ("NaN",), ("1.5",)], "m string")
    got = [r[0] for r in df.select(codes.clean_miles("m")).collect()]
    assert got == [1200.0, 2927.0, None, None, None, 1.5]


def _batches(spark, rows):
    return spark.createDataFrame(rows, REPORT_BATCHES)


def _perf(spark, rows):
    """Rows of (label, carrier, orig, dest, miles, seats_per_day, pax_per_day, batch)."""
    full = []
    for label, c, o, d, miles, spd, pax, batch in rows:
        values = {f.name: None for f in PERF_REPORTS.fields}
        values.update(quarter_label=label, carrier=c, orig=o, dest=d, miles=miles, seats_per_day=spd,
                      deps_per_day=1.0, pax_per_day=pax, batch_id=batch)
        full.append(tuple(values[f.name] for f in PERF_REPORTS.fields))
    return spark.createDataFrame(full, PERF_REPORTS)


def test_latest_version_wins_and_quarantine(spark):
    t0 = dt.datetime(2020, 5, 1)
    batches = _batches(spark, [
        (1, "performance", "Q1 2020", "f1", t0, 3, None),
        (2, "performance", "Q2 2020", "f2", t0 + dt.timedelta(days=90), 2, None),
        (3, "performance", "Q1 2020", "f3", t0 + dt.timedelta(days=3), 1, 1),
    ])
    perf = _perf(spark, [
        ("Q1 2020", "AB", "XXX", "YYY", "1,000", 10.0, 5.0, 1),
        ("Q1 2020", "AB", "XXX", "YYY", "1,000", 10.0, 5.0, 1),      # exact repeat
        ("Q1 2020", "AB", "XXX", "YYY", "1,000", 12.0, 5.0, 3),      # reload, loaded later: wins
        (None, "NA", "XXX", "YYY", "900", 7.0, 1.0, 2),              # label from its batch; NA is a code
        ("Q1 2020", "  ", "XXX", "YYY", "900", 7.0, 1.0, 1),         # blank carrier: quarantined
        ("Q9 2020", "CD", "XXX", "YYY", "900", 7.0, 1.0, 1),         # bad label: quarantined
    ])
    loaded = reports.load_performance(perf, batches)
    cur = {(r["quarter_label"], r["carrier"]): r for r in loaded.current.collect()}
    assert set(cur) == {("Q1 2020", "AB"), ("Q2 2020", "NA")}
    assert cur[("Q1 2020", "AB")]["seats_per_day"] == 12.0 and cur[("Q1 2020", "AB")]["batch_id"] == 3
    assert cur[("Q1 2020", "AB")]["miles"] == 1000.0
    assert sorted(r["quarantine_reason"] for r in loaded.quarantined.collect()) == ["bad quarter label", "blank carrier"]


def test_forward_merge_equals_single_pass(spark):
    t0 = dt.datetime(2023, 4, 1)
    batches = _batches(spark, [
        (10, "forward_schedule", "Q1 2023", "a", t0, 2, None),
        (11, "forward_schedule", "Q1 2023", "b", t0 + dt.timedelta(days=90), 2, None),
    ])
    rows = [("Q2 2023", "AB", "XXX", "YYY", 1.0, 100.0, None, 10), ("Q3 2023", "AB", "XXX", "YYY", 1.0, 200.0, None, 10),
            ("Q3 2023", "AB", "XXX", "YYY", 1.0, 0.0, None, 11), ("Q4 2023", "AB", "XXX", "YYY", 1.0, 50.0, None, 11)]
    fwd = spark.createDataFrame(rows, SCHEDULE)
    single = reports.load_forward_schedule(fwd, batches).current
    first = reports.load_forward_schedule(fwd.filter("batch_id = 10"), batches).current
    merged = reports.merge_forward_file(first, fwd.filter("batch_id = 11"), batches).current
    key = ["qidx", "carrier", "orig", "dest"]
    assert sorted(single.select(*key, "seats").collect()) == sorted(merged.select(*key, "seats").collect())
    seats = {r["qidx"]: r["seats"] for r in single.collect()}
    assert seats[2023 * 4 + 3] == 0.0  # a later cancellation stays 0
    changes = {r["qidx"]: r for r in reports.forward_schedule_changes(fwd, batches).collect()}
    assert changes[2023 * 4 + 3]["changed"] and changes[2023 * 4 + 3]["cancelled"]
    assert not changes[2023 * 4 + 2]["changed"] and changes[2023 * 4 + 2]["n_versions"] == 1


def test_imputation_and_market_features(spark):
    perf = spark.createDataFrame(
        [("Q1 2020", 2020, 1, 8081, "AB", "DEN", "LAS", 1200.0, 1.0, 100.0, 30.0),
         ("Q1 2020", 2020, 1, 8081, "CD", "DEN", "LAS", 500.0, 1.0, 3.0, 10.0),
         ("Q1 2020", 2020, 1, 8081, "EF", "AAA", "BBB", 500.0, 1.0, 3.0, None)],
        "quarter_label string, year int, quarter int, qidx int, carrier string, orig string, dest string, "
        "miles double, deps_per_day double, seats_per_day double, pax_per_day double")
    sched = spark.createDataFrame([(8081, "CD", "DEN", "LAS", 10.0, 300.0, 150000.0)],
                                  "qidx int, carrier string, orig string, dest string, flights double, seats double, asms double")
    out = {r["carrier"]: r for r in panel_ops.market_panel(perf, sched).collect()}
    ab = out["AB"]
    assert (ab["seats"], ab["flights"], ab["asms"], ab["imputed"]) == (9000.0, 90.0, 10_800_000.0, True)
    assert out["CD"]["seats"] == 300.0 and not out["CD"]["imputed"]
    assert ab["competitors"] == 2 and math.isclose(ab["share"], 0.75) and math.isclose(out["CD"]["share"], 0.25)
    assert ab["market_size"] == 9300.0
    assert out["EF"]["share"] is None and out["EF"]["competitors"] == 1


def _series(spark, seats, start=8081):
    rows = [("AB", "XXX", "YYY", start + i, start // 4, s) for i, s in enumerate(seats)]
    return spark.createDataFrame(rows, "carrier string, orig string, dest string, qidx int, year int, seats double")


def test_training_windows_hand_case(spark):
    settings = win.WindowSettings(input_len=3, skip=2, horizon=2, start_year=2000)
    panel = _series(spark, [10.0, 20.0, 30.0, 40.0, 50.0, 60.0, 70.0, 80.0])
    b = win.Boundaries(last=9999, train_end=9999, forecast_start=0, backtest_start=0)
    got = sorted((r["input_seats"], r["known_seats"], r["target_seats"])
                 for r in win.training_windows(panel, b, settings).collect())
    assert got == [([10.0, 20.0, 30.0], [40.0, 50.0], [60.0, 70.0]), ([20.0, 30.0, 40.0], [50.0, 60.0], [70.0, 80.0])]


def test_window_count_property_and_nulls_in_place(spark):
    settings = win.WindowSettings()
    b = win.Boundaries(last=9999, train_end=9999, forecast_start=0, backtest_start=0)
    for n in (0, 14, 15, 21):
        seats = [float(i + 1) for i in range(n)]
        if n > 3:
            seats[2] = None
        if n == 0:
            continue
        wins = win.training_windows(_series(spark, seats), b, settings).collect()
        assert len(wins) == max(0, n - 14)
        for w in wins:
            assert len(w["input_seats"]) == 10 and len(w["known_seats"]) == 2 and len(w["target_seats"]) == 3
    first = win.training_windows(_series(spark, [1.0, 2.0, None] + [float(i) for i in range(4, 16)]), b, settings) \
        .orderBy("anchor_qidx").first()
    assert first["input_seats"][2] is None


def test_attach_schedule_aligns_by_quarter(spark):
    eligible = spark.createDataFrame([("AB", "XXX", "YYY")], "carrier string, orig string, dest string")
    fwd = spark.createDataFrame([("AB", "XXX", "YYY", 8093, 100.0), ("AB", "XXX", "YYY", 8095, 300.0)],
                                "carrier string, orig string, dest string, qidx int, seats double")
    row = win.attach_schedule(eligible, fwd, 8093, 8095, "backtest").first()
    assert row["seats"] == [100.0, 0.0, 300.0]


def test_gaps_fill_and_pad(spark):
    perf = _series(spark, [1.0, 2.0, 3.0], start=0).drop("qidx")
    perf = perf.withColumn("qidx", F.element_at(F.array(F.lit(8081), F.lit(8084), F.lit(8085)),
                                                (F.col("seats")).cast("int")))
    gaps = win.find_gaps(perf).collect()
    assert [(g["missing_label"], g["gap_length"]) for g in gaps] == [("Q2 2020", 2)]
    filled = win.fill_gaps(perf).orderBy("qidx").collect()
    assert [r["qidx"] for r in filled] == [8081, 8082, 8083, 8084, 8085]
    assert [r["filled"] for r in filled] == [False, True, True, False, False]
    assert filled[1]["seats"] == -1e10 and filled[1]["q2"] == 1
    pads = win.pad_history(perf).collect()
    assert len(pads) == 12 and max(p["qidx"] for p in pads) == 8080


def test_horizon_errors_hand_case(spark):
    rows = [(1, 1, "backtest", "AB", f"X{i}", "YYY", 2023, 1, s, p, 1.0)
            for i, (s, p) in enumerate([(100.0, 100.5), (200.0, 208.0), (400.0, 368.0), (1000.0, 1300.0)])]
    runs = spark.createDataFrame(rows, "run_id bigint, trial int, mode string, carrier string, orig string, "
                                       "dest string, year int, quarter int, seats double, pred double, std double")
    r = fc.horizon_errors(runs).first()
    assert math.isclose(r["mae"], 85.125) and math.isclose(r["rmse"], 150.9042, rel_tol=1e-6)
    assert math.isclose(r["mape"], 10.625)
    assert (r["band_1"], r["band_5"], r["band_10"], r["band_20"]) == (0.25, 0.5, 0.75, 0.75)


def test_best_routes_hand_case(spark):
    rows = [(1, 1, "backtest", "AB", o, "YYY", 2023, q, s, p, None) for o, q, s, p in [
        ("A01", 1, 100.0, 101.0), ("A01", 2, 100.0, 104.0),
        ("A02", 1, 100.0, 101.0), ("A02", 2, 100.0, 105.0),
        ("A03", 1, 100.0, 101.0), ("A03", 2, 0.0, 5.0)]]
    runs = spark.createDataFrame(rows, "run_id bigint, trial int, mode string, carrier string, orig string, "
                                       "dest string, year int, quarter int, seats double, pred double, std double")
    assert [r["orig"] for r in fc.best_routes(runs).collect()] == ["A01"]


def test_size_class_hand_case(spark):
    rows = spark.createDataFrame([(1, "AB", "R", i, s) for i, s in enumerate([1.0, 2.0, 4.0, 10.0, None])],
                                 "trial int, carrier string, route string, qidx int, seats double")
    labels = {r["seats"]: r["market_size"] for r in ana.size_class(rows).collect()}
    assert labels == {1.0: "tiny", 2.0: "small", 4.0: "large", 10.0: "super", None: None}
    cuts = ranking.exact_quantiles(rows, "seats", [0.25, 0.5, 0.75], ["trial"]).first()
    assert (cuts["q_0"], cuts["q_1"], cuts["q_2"]) == (1.75, 3.0, 5.5)


def test_undirected_fold(spark):
    rows = spark.createDataFrame(
        [(1, "AB", "DEN", "LAS", 8081, 100.0, None, None, False), (1, "AB", "LAS", "DEN", 8081, 200.0, None, None, False)],
        "trial int, carrier string, orig string, dest string, qidx int, seats double, pred double, std double, "
        "is_forecast boolean")
    assert ana.undirected_mean(rows).first()["seats"] == 150.0
    assert ana.undirected_sum(rows).first()["seats"] == 300.0
    assert ana.undirected_mean(rows).first()["route"] == "DENLAS"


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_quantiles_match_numpy_across_partitions(spark, seed):
    import numpy as np
    rng = random.Random(seed)
    groups = {g: [rng.choice([rng.random() * 100, float(rng.randint(0, 5))]) for _ in range(rng.randint(1, 300))]
              for g in range(3)}
    df = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs], "g int, v double").repartition(7)
    got = {r["g"]: (r["q_0"], r["q_1"]) for r in ranking.exact_quantiles(df, "v", [0.33, 0.9], ["g"]).collect()}
    for g, vs in groups.items():
        want = np.quantile(np.array(vs), [0.33, 0.9])
        assert all(math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12) for a, b in zip(got[g], want))


def test_dense_codes_are_positions(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("a",), ("B",)], "v string").repartition(3)
    codes_ = {r["v"]: r["code"] for r in ranking.dense_codes(df, "v").collect()}
    assert codes_ == {"B": 0, "a": 1, "b": 2, "c": 3}


def test_dimension_duplicate_fails(spark):
    df = spark.createDataFrame([("AAA",), ("AAA",)], "airport string")
    with pytest.raises(dimensions.DuplicateKeyError):
        dimensions.require_unique(df, ["airport"], "airport_pop")


def test_report_store_refuses_mismatch_and_retires_reload(spark, tmp_path):
    t0 = dt.datetime(2020, 1, 1)
    batches = _batches(spark, [(1, "performance", "Q1 2020", "a", t0, 1, None),
                               (2, "performance", "Q1 2020", "b", t0, 1, 1)])
    first = _perf(spark, [("Q1 2020", "AB", "XXX", "YYY", "1", 1.0, 1.0, 1)])
    store = stores.ReportStore(str(tmp_path / "reports"))
    store.append(first, batches.filter("batch_id = 1"))
    wrong = first.withColumnRenamed("miles", "distance")
    with pytest.raises(stores.SchemaMismatch):
        store.append(wrong, batches.filter("batch_id = 2"))
    assert store.read(spark).count() == 1
    reload_ = _perf(spark, [("Q1 2020", "AB", "XXX", "YYY", "1", 2.0, 1.0, 2)])
    store.append(reload_, batches.filter("batch_id = 2"))
    kept = store.read(spark).collect()
    assert [(r["batch_id"], r["seats_per_day"]) for r in kept] == [(2, 2.0)]
    # Repeating an append adds nothing.
    store.append(first.union(reload_), batches)
    assert store.read(spark).collect() == kept


def test_stage_store_reuses_by_fingerprint(spark, tmp_path):
    df = spark.createDataFrame([(1, 2.0)], "a int, b double")
    fp = stores.settings_fingerprint({"k": 1}, {"t": df})
    assert fp != stores.settings_fingerprint({"k": 2}, {"t": df})
    assert fp != stores.settings_fingerprint({"k": 1}, {"t": df.union(df)})
    store = stores.StageStore(str(tmp_path / "stages"))
    built, reused = store.reuse_or_build(spark, "s", fp, lambda: df)
    assert not reused and built.count() == 1
    again, reused = store.reuse_or_build(spark, "s", fp, lambda: df)
    assert reused and again.collect() == built.collect()


def test_stage_after_a_killed_write(spark, tmp_path):
    store = stores.StageStore(str(tmp_path / "stages"))
    (tmp_path / "stages" / "s" / "f" / "data-old" / "_temporary").mkdir(parents=True)
    (tmp_path / "stages" / "s" / "f" / "complete" / "_temporary").mkdir(parents=True)
    df = spark.createDataFrame([(2020, 1), (2021, 2)], "year int, seats int")
    built, reused = store.reuse_or_build(spark, "s", "f", lambda: df, partition_by="year")
    again, reused_later = store.reuse_or_build(spark, "s", "f", lambda: df, partition_by="year")
    assert (reused, reused_later) == (False, True)
    assert built.columns == again.columns == df.columns
    assert sorted(again.collect()) == sorted(df.collect())


def test_report_rewritten_without_rows_replaces_the_old_one(spark, tmp_path):
    path = str(tmp_path / "report")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "trial int, route string")
    stores.write_per_trial(df, path, stores.new_run_tag(), trials=df)
    stores.write_per_trial(df.limit(0), path, stores.new_run_tag(), trials=df.filter("trial = 1"))
    assert [(r["trial"], r["route"]) for r in stores.read_per_trial(spark, path).collect()] == [(2, "b")]


def test_segment_pivot_averages_over_quarters(spark):
    seg = spark.createDataFrame([(1, 8093, "Few", "tiny", 10.0), (1, 8094, "Few", "tiny", 20.0)],
                                "trial int, qidx int, competition_level string, market_size string, mae double")
    for m in ana.SEGMENT_METRICS[1:]:
        seg = seg.withColumn(m, F.lit(None).cast("double"))
    rows = {r["metric"]: r for r in ana.segment_pivot(seg).collect()}
    assert rows["mae"]["few_tiny"] == 15.0 and rows["mae"]["high_super"] is None


def test_pad_array_to_longest(spark):
    df = spark.createDataFrame([([1.0, 2.0],), ([1.0, 2.0, 3.0],), ([],)], "a array<double>")
    longest = F.max(F.size("a")).over(Window.partitionBy())
    got = [r[0] for r in df.select(codes.pad_array("a", longest, 0.0)).collect()]
    assert sorted(got) == sorted([[1.0, 2.0, 0.0], [1.0, 2.0, 3.0], [0.0, 0.0, 0.0]])
    ints = spark.createDataFrame([([4, 5],)], "a array<int>")
    assert ints.select(codes.pad_array("a", 4, -1)).first()[0] == [4, 5, -1, -1]


def test_forward_merge_reads_only_the_file_quarters(spark, tmp_path):
    from seatcast.plans import loading
    path = str(tmp_path / "forward")
    # Made-up stored rows in three quarters; the incoming file holds one of them.
    stored = spark.createDataFrame(
        [(q, "AA", "BBB", "CCC") for q in (8093, 8094, 8095)], "qidx int, carrier string, orig string, dest string")
    stored.write.partitionBy("qidx").parquet(path)
    # As in the merge, the quarters come from one file of a larger table.
    files = spark.createDataFrame([(8094, 11), (8095, 12)], "qidx int, batch_id bigint")
    held = files.filter(F.col("batch_id") == 11).select("qidx").distinct()
    touched = loading._read_forward(spark, path, stored.schema).join(F.broadcast(held), "qidx", "left_semi")
    plan = touched._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruning" in plan.lower()
    assert [r["qidx"] for r in touched.collect()] == [8094]


def test_hot_value_is_counted_before_the_sort_and_quantiles_hold(spark):
    import numpy as np
    # Made-up values: half of them are one hot value, the rest distinct.
    values = [0.0] * 4000 + [float(v) for v in range(1, 4001)]
    df = spark.createDataFrame([(1, v) for v in values], "g int, v double").repartition(8)
    probs = [0.25, 0.5, 0.75]
    got = ranking.exact_quantiles(df, "v", probs, ["g"]).first()
    assert [got[f"q_{k}"] for k in range(3)] == pytest.approx(list(np.quantile(values, probs)))
    # Equal values are one row with a count before the sort, so none of them can fill a partition.
    counted = df.groupBy("g", "v").count()
    placed = ranking.global_positions(counted, ["g", "v"], "pos", rows_col="count")
    positions = {r["v"]: r["pos"] for r in placed.collect()}
    assert positions == {0.0: 0, **{float(v): 3999 + v for v in range(1, 4001)}}
