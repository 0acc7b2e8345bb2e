"""Jobs that read only seats do not build the whole panel."""

from __future__ import annotations

from pyspark.sql import functions as F

from seatcast.plans import accuracy, context
from seatcast.plans.context import Prepared
from seatcast.sources import reports
from seatcast.sources.schemas import MARKET_MEASURES, MEASURES, SCHEDULE_MEASURES
from tests.test_loading import batch_rows, perf_rows, write


def _folder(spark, tmp_path) -> str:
    perf = perf_rows(spark, [("Q1 2020", "AB", "1", 1.0, 1), ("Q1 2020", "AB", "1", 2.0, 1), ("Q2 2020", "CD", "1", 3.0, 2)])
    sched = spark.createDataFrame([("Q1 2020", "AB", "XXX", "YYY", 1.0, 50.0, None, 1)],
                                  "quarter_label string, carrier string, orig string, dest string, "
                                  + ", ".join(f"{m} double" for m in SCHEDULE_MEASURES) + ", batch_id long")
    runs = spark.createDataFrame([(1, 1, "backtest", "AB", "XXX", "YYY", 2021, 1, 5.0, 6.0, 1.0)],
                                 "run_id long, trial int, mode string, carrier string, orig string, dest string, year int, "
                                 "quarter int, seats double, pred double, std double")
    return write(tmp_path, perf_reports=perf, sched_history=sched, report_batches=batch_rows(spark, [1, 2]), forecast_runs=runs)


def test_seats_need_no_panel_and_equal_its_own(spark, tmp_path, monkeypatch):
    folder, taken, load = _folder(spark, tmp_path), [], reports.load_performance

    def noted(perf, batches, measures=MEASURES):
        taken.append(measures)
        return load(perf, batches, measures)

    monkeypatch.setattr(context.reports, "load_performance", noted)
    assert accuracy.union_history(spark, folder).count() == 3
    assert taken == [MARKET_MEASURES]
    alone, p = Prepared(spark, folder).seats, Prepared(spark, folder)
    assert sorted(alone.collect()) == sorted(p.panel.select(alone.columns).collect())
    assert Prepared(spark, folder).seats.inputFiles() == p.panel.inputFiles()


def test_first_measures_are_those_of_the_whole_row(spark):
    perf = perf_rows(spark, [("Q1 2020", "AB", "1", float(i % 3), 1) for i in range(9)]).withColumns(
        {m: F.rand(i) for i, m in enumerate(MEASURES[1:])})
    whole, part = (reports.load_performance(perf, batch_rows(spark, [1]), m).current for m in (MEASURES, MARKET_MEASURES))
    assert part.collect() == whole.select(part.columns).collect()
