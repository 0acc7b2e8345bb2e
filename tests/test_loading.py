"""Loading jobs over made-up report files: ties, bad rows, repeated and stopped loads."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from seatcast.plans import loading
from seatcast.plans.context import Prepared
from seatcast.sources import current_table, reports, stores
from seatcast.sources.schemas import MEASURES, PERF_REPORTS, REPORT_BATCHES, SCHEDULE
from seatcast.sources.tables import ReportTables, read_table

START = dt.datetime(2020, 1, 1)


def batch_rows(spark, ids, kind="performance"):
    """Batches loaded a day apart, but the last two at the same time."""
    rows = [(b, kind, "Q1 2020", f"file-{b}", START + dt.timedelta(days=min(i, len(ids) - 2)), 1, None)
            for i, b in enumerate(ids)]
    return spark.createDataFrame(rows, REPORT_BATCHES)


def perf_rows(spark, rows):
    """Rows of (label, carrier, miles, seats_per_day, batch) on one route."""
    full = [{**dict.fromkeys(PERF_REPORTS.fieldNames()), "quarter_label": q, "carrier": c, "orig": "XXX", "dest": "YYY",
             "miles": m, "seats_per_day": s, "batch_id": b} for q, c, m, s, b in rows]
    return spark.createDataFrame([tuple(r[f] for f in PERF_REPORTS.fieldNames()) for r in full], PERF_REPORTS)


def write(folder, **tables):
    for name, df in tables.items():
        df.write.mode("append").parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_ties_go_to_more_miles(spark):
    perf = perf_rows(spark, [("Q1 2020", "AB", "975", 1.0, 1), ("Q1 2020", "AB", "1,811", 1.0, 1)])
    loaded = reports.load_performance(perf, batch_rows(spark, [1, 2])).current.collect()
    assert [r["miles"] for r in loaded] == [1811.0]


def test_files_with_only_bad_rows(spark, tmp_path):
    bad = perf_rows(spark, [("Q9 2020", "AB", "1", 1.0, 1), ("Q1 2020", " ", "1", 1.0, 1)])
    fwd = spark.createDataFrame([("Q1 2020", "", "XXX", "YYY", 1.0, 1.0, 1.0, 1),
                                 ("Q2 2020", "AB", "XXX", "YYY", 1.0, 5.0, 1.0, 2)], SCHEDULE)
    folder = write(tmp_path, perf_reports=bad, sched_forward=fwd, sched_history=fwd.limit(0), report_batches=batch_rows(spark, [1, 2]))
    assert loading.load_performance(spark, folder).count() == 0
    assert [(r["qidx"], r["seats"]) for r in loading.load_forward_schedule(spark, folder).collect()] == [(8082, 5.0)]
    assert [tuple(r) for r in loading.incremental_load(spark, folder).collect()] == [(1, 0, 0, 0, 0)]
    kinds = sorted(r["kind"] for r in loading.quarantined_rows(spark, folder).collect())
    assert kinds == ["forward_schedule", "performance", "performance"]


def test_text_in_a_number_column_of_a_csv_file(spark, tmp_path):
    (tmp_path / "perf.csv").write_text("carrier,miles,load_factor,batch_id\nAB,900,n/a,1\nCD,900,71.5,1\n")
    rows = read_table(spark, str(tmp_path / "perf.csv"), "perf_reports", "csv").orderBy("carrier").collect()
    assert [r["load_factor"] for r in rows] == [None, 71.5]


def random_files(spark, seed):
    """Made-up files that repeat, revise and add keys; file 5 has bad rows only."""
    rng, rows = random.Random(seed), []
    for batch in (3, 1, 4, 2, 6):
        for _ in range(40):
            quarter = f"Q{rng.randint(1, 4)} {rng.randint(2019, 2022)}"
            rows.append((quarter, rng.choice(["AB", "CD", "EF"]), rng.choice(["900", "1,000", None]),
                         rng.choice([None, 1.0, 2.0]), batch))
    return perf_rows(spark, [*rows, *rows[:20], ("Q5 2020", "AB", "1", 1.0, 5)]), batch_rows(spark, [3, 1, 5, 4, 2, 6])


def plain_log(perf, batches):
    """The log and the final values by merging one file after the other in Python."""
    order = [r["batch_id"] for r in batches.orderBy("loaded_at", "batch_id").collect()]
    table, log = {}, []
    for batch in order:
        file = {}
        for r in perf.filter(F.col("batch_id") == batch).filter("quarter_label not like 'Q5%'").collect():
            values = (float(r["miles"].replace(",", "")) if r["miles"] else None, r["seats_per_day"])
            file.setdefault((r["quarter_label"], r["carrier"]), []).append(values)
        best = {k: max(v, key=lambda x: tuple((y is not None, y or 0) for y in x)) for k, v in file.items()}
        new, revised = sum(k not in table for k in best), sum(k in table and table[k] != v for k, v in best.items())
        table |= best
        log.append((batch, new, revised, len(best) - new - revised, len(table)))
    return log, table


@pytest.mark.parametrize("at_once", [None, 1, 2])
def test_current_table_file_by_file(spark, tmp_path, at_once):
    perf, batches = random_files(spark, 4)
    log, expected = plain_log(perf, batches)
    table = current_table.CurrentTable(spark, str(tmp_path / "table"))
    for _ in range(7 if at_once else 1):
        table.merge(perf, batches, at_once)
    assert sorted(map(tuple, table.log().collect())) == sorted(log)
    rows = table.read().collect()
    assert {(r["quarter_label"], r["carrier"]): (r["miles"], r["seats_per_day"]) for r in rows} == expected
    loaded = reports.load_performance(perf, batches).current
    assert sorted(map(str, rows)) == sorted(map(str, loaded.select(table.read().columns).collect()))


def test_stopped_merge_resumes(spark, tmp_path, monkeypatch):
    perf, batches = random_files(spark, 5)
    table = current_table.CurrentTable(spark, str(tmp_path / "table"))
    table.merge(perf, batches, 2)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(table, "_record", stop)  # rows are written, their log entry is not
        with pytest.raises(KeyboardInterrupt):
            table.merge(perf, batches)
    table.merge(perf, batches)
    log, expected = plain_log(perf, batches)
    assert sorted(map(tuple, table.log().collect())) == sorted(log)
    assert table.read().count() == len(expected)


def test_append_refuses_a_renamed_column(spark, tmp_path):
    perf, batches = random_files(spark, 6)
    folder = write(tmp_path / "data", perf_reports=perf, report_batches=batches)
    table = str(tmp_path / "table")
    assert loading.append_quarter(spark, folder, table).count() == perf.count()
    assert loading.append_quarter(spark, folder, table).count() == perf.count()
    renamed = perf_rows(spark, [("Q1 2023", "AB", "1", 1.0, 9)]).withColumnRenamed("load_factor", "load")
    with pytest.raises(stores.SchemaMismatch):
        loading.append_quarter(spark, write(tmp_path / "data", perf_reports=renamed), table)
    assert stores.ReportStore(table).read(spark).count() == perf.count()


def test_stages_follow_their_files(spark, tmp_path):
    """Jobs over the same files share stored stages; another file makes new ones."""
    folder = write(tmp_path, perf_reports=perf_rows(spark, [("Q1 2020", "AB", "1", 1.0, 1)]), report_batches=batch_rows(spark, [1, 2]))
    first = Prepared(spark, folder).perf_current
    assert Prepared(spark, folder).perf_current.inputFiles() == first.inputFiles()
    write(tmp_path, perf_reports=perf_rows(spark, [("Q2 2020", "AB", "1", 1.0, 2)]))
    assert Prepared(spark, folder).perf_current.count() == 2
    pruned = ReportTables(spark, folder).perf_reports.select("carrier")
    assert stores.files_fingerprint(pruned) == stores.files_fingerprint(ReportTables(spark, folder).perf_reports)
    assert set(MEASURES) < set(first.columns)
