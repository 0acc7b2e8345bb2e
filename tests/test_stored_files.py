"""What a task holds at a time stays the same when stored tables grow."""

from __future__ import annotations

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from seatcast import session
from seatcast.sources import stores

OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def test_stored_tables_are_cut_by_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_FILE", 10)
    monkeypatch.setattr(stores, "ROWS_PER_FILE", 10)
    rows = spark.range(95).coalesce(1)
    for back in (session.store_once(rows, "rows"), stores.StageStore(str(tmp_path)).save(rows, "rows", "v1")):
        assert back.count() == 95
        assert len(back.inputFiles()) == 10


def test_reports_are_written_without_sorting_rows_by_trial(spark, tmp_path, monkeypatch):
    seen, before, write = [], spark.conf.get(OPEN_FILES), DataFrameWriter.parquet

    def noted(writer, path, *args, **more):
        seen.append(int(spark.conf.get(OPEN_FILES)))
        return write(writer, path, *args, **more)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    rows = spark.range(200).select((F.col("id") % 20).cast("int").alias("trial"), "id")
    for tag in ("a", "b"):
        stores.write_per_trial(rows, str(tmp_path / "report"), tag)
    assert seen == [stores.OPEN_TRIALS] * 2 and spark.conf.get(OPEN_FILES) == before
    assert sorted(stores.read_per_trial(spark, str(tmp_path / "report")).select("trial", "id").collect()) == sorted(rows.collect())
