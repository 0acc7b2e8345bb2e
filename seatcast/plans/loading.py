"""Jobs that load report files and check them.  Each takes ``(spark, data_dir)``."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatcast.operators import panel as panel_ops
from seatcast.plans.context import Prepared
from seatcast.sources import dimensions, reports, stores
from seatcast.sources.current_table import CurrentTable
from seatcast.sources.schemas import KIND_TABLE, PERF_REPORTS, SERIES
from seatcast.sources.tables import ReportTables
from seatcast.session import broadcast_if_small, cut_lineage, work_dir


def _stored(spark: SparkSession, current: DataFrame, out_dir: str) -> DataFrame:
    reports.write_current(current, out_dir)
    return spark.read.schema(current.schema).parquet(out_dir).select(*current.columns)


def load_performance(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current performance table, latest version per quarter and series, stored by year and read back.

    Bad rows are set aside (``quarantined_rows``); later reads of the stored table
    prune years and columns.
    """
    t = ReportTables(spark, data_dir)
    current = reports.load_performance(t.perf_reports, t.report_batches).current
    return _stored(spark, current, out_dir or work_dir(spark, "performance"))


def incremental_load(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Bring the current performance table under ``table_dir`` up to date; returns the log of merged files.

    A later call with the same folder merges only files that have arrived since.
    """
    t = ReportTables(spark, data_dir)
    table = CurrentTable(spark, table_dir or work_dir(spark, "current-performance"))
    table.merge(t.perf_reports, t.report_batches)
    return table.log()


def load_schedule_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current schedule history, latest version per quarter and series, stored by year and read back."""
    t = ReportTables(spark, data_dir)
    current = reports.load_schedule_history(t.sched_history, t.report_batches).current
    return _stored(spark, current, out_dir or work_dir(spark, "schedule"))


def load_forward_schedule(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the forward files one by one, in load order, into a stored table keyed by quarter and series.

    The stored table is partitioned by quarter.  A forward file covers a few future
    quarters, so each merge reads only the stored quarters that the file holds (a
    semi-join on the partition column, pruned at run time) and replaces only those
    partitions: a merge costs the size of the file and its quarters, not of the
    table.  A single aggregation over all files gives the same table
    (``sources.reports.load_forward_schedule``).
    """
    t = ReportTables(spark, data_dir)
    out_dir = out_dir or work_dir(spark, "forward")
    none = reports.load_forward_schedule(t.sched_forward.limit(0), t.report_batches).current
    # One row per forward file: the load order is a list as long as the number of files.
    loads = t.report_batches.select("batch_id", "loaded_at")
    files = t.sched_forward.select("batch_id").distinct().join(broadcast_if_small(loads), "batch_id", "left") \
        .orderBy(F.col("loaded_at").asc_nulls_first(), "batch_id").select("batch_id").collect()
    for version, row in enumerate(files):
        file_rows = t.sched_forward.filter(F.col("batch_id") == row["batch_id"])
        if version == 0:
            first = reports.load_forward_schedule(file_rows, t.report_batches).current
            first.write.mode("errorifexists").partitionBy("qidx").parquet(out_dir)
            continue
        quarters_held = broadcast_if_small(reports.file_quarters(file_rows, t.report_batches))
        touched = _read_forward(spark, out_dir, none.schema).join(quarters_held, "qidx", "left_semi")
        merged = cut_lineage(reports.merge_forward_file(touched, file_rows, t.report_batches).current)
        (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("qidx").parquet(out_dir))
    return _read_forward(spark, out_dir, none.schema) if files else none


def _read_forward(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def airport_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population and coordinates per airport code, after checking every table for repeated codes."""
    t = ReportTables(spark, data_dir)
    for name, df in (("airport_pop", t.airport_pop), ("airport_coords", t.airport_coords),
                     ("airport_coords_extra", t.airport_coords_extra)):
        dimensions.require_unique(df, ["airport"], name)
    return panel_ops.airport_dimension(t.airport_pop, t.airport_coords, t.airport_coords_extra)


def append_quarter(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Append the performance files that the table under ``table_dir`` lacks, and return all its rows.

    The columns that the files really have are compared with the table's before anything is
    written, and a reload retires the rows of the batch it names.  A call that was stopped
    can be repeated, and one without new files changes nothing.
    """
    t = ReportTables(spark, data_dir)
    store = stores.ReportStore(table_dir or work_dir(spark, "reports"), PERF_REPORTS)
    files = spark.read.option("mergeSchema", "true").parquet(t.path("perf_reports"))
    store.append(files, t.report_batches.filter(F.col("kind") == "performance"))
    return store.read(spark)


def batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loaded file: declared against delivered rows, repeats, late rows and superseded loads."""
    t = ReportTables(spark, data_dir)
    return reports.batch_reconciliation(t.report_batches, {
        "performance": t.perf_reports, "schedule": t.sched_history, "forward_schedule": t.sched_forward})


def schedule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quarter: series with performance only, schedule only or both, and missing seats."""
    p = Prepared(spark, data_dir)
    return reports.schedule_coverage(p.perf_current, p.sched_current)


def forward_schedule_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """First against latest scheduled seats per series and future quarter."""
    t = ReportTables(spark, data_dir)
    return reports.forward_schedule_changes(t.sched_forward, t.report_batches)


def quarantined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that the loaders of each kind of report file set aside, with the reason."""
    t = ReportTables(spark, data_dir)
    parts = []
    for kind, table in KIND_TABLE.items():
        _, bad = reports.good_and_bad(t.table(table), t.report_batches)
        parts.append(bad.select(F.lit(kind).alias("kind"), "quarter_label", *SERIES, "batch_id", "quarantine_reason"))
    return functools.reduce(DataFrame.unionByName, parts)
