"""Readers for the input tables, always with the declared schema and by column name."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.sources.schemas import TABLES


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table.  Parquet columns are matched by name; CSV files need a header row.

    Columns absent from a file come back null, as do values of a CSV file that do not
    read as their column's type.  Extra columns are ignored, and the result always has
    the declared column order and types.
    """
    schema = TABLES[name]
    if fmt == "parquet":
        df = spark.read.schema(schema).parquet(path)
    elif fmt == "csv":
        raw = spark.read.option("header", True).option("mode", "PERMISSIVE").csv(path)
        present = set(raw.columns)
        df = raw.select(*[
            (F.col(f.name).try_cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields])
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return df.select(*[f.name for f in schema.fields])


class ReportTables:
    """The tables of one data folder, read lazily as ``{root}/{name}.parquet``."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.{self.fmt}"

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), name, self.fmt)

    @cached_property
    def perf_reports(self) -> DataFrame:
        return self.table("perf_reports")

    @cached_property
    def sched_history(self) -> DataFrame:
        return self.table("sched_history")

    @cached_property
    def sched_forward(self) -> DataFrame:
        return self.table("sched_forward")

    @cached_property
    def report_batches(self) -> DataFrame:
        return self.table("report_batches")

    @cached_property
    def airport_pop(self) -> DataFrame:
        return self.table("airport_pop")

    @cached_property
    def airport_coords(self) -> DataFrame:
        return self.table("airport_coords")

    @cached_property
    def airport_coords_extra(self) -> DataFrame:
        return self.table("airport_coords_extra")

    @cached_property
    def carrier_profiles(self) -> DataFrame:
        return self.table("carrier_profiles")

    @cached_property
    def forecast_runs(self) -> DataFrame:
        return self.table("forecast_runs")

    @cached_property
    def trend_requests(self) -> DataFrame:
        return self.table("trend_requests")
