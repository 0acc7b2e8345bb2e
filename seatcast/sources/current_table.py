"""A current performance table that new report files are merged into as they arrive.

The table lies under one folder:

* ``rows/merge=<tag>/year=<year>``: whole years as a merge left them;
* ``log``: one row per merged file, with what it added, revised or repeated.

A merge reads and rewrites only the years that its files hold.  It writes them to a folder of
its own and adds its files to the log last, so what a killed merge left behind has no entry,
is never read, and the next merge takes the same files again.  Files in the log are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatcast.functions import quarters
from seatcast.session import broadcast_if_small, store_once
from seatcast.sources import reports
from seatcast.sources.schemas import MEASURES, ROW_KEY, SERIES
from seatcast.sources.stores import new_run_tag, read_if_there

VALUES = ["miles", *MEASURES]
LOG_COLUMNS = ["batch_id", "new_rows", "revised_rows", "unchanged_rows", "current_rows"]

_ROWS = T.StructType([
    *[T.StructField(k, T.IntegerType() if k == "qidx" else T.StringType()) for k in ROW_KEY],
    T.StructField("loaded_at", T.TimestampType()), T.StructField("batch_id", T.LongType()),
    *[T.StructField(v, T.DoubleType()) for v in VALUES],
    T.StructField("changes", T.ArrayType(T.StructType([
        T.StructField("batch_id", T.LongType()), T.StructField("change", T.StringType())]))),
    T.StructField("merge", T.StringType()), T.StructField("year", T.IntegerType())])


class CurrentTable:
    """Performance by quarter and series, as the latest loaded file reports it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def log(self) -> DataFrame:
        """One row per merged file: keys that were new, had other values, or repeated; rows of the table afterwards."""
        return self._log().select(*LOG_COLUMNS)

    def read(self) -> DataFrame:
        """The current rows; reads prune columns, and years through ``year``."""
        return self._years().select(
            quarters.qidx_label("qidx").alias("quarter_label"), "year", quarters.qidx_quarter("qidx").alias("quarter"),
            "qidx", *SERIES, *VALUES, "batch_id")

    def merge(self, perf: DataFrame, batches: DataFrame, max_files: int | None = None) -> None:
        """Merge the files of ``perf`` that the log lacks, in load order; at most ``max_files`` of them.

        All files of a call are merged in one pass: versions of a key follow each other in load
        order, and each is compared with the one before.  The table and the log come out the
        same whether files are merged one at a time or together.  A file that arrives after
        later loads were merged replaces none of their rows and counts those keys as unchanged.
        """
        files = self._pending(perf, batches, max_files)
        if files.isEmpty():
            return
        merge = new_run_tag()
        rows = perf.join(broadcast_if_small(files.select("batch_id")), "batch_id", "left_semi")
        good, _ = reports.performance_rows(rows, batches)
        years = [r["year"] for r in good.select("year").distinct().collect()]
        if years:
            merged = _merged(_versions(good), self._years(years))
            merged.withColumns({"merge": F.lit(merge), "year": quarters.qidx_year("qidx")}) \
                .write.mode("append").partitionBy("merge", "year").parquet(f"{self.root}/rows")
        self._record(files, merge, years)

    def _log(self) -> DataFrame:
        found = read_if_there(self.spark, f"{self.root}/log")
        return found if found is not None else self.spark.createDataFrame(
            [], "batch_id long, new_rows long, revised_rows long, unchanged_rows long, current_rows long, "
                "merge string, years array<int>")

    def _pending(self, perf: DataFrame, batches: DataFrame, max_files: int | None) -> DataFrame:
        """The files to merge with their load times; as many rows as there are files."""
        held = perf.select("batch_id").distinct().join(self._log().select("batch_id"), "batch_id", "left_anti")
        files = held.join(broadcast_if_small(batches.select("batch_id", "loaded_at")), "batch_id", "left")
        if max_files is not None:
            files = files.orderBy(F.asc_nulls_first("loaded_at"), "batch_id").limit(max_files)
        return store_once(files, "pending-files")

    def _years(self, years: list[int] | None = None) -> DataFrame:
        """Stored rows of the given years, each from the last merge that wrote it."""
        latest = self._log().select(F.explode("years").alias("year"), "merge").groupBy("year").agg(F.max("merge").alias("merge"))
        paths = [f"{self.root}/rows/merge={r['merge']}/year={r['year']}" for r in latest.collect()
                 if years is None or r["year"] in years]
        if not paths:
            return self.spark.createDataFrame([], _ROWS)
        return self.spark.read.schema(_ROWS).option("basePath", f"{self.root}/rows").parquet(*paths)

    def _record(self, files: DataFrame, merge: str, years: list[int]) -> None:
        changes = self.spark.createDataFrame([], "batch_id long, change string")
        if years:
            written = self.spark.read.schema(_ROWS).parquet(f"{self.root}/rows").filter(F.col("merge") == merge)
            changes = written.select(F.explode("changes").alias("c")).select("c.*")
        counts = changes.groupBy("batch_id").agg(*[
            F.count_if(F.col("change") == kind).alias(f"{kind}_rows") for kind in ("new", "revised", "unchanged")])
        before = self._log().agg(F.max("current_rows")).first()[0] or 0
        log = files.join(counts, "batch_id", "left").fillna(0, ["new_rows", "revised_rows", "unchanged_rows"])
        # One row per merged file, so the running total may pass through one task.
        in_order = Window.orderBy(F.asc_nulls_first("loaded_at"), "batch_id")
        log.withColumn("current_rows", F.lit(before) + F.sum("new_rows").over(in_order)).select(
            *LOG_COLUMNS, F.lit(merge).alias("merge"), F.lit(years).cast("array<int>").alias("years")) \
            .coalesce(1).write.mode("append").parquet(f"{self.root}/log")


def _versions(good: DataFrame) -> DataFrame:
    """One row per key and file: of different rows the largest by miles, then the measures in order."""
    best = good.groupBy(*ROW_KEY, "loaded_at", "batch_id").agg(F.max(F.struct(*VALUES)).alias("values"))
    return best.withColumn("pending", F.lit(True))


def _merged(versions: DataFrame, stored: DataFrame) -> DataFrame:
    """The last version of each key, with what each pending file did to it."""
    stored = stored.select(*ROW_KEY, "loaded_at", "batch_id", F.struct(*VALUES).alias("values"), F.lit(False).alias("pending"))
    key = Window.partitionBy(*ROW_KEY)
    in_order = key.orderBy(F.asc_nulls_first("loaded_at"), "batch_id")
    before = F.lag("values").over(in_order)
    version = F.struct("loaded_at", "batch_id")
    stored_version = F.max(F.when(~F.col("pending"), version)).over(key)
    change = (F.when(stored_version > version, "unchanged").when(before.isNull(), "new")
              .when(before.eqNullSafe(F.col("values")), "unchanged").otherwise("revised"))
    judged = versions.unionByName(stored).withColumn("change", change)
    # The window's partitioning serves the aggregate as well.
    last = judged.groupBy(*ROW_KEY).agg(
        F.max(F.struct("loaded_at", "batch_id", "values")).alias("last"),
        F.collect_list(F.when(F.col("pending"), F.struct("batch_id", "change"))).alias("changes"))
    return last.select(*ROW_KEY, "last.loaded_at", "last.batch_id", "last.values.*", "changes")
