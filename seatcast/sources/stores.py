"""Stored tables: an append-only report table, fingerprinted stages and per-trial reports.

Nothing here deletes data.  A reload retires the batch it replaces by writing
the retired batch id to a small side table that readers anti-join; a stage is
found again by the fingerprint of its settings and inputs.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatcast.session import ROWS_PER_FILE, broadcast_if_small, store_once


class SchemaMismatch(ValueError):
    """An incoming file's columns differ in name, order or type from the stored table."""


def schema_signature(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_same_schema(stored: T.StructType, incoming: T.StructType) -> None:
    a, b = schema_signature(stored), schema_signature(incoming)
    if a != b:
        raise SchemaMismatch(f"columns differ: stored {a}, incoming {b}")


def read_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


class ReportStore:
    """An append-only report table partitioned by load and batch, with reload retirement.

    Every append writes to a folder of its own and then notes its batches.  Readers see noted
    loads only, so a killed append leaves nothing behind that counts, and appending the same
    files again adds what is missing and nothing twice.
    """

    def __init__(self, root: str, schema: T.StructType | None = None):
        self.root = root.rstrip("/")
        self.schema = schema

    @property
    def files_path(self) -> str:
        return f"{self.root}/files"

    @property
    def notes_path(self) -> str:
        return f"{self.root}/notes"

    @property
    def schema_path(self) -> str:
        return f"{self.root}/schema"

    def stored_schema(self, spark: SparkSession) -> T.StructType | None:
        df = read_if_there(spark, self.schema_path)
        if df is None:
            return None
        return T.StructType.fromJson(json.loads(df.collect()[0]["schema_json"]))

    def _notes(self, spark: SparkSession) -> DataFrame:
        """What appends did: event ``appended`` or ``retired``, the batch and the load."""
        found = read_if_there(spark, self.notes_path)
        return found if found is not None else spark.createDataFrame([], "event string, batch_id long, load string")

    def append(self, files: DataFrame, batches: DataFrame) -> None:
        """Append rows of the files not appended yet; refuse them all, unwritten, on a schema mismatch.

        ``files`` must have the columns that its source really holds, not a schema laid over it.
        ``batches`` describes the files; any with ``reload_of`` retire the batch they name.
        """
        spark = files.sparkSession
        stored = self.stored_schema(spark)
        check_same_schema(stored or self.schema or files.schema, files.schema)
        if stored is None:
            spark.createDataFrame([(files.schema.json(),)], "schema_json string") \
                .coalesce(1).write.mode("errorifexists").parquet(self.schema_path)
        notes, load = self._notes(spark), new_run_tag()
        appended = notes.filter("event = 'appended'").select("batch_id")
        new = store_once(files.select("batch_id").distinct().join(appended, "batch_id", "left_anti"), "new-batches")
        if not new.isEmpty():
            rows = files.join(broadcast_if_small(new), "batch_id", "left_semi").select(files.columns)
            rows.withColumn("load", F.lit(load)).write.mode("append").partitionBy("load", "batch_id").parquet(self.files_path)
        retired = batches.filter(F.col("reload_of").isNotNull()).select(F.col("reload_of").alias("batch_id")).distinct()
        events = new.select(F.lit("appended").alias("event"), "batch_id").union(
            retired.select(F.lit("retired"), "batch_id")).join(notes.select("event", "batch_id"), ["event", "batch_id"], "left_anti")
        store_once(events.withColumn("load", F.lit(load)), "append-notes").coalesce(1) \
            .write.mode("append").parquet(self.notes_path)

    def read(self, spark: SparkSession) -> DataFrame:
        """The rows of every noted load but those of retired batches."""
        stored = self.stored_schema(spark)
        if stored is None:
            raise FileNotFoundError(f"no report table at {self.root}")
        notes = self._notes(spark)
        live = notes.filter("event = 'appended'").join(
            notes.filter("event = 'retired'").select("batch_id"), "batch_id", "left_anti").select("load", "batch_id")
        schema = T.StructType([*stored.fields, T.StructField("load", T.StringType())])
        if live.isEmpty():
            return spark.createDataFrame([], stored)
        rows = spark.read.schema(schema).parquet(self.files_path)
        return rows.join(broadcast_if_small(live), ["load", "batch_id"], "left_semi").select(*stored.fieldNames())


def files_fingerprint(table: DataFrame) -> str:
    """A digest of the path, size and change time of every file behind a scan; reads no column."""
    files = table.select(F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
                         .alias("file")).distinct()
    row = files.agg(F.count("*"), F.sum(F.col("file").cast("decimal(38,0)"))).first()
    return f"{row[0]}:{row[1]}"


def content_fingerprint(df: DataFrame) -> tuple[int, int]:
    """Order-independent (row count, sum of row hashes) of a table, computed across tasks."""
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).alias("h")).collect()[0]
    return int(row["n"]), int(row["h"] or 0)


def settings_fingerprint(settings: dict, inputs: dict[str, DataFrame]) -> str:
    """A digest of the settings and of every input's schema and content."""
    parts = {"settings": settings}
    for name in sorted(inputs):
        df = inputs[name]
        parts[name] = [df.schema.json(), *content_fingerprint(df)]
    text = json.dumps(parts, sort_keys=True, default=str)
    return hashlib.sha256(text.encode()).hexdigest()[:24]


class StageStore:
    """Prepared stages stored under ``root/<stage>/<fingerprint>``; a match is reused.

    Every write goes to a folder of its own, and a record that names the folder follows
    once the write is complete.  What a killed write left behind has no record, so it is
    neither reused nor in the way of the next write.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, stage: str, fingerprint: str) -> str:
        return f"{self.root}/{stage}/{fingerprint}"

    def load(self, spark: SparkSession, stage: str, fingerprint: str) -> DataFrame | None:
        found = self._record(spark, stage, fingerprint)
        return spark.read.parquet(f"{self.path(stage, fingerprint)}/{found['folder']}").select(*found["columns"]) \
            if found else None

    def _record(self, spark: SparkSession, stage: str, fingerprint: str) -> Row | None:
        records = read_if_there(spark, f"{self.path(stage, fingerprint)}/complete")
        return records.orderBy("folder").first() if records is not None else None

    def _complete(self, spark: SparkSession, stage: str, fingerprint: str, folder: str, columns: list[str]) -> None:
        record = spark.createDataFrame([(folder, columns)], "folder string, columns array<string>")
        record.coalesce(1).write.mode("append").parquet(f"{self.path(stage, fingerprint)}/complete")

    def reuse_or_fill(self, spark: SparkSession, stage: str, fingerprint: str, fill: Callable[[str], object]) -> str:
        """The folder of a stage of several files, such as a model; ``fill`` writes it if there is none."""
        found = self._record(spark, stage, fingerprint)
        folder = found["folder"] if found else f"data-{new_run_tag()}"
        path = f"{self.path(stage, fingerprint)}/{folder}"
        if not found:
            fill(path)
            self._complete(spark, stage, fingerprint, folder, [])
        return path

    def save(self, df: DataFrame, stage: str, fingerprint: str, partition_by: str | None = None) -> DataFrame:
        spark, path, folder = df.sparkSession, self.path(stage, fingerprint), f"data-{new_run_tag()}"
        writer = df.write.mode("errorifexists").option("maxRecordsPerFile", ROWS_PER_FILE)
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(f"{path}/{folder}")
        self._complete(spark, stage, fingerprint, folder, df.columns)
        return spark.read.parquet(f"{path}/{folder}").select(*df.columns)

    def reuse_or_build(self, spark: SparkSession, stage: str, fingerprint: str, build,
                       partition_by: str | None = None) -> tuple[DataFrame, bool]:
        """The stored stage when it exists, else ``build()`` written and read back; and whether it was reused."""
        found = self.load(spark, stage, fingerprint)
        if found is not None:
            return found, True
        return self.save(build(), stage, fingerprint, partition_by), False


def new_run_tag() -> str:
    """A tag that sorts by UTC time and that no other run shares."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


# Trials whose files a task of ``write_per_trial`` fills side by side.
OPEN_TRIALS = 8


@contextmanager
def _side_by_side(spark: SparkSession) -> Iterator[None]:
    """Partitioned writes keep a file open per partition; by default each task sorts all its rows first."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, OPEN_TRIALS)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def write_per_trial(df: DataFrame, path: str, run_tag: str, fmt: str = "parquet",
                    trials: DataFrame | None = None) -> None:
    """Append a report under ``trial=<t>/run_tag=<tag>``; readers take each trial's latest tag.

    A rerun of a trial thereby replaces that trial's earlier output for readers
    while other trials keep theirs; no earlier file is removed.  ``trials`` names the
    trials that the run covers, so that one for which the report now has no rows is
    replaced too.  ``fmt`` may be ``csv`` (with a header) for people to open.
    """
    writer = df.withColumn("run_tag", F.lit(run_tag)).write.mode("append").partitionBy("trial", "run_tag")
    writer = writer.option("maxRecordsPerFile", ROWS_PER_FILE)
    with _side_by_side(df.sparkSession):
        if fmt == "csv":
            writer.option("header", True).csv(path)
        else:
            writer.parquet(path)
    if trials is not None:
        covered = trials.select("trial").distinct().withColumn("run_tag", F.lit(run_tag))
        covered.write.mode("append").parquet(f"{path}-runs")


def read_per_trial(spark: SparkSession, path: str) -> DataFrame:
    """The latest written report of every trial (Parquet reports)."""
    rows = spark.read.parquet(path)
    tags, covered = rows.select("trial", "run_tag"), read_if_there(spark, f"{path}-runs")
    if covered is not None:
        tags = tags.unionByName(covered)
    # The few distinct tags first: the latest of texts is found by sorting them.
    latest = tags.distinct().groupBy("trial").agg(F.max("run_tag").alias("run_tag"))
    return rows.join(broadcast_if_small(latest), ["trial", "run_tag"], "left_semi").drop("run_tag")
