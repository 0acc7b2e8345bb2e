"""Loading report files into current tables.

Report files arrive as batches (``report_batches``).  A row's quarter is its own
label, else its batch's.  Rows with blank keys or malformed quarters are set
aside in a quarantine frame.  For each quarter and series the row of the
latest-loaded batch wins (ties: larger batch id), so exact repeats, restated
rows and reloaded files all collapse to one current row.

The "latest wins" rule is one ``groupBy(key).agg(max(struct(loaded_at, batch_id,
...)))``: partial aggregation collapses copies before the shuffle, so a key with
very many copies never lands whole in one task, unlike a ``row_number`` window.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatcast.functions import codes, quarters
from seatcast.session import broadcast_if_small
from seatcast.sources.schemas import MEASURES, ROW_KEY, SCHEDULE_MEASURES, SERIES


@dataclass
class Loaded:
    """A current table and the rows set aside while building it."""

    current: DataFrame
    quarantined: DataFrame


def _batch_info(batches: DataFrame) -> DataFrame:
    return broadcast_if_small(batches.select(
        "batch_id", F.col("quarter_label").alias("batch_label"), "loaded_at"))


def with_batch_quarter(rows: DataFrame, batches: DataFrame) -> DataFrame:
    """Attach the batch's load time and resolve each row's quarter label."""
    joined = rows.join(_batch_info(batches), "batch_id", "left")
    return (joined
            .withColumn("row_label", F.col("quarter_label"))
            .withColumn("quarter_label", F.coalesce(F.col("quarter_label"), F.col("batch_label"))))


def quarantine_reason(key_cols: list[str] = SERIES) -> F.Column:
    """Why a row is set aside, or null for a good row."""
    reason = None
    for c in key_cols:
        cond = codes.is_blank(c)
        reason = F.when(cond, F.lit(f"blank {c}")) if reason is None else reason.when(cond, F.lit(f"blank {c}"))
    return reason.when(~quarters.is_valid_label("quarter_label"), F.lit("bad quarter label"))


def split_quarantine(rows: DataFrame, key_cols: list[str] = SERIES) -> tuple[DataFrame, DataFrame]:
    tagged = rows.withColumn("quarantine_reason", quarantine_reason(key_cols))
    good = tagged.filter(F.col("quarantine_reason").isNull()).drop("quarantine_reason")
    bad = tagged.filter(F.col("quarantine_reason").isNotNull())
    return good, bad


def latest_versions(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """One row per key: the values of the latest ``loaded_at``, then the larger ``batch_id``.

    The remaining values break any tie deterministically.
    """
    pick = F.max(F.struct(
        F.col("loaded_at").alias("_loaded_at"), F.col("batch_id").alias("_batch_id"),
        *[F.col(v).alias(v) for v in values])).alias("_pick")
    agg = rows.groupBy(*keys).agg(pick)
    return agg.select(*keys, *[F.col(f"_pick.{v}").alias(v) for v in values],
                      F.col("_pick._batch_id").alias("batch_id"))


def good_and_bad(rows: DataFrame, batches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows with their load time and quarter, and the rows set aside."""
    resolved = with_batch_quarter(rows, batches)
    good, bad = split_quarantine(resolved)
    good = good.withColumn("year", quarters.label_year("quarter_label")) \
               .withColumn("quarter", quarters.label_quarter("quarter_label")) \
               .withColumn("qidx", quarters.qidx_of("year", "quarter"))
    return good, bad


def performance_rows(perf: DataFrame, batches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """As ``good_and_bad``, with the miles of good rows as a number."""
    good, bad = good_and_bad(perf, batches)
    return good.withColumn("miles", codes.clean_miles("miles")), bad


def _quarter_columns() -> list[F.Column]:
    """Label, year and quarter of ``qidx``, so that they need not travel with the rows."""
    year, quarter = quarters.qidx_year("qidx"), quarters.qidx_quarter("qidx")
    label = F.concat(F.lit("Q"), quarter.cast("string"), F.lit(" "), F.lpad(year.cast("string"), 4, "0"))
    return [label.alias("quarter_label"), year.alias("year"), quarter.alias("quarter")]


def load_performance(perf: DataFrame, batches: DataFrame, measures: list[str] = MEASURES) -> Loaded:
    """Current performance table: one row per quarter and series.

    A job that reads the first few measures only may name them in ``measures``.  Rows are
    compared column by column, so the first ones are the same with or without the rest.
    """
    if measures != MEASURES[:len(measures)]:
        raise ValueError(f"not the first measures: {measures}")
    good, bad = performance_rows(perf, batches)
    current = latest_versions(good, ROW_KEY, ["miles", *measures])
    current = current.select(*_quarter_columns(), "qidx", *SERIES, "miles", *measures, "batch_id")
    return Loaded(current, bad)


def load_schedule_history(sched: DataFrame, batches: DataFrame) -> Loaded:
    """Current schedule table: flights, seats and seat miles per quarter and series."""
    good, bad = good_and_bad(sched, batches)
    current = latest_versions(good, ROW_KEY, SCHEDULE_MEASURES)
    current = current.select(*_quarter_columns(), "qidx", *SERIES, *SCHEDULE_MEASURES, "batch_id")
    return Loaded(current, bad)


def load_forward_schedule(fwd: DataFrame, batches: DataFrame) -> Loaded:
    """Latest scheduled seats per series and future quarter over all forward files.

    Equal to merging the files one by one in load order (``merge_forward_file``),
    but done as a single aggregation; the file read order does not matter.
    """
    good, bad = good_and_bad(fwd, batches)
    current = latest_versions(good, ROW_KEY, ["quarter_label", *SCHEDULE_MEASURES])
    current = current.select("quarter_label", "qidx", *SERIES, *SCHEDULE_MEASURES, "batch_id")
    return Loaded(current, bad)


def merge_forward_file(stored: DataFrame, file_rows: DataFrame, batches: DataFrame) -> Loaded:
    """Upsert one forward file into a stored current table by key.

    ``stored`` has the columns of ``load_forward_schedule``; a row of the file
    replaces the stored row when its batch was loaded later (ties: larger id).
    """
    good, bad = good_and_bad(file_rows, batches)
    incoming = good.select("qidx", *SERIES, "quarter_label", *SCHEDULE_MEASURES, "batch_id", "loaded_at")
    known = stored.join(_batch_info(batches).select("batch_id", "loaded_at"), "batch_id", "left") \
        .select("qidx", *SERIES, "quarter_label", *SCHEDULE_MEASURES, "batch_id", "loaded_at")
    merged = latest_versions(known.unionByName(incoming), ROW_KEY, ["quarter_label", *SCHEDULE_MEASURES])
    return Loaded(merged.select("quarter_label", "qidx", *SERIES, *SCHEDULE_MEASURES, "batch_id"), bad)


def file_quarters(file_rows: DataFrame, batches: DataFrame) -> DataFrame:
    """The distinct quarters (``qidx``) of a file's good rows."""
    good, _ = good_and_bad(file_rows, batches)
    return good.select("qidx").distinct()


def write_current(current: DataFrame, path: str, partition_col: str = "year") -> None:
    """Store a current table partitioned by year, replacing only the years it holds."""
    (current.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


def forward_schedule_changes(fwd: DataFrame, batches: DataFrame) -> DataFrame:
    """First and latest scheduled seats of each series and future quarter across files.

    Each file contributes one version per key, chosen by the same rule as
    ``load_forward_schedule`` (so the latest version equals the current table).
    """
    good, _ = good_and_bad(fwd, batches)
    per_file = good.groupBy(*ROW_KEY, "loaded_at", "batch_id").agg(
        F.max(F.struct(*SCHEDULE_MEASURES)).alias("_v")).select(*ROW_KEY, "loaded_at", "batch_id", "_v.seats")
    agg = per_file.groupBy(*ROW_KEY).agg(
        F.min(F.struct("loaded_at", "batch_id", "seats")).alias("first"),
        F.max(F.struct("loaded_at", "batch_id", "seats")).alias("latest"),
        F.count(F.lit(1)).alias("n_versions"))
    first, latest = F.col("first.seats"), F.col("latest.seats")
    return agg.select(
        "qidx", *SERIES, first.alias("first_seats"), latest.alias("latest_seats"),
        F.col("n_versions").cast("bigint").alias("n_versions"),
        (~first.eqNullSafe(latest)).alias("changed"),
        F.coalesce((latest == 0) & (first > 0), F.lit(False)).alias("cancelled"))


def schedule_coverage(perf_current: DataFrame, sched_current: DataFrame) -> DataFrame:
    """Per quarter: series with performance only, schedule only, both, and missing seats."""
    p = perf_current.select(*ROW_KEY, F.lit(1).alias("has_perf"), F.lit(0).alias("has_sched"),
                            F.lit(0).alias("has_seats"))
    s = sched_current.select(*ROW_KEY, F.lit(0).alias("has_perf"), F.lit(1).alias("has_sched"),
                             F.col("seats").isNotNull().cast("int").alias("has_seats"))
    per_key = p.unionByName(s).groupBy(*ROW_KEY).agg(
        F.max("has_perf").alias("p"), F.max("has_sched").alias("s"), F.max("has_seats").alias("k"))
    out = per_key.groupBy("qidx").agg(
        F.sum(((F.col("p") == 1) & (F.col("s") == 0)).cast("long")).alias("perf_only"),
        F.sum(((F.col("p") == 0) & (F.col("s") == 1)).cast("long")).alias("sched_only"),
        F.sum(((F.col("p") == 1) & (F.col("s") == 1)).cast("long")).alias("both"),
        F.sum(((F.col("p") == 1) & (F.col("k") == 0)).cast("long")).alias("seats_missing"))
    return out.select("qidx", quarters.qidx_label("qidx").alias("quarter_label"),
                      "perf_only", "sched_only", "both", "seats_missing")


def batch_reconciliation(batches: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Per report file: declared against delivered rows, repeats, late rows and reloads.

    ``tables`` maps a batch kind (performance, schedule, forward_schedule) to the
    table holding its rows.  Copies are counted by a two-level aggregation, so a
    file made mostly of one repeated row still spreads across tasks.
    """
    per_label = None
    for kind, rows in tables.items():
        copies = rows.groupBy(*rows.columns).count()
        part = copies.groupBy("batch_id", F.col("quarter_label").alias("row_label")).agg(
            F.sum("count").alias("delivered"), F.count(F.lit(1)).alias("distinct_rows")) \
            .withColumn("kind", F.lit(kind))
        per_label = part if per_label is None else per_label.unionByName(part)
    b = batches.select("batch_id", "kind", "quarter_label", "declared_rows")
    joined = per_label.join(broadcast_if_small(b.select("batch_id", "kind", F.col("quarter_label").alias("batch_label"))),
                            ["batch_id", "kind"], "inner")
    late = (F.col("row_label").isNotNull() & (F.col("row_label") != F.col("batch_label"))
            & (F.col("kind") != "forward_schedule"))
    per_batch = joined.groupBy("batch_id").agg(
        F.sum("delivered").alias("delivered_rows"),
        F.sum("distinct_rows").alias("distinct_rows"),
        F.sum(F.when(late, F.col("delivered")).otherwise(0)).alias("late_rows"))
    reloaded = batches.filter(F.col("reload_of").isNotNull()).select(F.col("reload_of").alias("batch_id")) \
        .distinct().withColumn("superseded", F.lit(True))
    out = b.join(per_batch, "batch_id", "left").join(reloaded, "batch_id", "left")
    delivered = F.coalesce(F.col("delivered_rows"), F.lit(0)).cast("bigint")
    return out.select(
        "batch_id", "kind", "quarter_label", "declared_rows",
        delivered.alias("delivered_rows"),
        (delivered - F.coalesce(F.col("distinct_rows"), F.lit(0))).cast("bigint").alias("repeat_rows"),
        F.coalesce(F.col("late_rows"), F.lit(0)).cast("bigint").alias("late_rows"),
        (F.col("declared_rows") != delivered).alias("mismatch"),
        F.coalesce(F.col("superseded"), F.lit(False)).alias("superseded"))
