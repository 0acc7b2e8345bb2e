"""Panel operators: schedule join, imputation, dimension joins and market features.

Rows are keyed by quarter and series.  The current performance and schedule
tables are both aggregated on ``ROW_KEY`` in the same key order, so their join
reuses that hash partitioning; the market window then needs one more exchange on
the market key.  Dimensions (airports, carriers) are broadcast after a row-count
check and fall back to a shuffle join when they are large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatcast.functions import quarters
from seatcast.session import broadcast_if_small
from seatcast.sources.schemas import MARKET, ROW_KEY

# Stand-in class for a carrier without a known class.
UNKNOWN_CARRIER_CLASS = 0.05


def join_schedule(perf_current: DataFrame, sched_current: DataFrame) -> DataFrame:
    """Performance rows left-joined to schedule rows on quarter and series.

    Schedule-only rows are dropped.  Schedule columns are prefixed ``sched_``.
    """
    s = sched_current.select(*ROW_KEY, *[F.col(c).alias(f"sched_{c}") for c in ("flights", "seats", "asms")])
    return perf_current.join(s, ROW_KEY, "left")


def impute_capacity(joined: DataFrame) -> DataFrame:
    """Fill flights, seats and seat miles from performance rates where the schedule lacks them."""
    days = quarters.quarter_days("quarter").cast("double")
    filled_seats = F.coalesce(F.col("sched_seats"), F.col("seats_per_day") * days)
    return (joined
            .withColumn("days", quarters.quarter_days("quarter"))
            .withColumn("flights", F.coalesce(F.col("sched_flights"), F.col("deps_per_day") * days))
            .withColumn("seats", filled_seats)
            .withColumn("asms", F.coalesce(F.col("sched_asms"), filled_seats * F.col("miles")))
            .withColumn("imputed", F.col("sched_seats").isNull() & F.col("seats_per_day").isNotNull()))


def market_features(panel: DataFrame, market: list[str] = MARKET) -> DataFrame:
    """Competitors, passenger share and total seats of each row's directed market."""
    m = Window.partitionBy(*market)
    total_pax = F.sum("pax_per_day").over(m)
    return (panel
            .withColumn("competitors", F.size(F.collect_set("carrier").over(m)).cast("int"))
            .withColumn("share", F.when(total_pax != 0, F.col("pax_per_day") / total_pax))
            .withColumn("market_size", F.coalesce(F.sum("seats").over(m), F.lit(0.0))))


def market_panel(perf_current: DataFrame, sched_current: DataFrame) -> DataFrame:
    """Current performance rows with imputed capacity and market features."""
    return market_features(impute_capacity(join_schedule(perf_current, sched_current)))


def regime_label(panel: DataFrame) -> DataFrame:
    return panel.withColumn("regime", quarters.regime("qidx"))


def quarter_table(labels: DataFrame, label_col: str = "quarter_label") -> DataFrame:
    """Describe each distinct well-formed label: parts, ordinal, days, first day, flags, next label."""
    q = labels.select(F.col(label_col).alias("quarter_label")) \
        .filter(quarters.is_valid_label("quarter_label")).distinct()
    q = q.withColumn("year", quarters.label_year("quarter_label")) \
         .withColumn("quarter", quarters.label_quarter("quarter_label"))
    return q.select(
        "quarter_label", "year", "quarter", quarters.qidx_of("year", "quarter").alias("qidx"),
        quarters.quarter_days("quarter").alias("days"),
        quarters.first_day("year", "quarter").alias("first_day"),
        *quarters.quarter_flags("quarter"),
        quarters.shift_label(quarters.qidx_of("year", "quarter"), 1).alias("next_label"))


def time_offsets(perf_current: DataFrame) -> DataFrame:
    """Numeric time position of each distinct current quarter."""
    q = perf_current.select("quarter_label", "qidx", "year", "quarter").distinct()
    return q.select("quarter_label", "qidx", quarters.time_offset("year", "quarter").alias("offset"))


def join_population(panel: DataFrame, population: DataFrame) -> DataFrame:
    """Population attributes of both route ends, suffixed ``_o`` and ``_d``."""
    pop = broadcast_if_small(population.select("airport", "g1", "g2", "log_pop", "state"))
    out = panel
    for end, suffix in (("orig", "_o"), ("dest", "_d")):
        side = pop.select(F.col("airport").alias(end), *[F.col(c).alias(c + suffix)
                                                         for c in ("g1", "g2", "log_pop", "state")])
        out = out.join(side, end, "left")
    return out


def coordinate_lookup(coords: DataFrame, fallback: DataFrame) -> DataFrame:
    """One row per code in either list: the main list's position, else the fallback's."""
    main = coords.select("airport", "lat", "lon", F.lit("primary").alias("coord_source"))
    extra = fallback.join(coords.select("airport"), "airport", "left_anti") \
        .select("airport", "lat", "lon", F.lit("fallback").alias("coord_source"))
    return main.unionByName(extra)


def join_coordinates(panel: DataFrame, coords: DataFrame, fallback: DataFrame) -> DataFrame:
    """Latitude and longitude of both ends: main list, else fallback, else (0, 0)."""
    lookup = broadcast_if_small(coordinate_lookup(coords, fallback).select("airport", "lat", "lon"))
    out = panel
    for end in ("orig", "dest"):
        side = lookup.select(F.col("airport").alias(end), F.col("lat").alias(f"{end}_lat_"),
                             F.col("lon").alias(f"{end}_lon_"))
        out = out.join(side, end, "left") \
            .withColumn(f"{end}_lat", F.coalesce(F.col(f"{end}_lat_"), F.lit(0.0))) \
            .withColumn(f"{end}_lon", F.coalesce(F.col(f"{end}_lon_"), F.lit(0.0))) \
            .drop(f"{end}_lat_", f"{end}_lon_")
    return out


def airport_usage(perf_current: DataFrame) -> DataFrame:
    """Each airport used as an end, with the number of rows using it (a row counts once)."""
    ends = perf_current.select(*ROW_KEY, F.explode(F.array_distinct(F.array("orig", "dest"))).alias("airport"))
    return ends.groupBy("airport").agg(F.count(F.lit(1)).alias("n_rows"))


def unknown_airports(perf_current: DataFrame, coords: DataFrame, fallback: DataFrame) -> DataFrame:
    """Airports used in the reports with no coordinates in either list."""
    known = coords.select("airport").unionByName(fallback.select("airport"))
    return airport_usage(perf_current).join(broadcast_if_small(known.distinct()), "airport", "left_anti") \
        .select("airport", F.col("n_rows").cast("bigint"))


def hub_flag(panel: DataFrame, profiles: DataFrame) -> DataFrame:
    """1 when either end is a hub of the row's carrier; unknown carriers and empty lists give 0."""
    hubs = broadcast_if_small(profiles.select("carrier", F.col("hubs").alias("_hubs")))
    hit = F.array_contains(F.col("_hubs"), F.col("orig")) | F.array_contains(F.col("_hubs"), F.col("dest"))
    return panel.join(hubs, "carrier", "left") \
        .withColumn("if_hub", F.coalesce(hit, F.lit(False)).cast("int")).drop("_hubs")


def carrier_classes(profiles: DataFrame) -> DataFrame:
    return profiles.select("carrier", F.col("al_type").cast("double").alias("al_type"))


def carrier_type(panel: DataFrame, profiles: DataFrame) -> DataFrame:
    """Attach the carrier class as a number; 0.05 for an unknown carrier or class."""
    classes = broadcast_if_small(carrier_classes(profiles).withColumnRenamed("al_type", "_al_type"))
    return panel.join(classes, "carrier", "left") \
        .withColumn("al_type", F.coalesce(F.col("_al_type"), F.lit(UNKNOWN_CARRIER_CLASS))).drop("_al_type")


def carrier_type_table(perf_current: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per reporting carrier: its class and row count."""
    counts = perf_current.groupBy("carrier").agg(F.count(F.lit(1)).alias("n_rows"))
    return carrier_type(counts, profiles).select("carrier", "al_type", F.col("n_rows").cast("bigint"))


def airport_dimension(population: DataFrame, coords: DataFrame, fallback: DataFrame) -> DataFrame:
    """One row per airport code in any of the three tables, with population and position."""
    lookup = coordinate_lookup(coords, fallback)
    pop = population.select("airport", "g1", "g2", "log_pop", "state")
    codes = pop.select("airport").unionByName(lookup.select("airport")).distinct()
    out = codes.join(pop, "airport", "left").join(lookup, "airport", "left")
    return out.select("airport", "g1", "g2", "log_pop", "state", "lat", "lon",
                      F.coalesce(F.col("coord_source"), F.lit("none")).alias("coord_source"))
