"""Declared schemas of the input tables.  Files are always read by column name."""

from __future__ import annotations

from pyspark.sql import types as T

SERIES = ["carrier", "orig", "dest"]
MARKET = ["qidx", "orig", "dest"]
# Key order of the current tables; joins between them reuse this partitioning.
ROW_KEY = ["qidx", "orig", "dest", "carrier"]

MEASURES = [
    "deps_per_day", "seats_per_day", "seats_per_dep", "pax_per_day", "pax_per_dep",
    "load_factor", "local_pct", "local_pax_per_day", "local_fare", "segment_fare", "system_fare",
    "pax_yield", "sla_yield", "prasm", "sla_prasm", "free_pct", "local_free_pct",
]
# The measures that seats and market shares are worked out from.
MARKET_MEASURES = MEASURES[:MEASURES.index("pax_per_day") + 1]
SCHEDULE_MEASURES = ["flights", "seats", "asms"]


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


S, D, L, I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()

PERF_REPORTS = _struct(
    [("quarter_label", S), ("carrier", S), ("orig", S), ("dest", S), ("miles", S)]
    + [(m, D) for m in MEASURES] + [("batch_id", L)])

SCHEDULE = _struct(
    [("quarter_label", S), ("carrier", S), ("orig", S), ("dest", S)]
    + [(m, D) for m in SCHEDULE_MEASURES] + [("batch_id", L)])

REPORT_BATCHES = _struct([
    ("batch_id", L), ("kind", S), ("quarter_label", S), ("file_name", S),
    ("loaded_at", T.TimestampType()), ("declared_rows", L), ("reload_of", L)])

AIRPORT_POP = _struct([("airport", S), ("g1", D), ("g2", D), ("log_pop", D), ("state", I)])

AIRPORT_COORDS = _struct([
    ("airport", S), ("name", S), ("city", S), ("country", S), ("lat", D), ("lon", D), ("elevation_ft", L)])

AIRPORT_COORDS_EXTRA = _struct([("airport", S), ("lat", D), ("lon", D)])

CARRIER_PROFILES = _struct([("carrier", S), ("carrier_name", S), ("al_type", I), ("hubs", T.ArrayType(S))])

FORECAST_RUNS = _struct([
    ("run_id", L), ("trial", I), ("mode", S), ("carrier", S), ("orig", S), ("dest", S),
    ("year", I), ("quarter", I), ("seats", D), ("pred", D), ("std", D)])

TREND_REQUESTS = _struct([("request_id", L), ("entered_at", T.TimestampType()), ("request_text", S)])

TABLES = {
    "perf_reports": PERF_REPORTS,
    "sched_history": SCHEDULE,
    "sched_forward": SCHEDULE,
    "report_batches": REPORT_BATCHES,
    "airport_pop": AIRPORT_POP,
    "airport_coords": AIRPORT_COORDS,
    "airport_coords_extra": AIRPORT_COORDS_EXTRA,
    "carrier_profiles": CARRIER_PROFILES,
    "forecast_runs": FORECAST_RUNS,
    "trend_requests": TREND_REQUESTS,
}

# Which input table holds the rows of each kind of report file.
KIND_TABLE = {"performance": "perf_reports", "schedule": "sched_history", "forward_schedule": "sched_forward"}
