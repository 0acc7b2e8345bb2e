"""Reference SQL (DuckDB dialect) stating what the deterministic jobs return.

Each query runs over the input tables registered as views under their own
names.  Tests run the Spark job and the SQL side by side and compare values.
The SQL is written for clarity, not speed: whole-table windows and ``QUALIFY``
where the Spark jobs use partial aggregation and distributed ranking.
"""

from __future__ import annotations

MEASURES = ("deps_per_day, seats_per_day, seats_per_dep, pax_per_day, pax_per_dep, load_factor, local_pct, "
            "local_pax_per_day, local_fare, segment_fare, system_fare, pax_yield, sla_yield, prasm, sla_prasm, "
            "free_pct, local_free_pct")

# Text that is blank: empty or white space, Unicode separators included.
BLANK = r"'^[\s\p{Z}]*$'"
LABEL = r"'^Q[1-4] [0-9]{4}$'"
NUMBER = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _good_rows(table: str) -> str:
    return f"""
  SELECT t.*, COALESCE(t.quarter_label, b.quarter_label) AS ql, b.loaded_at
  FROM {table} t LEFT JOIN report_batches b ON t.batch_id = b.batch_id
  WHERE t.carrier IS NOT NULL AND NOT regexp_matches(t.carrier, {BLANK})
    AND t.orig IS NOT NULL AND NOT regexp_matches(t.orig, {BLANK})
    AND t.dest IS NOT NULL AND NOT regexp_matches(t.dest, {BLANK})
    AND regexp_matches(COALESCE(t.quarter_label, b.quarter_label, ''), {LABEL})"""


_PARTS = ("ql AS quarter_label, CAST(substr(ql, 4, 4) AS INTEGER) AS year, CAST(substr(ql, 2, 1) AS INTEGER) AS quarter, "
          "CAST(substr(ql, 4, 4) AS INTEGER) * 4 + CAST(substr(ql, 2, 1) AS INTEGER) AS qidx")


def _latest(values: str) -> str:
    """Latest load wins, then the larger batch id; equal keys within one batch keep the largest values."""
    order = ", ".join(f"{v.strip()} DESC NULLS LAST" for v in values.split(","))
    return ("QUALIFY row_number() OVER (PARTITION BY ql, carrier, orig, dest "
            f"ORDER BY loaded_at DESC NULLS LAST, batch_id DESC, {order}) = 1")



_MILES = f"CASE WHEN regexp_matches(trim(replace(miles, ',', '')), {NUMBER}) THEN CAST(trim(replace(miles, ',', '')) AS DOUBLE) END"

CURRENT_TABLES = f"""
perf_cur AS (
  SELECT {_PARTS}, carrier, orig, dest, {_MILES} AS miles, {MEASURES}, batch_id
  FROM ({_good_rows('perf_reports')}) r
  {_latest("miles, " + MEASURES)}),
sched_cur AS (
  SELECT {_PARTS}, carrier, orig, dest, flights, seats, asms, batch_id
  FROM ({_good_rows('sched_history')}) r
  {_latest("flights, seats, asms")}),
fwd_cur AS (
  SELECT {_PARTS}, carrier, orig, dest, flights, seats, asms, batch_id
  FROM ({_good_rows('sched_forward')}) r
  {_latest("flights, seats, asms")}),
last_q AS (SELECT max(qidx) AS t FROM perf_cur)"""

PANEL = CURRENT_TABLES + """,
joined AS (
  SELECT p.*, s.flights AS s_flights, s.seats AS s_seats, s.asms AS s_asms,
         CAST(CASE p.quarter WHEN 1 THEN 90 WHEN 2 THEN 91 ELSE 92 END AS DOUBLE) AS days
  FROM perf_cur p LEFT JOIN sched_cur s
    ON p.qidx = s.qidx AND p.carrier = s.carrier AND p.orig = s.orig AND p.dest = s.dest),
imputed AS (
  SELECT *, COALESCE(s_flights, deps_per_day * days) AS flights, COALESCE(s_seats, seats_per_day * days) AS seats,
         COALESCE(s_asms, COALESCE(s_seats, seats_per_day * days) * miles) AS asms,
         (s_seats IS NULL AND seats_per_day IS NOT NULL) AS imputed
  FROM joined),
panel AS (
  SELECT *, CAST(count(DISTINCT carrier) OVER m AS INTEGER) AS competitors,
         CASE WHEN sum(pax_per_day) OVER m <> 0 THEN pax_per_day / sum(pax_per_day) OVER m END AS share,
         COALESCE(sum(seats) OVER m, 0) AS market_size
  FROM imputed WINDOW m AS (PARTITION BY qidx, orig, dest)),
hist AS (
  SELECT carrier, orig, dest,
         sum(CASE WHEN year >= 2004 AND qidx <= t THEN 1 ELSE 0 END) AS n_train,
         sum(CASE WHEN qidx >= t - 12 AND qidx < t THEN 1 ELSE 0 END) AS n_backtest,
         sum(CASE WHEN qidx >= t - 9 THEN 1 ELSE 0 END) AS n_forecast
  FROM perf_cur, last_q GROUP BY carrier, orig, dest)"""

_LABEL_OF = "format('Q{{}} {{}}', ({q} - 1) % 4 + 1, ({q} - 1) // 4)"


def label_of(q: str) -> str:
    return _LABEL_OF.format(q=q)


TRAINING_WINDOWS = PANEL + """,
tw AS (
  SELECT carrier, orig, dest, qidx AS anchor_qidx, lag(qidx, 9) OVER w AS first_qidx, lead(qidx, 5) OVER w AS last_q,
         [lag(seats, 9) OVER w, lag(seats, 8) OVER w, lag(seats, 7) OVER w, lag(seats, 6) OVER w,
          lag(seats, 5) OVER w, lag(seats, 4) OVER w, lag(seats, 3) OVER w, lag(seats, 2) OVER w,
          lag(seats, 1) OVER w, seats] AS input_seats,
         [lead(seats, 1) OVER w, lead(seats, 2) OVER w] AS known_seats,
         [lead(seats, 3) OVER w, lead(seats, 4) OVER w, lead(seats, 5) OVER w] AS target_seats,
         row_number() OVER w AS rn, count(*) OVER (PARTITION BY carrier, orig, dest) AS n
  FROM panel, last_q WHERE year >= 2004 AND qidx <= t
  WINDOW w AS (PARTITION BY carrier, orig, dest ORDER BY qidx)),
windows AS (SELECT * FROM tw WHERE rn >= 10 AND rn + 5 <= n)"""

SCHEDULE_VECTORS = PANEL + """,
slots AS (
  SELECT 'backtest' AS mode, h.carrier, h.orig, h.dest, t AS first_qidx, unnest(range(t, t + 3)) AS qidx
  FROM hist h, last_q WHERE n_backtest >= 12
  UNION ALL
  SELECT 'forecast', h.carrier, h.orig, h.dest, t + 1, unnest(range(t + 1, t + 6))
  FROM hist h, last_q WHERE n_forecast >= 10),
vectors AS (
  SELECT mode, s.carrier, s.orig, s.dest, first_qidx, list(COALESCE(f.seats, 0) ORDER BY s.qidx) AS seats
  FROM slots s LEFT JOIN fwd_cur f ON s.carrier = f.carrier AND s.orig = f.orig AND s.dest = f.dest AND s.qidx = f.qidx
  GROUP BY mode, s.carrier, s.orig, s.dest, first_qidx)"""

_SLICE_WINDOW = """
  SELECT carrier, orig, dest, qidx AS anchor_qidx,
         [lag(seats, 9) OVER w, lag(seats, 8) OVER w, lag(seats, 7) OVER w, lag(seats, 6) OVER w,
          lag(seats, 5) OVER w, lag(seats, 4) OVER w, lag(seats, 3) OVER w, lag(seats, 2) OVER w,
          lag(seats, 1) OVER w, seats] AS input_seats,
         [lead(seats, 1) OVER w, lead(seats, 2) OVER w] AS known_seats,
         row_number() OVER w AS rn, count(*) OVER (PARTITION BY carrier, orig, dest) AS n
  FROM ({rows}) r
  WINDOW w AS (PARTITION BY carrier, orig, dest ORDER BY qidx)"""

HISTORY_UNION = PANEL + """,
bt AS (
  SELECT trial, carrier, orig, dest, year * 4 + quarter AS qidx, seats, pred, std
  FROM forecast_runs WHERE mode = 'backtest'),
firsts AS (SELECT trial, min(qidx) AS first_qidx FROM bt GROUP BY trial),
unioned AS (
  SELECT trial, carrier, orig, dest, CAST(qidx AS INTEGER) AS qidx, seats, pred, std, true AS is_forecast
  FROM bt WHERE pred IS NOT NULL
  UNION ALL
  SELECT f.trial, p.carrier, p.orig, p.dest, p.qidx, p.seats, NULL, NULL, false
  FROM panel p JOIN firsts f ON p.qidx < f.first_qidx),
folded AS (
  SELECT trial, carrier, least(orig, dest) || greatest(orig, dest) AS route, qidx,
         avg(seats) AS seats, avg(pred) AS pred, avg(std) AS std, bool_or(is_forecast) AS is_forecast
  FROM unioned GROUP BY ALL),
competing AS (
  SELECT *, CAST(count(DISTINCT carrier) OVER (PARTITION BY trial, route, qidx) AS BIGINT) AS competitors FROM folded),
cuts AS (
  SELECT trial, quantile_cont(competitors, 0.33) AS c33, quantile_cont(competitors, 0.66) AS c66,
         quantile_cont(seats, 0.25) AS s25, quantile_cont(seats, 0.5) AS s50, quantile_cont(seats, 0.75) AS s75
  FROM competing GROUP BY trial),
analysed AS (
  SELECT c.trial, carrier, route, qidx, """ + label_of("qidx") + """ AS quarter_label, seats, pred, std, is_forecast,
         competitors,
         CASE WHEN competitors <= c33 THEN 'Few' WHEN competitors <= c66 THEN 'Gen' ELSE 'High' END AS competition_level,
         CASE WHEN seats IS NULL THEN NULL WHEN seats <= s25 THEN 'tiny' WHEN seats <= s50 THEN 'small'
              WHEN seats <= s75 THEN 'large' ELSE 'super' END AS market_size
  FROM competing c JOIN cuts k ON c.trial = k.trial),
segments AS (
  SELECT trial, CAST(qidx AS INTEGER) AS qidx, competition_level, market_size, count(*) AS n,
         CAST(sum(CASE WHEN seats = 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_zero,
         avg(abs(pred - seats)) AS mae, sqrt(avg((pred - seats) * (pred - seats))) AS rmse,
         avg(CASE WHEN seats <> 0 THEN abs(seats - pred) / seats * 100 END) AS mape,
         avg(CASE WHEN seats <> 0 AND abs(seats - pred) / seats * 100 < 1 THEN 1.0 ELSE 0.0 END) * 100 AS pct_1,
         avg(CASE WHEN seats <> 0 AND abs(seats - pred) / seats * 100 < 5 THEN 1.0 ELSE 0.0 END) * 100 AS pct_5,
         avg(CASE WHEN seats <> 0 AND abs(seats - pred) / seats * 100 < 10 THEN 1.0 ELSE 0.0 END) * 100 AS pct_10,
         avg(CASE WHEN seats <> 0 AND abs(seats - pred) / seats * 100 < 20 THEN 1.0 ELSE 0.0 END) * 100 AS pct_20,
         avg(std) AS avg_std
  FROM analysed WHERE is_forecast AND pred IS NOT NULL GROUP BY ALL)"""

_APE = "CASE WHEN seats <> 0 THEN abs(seats - pred) / seats * 100 END"


def _with(ctes: str, body: str) -> str:
    return f"WITH {ctes}\n{body}"


SQL: dict[str, str] = {
    "load_performance": _with(CURRENT_TABLES, "SELECT * FROM perf_cur"),
    "load_schedule_history": _with(CURRENT_TABLES, "SELECT * FROM sched_cur"),
    "load_forward_schedule": _with(
        CURRENT_TABLES,
        "SELECT quarter_label, qidx, carrier, orig, dest, flights, seats, asms, batch_id FROM fwd_cur"),
    "airport_dimension": """
WITH lookup AS (
  SELECT airport, lat, lon, 'primary' AS coord_source FROM airport_coords
  UNION ALL
  SELECT airport, lat, lon, 'fallback' FROM airport_coords_extra
  WHERE airport NOT IN (SELECT airport FROM airport_coords)),
codes AS (SELECT airport FROM airport_pop UNION SELECT airport FROM lookup)
SELECT c.airport, p.g1, p.g2, p.log_pop, p.state, l.lat, l.lon, COALESCE(l.coord_source, 'none') AS coord_source
FROM codes c LEFT JOIN airport_pop p ON c.airport = p.airport LEFT JOIN lookup l ON c.airport = l.airport""",
    "append_quarter": """
SELECT p.* FROM perf_reports p
WHERE p.batch_id NOT IN (SELECT reload_of FROM report_batches WHERE kind = 'performance' AND reload_of IS NOT NULL)""",
    "batch_reconciliation": """
WITH rows_of AS (
  SELECT 'performance' AS kind, batch_id, quarter_label, count(*) AS copies FROM perf_reports GROUP BY ALL
  UNION ALL SELECT 'schedule', batch_id, quarter_label, count(*) FROM sched_history GROUP BY ALL
  UNION ALL SELECT 'forward_schedule', batch_id, quarter_label, count(*) FROM sched_forward GROUP BY ALL),
per_label AS (
  SELECT kind, batch_id, quarter_label AS row_label, sum(copies) AS delivered FROM rows_of GROUP BY ALL),
distincts AS (
  SELECT 'performance' AS kind, batch_id, count(*) AS d FROM (SELECT DISTINCT * FROM perf_reports) GROUP BY ALL
  UNION ALL SELECT 'schedule', batch_id, count(*) FROM (SELECT DISTINCT * FROM sched_history) GROUP BY ALL
  UNION ALL SELECT 'forward_schedule', batch_id, count(*) FROM (SELECT DISTINCT * FROM sched_forward) GROUP BY ALL),
per_batch AS (
  SELECT b.batch_id, sum(l.delivered) AS delivered,
         sum(CASE WHEN l.row_label IS NOT NULL AND l.row_label <> b.quarter_label AND b.kind <> 'forward_schedule'
                  THEN l.delivered ELSE 0 END) AS late
  FROM report_batches b JOIN per_label l ON l.batch_id = b.batch_id AND l.kind = b.kind GROUP BY b.batch_id)
SELECT b.batch_id, b.kind, b.quarter_label, b.declared_rows,
       CAST(COALESCE(p.delivered, 0) AS BIGINT) AS delivered_rows,
       CAST(COALESCE(p.delivered, 0) - COALESCE(d.d, 0) AS BIGINT) AS repeat_rows,
       CAST(COALESCE(p.late, 0) AS BIGINT) AS late_rows,
       b.declared_rows <> COALESCE(p.delivered, 0) AS mismatch,
       b.batch_id IN (SELECT reload_of FROM report_batches WHERE reload_of IS NOT NULL) AS superseded
FROM report_batches b LEFT JOIN per_batch p ON b.batch_id = p.batch_id
LEFT JOIN distincts d ON d.batch_id = b.batch_id AND d.kind = b.kind""",
    "schedule_coverage": _with(CURRENT_TABLES, """,
keys AS (
  SELECT COALESCE(p.qidx, s.qidx) AS qidx, p.qidx IS NOT NULL AS has_p, s.qidx IS NOT NULL AS has_s,
         s.seats IS NOT NULL AS has_seats
  FROM perf_cur p FULL JOIN sched_cur s
    ON p.qidx = s.qidx AND p.carrier = s.carrier AND p.orig = s.orig AND p.dest = s.dest)
SELECT CAST(qidx AS INTEGER) AS qidx, """ + label_of("qidx") + """ AS quarter_label,
       CAST(sum(CASE WHEN has_p AND NOT has_s THEN 1 ELSE 0 END) AS BIGINT) AS perf_only,
       CAST(sum(CASE WHEN has_s AND NOT has_p THEN 1 ELSE 0 END) AS BIGINT) AS sched_only,
       CAST(sum(CASE WHEN has_p AND has_s THEN 1 ELSE 0 END) AS BIGINT) AS both,
       CAST(sum(CASE WHEN has_p AND NOT has_seats THEN 1 ELSE 0 END) AS BIGINT) AS seats_missing
FROM keys GROUP BY qidx"""),
    "forward_schedule_changes": """
WITH v AS (
  SELECT CAST(substr(f.quarter_label, 4, 4) AS INTEGER) * 4 + CAST(substr(f.quarter_label, 2, 1) AS INTEGER) AS qidx,
         f.carrier, f.orig, f.dest, f.batch_id, b.loaded_at, f.seats
  FROM sched_forward f LEFT JOIN report_batches b ON f.batch_id = b.batch_id
  QUALIFY row_number() OVER (PARTITION BY f.quarter_label, f.carrier, f.orig, f.dest, f.batch_id
                             ORDER BY f.flights DESC NULLS LAST, f.seats DESC NULLS LAST, f.asms DESC NULLS LAST) = 1),
r AS (
  SELECT *, row_number() OVER (PARTITION BY qidx, carrier, orig, dest ORDER BY loaded_at, batch_id) AS rf,
         row_number() OVER (PARTITION BY qidx, carrier, orig, dest ORDER BY loaded_at DESC, batch_id DESC) AS rl
  FROM v),
g AS (
  SELECT qidx, carrier, orig, dest, max(CASE WHEN rf = 1 THEN seats END) AS first_seats,
         max(CASE WHEN rl = 1 THEN seats END) AS latest_seats, count(DISTINCT batch_id) AS n_versions
  FROM r GROUP BY ALL)
SELECT CAST(qidx AS INTEGER) AS qidx, carrier, orig, dest, first_seats, latest_seats, CAST(n_versions AS BIGINT) AS n_versions,
       first_seats IS DISTINCT FROM latest_seats AS changed,
       COALESCE(latest_seats = 0 AND first_seats > 0, false) AS cancelled
FROM g""",
    "market_panel": _with(PANEL, """
SELECT quarter_label, qidx, carrier, orig, dest, seats, competitors, share, market_size FROM panel"""),
    "impute_capacity": _with(PANEL, "SELECT qidx, carrier, orig, dest, flights, seats, asms, imputed FROM imputed"),
    "clean_miles": f"""
SELECT DISTINCT miles AS miles_text, {_MILES} AS miles FROM perf_reports WHERE miles IS NOT NULL""",
    "quarter_calendar": """
WITH labels AS (
  SELECT quarter_label FROM perf_reports UNION SELECT quarter_label FROM sched_history
  UNION SELECT quarter_label FROM sched_forward UNION SELECT quarter_label FROM report_batches),
q AS (
  SELECT quarter_label, CAST(substr(quarter_label, 4, 4) AS INTEGER) AS year,
         CAST(substr(quarter_label, 2, 1) AS INTEGER) AS quarter
  FROM labels WHERE regexp_matches(COALESCE(quarter_label, ''), """ + LABEL + """))
SELECT quarter_label, year, quarter, year * 4 + quarter AS qidx,
       CAST(CASE quarter WHEN 1 THEN 90 WHEN 2 THEN 91 ELSE 92 END AS INTEGER) AS days,
       make_date(year, quarter * 3 - 2, 1) AS first_day,
       CAST(quarter = 1 AS INTEGER) AS q1, CAST(quarter = 2 AS INTEGER) AS q2,
       CAST(quarter = 3 AS INTEGER) AS q3, CAST(quarter = 4 AS INTEGER) AS q4,
       """ + label_of("(year * 4 + quarter + 1)") + """ AS next_label
FROM q""",
    "regime_label": _with(CURRENT_TABLES, """
SELECT DISTINCT quarter_label, qidx,
       CASE WHEN qidx < 2019 * 4 + 4 THEN 1 WHEN qidx < 2021 * 4 + 3 THEN 2 ELSE 3 END AS regime
FROM perf_cur"""),
    "join_population": _with(CURRENT_TABLES, """
SELECT p.qidx, p.carrier, p.orig, p.dest, o.g1 AS g1_o, o.g2 AS g2_o, o.log_pop AS log_pop_o, o.state AS state_o,
       d.g1 AS g1_d, d.g2 AS g2_d, d.log_pop AS log_pop_d, d.state AS state_d
FROM perf_cur p LEFT JOIN airport_pop o ON p.orig = o.airport LEFT JOIN airport_pop d ON p.dest = d.airport"""),
    "join_coordinates": _with(CURRENT_TABLES, """,
lookup AS (
  SELECT airport, lat, lon FROM airport_coords
  UNION ALL
  SELECT airport, lat, lon FROM airport_coords_extra WHERE airport NOT IN (SELECT airport FROM airport_coords))
SELECT p.qidx, p.carrier, p.orig, p.dest, COALESCE(o.lat, 0) AS orig_lat, COALESCE(o.lon, 0) AS orig_lon,
       COALESCE(d.lat, 0) AS dest_lat, COALESCE(d.lon, 0) AS dest_lon
FROM perf_cur p LEFT JOIN lookup o ON p.orig = o.airport LEFT JOIN lookup d ON p.dest = d.airport"""),
    "unknown_airports": _with(CURRENT_TABLES, """,
ends AS (
  SELECT orig AS airport, qidx, carrier, orig, dest FROM perf_cur
  UNION SELECT dest, qidx, carrier, orig, dest FROM perf_cur)
SELECT airport, CAST(count(*) AS BIGINT) AS n_rows FROM ends
WHERE airport NOT IN (SELECT airport FROM airport_coords) AND airport NOT IN (SELECT airport FROM airport_coords_extra)
GROUP BY airport"""),
    "hub_flag": _with(CURRENT_TABLES, """
SELECT p.qidx, p.carrier, p.orig, p.dest,
       CAST(COALESCE(list_contains(c.hubs, p.orig) OR list_contains(c.hubs, p.dest), false) AS INTEGER) AS if_hub
FROM perf_cur p LEFT JOIN carrier_profiles c ON p.carrier = c.carrier"""),
    "carrier_type": _with(CURRENT_TABLES, """
SELECT p.carrier, COALESCE(CAST(c.al_type AS DOUBLE), 0.05) AS al_type, CAST(count(*) AS BIGINT) AS n_rows
FROM perf_cur p LEFT JOIN carrier_profiles c ON p.carrier = c.carrier GROUP BY p.carrier, c.al_type"""),
    "fit_vocabulary": _with(CURRENT_TABLES, """,
v AS (
  SELECT DISTINCT 'carrier' AS kind, carrier AS value FROM perf_cur
  UNION SELECT 'airport', orig FROM perf_cur UNION SELECT 'airport', dest FROM perf_cur)
SELECT kind, value, CAST(row_number() OVER (PARTITION BY kind ORDER BY value COLLATE C) - 1 AS INTEGER) AS code FROM v"""),
    "encode_categories": _with(CURRENT_TABLES, """,
v AS (
  SELECT DISTINCT 'carrier' AS kind, carrier AS value FROM perf_cur
  UNION SELECT 'airport', orig FROM perf_cur UNION SELECT 'airport', dest FROM perf_cur),
codes AS (SELECT kind, value, CAST(row_number() OVER (PARTITION BY kind ORDER BY value COLLATE C) - 1 AS INTEGER) AS code FROM v)
SELECT p.qidx, p.carrier, p.orig, p.dest, a.code AS al_code, o.code AS orig_code, d.code AS dest_code
FROM perf_cur p JOIN codes a ON a.kind = 'carrier' AND a.value = p.carrier
JOIN codes o ON o.kind = 'airport' AND o.value = p.orig JOIN codes d ON d.kind = 'airport' AND d.value = p.dest"""),
    "category_profile": _with(CURRENT_TABLES, """,
train AS (
  SELECT p.*, CAST(trunc(COALESCE(CAST(c.al_type AS DOUBLE), 0.05)) AS BIGINT) AS al_type_i,
         o.state AS state_o, d.state AS state_d
  FROM perf_cur p CROSS JOIN last_q LEFT JOIN carrier_profiles c ON p.carrier = c.carrier
  LEFT JOIN airport_pop o ON p.orig = o.airport LEFT JOIN airport_pop d ON p.dest = d.airport
  WHERE p.year >= 2004 AND p.qidx <= t),
sizes AS (
  SELECT 'al_code' AS feature, count(DISTINCT carrier) AS n FROM perf_cur
  UNION ALL SELECT 'orig_code', (SELECT count(*) FROM (SELECT orig FROM perf_cur UNION SELECT dest FROM perf_cur))
  UNION ALL SELECT 'dest_code', (SELECT count(*) FROM (SELECT orig FROM perf_cur UNION SELECT dest FROM perf_cur))
  UNION ALL SELECT 'al_type', count(DISTINCT al_type_i) FROM train
  UNION ALL SELECT 'state_o', count(DISTINCT state_o) FROM train
  UNION ALL SELECT 'state_d', count(DISTINCT state_d) FROM train)
SELECT feature, CAST(n AS BIGINT) AS n_values, CAST(least(6, (n // 2) * 2) AS INTEGER) AS width FROM sizes"""),
    "fit_standard_scaler": _with(PANEL, """,
train AS (SELECT * FROM imputed, last_q WHERE year >= 2004 AND qidx <= t),
long AS (
  SELECT feature, value FROM train
  UNPIVOT (value FOR feature IN (seats, flights, asms, miles, """ + MEASURES + """)))
SELECT feature, CAST(count(value) AS BIGINT) AS n, avg(value) AS mean,
       CASE WHEN stddev_pop(value) IS NULL OR stddev_pop(value) = 0 THEN 1.0 ELSE stddev_pop(value) END AS scale
FROM long GROUP BY feature"""),
    "standardize": _with(PANEL, """,
train AS (SELECT * FROM imputed, last_q WHERE year >= 2004 AND qidx <= t),
st AS (SELECT avg(seats) AS m, CASE WHEN stddev_pop(seats) IS NULL OR stddev_pop(seats) = 0 THEN 1.0
                                    ELSE stddev_pop(seats) END AS s FROM train),
offs AS (
  SELECT min(o) AS lo, max(o) AS hi FROM (
    SELECT CAST(date_diff('day', DATE '2003-01-01', make_date(year, quarter * 3 - 2, 1)) AS DOUBLE) * 86400 / 100000 AS o
    FROM train))
SELECT qidx, carrier, orig, dest, (seats - m) / s AS seats_scaled,
       (CAST(date_diff('day', DATE '2003-01-01', make_date(year, quarter * 3 - 2, 1)) AS DOUBLE) * 86400 / 100000 - lo)
         / CASE WHEN hi = lo THEN 1 ELSE hi - lo END AS time_scaled
FROM imputed, st, offs"""),
    "time_offset": _with(CURRENT_TABLES, """
SELECT DISTINCT quarter_label, qidx,
       CAST(date_diff('day', DATE '2003-01-01', make_date(year, quarter * 3 - 2, 1)) AS DOUBLE) * 86400 / 100000 AS offset
FROM perf_cur"""),
    "fit_time_scaler": _with(CURRENT_TABLES, """
SELECT min(o) AS min_offset, max(o) AS max_offset FROM (
  SELECT CAST(date_diff('day', DATE '2003-01-01', make_date(year, quarter * 3 - 2, 1)) AS DOUBLE) * 86400 / 100000 AS o
  FROM perf_cur, last_q WHERE year >= 2004 AND qidx <= t)"""),
    "split_boundaries": _with(CURRENT_TABLES, """
SELECT 0 AS skip, """ + label_of("(t - 3)") + """ AS train_end, """ + label_of("(t - 12)") + """ AS forecast_start,
       """ + label_of("(t - 9)") + """ AS backtest_start FROM last_q
UNION ALL
SELECT 2, """ + label_of("t") + ", " + label_of("(t - 9)") + ", " + label_of("(t - 12)") + " FROM last_q"),
    "time_split": _with(CURRENT_TABLES, """
SELECT qidx, carrier, orig, dest, year >= 2004 AND qidx <= t AS in_train, qidx >= t - 9 AS in_test FROM perf_cur, last_q"""),
    "min_history": _with(PANEL, """
SELECT carrier, orig, dest, CAST(n_train AS BIGINT) AS n_train, CAST(n_backtest AS BIGINT) AS n_backtest,
       CAST(n_forecast AS BIGINT) AS n_forecast, n_train >= 15 AS fit_train, n_backtest >= 12 AS fit_backtest,
       n_forecast >= 10 AS fit_forecast FROM hist"""),
    "training_windows": _with(TRAINING_WINDOWS, """
SELECT carrier, orig, dest, anchor_qidx, first_qidx, input_seats, known_seats, target_seats FROM windows"""),
    "contiguous_windows": _with(TRAINING_WINDOWS, """
SELECT carrier, orig, dest, anchor_qidx, first_qidx, input_seats, known_seats, target_seats FROM windows
WHERE last_q = first_qidx + 14"""),
    "attach_schedule": _with(SCHEDULE_VECTORS, "SELECT mode, carrier, orig, dest, CAST(first_qidx AS INTEGER) AS first_qidx, seats FROM vectors"),
    "backtest_windows": _with(SCHEDULE_VECTORS + ",\nbw AS (" + _SLICE_WINDOW.format(rows="""
    SELECT p.* FROM panel p CROSS JOIN last_q JOIN hist h ON p.carrier = h.carrier AND p.orig = h.orig AND p.dest = h.dest
    WHERE h.n_backtest >= 12 AND p.qidx >= t - 12 AND p.qidx < t""") + ")", """
SELECT b.carrier, b.orig, b.dest, b.anchor_qidx, b.input_seats, b.known_seats, v.seats AS target_seats
FROM bw b JOIN vectors v ON v.mode = 'backtest' AND b.carrier = v.carrier AND b.orig = v.orig AND b.dest = v.dest
WHERE rn >= 10 AND rn + 2 <= n"""),
    "forecast_windows": _with(SCHEDULE_VECTORS + """,
known_ok AS (
  SELECT carrier, orig, dest FROM fwd_cur, last_q WHERE qidx BETWEEN t + 1 AND t + 2 AND seats IS NOT NULL
  GROUP BY ALL HAVING count(DISTINCT qidx) = 2),
fw AS (""" + _SLICE_WINDOW.format(rows="""
    SELECT p.* FROM panel p CROSS JOIN last_q JOIN hist h ON p.carrier = h.carrier AND p.orig = h.orig AND p.dest = h.dest
    JOIN known_ok k ON p.carrier = k.carrier AND p.orig = k.orig AND p.dest = k.dest
    WHERE h.n_forecast >= 10 AND p.qidx >= t - 9""") + ")", """
SELECT f.carrier, f.orig, f.dest, f.anchor_qidx, f.input_seats, v.seats[1:2] AS known_seats,
       v.seats[3:5] AS target_seats
FROM fw f JOIN vectors v ON v.mode = 'forecast' AND f.carrier = v.carrier AND f.orig = v.orig AND f.dest = v.dest
WHERE rn >= 10"""),
    "find_gaps": _with(CURRENT_TABLES, """,
nx AS (SELECT carrier, orig, dest, qidx, lead(qidx) OVER (PARTITION BY carrier, orig, dest ORDER BY qidx) AS nxt FROM perf_cur)
SELECT carrier, orig, dest, CAST(qidx + 1 AS INTEGER) AS missing_qidx, """ + label_of("(qidx + 1)") + """ AS missing_label,
       CAST(nxt - qidx - 1 AS INTEGER) AS gap_length
FROM nx WHERE nxt > qidx + 1"""),
    "fill_gaps": _with(PANEL, """,
spans AS (SELECT carrier, orig, dest, min(qidx) AS a, max(qidx) AS b FROM panel GROUP BY ALL),
grid AS (SELECT carrier, orig, dest, unnest(range(a, b + 1)) AS qidx FROM spans)
SELECT g.carrier, g.orig, g.dest, CAST(g.qidx AS INTEGER) AS qidx, """ + label_of("g.qidx") + """ AS quarter_label,
       CAST((g.qidx - 1) % 4 + 1 AS INTEGER) AS quarter,
       CAST((g.qidx - 1) % 4 = 0 AS INTEGER) AS q1, CAST((g.qidx - 1) % 4 = 1 AS INTEGER) AS q2,
       CAST((g.qidx - 1) % 4 = 2 AS INTEGER) AS q3, CAST((g.qidx - 1) % 4 = 3 AS INTEGER) AS q4,
       CASE WHEN p.qidx IS NULL THEN -1e10 ELSE p.seats END AS seats, p.qidx IS NULL AS filled
FROM grid g LEFT JOIN panel p ON g.carrier = p.carrier AND g.orig = p.orig AND g.dest = p.dest AND g.qidx = p.qidx"""),
    "pad_history": _with(CURRENT_TABLES, """,
s AS (SELECT carrier, orig, dest, count(*) AS n, min(qidx) AS first FROM perf_cur GROUP BY ALL HAVING count(*) < 15),
g AS (SELECT carrier, orig, dest, unnest(range(first - (15 - n), first)) AS qidx FROM s)
SELECT carrier, orig, dest, CAST(qidx AS INTEGER) AS qidx, """ + label_of("qidx") + """ AS quarter_label,
       -1e10 AS seats FROM g"""),
    "last_seats_regression": _with(TRAINING_WINDOWS + """,
h AS (
  SELECT unnest([1, 2, 3]) AS horizon, input_seats[10] AS x, target_seats AS ys FROM windows),
pts AS (SELECT horizon, x, ys[horizon] AS y FROM h WHERE x IS NOT NULL AND ys[horizon] IS NOT NULL)""", """
SELECT horizon, count(*) AS n,
       CASE WHEN var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept
FROM pts GROUP BY horizon"""),
    "horizon_label": """
WITH r AS (SELECT *, year * 4 + quarter AS qidx FROM forecast_runs)
SELECT run_id, carrier, orig, dest, CAST(qidx AS INTEGER) AS qidx,
       CAST(qidx - min(qidx) OVER (PARTITION BY run_id) + 1 AS INTEGER) AS horizon,
       """ + label_of("qidx") + """ AS target_label, seats, pred, std
FROM r""",
    "percentage_error": f"SELECT run_id, carrier, orig, dest, year, quarter, {_APE} AS ape FROM forecast_runs",
    "prediction_interval": """
SELECT run_id, carrier, orig, dest, year, quarter, pred, pred - 1.96 * std AS lower, pred + 1.96 * std AS upper
FROM forecast_runs""",
    "nonzero_targets": """
SELECT run_id, carrier, orig, dest, CAST(count(*) AS BIGINT) AS n_targets FROM forecast_runs
WHERE mode = 'backtest' GROUP BY ALL HAVING bool_and(seats <> 0)""",
    "horizon_errors": """
WITH r AS (
  SELECT *, year * 4 + quarter - min(year * 4 + quarter) OVER (PARTITION BY run_id) + 1 AS horizon FROM forecast_runs),
ok AS (SELECT run_id, carrier, orig, dest FROM forecast_runs WHERE mode = 'backtest' GROUP BY ALL HAVING bool_and(seats <> 0)),
e AS (
  SELECT r.*, abs(seats - pred) / greatest(seats, 1e-9) * 100 AS pe FROM r
  JOIN ok USING (run_id, carrier, orig, dest) WHERE mode = 'backtest' AND pred IS NOT NULL)
SELECT run_id, CAST(horizon AS INTEGER) AS horizon, CAST(count(*) AS BIGINT) AS n, avg(abs(seats - pred)) AS mae,
       sqrt(avg((seats - pred) * (seats - pred))) AS rmse, avg(pe) AS mape, avg(std) AS mean_std,
       avg(CASE WHEN pe < 1 THEN 1.0 ELSE 0.0 END) AS band_1, avg(CASE WHEN pe < 5 THEN 1.0 ELSE 0.0 END) AS band_5,
       avg(CASE WHEN pe < 10 THEN 1.0 ELSE 0.0 END) AS band_10, avg(CASE WHEN pe < 20 THEN 1.0 ELSE 0.0 END) AS band_20
FROM e GROUP BY run_id, horizon""",
    "best_routes": f"""
SELECT run_id, carrier, orig, dest FROM forecast_runs
WHERE mode = 'backtest' AND year = 2023 AND quarter BETWEEN 1 AND 4
GROUP BY ALL HAVING bool_and(COALESCE({_APE} < 5, false))""",
    "route_mean_error": f"""
SELECT run_id, carrier, orig, dest, year, quarter, {_APE} AS ape,
       avg({_APE}) OVER (PARTITION BY run_id, carrier, orig, dest) AS route_mape
FROM forecast_runs WHERE mode = 'backtest' AND year = 2023""",
    "nest_forecasts": """
SELECT run_id, carrier, orig, dest, CAST(count(*) AS INTEGER) AS n_points,
       list({'qidx': CAST(year * 4 + quarter AS INTEGER), 'seats': seats, 'pred': pred, 'std': std}
            ORDER BY year * 4 + quarter, seats, pred, std) AS points
FROM forecast_runs GROUP BY ALL""",
    "loss_mse": """
SELECT run_id, count(*) AS n, avg((pred - seats) * (pred - seats)) AS loss FROM forecast_runs
WHERE pred IS NOT NULL GROUP BY run_id""",
    "loss_gaussian_nll": """
SELECT run_id, count(*) AS n,
       avg(0.5 * (ln(greatest(std * std, 1e-6)) + (pred - seats) * (pred - seats) / greatest(std * std, 1e-6))) AS loss
FROM forecast_runs WHERE pred IS NOT NULL AND std IS NOT NULL GROUP BY run_id""",
    "loss_penalized_mse": """
SELECT run_id, count(*) AS n, avg((pred - seats) * (pred - seats)) + 1e-5 * avg(greatest(-pred, 0)) AS loss
FROM forecast_runs WHERE pred IS NOT NULL GROUP BY run_id""",
    "union_history": _with(HISTORY_UNION, "SELECT * FROM unioned"),
    "undirected_mean": _with(HISTORY_UNION, "SELECT * FROM folded"),
    "undirected_sum": _with(HISTORY_UNION, """
SELECT trial, carrier, least(orig, dest) || greatest(orig, dest) AS route, qidx, sum(seats) AS seats,
       avg(pred) AS pred, sum(pred) AS pred_sum, avg(std) AS std
FROM unioned GROUP BY ALL"""),
    "route_competitors": _with(HISTORY_UNION, "SELECT trial, carrier, route, qidx, competitors FROM competing"),
    "competition_class": _with(HISTORY_UNION,
                               "SELECT trial, carrier, route, qidx, competitors, competition_level FROM analysed"),
    "size_class": _with(HISTORY_UNION, "SELECT trial, carrier, route, qidx, seats, market_size FROM analysed"),
    "segment_errors": _with(HISTORY_UNION, "SELECT * FROM segments"),
    "segment_pivot": _with(HISTORY_UNION, """,
long AS (
  SELECT trial, lower(competition_level) || '_' || market_size AS pair, metric, value
  FROM segments UNPIVOT (value FOR metric IN (mae, rmse, mape, pct_1, pct_5, pct_10, pct_20, avg_std)))
SELECT trial, metric,
       avg(value) FILTER (WHERE pair = 'few_tiny') AS few_tiny, avg(value) FILTER (WHERE pair = 'few_small') AS few_small,
       avg(value) FILTER (WHERE pair = 'few_large') AS few_large, avg(value) FILTER (WHERE pair = 'few_super') AS few_super,
       avg(value) FILTER (WHERE pair = 'gen_tiny') AS gen_tiny, avg(value) FILTER (WHERE pair = 'gen_small') AS gen_small,
       avg(value) FILTER (WHERE pair = 'gen_large') AS gen_large, avg(value) FILTER (WHERE pair = 'gen_super') AS gen_super,
       avg(value) FILTER (WHERE pair = 'high_tiny') AS high_tiny, avg(value) FILTER (WHERE pair = 'high_small') AS high_small,
       avg(value) FILTER (WHERE pair = 'high_large') AS high_large, avg(value) FILTER (WHERE pair = 'high_super') AS high_super
FROM long GROUP BY trial, metric"""),
    "analysis_report": _with(HISTORY_UNION, "SELECT * FROM analysed ORDER BY carrier, route, qidx, trial"),
    "directed_analysis_report": _with(HISTORY_UNION, """,
competing_directed AS (
  SELECT u.*, orig || dest AS route, c.competitors
  FROM unioned u JOIN (SELECT trial, orig, dest, qidx, count(DISTINCT carrier) AS competitors FROM unioned GROUP BY ALL) c
    USING (trial, orig, dest, qidx)),
directed_cuts AS (
  SELECT trial, quantile_cont(competitors, [0.33, 0.66]) AS c, quantile_cont(seats, [0.25, 0.5, 0.75]) AS s
  FROM competing_directed GROUP BY trial)
SELECT trial, carrier, orig, dest, route, qidx, """ + label_of("qidx") + """ AS quarter_label, seats, pred, std, is_forecast,
       competitors,
       CASE WHEN competitors <= c[1] THEN 'Few' WHEN competitors <= c[2] THEN 'Gen' ELSE 'High' END AS competition_level,
       CASE WHEN seats <= s[1] THEN 'tiny' WHEN seats <= s[2] THEN 'small' WHEN seats <= s[3] THEN 'large'
            WHEN seats > s[3] THEN 'super' END AS market_size
FROM competing_directed JOIN directed_cuts USING (trial)"""),
    "compare_trials": _with(PANEL, """,
back AS (SELECT *, year * 4 + quarter AS qidx FROM forecast_runs WHERE mode = 'backtest'),
usable AS (SELECT * FROM back WHERE pred IS NOT NULL AND seats <> 0),
shared AS (
  SELECT carrier, orig, dest, qidx FROM usable GROUP BY ALL
  HAVING count(DISTINCT run_id) = (SELECT count(DISTINCT run_id) FROM back)),
judged AS (
  SELECT u.*, p.seats AS naive FROM usable u JOIN shared USING (carrier, orig, dest, qidx)
  JOIN panel p ON p.carrier = u.carrier AND p.orig = u.orig AND p.dest = u.dest AND p.qidx = u.qidx - 4
  WHERE p.seats IS NOT NULL)
SELECT run_id, trial, count(*) AS n, avg(abs(seats - pred)) AS mae, sqrt(avg((seats - pred) ** 2)) AS rmse,
       avg(abs(seats - pred) / seats * 100) AS mape, avg(abs(seats - naive)) AS naive_mae,
       CASE WHEN avg(abs(seats - naive)) <> 0 THEN 1 - avg(abs(seats - pred)) / avg(abs(seats - naive)) END AS skill
FROM judged GROUP BY run_id, trial"""),
    "route_trend": _with(PANEL, """,
req AS (
  SELECT request_id, upper(trim(regexp_replace(request_text, '[\\s\\p{Z}]+', ' ', 'g'))) AS t FROM trend_requests),
cut AS (
  SELECT request_id, t, CASE WHEN instr(t, ',') > 0 THEN instr(t, ',') ELSE instr(t, ' ') END AS c FROM req),
parsed AS (
  SELECT request_id, trim(CASE WHEN c > 0 THEN substr(t, 1, c - 1) ELSE t END) AS carrier,
         regexp_replace(CASE WHEN c > 0 THEN substr(t, c + 1) ELSE '' END, '[ -]', '', 'g') AS r FROM cut),
ok AS (
  SELECT request_id, carrier, least(substr(r, 1, 3), substr(r, 4, 3)) || greatest(substr(r, 1, 3), substr(r, 4, 3)) AS route
  FROM parsed WHERE regexp_matches(r, '^[A-Z]{6}$')),
idx AS (
  SELECT carrier, orig, dest, qidx, seats, least(orig, dest) || greatest(orig, dest) AS route,
         CAST(row_number() OVER (PARTITION BY carrier, least(orig, dest) || greatest(orig, dest) ORDER BY qidx, orig) AS INTEGER) AS position,
         count(*) OVER (PARTITION BY carrier, least(orig, dest) || greatest(orig, dest)) AS n
  FROM panel)
SELECT o.request_id, i.carrier, i.orig, i.dest, i.qidx, i.position, i.seats
FROM ok o JOIN idx i ON o.carrier = i.carrier AND o.route = i.route WHERE i.n >= 10"""),
}


def reference_queries() -> dict[str, str]:
    """Every reference query by job name."""
    return dict(SQL)
