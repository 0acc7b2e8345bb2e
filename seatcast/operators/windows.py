"""Sliding-window samples over each series' quarterly rows.

All windows are positional row frames over ``Window.partitionBy(series).orderBy("qidx")``:
one exchange on the series key and one window node build every sample's arrays
with ``lag``/``lead`` offsets, so nulls keep their place and no group is
collected.  A series holds at most one row per quarter, so the groups are small
even when one carrier owns a large share of all rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatcast.functions import quarters
from seatcast.sources.schemas import SERIES


@dataclass(frozen=True)
class WindowSettings:
    """Sample shape: L input quarters, S known (skipped) quarters, H predicted quarters."""

    input_len: int = 10
    skip: int = 2
    horizon: int = 3
    start_year: int = 2004

    @property
    def span(self) -> int:
        return self.input_len + self.skip + self.horizon


@dataclass(frozen=True)
class Boundaries:
    """Quarter ordinals that cut the panel for a last reported quarter T."""

    last: int
    train_end: int
    forecast_start: int
    backtest_start: int

    @property
    def backtest_end(self) -> int:
        """The last quarter a backtest may see: T - 1, or T when no future quarters are known."""
        return self.last if self.train_end < self.last else self.last - 1


def split_boundaries(last_qidx: int, settings: WindowSettings = WindowSettings()) -> Boundaries:
    L, S, H = settings.input_len, settings.skip, settings.horizon
    if S > 0:
        return Boundaries(last_qidx, last_qidx, last_qidx - L + 1, last_qidx - L - S)
    return Boundaries(last_qidx, last_qidx - H, last_qidx - H - L + 1, last_qidx - L + 1)


def last_quarter(perf_current: DataFrame) -> int:
    """The latest reported quarter ordinal; a single statistic brought to the driver."""
    value = perf_current.agg(F.max("qidx")).collect()[0][0]
    if value is None:
        raise ValueError("no current performance rows")
    return int(value)


def series_window(series: list[str] = SERIES) -> Window:
    return Window.partitionBy(*series).orderBy("qidx")


def _offsets(col: str, w: Window, offsets: range) -> F.Column:
    """Array of ``col`` at the given row offsets (negative: earlier rows), nulls in place."""
    items = []
    for k in offsets:
        if k < 0:
            items.append(F.lag(col, -k).over(w))
        elif k == 0:
            items.append(F.col(col))
        else:
            items.append(F.lead(col, k).over(w))
    return F.array(*items) if items else F.array().cast("array<double>")


def min_history(perf_current: DataFrame, b: Boundaries, settings: WindowSettings = WindowSettings(),
                series: list[str] = SERIES) -> DataFrame:
    """Per series: rows in the training, backtest and forecast slices and which are long enough."""
    q, y = F.col("qidx"), F.col("year")
    L, S, H = settings.input_len, settings.skip, settings.horizon
    out = perf_current.groupBy(*series).agg(
        F.sum(((y >= settings.start_year) & (q <= b.train_end)).cast("long")).alias("n_train"),
        F.sum(((q >= b.backtest_start) & (q <= b.backtest_end)).cast("long")).alias("n_backtest"),
        F.sum((q >= b.forecast_start).cast("long")).alias("n_forecast"))
    return out.select(*series, "n_train", "n_backtest", "n_forecast",
                      (F.col("n_train") >= L + S + H).alias("fit_train"),
                      (F.col("n_backtest") >= L + S).alias("fit_backtest"),
                      (F.col("n_forecast") >= L).alias("fit_forecast"))


def training_windows(panel: DataFrame, b: Boundaries, settings: WindowSettings = WindowSettings(),
                     value_col: str = "seats", series: list[str] = SERIES,
                     extra_arrays: dict[str, str] | None = None) -> DataFrame:
    """Stride-one samples of L input, S known and H target rows from the training slice.

    ``extra_arrays`` maps an output name to a panel column gathered over the L input rows.
    """
    L, S, H = settings.input_len, settings.skip, settings.horizon
    rows = panel.filter((F.col("year") >= settings.start_year) & (F.col("qidx") <= b.train_end))
    w = series_window(series)
    n = F.count(F.lit(1)).over(Window.partitionBy(*series))
    cols = [
        *series, F.col("qidx").alias("anchor_qidx"),
        F.lag("qidx", L - 1).over(w).alias("first_qidx"),
        F.lead("qidx", S + H).over(w).alias("last_target_qidx"),
        _offsets(value_col, w, range(-(L - 1), 1)).alias("input_seats"),
        _offsets(value_col, w, range(1, S + 1)).alias("known_seats"),
        _offsets(value_col, w, range(S + 1, S + H + 1)).alias("target_seats"),
        F.row_number().over(w).alias("_rn"), n.alias("_n"),
    ]
    for name, col in (extra_arrays or {}).items():
        cols.append(_offsets(col, w, range(-(L - 1), 1)).alias(name))
    out = rows.select(*cols).filter((F.col("_rn") >= L) & (F.col("_rn") + S + H <= F.col("_n")))
    return out.drop("_rn", "_n")


def contiguous_windows(windows: DataFrame, settings: WindowSettings = WindowSettings()) -> DataFrame:
    """Windows whose rows cover consecutive quarters."""
    return windows.filter(F.col("last_target_qidx") == F.col("first_qidx") + settings.span - 1)


def attach_schedule(eligible: DataFrame, forward_current: DataFrame, first_qidx: int, last_qidx: int,
                    mode: str, series: list[str] = SERIES) -> DataFrame:
    """Forward seats of each eligible series for quarters first..last, aligned by quarter, 0 when absent."""
    slots = eligible.select(*series).distinct() \
        .select(*series, F.explode(F.sequence(F.lit(first_qidx), F.lit(last_qidx))).alias("qidx"))
    fwd = forward_current.filter(F.col("qidx").between(first_qidx, last_qidx)).select(*series, "qidx", "seats")
    joined = slots.join(fwd, [*series, "qidx"], "left")
    agg = joined.groupBy(*series).agg(
        F.sort_array(F.collect_list(F.struct("qidx", F.coalesce("seats", F.lit(0.0)).alias("s")))).alias("_v"))
    return agg.select(F.lit(mode).alias("mode"), *series, F.lit(first_qidx).alias("first_qidx"),
                      F.transform("_v", lambda x: x["s"]).alias("seats"))


def schedule_targets(hist: DataFrame, forward_current: DataFrame, b: Boundaries,
                     settings: WindowSettings = WindowSettings(), series: list[str] = SERIES) -> DataFrame:
    """The backtest and forecast vectors of ``attach_schedule`` for the series that qualify."""
    H, S = settings.horizon, settings.skip
    back = attach_schedule(hist.filter("fit_backtest"), forward_current, b.backtest_end + 1, b.backtest_end + H,
                           "backtest", series)
    fore = attach_schedule(hist.filter("fit_forecast"), forward_current, b.last + 1, b.last + S + H,
                           "forecast", series)
    return back.unionByName(fore)


def _slice_windows(panel: DataFrame, eligible: DataFrame, lo: int, hi: int, settings: WindowSettings,
                   value_col: str, series: list[str], with_known: bool,
                   extra_arrays: dict[str, str] | None) -> DataFrame:
    L, S = settings.input_len, settings.skip
    rows = panel.filter(F.col("qidx").between(lo, hi)).join(eligible.select(*series), series, "left_semi")
    w = series_window(series)
    n = F.count(F.lit(1)).over(Window.partitionBy(*series))
    after = S if with_known else 0
    cols = [*series, F.col("qidx").alias("anchor_qidx"),
            _offsets(value_col, w, range(-(L - 1), 1)).alias("input_seats"),
            F.row_number().over(w).alias("_rn"), n.alias("_n")]
    if with_known:
        cols.append(_offsets(value_col, w, range(1, S + 1)).alias("known_seats"))
    for name, col in (extra_arrays or {}).items():
        cols.append(_offsets(col, w, range(-(L - 1), 1)).alias(name))
    out = rows.select(*cols).filter((F.col("_rn") >= L) & (F.col("_rn") + after <= F.col("_n")))
    return out.drop("_rn", "_n")


def backtest_windows(panel: DataFrame, hist: DataFrame, targets: DataFrame, b: Boundaries,
                     settings: WindowSettings = WindowSettings(), value_col: str = "seats",
                     series: list[str] = SERIES, extra_arrays: dict[str, str] | None = None) -> DataFrame:
    """Samples ending before T (at T when S = 0), known seats from history, raw forward seats as targets."""
    eligible = hist.filter("fit_backtest")
    wins = _slice_windows(panel, eligible, b.backtest_start, b.backtest_end, settings, value_col, series, True, extra_arrays)
    tgt = targets.filter(F.col("mode") == "backtest").select(*series, F.col("seats").alias("target_seats"))
    return wins.join(tgt, series, "inner")


def forecast_windows(panel: DataFrame, hist: DataFrame, targets: DataFrame, forward_current: DataFrame,
                     b: Boundaries, settings: WindowSettings = WindowSettings(), value_col: str = "seats",
                     series: list[str] = SERIES, extra_arrays: dict[str, str] | None = None) -> DataFrame:
    """Samples ending at T; known seats are the first S forward quarters, which must all be scheduled."""
    S, H = settings.skip, settings.horizon
    eligible = hist.filter("fit_forecast").select(*series)
    if S:
        eligible = eligible.join(scheduled_through(forward_current, b.last, S, series), series, "left_semi")
    wins = _slice_windows(panel, eligible, b.forecast_start, b.last, settings, value_col, series, False, extra_arrays)
    tgt = targets.filter(F.col("mode") == "forecast").select(
        *series, F.slice("seats", 1, S).alias("known_seats"), F.slice("seats", S + 1, H).alias("target_seats"))
    return wins.join(tgt, series, "inner")


def scheduled_through(forward_current: DataFrame, last: int, skip: int, series: list[str] = SERIES) -> DataFrame:
    """Series with known seats in each of the ``skip`` quarters after ``last``, and those seats."""
    known = forward_current.filter(F.col("qidx").between(last + 1, last + skip) & F.col("seats").isNotNull())
    seats = F.array_sort(F.collect_list(F.struct("qidx", "seats")))
    return known.groupBy(*series).agg(F.transform(seats, lambda x: x["seats"]).alias("known_seats")) \
        .filter(F.size("known_seats") == skip)


def windows_at(panel: DataFrame, origins: list[int], settings: WindowSettings = WindowSettings(),
               series: list[str] = SERIES) -> DataFrame:
    """One sample per series and origin quarter, aligned by quarter instead of by row.

    ``input_seats`` are the seats of the L quarters up to the origin, ``known_seats`` of the S
    after it and ``target_seats`` of the H after those; a target quarter without a row counts
    as 0 seats.  Only series with a row in every input and known quarter have a sample.
    """
    L, S, H = settings.input_len, settings.skip, settings.horizon
    at = F.array(*[F.lit(o) for o in origins])
    first, last = F.col("qidx") - (S + H), F.col("qidx") + (L - 1)
    rows = panel.select(*series, "qidx", "seats",
                        F.explode(F.filter(at, lambda o: o.between(first, last))).alias("anchor_qidx"))

    def seats_at(step: int) -> F.Column:
        return F.max(F.when(F.col("qidx") == F.col("anchor_qidx") + step, F.struct("seats")))

    needed, targets = range(1 - L, S + 1), range(S + 1, S + H + 1)
    found = rows.groupBy(*series, "anchor_qidx").agg(
        *[seats_at(k).alias(f"_{i}") for i, k in enumerate([*needed, *targets])],
        F.count_if(F.col("qidx") <= F.col("anchor_qidx") + S).alias("_n")).filter(F.col("_n") == L + S)
    values = [F.col(f"_{i}.seats") for i in range(L + S)]
    later = [F.coalesce(F.col(f"_{i}"), F.struct(F.lit(0.0).alias("seats")))["seats"] for i in range(L + S, L + S + H)]
    none = F.array().cast("array<double>")
    return found.select(*series, "anchor_qidx", F.array(*values[:L]).alias("input_seats"),
                        (F.array(*values[L:]) if S else none).alias("known_seats"), F.array(*later).alias("target_seats"))


def find_gaps(perf_current: DataFrame, series: list[str] = SERIES) -> DataFrame:
    """The first missing quarter of each gap between adjacent reported quarters."""
    nxt = F.lead("qidx").over(series_window(series))
    rows = perf_current.select(*series, "qidx", nxt.alias("_next")).filter(F.col("_next") > F.col("qidx") + 1)
    return rows.select(*series, (F.col("qidx") + 1).cast("int").alias("missing_qidx"),
                       quarters.qidx_label(F.col("qidx") + 1).alias("missing_label"),
                       (F.col("_next") - F.col("qidx") - 1).cast("int").alias("gap_length"))


# Seat value written into filler rows.
FILL_VALUE = -1e10


def fill_gaps(panel: DataFrame, value_col: str = "seats", series: list[str] = SERIES,
              fill_value: float = FILL_VALUE) -> DataFrame:
    """One row per quarter from each series' first to last report; fillers for missing quarters.

    Each reported row emits itself plus the quarters up to its successor, so no
    join against a calendar is needed.
    """
    nxt = F.coalesce(F.lead("qidx").over(series_window(series)) - 1, F.col("qidx"))
    spans = panel.select(*series, F.col("qidx").alias("_from"), nxt.alias("_to"), F.col(value_col).alias("_v"))
    rows = spans.select(*series, "_from", "_v", F.explode(F.sequence("_from", "_to")).alias("qidx"))
    filled = F.col("qidx") != F.col("_from")
    q = quarters.qidx_quarter("qidx")
    return rows.select(*series, F.col("qidx").cast("int").alias("qidx"), quarters.qidx_label("qidx").alias("quarter_label"),
                       q.alias("quarter"), *quarters.quarter_flags(q),
                       F.when(filled, F.lit(fill_value)).otherwise(F.col("_v")).alias(value_col),
                       filled.alias("filled"))


def pad_history(perf_current: DataFrame, settings: WindowSettings = WindowSettings(),
                series: list[str] = SERIES, fill_value: float = FILL_VALUE) -> DataFrame:
    """Filler quarters to prepend to series shorter than L + S + H rows."""
    need = settings.span
    agg = perf_current.groupBy(*series).agg(F.count(F.lit(1)).alias("_n"), F.min("qidx").alias("_first"))
    short = agg.filter(F.col("_n") < need)
    rows = short.select(*series, F.explode(F.sequence(F.col("_first") - (F.lit(need) - F.col("_n")),
                                                       F.col("_first") - 1)).alias("qidx"))
    return rows.select(*series, F.col("qidx").cast("int").alias("qidx"), quarters.qidx_label("qidx").alias("quarter_label"),
                       F.lit(fill_value).alias("seats"))


def explode_horizons(scored: DataFrame, settings: WindowSettings = WindowSettings(),
                     series: list[str] = SERIES, arrays: tuple[str, ...] = ("target_seats", "pred", "std")) -> DataFrame:
    """One row per sample and horizon h = 1..H, dated anchor + S + h."""
    present = [a for a in arrays if a in scored.columns]
    zipped = F.arrays_zip(*[F.col(a) for a in present])
    exploded = scored.select(*series, "anchor_qidx", F.posexplode(zipped).alias("_h", "_z"))
    out = exploded.select(*series, "anchor_qidx", (F.col("_h") + 1).cast("int").alias("horizon"),
                          (F.col("anchor_qidx") + settings.skip + F.col("_h") + 1).cast("int").alias("target_qidx"),
                          *[F.col(f"_z.{a}").alias(a) for a in present])
    return out.withColumnRenamed("target_seats", "seats") if "target_seats" in present else out


def latest_forecast(rows: DataFrame, series: list[str] = SERIES, value_cols: tuple[str, ...] = ("seats", "pred", "std"),
                    target_col: str = "target_qidx") -> DataFrame:
    """Per series and target quarter, the values of the sample with the latest anchor."""
    present = [c for c in value_cols if c in rows.columns]
    agg = rows.groupBy(*series, target_col).agg(
        F.max(F.struct("anchor_qidx", *present)).alias("_best"))
    return agg.select(*series, target_col, F.col("_best.anchor_qidx").alias("anchor_qidx"),
                      *[F.col(f"_best.{c}").alias(c) for c in present])
