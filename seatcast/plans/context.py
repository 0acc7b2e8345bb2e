"""Shared preparation for jobs that read one data folder.

``Prepared`` builds each derived table lazily: the current report tables, the market
panel, the window boundaries and the sample tables.  The current tables, the panel and its
seats are stored stages.  They are kept by the identity of the files they came from, so all jobs over
the same files share one copy and read only the columns they need, and a job that runs after
files have arrived or changed builds them anew.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.operators import panel as panel_ops
from seatcast.operators import windows as win
from seatcast.session import shared_root
from seatcast.sources import reports, stores
from seatcast.sources.schemas import MARKET_MEASURES, MEASURES, SERIES
from seatcast.sources.tables import ReportTables

# Part of every stage's key; raise it when a change to the code changes what a stage holds.
STAGE_VERSION = 2

PANEL_INPUTS = ["perf_reports", "sched_history"]


class Prepared:
    def __init__(self, spark: SparkSession, root: str, settings: win.WindowSettings = win.WindowSettings()):
        self.spark = spark
        self.tables = ReportTables(spark, root)
        self.settings = settings
        self.stages = stores.StageStore(f"{shared_root(spark).rstrip('/')}/seatcast-stages")

    def _fingerprint(self, inputs: list[str], settings: dict | None = None) -> str:
        files = [stores.files_fingerprint(self.tables.table(t)) for t in (*inputs, "report_batches")]
        return hashlib.sha256(json.dumps([STAGE_VERSION, settings, *files]).encode()).hexdigest()[:24]

    def _stage(self, name: str, inputs: list[str], build: Callable[[], DataFrame]) -> DataFrame:
        return self.stages.reuse_or_build(self.spark, name, self._fingerprint(inputs), build)[0]

    def trained(self, train: Callable[[str], object]) -> str:
        """The folder of the model trained on these files and settings; ``train`` fills it if there is none yet."""
        inputs = ["perf_reports", "sched_history", "airport_pop", "airport_coords", "airport_coords_extra", "carrier_profiles"]
        return self.stages.reuse_or_fill(self.spark, "model", self._fingerprint(inputs, self.settings.__dict__), train)

    @cached_property
    def perf_current(self) -> DataFrame:
        t = self.tables
        return self._stage("performance", ["perf_reports"],
                           lambda: reports.load_performance(t.perf_reports, t.report_batches).current)

    @cached_property
    def sched_current(self) -> DataFrame:
        t = self.tables
        return self._stage("schedule", ["sched_history"],
                           lambda: reports.load_schedule_history(t.sched_history, t.report_batches).current)

    @cached_property
    def forward_current(self) -> DataFrame:
        t = self.tables
        return self._stage("forward", ["sched_forward"],
                           lambda: reports.load_forward_schedule(t.sched_forward, t.report_batches).current)

    @cached_property
    def joined(self) -> DataFrame:
        return panel_ops.impute_capacity(panel_ops.join_schedule(self.perf_current, self.sched_current))

    def _market_rows(self, measures: list[str]) -> DataFrame:
        """The panel from the report files in one job: both loads deal their rows by the key they are joined on."""
        t = self.tables
        perf = reports.load_performance(t.perf_reports, t.report_batches, measures).current
        sched = reports.load_schedule_history(t.sched_history, t.report_batches).current
        return panel_ops.market_features(panel_ops.impute_capacity(panel_ops.join_schedule(perf, sched)))

    @cached_property
    def panel(self) -> DataFrame:
        return self._stage("panel", PANEL_INPUTS, lambda: self._market_rows(MEASURES))

    @cached_property
    def seats(self) -> DataFrame:
        """Quarter, series and seats of every panel row, for the many jobs that read nothing else of it.

        They come from the panel if it is stored.  If not, its other columns are not built for them.
        """
        columns = ["year", "qidx", *SERIES, "seats"]
        panel = self.stages.load(self.spark, "panel", self._fingerprint(PANEL_INPUTS))
        if panel is not None:
            return panel.select(*columns)
        return self._stage("seats", PANEL_INPUTS, lambda: self._market_rows(MARKET_MEASURES).select(*columns))

    @cached_property
    def last(self) -> int:
        return win.last_quarter(self.seats)

    @cached_property
    def bounds(self) -> win.Boundaries:
        return win.split_boundaries(self.last, self.settings)

    @cached_property
    def history(self) -> DataFrame:
        return win.min_history(self.seats, self.bounds, self.settings)

    @cached_property
    def targets(self) -> DataFrame:
        return win.schedule_targets(self.history, self.forward_current, self.bounds, self.settings)

    def training_rows(self, df: DataFrame) -> DataFrame:
        """Rows from the start year through the training boundary."""
        return df.filter((F.col("year") >= self.settings.start_year) & (F.col("qidx") <= self.bounds.train_end))

    def training_windows(self, extra_arrays: dict[str, str] | None = None) -> DataFrame:
        return win.training_windows(self.panel if extra_arrays else self.seats, self.bounds, self.settings, extra_arrays=extra_arrays)

    def backtest_windows(self, extra_arrays: dict[str, str] | None = None) -> DataFrame:
        return win.backtest_windows(self.panel if extra_arrays else self.seats, self.history, self.targets, self.bounds, self.settings,
                                    extra_arrays=extra_arrays)

    def forecast_windows(self, extra_arrays: dict[str, str] | None = None) -> DataFrame:
        return win.forecast_windows(self.panel if extra_arrays else self.seats, self.history, self.targets,
                                    self.forward_current, self.bounds, self.settings, extra_arrays=extra_arrays)
