"""Storage layout for the tables and models shared between jobs."""

import copy
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokecast.forecasting.model_store import ModelStore
from spokecast.forecasting.per_city import CityModelStore
from spokecast.forecasting.tuning import Study
from spokecast.functions.instants import utc_month
from spokecast.session import new_scratch_path
from spokecast.settings import DEFAULTS, Settings
from spokecast.sources.files import CommitLog
from spokecast.sources.store import StoredTable, TableGroup

_SMALL_MONTH_ROWS = 500_000


class Workspace:
    """All job tables and models, stored under one root path accessible to every executor.

    Attributes:
        live_snapshots: One poll of the live service per day.
        feed_snapshots: Every streamed poll of the live service, partitioned by local date.
        snapshot_files: Manifest of delivered files, with their dates, snapshots per date and merge status.
        station_days: Rentals per station and day.
        stations: One name, position and district per station, and the months in which it has station-days.
        district_demand: Rentals and active stations per city, district and day.
        demand_tables: The three tables above, committed together.
        weather: Daily weather per city, with the source of each row.
        features: The feature matrix.
        forecasts: Published forecasts.
        runs: Hyperparameters and metrics of every model run.
        models: Saved global models, trained across all cities.
        city_models: Saved per-city models.
    """

    def __init__(self, spark: SparkSession, root: str, settings: Settings = DEFAULTS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.settings = settings

        self.live_snapshots = self.table("live_snapshots", "snapshot_date")
        local_date_expr = (
            f"CAST(convert_timezone('UTC', '{settings.time_zone}', timestamp) AS DATE)"
        )
        self.feed_snapshots = self.table("feed_snapshots", local_date_expr)
        self.snapshot_files = self.table("snapshot_files")
        self.station_days = self.table("station_days", self.by_period())
        self.stations = self.table(
            "stations", f"pmod(xxhash64(nuid), {settings.station_buckets})"
        )
        # With one row per district and day, period partitions stay small enough to rewrite in full.
        period_expr = f"date_format(date, '{settings.period_format}')"
        self.district_demand = self.table(
            "district_demand", period_expr, order=("district", "date")
        )
        self.demand_tables = TableGroup(
            CommitLog(spark, f"{self.root}/demand_changes"),
            {
                "station_days": self.station_days,
                "stations": self.stations,
                "district_demand": self.district_demand,
            },
        )
        self.weather = self.table("weather", self.by_period())
        self.features = self.table("features")
        self.forecasts = self.table("forecasts", "forecast_date")
        self.runs = self.table("runs")
        self.models = ModelStore(spark, f"{self.root}/models")
        self.city_models = CityModelStore(spark, f"{self.root}/city_models")

    @classmethod
    def fresh(cls, spark: SparkSession, settings: Settings = DEFAULTS) -> "Workspace":
        """Create an empty workspace under the session's shared checkpoint directory."""
        return cls(spark, new_scratch_path(spark, "workspace"), settings)

    def by_period(self, day: str = "date") -> str:
        """Return the partition expression for a date or timestamp: by period before ``daily_from``, then by day."""
        settings = self.settings
        day = f"CAST({day} AS DATE)"
        period_expr = f"date_format({day}, '{settings.period_format}')"
        return f"IF({day} < DATE'{settings.daily_from}', {period_expr}, CAST({day} AS STRING))"

    def by_day(
        self, history: DataFrame | None = None, day: str = "timestamp", count: str = "1"
    ) -> "Workspace":
        """Return a copy of this workspace that creates its date-partitioned tables with daily partitions.

        Leading complete months in the snapshot ``history`` are not split by day while they are small
        enough that rewriting one is cheaper than keeping thirty small files. If ``history`` is
        pre-aggregated, ``day`` and ``count`` name its date and row count columns.
        """
        count_expr = F.expr(f"sum({count})")
        monthly_counts = (
            []
            if history is None
            else sorted(history.groupBy(utc_month(day)).agg(count_expr).collect())
        )
        large_months = (
            month
            for month, row_count in monthly_counts
            if row_count > _SMALL_MONTH_ROWS
        )
        daily_from = next(
            large_months, monthly_counts[-1][0] if monthly_counts else date.min
        )
        return Workspace(
            self.spark, self.root, replace(self.settings, daily_from=daily_from)
        )

    @contextmanager
    def changing_demand(self) -> Iterator["Workspace"]:
        """Yield a staging copy of this workspace whose writes to ``demand_tables`` are committed on exit."""
        with self.demand_tables.change() as staged_tables:
            staging_workspace = copy.copy(self)
            vars(staging_workspace).update(staged_tables)
            yield staging_workspace

    def table(
        self, name: str, partition: str | None = None, order: Sequence[str] = ()
    ) -> StoredTable:
        """Return the table with the given name."""
        return StoredTable(self.spark, f"{self.root}/{name}", partition, order)

    def report(self, name: str) -> StoredTable:
        """Return a report table, intended for end users rather than downstream jobs."""
        return self.table(f"reports/{name}")

    def study(self, name: str) -> Study:
        """Return the hyperparameter tuning study with the given name."""
        return Study(self.spark, f"{self.root}/studies/{name}")
