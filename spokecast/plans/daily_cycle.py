"""Daily pipeline for the home city: ingest data, refresh demand and features, and publish a forecast."""

import logging
from collections.abc import Callable, Iterable
from datetime import UTC, date, datetime, timedelta
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokecast.forecasting.boosting import BoostingParams
from spokecast.forecasting.forecaster import Forecaster
from spokecast.functions.instants import local_date, within_days
from spokecast.operators.demand import (
    district_daily_demand,
    filter_measurable_station_days,
)
from spokecast.operators.features import (
    LOOKBACK_ROWS,
    build_features_as_of,
    flag_outage_days,
    find_short_history_districts,
    filter_valid_days,
)
from spokecast.operators.keyed import anti_join
from spokecast.operators.modelling import select_serving_rows
from spokecast.operators.snapshots import filter_main_systems
from spokecast.plans.demand_refresh import station_days_on
from spokecast.plans.features import run_feature_job
from spokecast.plans.file_refresh import refresh_from_files
from spokecast.plans.ingest import store_daily_snapshots, union_live_snapshots
from spokecast.plans.scoring import forecast_next_day
from spokecast.plans.training import DEFAULT_BOOSTING, ensure_serving_model
from spokecast.plans.weather_store import (
    refresh_observations,
    load_weather,
    upsert_forecasts,
)
from spokecast.plans.workspace import Workspace
from spokecast.schemas import DISTRICT_KEY
from spokecast.session import run_concurrently, stored
from spokecast.sources.files import CommitLog
from spokecast.sources.tables import add_home_city_id

log = logging.getLogger(__name__)

# A forecast is stale if its demand history ends more than this many days before the run date.
STALE_AFTER_DAYS = 2
# The history features need two weeks of valid days, which are searched for in periods of this many days.
_PERIOD_DAYS = 4 * LOOKBACK_ROWS


class DailyCycle:
    """Runs the end-of-day pipeline stages on the data that had landed by the end of each day.

    The stages are ``poll``, ``weather``, ``demand``, ``features`` and ``publish``. Each checkpoints its
    last completed day in the workspace, so rerunning a day resumes at the failed stage. Processed files
    and payloads are tracked by name and ID, so late-arriving data is picked up by the next run.
    Payloads with a ``landed_at`` column are not processed before their landing date. The first run loads
    the full history and trains a model if there is no serving model; later runs build only that day's features.

    Args:
        workspace: Storage for the tables, the model and the checkpoints.
        snapshots: The delivered snapshot files.
        feeds: Raw responses from the station API.
        zones: The city's districts.
        weather_payloads: Raw responses from the weather API.
        boosting: Hyperparameters to use if a model has to be trained.
    """

    def __init__(
        self,
        workspace: Workspace,
        snapshots: DataFrame,
        feeds: DataFrame,
        zones: DataFrame,
        weather_payloads: DataFrame,
        boosting: BoostingParams = DEFAULT_BOOSTING,
    ):
        self._workspace = workspace
        self._snapshots = snapshots
        # Snapshots still to be scanned for new files; emptied once the current run has scanned them.
        self._unlisted = snapshots
        self._feeds = feeds
        self._zones = zones
        self._weather_payloads = weather_payloads
        self._boosting = boosting
        self._published = workspace.table("daily_forecasts", "forecast_date")

    def run_day(self, day: date) -> None:
        """Run the stages that have not completed ``day``, after finishing any interrupted earlier day."""
        last_started_day = self._reached("poll")
        self.run_days(
            [last_started_day, day]
            if last_started_day is not None and last_started_day < day
            else [day]
        )

    def run_days(self, days: Iterable[date]) -> None:
        """Run several days in order, overlapping each day's ingestion with the previous day's final stages."""
        workspace = self._workspace
        pending_tasks, self._unlisted = [], self._snapshots
        for day in sorted(days):
            ingest_tasks = [
                partial(self._take_in_snapshots, day),
                partial(self._take_in_weather, day),
            ]
            run_concurrently(workspace.spark, ingest_tasks + pending_tasks)
            # These reads are pinned to the current table state, so the next day's writes do not affect them.
            demand = workspace.district_demand.read()
            weather = load_weather(workspace)
            pending_tasks = [
                partial(
                    self._finish,
                    day,
                    demand,
                    self._measured_demand(day, demand),
                    weather,
                )
            ]
        run_concurrently(workspace.spark, pending_tasks)

    def run_polled_days(self) -> None:
        """Run the pipeline for every day on which the station API was polled."""
        settings = self._workspace.settings
        poll_dates = filter_main_systems(self._feeds, settings).select(
            local_date("fetched_at", settings.time_zone)
        )
        self.run_days(day for (day,) in poll_dates.distinct().collect())

    def published(self) -> DataFrame:
        """Return all published forecasts, with ``history_until`` (the last demand date) and a ``stale`` flag."""
        return self._published.read()

    def _progress(self, stage: str) -> CommitLog:
        return CommitLog(
            self._workspace.spark, f"{self._workspace.root}/daily_cycle/{stage}"
        )

    def _reached(self, stage: str) -> date | None:
        checkpoint = self._progress(stage).latest()
        return date.fromisoformat(checkpoint["day"]) if checkpoint else None

    def _advance(self, stage: str, day: date, run_stage: Callable[[], object]) -> None:
        last_completed_day = self._reached(stage)
        if last_completed_day is None or last_completed_day < day:
            log.info("%s: running the %s stage", day, stage)
            run_stage()
            self._progress(stage).record({"day": str(day)})

    def _landed_by(self, payloads: DataFrame, day: date) -> DataFrame:
        arrival_column = (
            "landed_at" if "landed_at" in payloads.columns else "fetched_at"
        )
        return payloads.filter(
            within_days(arrival_column, None, day, self._workspace.settings.time_zone)
        )

    def _take_in(
        self,
        stage: str,
        payloads: DataFrame,
        day: date,
        process: Callable[[DataFrame], object],
    ) -> None:
        """Run a stage on its unprocessed payloads, then record their IDs as processed."""
        processed_ids_table = self._workspace.table(f"daily_cycle/{stage}_payloads")

        def process_new_payloads() -> None:
            ids = self._landed_by(payloads, day).select("payload_id").distinct()
            ids = (
                anti_join(ids, processed_ids_table.read(), ["payload_id"])
                if processed_ids_table.exists()
                else ids
            )
            min_id, max_id = ids.agg(F.min("payload_id"), F.max("payload_id")).first()
            if min_id is not None:
                # Pushing down the ID range lets the scan skip the payload bodies of earlier days.
                process(
                    payloads.filter(F.col("payload_id").between(min_id, max_id)).join(
                        ids, "payload_id", "left_semi"
                    )
                )
                processed_ids_table.append(ids)

        self._advance(stage, day, process_new_payloads)

    def _take_in_snapshots(self, day: date) -> None:
        workspace = self._workspace

        def refresh_demand() -> None:
            snapshots, listing = (
                union_live_snapshots(workspace, df)
                for df in (self._snapshots, self._unlisted)
            )
            refresh_from_files(workspace, snapshots, self._zones, day, listing)
            self._unlisted = self._snapshots.limit(0)

        self._take_in(
            "poll", self._feeds, day, partial(store_daily_snapshots, workspace)
        )
        self._advance("demand", day, refresh_demand)

    def _take_in_weather(self, day: date) -> None:
        def upsert_weather(new_payloads: DataFrame) -> None:
            start_s, end_s = (
                new_payloads.filter("kind = 'archive'")
                .agg(F.min("start_s"), F.max("end_s"))
                .first()
            )
            if start_s is not None:
                date_range = (
                    datetime.fromtimestamp(start_s, UTC).date(),
                    datetime.fromtimestamp(end_s, UTC).date(),
                )
                refresh_observations(
                    self._workspace,
                    self._landed_by(self._weather_payloads, day),
                    date_range,
                )
            upsert_forecasts(self._workspace, new_payloads)

        self._take_in("weather", self._weather_payloads, day, upsert_weather)

    def _measured_demand(self, day: date, demand: DataFrame) -> DataFrame:
        """Return the latest period's measured demand, plus earlier periods for districts with too little history."""
        outages = flag_outage_days(demand, self._workspace.settings)
        measured_demand = stored(self._measured_period(day))
        period_end = day
        while True:
            short_history_districts = find_short_history_districts(
                measured_demand, day, outages
            )
            older_demand = filter_valid_days(demand, outages).filter(
                F.col("date") <= period_end - timedelta(days=_PERIOD_DAYS)
            )
            (period_end,) = (
                older_demand.join(
                    short_history_districts, list(DISTRICT_KEY), "left_semi"
                )
                .agg(F.max("date"))
                .first()
            )
            if period_end is None:
                return measured_demand
            backfill = self._measured_period(period_end).join(
                short_history_districts, list(DISTRICT_KEY), "left_semi"
            )
            measured_demand = stored(measured_demand.unionByName(backfill))

    def _measured_period(self, period_end: date) -> DataFrame:
        """Compute a period's district demand, excluding partial days and stations with no measurable rentals."""
        workspace = self._workspace
        station_days = station_days_on(
            workspace,
            [period_end - timedelta(days=offset) for offset in range(_PERIOD_DAYS)],
        )
        demand = district_daily_demand(
            filter_measurable_station_days(station_days), workspace.stations.read()
        )
        return add_home_city_id(demand, workspace.settings)

    def _finish(
        self,
        day: date,
        demand: DataFrame,
        measured_demand: DataFrame,
        weather: DataFrame,
    ) -> None:
        workspace = self._workspace
        settings = self._workspace.settings
        features_table = workspace.table("daily_features", "date")

        def build_daily_features() -> None:
            if not workspace.models.has():
                run_feature_job(workspace, demand, weather)
            outages = flag_outage_days(demand, settings)
            features_table.replace_partitions(
                build_features_as_of(measured_demand, weather, day, settings, outages)
            )

        def publish_forecast() -> None:
            stale_sql = f"nvl(datediff(date, history_until) > {STALE_AFTER_DAYS}, true) AS stale"
            serving_rows = select_serving_rows(
                features_table.read([str(day)]), settings
            )
            self._published.replace_partitions(
                forecast_next_day(
                    self._forecaster, serving_rows, "history_until", stale_sql
                )
            )

        self._advance("features", day, build_daily_features)
        self._advance("publish", day, publish_forecast)

    @cached_property
    def _forecaster(self) -> Forecaster:
        ensure_serving_model(self._workspace, self._boosting)
        return self._workspace.models.load()
