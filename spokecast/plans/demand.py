"""Demand job: aggregate raw snapshots into daily rentals per station and district, and store them."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from spokecast.operators.demand import district_daily_demand, station_daily_demand
from spokecast.operators.quality import dataset_summary
from spokecast.operators.zoning import build_station_index
from spokecast.plans.reports import store_reports
from spokecast.plans.weather_store import load_or_build_weather
from spokecast.plans.workspace import Workspace
from spokecast.session import run_concurrently
from spokecast.sources.tables import add_home_city_id

log = logging.getLogger(__name__)


def store_stations(
    workspace: Workspace, station_records: DataFrame, zones: DataFrame
) -> DataFrame:
    """Store the station table of sightings with a ``date``, and report how many stations lie in a district."""
    match_counts = Observation()
    stations = build_station_index(station_records, zones, workspace.settings).observe(
        match_counts, F.count("district").alias("matched"), F.count("*").alias("total")
    )
    stored_stations = workspace.stations.overwrite(stations)
    matched = match_counts.get["matched"]
    total = match_counts.get["total"]
    log.info(
        "%d of %d stations lie in a district (%.1f%%)",
        matched,
        total,
        100 * matched / (total or 1),
    )
    return stored_stations


def rebuild_totals(workspace: Workspace, zones: DataFrame) -> None:
    """Rebuild the station and district demand tables from the stored station-days."""
    station_days = workspace.station_days.read()
    demand = district_daily_demand(
        station_days, store_stations(workspace, station_days, zones)
    )
    workspace.district_demand.overwrite(add_home_city_id(demand, workspace.settings))


def rebuild_station_days(workspace: Workspace, snapshots: DataFrame) -> DataFrame:
    """Overwrite the table of rentals per station and day, and return it."""
    return workspace.station_days.overwrite(
        station_daily_demand(snapshots, workspace.settings)
    )


def rebuild_demand(
    workspace: Workspace, snapshots: DataFrame, zones: DataFrame
) -> DataFrame:
    """Rebuild the station-day, station and district demand tables together, and return the district demand.

    The snapshots are shuffled once; all later steps read the much smaller station-day table.
    """
    with workspace.changing_demand() as staging_workspace:
        rebuild_station_days(staging_workspace, snapshots)
        rebuild_totals(staging_workspace, zones)
    return workspace.district_demand.read()


def run_demand_job(
    workspace: Workspace,
    snapshots: DataFrame,
    zones: DataFrame,
    weather_payloads: DataFrame,
    with_reports: bool = False,
) -> DataFrame:
    """Store the home city's demand, and its daily weather if not already stored.

    Args:
        workspace: Storage for the output tables.
        snapshots: All raw snapshots.
        zones: The city's districts.
        weather_payloads: Raw responses from the weather API.
        with_reports: Whether to also store the report tables used by the charts.

    Returns:
        The stored rentals and active stations per district and day.
    """

    def summarise_and_store_weather() -> None:
        summary = dataset_summary(snapshots, workspace.settings).first()
        log.info("Loaded %d snapshots of %d stations, from %s to %s", *summary)
        load_or_build_weather(
            workspace, weather_payloads, summary.first_date, summary.last_date
        )

    demand, _ = run_concurrently(
        workspace.spark,
        [
            lambda: rebuild_demand(workspace, snapshots, zones),
            summarise_and_store_weather,
        ],
    )
    if with_reports:
        store_reports(workspace, snapshots)
    return demand
