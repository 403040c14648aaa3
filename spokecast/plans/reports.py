"""Report tables for the demand job's twelve charts, stored as (series, x, y) rows."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokecast.operators import profiles, quality
from spokecast.operators.demand import system_daily_demand
from spokecast.plans.weather_store import load_weather
from spokecast.plans.workspace import Workspace
from spokecast.session import run_concurrently

_CHARTED_WEATHER = (
    "temperature_2m",
    "apparent_temperature",
    "precipitation",
    "snowfall",
    "wind_speed_10m",
    "cloud_cover",
)

# Maps each chart name to its (series, x, y) column expressions.
CHARTS = {
    "feature_correlation": ("district", "feature", "r"),
    "lag_autocorrelation": ("district", "lag_rows", "r"),
    "weather_correlation": ("'city'", "measure", "r"),
    "bikes_histogram": ("tag", "bucket", "snapshots"),
    "monthly_station_counts": ("tag", "month", "stations"),
    "system_daily_demand": ("tag", "date", "rentals"),
    "district_rentals": ("district", "date", "rentals"),
    "active_stations": ("district", "date", "active_stations"),
    "weekday_profile": ("district", "dow_name", "mean_rentals"),
    "month_profile": ("district", "month", "mean_rentals"),
    "month_pivot": ("district", "month_name", "mean_rentals"),
    "weather_overview": ("measure", "date", "value"),
}


def store_reports(workspace: Workspace, snapshots: DataFrame) -> None:
    """Overwrite each chart's report table. Only two scan the snapshots; the rest read stored tables."""
    settings = workspace.settings
    demand = workspace.district_demand.read()
    weather = load_weather(workspace)

    def build_station_counts() -> DataFrame:
        counts_by_system = quality.monthly_station_counts(snapshots, settings)
        return counts_by_system.unpivot("month", None, "tag", "stations").dropna()

    report_builders = {
        "feature_correlation": lambda: profiles.feature_correlation(
            profiles.feature_preview(demand, weather, settings)
        ),
        "lag_autocorrelation": lambda: profiles.lag_autocorrelation(
            profiles.filter_most_observed_district(demand)
        ),
        "weather_correlation": lambda: profiles.weather_correlation(demand, weather),
        "bikes_histogram": lambda: quality.bikes_histogram(snapshots, settings),
        "monthly_station_counts": build_station_counts,
        "system_daily_demand": lambda: system_daily_demand(
            workspace.station_days.read()
        ),
        "district_rentals": lambda: demand,
        "active_stations": lambda: demand,
        "weekday_profile": lambda: profiles.weekday_profile(demand),
        "month_profile": lambda: profiles.month_profile(demand),
        "month_pivot": lambda: profiles.month_profile(demand),
        "weather_overview": lambda: weather.unpivot(
            "date", _CHARTED_WEATHER, "measure", "value"
        ),
    }

    def write_report(chart: str) -> None:
        series, x, y = CHARTS[chart]
        select_exprs = (
            f"{series} AS series",
            f"CAST({x} AS STRING) AS x",
            f"CAST({y} AS DOUBLE) AS y",
        )
        workspace.report(chart).overwrite(
            report_builders[chart]().selectExpr(*select_exprs)
        )

    run_concurrently(
        workspace.spark, (partial(write_report, chart) for chart in CHARTS)
    )


def union_reports(workspace: Workspace) -> DataFrame:
    """Union all stored chart tables, adding the chart name as the ``report`` column."""
    report_dfs = (
        workspace.report(chart).read().select(F.lit(chart).alias("report"), "*")
        for chart in CHARTS
    )
    return reduce(DataFrame.unionByName, report_dfs)
