"""Queries that build the daily weather table and its features from raw payloads."""

from pyspark.sql import DataFrame, SparkSession

from spokecast.operators import hourly_weather, weather
from spokecast.operators.quality import compare_batches, dataset_summary
from spokecast.plans import weather_store
from spokecast.plans.workspace import Workspace
from spokecast.schemas import WEATHER_COLUMNS
from spokecast.sources import weather_payloads
from spokecast.sources.tables import read_home_weather, read_table, get_table_path


def _payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_payloads")


def get_workspace_with_weather(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> Workspace:
    """Return the given or a new workspace, seeding its weather table from ``weather_days`` if missing."""
    workspace = workspace or Workspace.fresh(spark)
    if not workspace.weather.exists():
        weather_store.seed_weather(
            workspace, read_table(spark, data_dir, "weather_days")
        )
    return workspace


def expand_hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each valid payload into one row per timestamp and report invalid payloads."""
    payloads = _payloads(spark, data_dir)
    weather_payloads.report_invalid_weather(payloads)
    return hourly_weather.expand_hourly_weather(payloads).drop("fetched_at")


def weather_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weather observations by city and local date."""
    return weather.daily_weather(
        weather.get_latest_observations(_payloads(spark, data_dir))
    )


def rain_hour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hours of rain and peak hourly precipitation per city and local date."""
    return weather.rain_hours(_payloads(spark, data_dir))


def tomorrow_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each forecast into one row for the day after it was fetched, reporting unusable forecasts."""
    payloads = _payloads(spark, data_dir)
    weather_payloads.report_unused_forecasts(payloads)
    return weather.tomorrow_weather(payloads)


def recent_vs_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's latest forecast together with its last seven days of stored weather."""
    forecasts = weather.tomorrow_weather(_payloads(spark, data_dir))
    return weather.recent_vs_forecast(
        read_table(spark, data_dir, "weather_days"), forecasts
    )


def forecast_batch_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the schema and value ranges of new forecasts with those of the stored weather."""
    history = spark.read.parquet(get_table_path(data_dir, "weather_days"))
    forecasts = weather.get_latest_forecasts(_payloads(spark, data_dir)).drop(
        *weather.RECENCY_COLUMNS
    )
    return compare_batches(history, forecasts, WEATHER_COLUMNS)


def weather_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily weather with the temperature change and next-day apparent temperature and precipitation."""
    return weather.weather_features(read_table(spark, data_dir, "weather_days"))


def weather_cache_build(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Load the workspace's daily weather. If missing, build it for the home city over the snapshot date range."""
    workspace = workspace or Workspace.fresh(spark)
    date_range = (None, None)
    if not workspace.weather.exists():
        summary = dataset_summary(read_table(spark, data_dir, "station_snapshots"))
        date_range = summary.select("first_date", "last_date").first()
    weather_df = weather_store.load_or_build_weather(
        workspace, read_home_weather(spark, data_dir), *date_range
    )
    return weather_df.drop("city_id")


def weather_forecast_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest forecast per city and date into the weather table and return the table."""
    workspace = get_workspace_with_weather(spark, data_dir)
    weather_store.upsert_forecasts(workspace, _payloads(spark, data_dir))
    return weather_store.load_weather(workspace)


def weather_observation_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace stored rows with observations for fully observed days and return the weather table."""
    workspace = get_workspace_with_weather(spark, data_dir)
    return weather_store.refresh_observations(workspace, _payloads(spark, data_dir))
