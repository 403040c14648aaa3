"""Monitoring queries for feature drift since training and weather forecast error."""

from pyspark.sql import DataFrame, SparkSession

from spokecast.operators import monitoring, weather
from spokecast.plans.monitoring import run_drift_job
from spokecast.queries.features import workspace_with_features
from spokecast.sources.tables import read_table


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the drift of every numeric input and the target, per city and test month."""
    return run_drift_job(workspace_with_features(spark, data_dir))


def weather_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for each day's latest forecast, using only fully observed days."""
    payloads = read_table(spark, data_dir, "weather_payloads")
    observed = weather.filter_complete_days(
        weather.daily_weather(weather.get_latest_observations(payloads))
    )
    return monitoring.weather_forecast_errors(
        weather.get_latest_forecasts(payloads), observed
    )
