"""Data quality reporting for raw weather API responses."""

from pyspark.sql import DataFrame

from spokecast.operators.hourly_weather import payload_error_reason
from spokecast.operators.weather import check_forecasts
from spokecast.settings import DEFAULTS, Settings
from spokecast.sources.rejects import report_rejects


def report_invalid_weather(payloads_df: DataFrame) -> dict[str, int]:
    """Log warnings for payloads that yield no readings and return counts by reason."""
    validated_df = payloads_df.withColumn("problem", payload_error_reason())
    return report_rejects(validated_df, "payload_id", "weather payloads")


def report_unused_forecasts(
    payloads_df: DataFrame, settings: Settings = DEFAULTS
) -> dict[str, int]:
    """Log warnings for forecasts that are invalid or do not cover the next day, and return counts by reason."""
    return report_rejects(
        check_forecasts(payloads_df, settings), "payload_id", "forecasts"
    )
