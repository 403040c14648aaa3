"""Explode weather payloads (a start time, a step and one array per variable) into readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokecast.functions.instants import from_epoch_seconds, local_date
from spokecast.functions.values import nan_to_null
from spokecast.schemas import WEATHER_COLUMNS, WEATHER_MEASURES
from spokecast.settings import DEFAULTS, Settings


def payload_error_reason() -> Column:
    """Return the reason a payload is invalid, or null if every array has one element per timestamp."""
    expected_size = (
        "(greatest(end_s - start_s, 0) + step_s - 1) DIV greatest(step_s, 1)"
    )
    has_null_array = " OR ".join(f"{name} IS NULL" for name in WEATHER_COLUMNS)
    has_size_mismatch = " OR ".join(
        f"size({name}) != {expected_size}" for name in WEATHER_COLUMNS
    )
    return F.expr(
        f"""CASE WHEN step_s <= 0 THEN 'step is not positive'
                 WHEN {has_null_array} THEN 'a list is missing'
                 WHEN {has_size_mismatch} THEN 'a list does not fit the time range' END"""
    )


def explode_readings(
    payloads_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Explode each valid payload into one row per timestamp, with its local date. Requires no shuffle."""
    exploded_df = payloads_df.filter(payload_error_reason().isNull()).selectExpr(
        "payload_id",
        "city_id",
        "kind",
        "fetched_at",
        "start_s",
        "step_s",
        f"posexplode(arrays_zip({', '.join(WEATHER_COLUMNS)})) AS (position, entry)",
    )
    return exploded_df.withColumn(
        "timestamp", from_epoch_seconds("start_s + position * step_s")
    ).select(
        "payload_id",
        "city_id",
        "kind",
        "fetched_at",
        "timestamp",
        local_date("timestamp", settings.time_zone).alias("date"),
        *(nan_to_null(f"entry.{name}").alias(name) for name in WEATHER_MEASURES),
        nan_to_null("entry.weather_code").try_cast("int").alias("weather_code"),
    )


def expand_hourly_weather(
    payloads_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate payloads by ``payload_id``, then apply ``explode_readings``."""
    return explode_readings(payloads_df.dropDuplicates(["payload_id"]), settings)
