"""Aggregation of hourly weather readings into daily model features."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokecast.functions.instants import hours_in_day, local_date, midnight_seconds
from spokecast.operators.hourly_weather import (
    expand_hourly_weather,
    payload_error_reason,
    explode_readings,
)
from spokecast.operators.keyed import get_max_row_per_key
from spokecast.schemas import CITY_DAY_KEY, WEATHER_COLUMNS, WEATHER_MEASURES
from spokecast.settings import DEFAULTS, Settings

# Deduplication order: when payloads overlap in time, the one that sorts last by these columns is kept.
RECENCY_COLUMNS = ("fetched_at", "payload_id")

# Precipitation amounts are additive and summed per day; the other measures are averaged.
_PRECIPITATION_COLUMNS = ("precipitation", "rain", "snowfall")


def most_frequent_value(column: str) -> Column:
    """Return the mode of the non-null values, the smallest on ties, or null if there are none."""
    return F.mode(column, deterministic=True)


def _daily_aggregates() -> list[Column]:
    measure_exprs = (
        (
            f"coalesce(sum({name}), 0D) AS {name}"
            if name in _PRECIPITATION_COLUMNS
            else f"avg({name}) AS {name}"
        )
        for name in WEATHER_MEASURES
    )
    return [
        F.count("*").alias("readings"),
        *map(F.expr, measure_exprs),
        most_frequent_value("weather_code").alias("weather_code"),
    ]


def get_latest_observations(
    payloads: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate archive readings by city and timestamp. All values, even nulls, come from the latest payload."""
    archive_readings = explode_readings(payloads.filter("kind = 'archive'"), settings)
    return get_max_row_per_key(
        archive_readings.drop("kind"), (*CITY_DAY_KEY, "timestamp"), RECENCY_COLUMNS
    )


def daily_weather(hourly: DataFrame) -> DataFrame:
    """Compute sums, means and the most frequent weather code per city and local day, including incomplete days."""
    return hourly.groupBy(*CITY_DAY_KEY).agg(*_daily_aggregates())


def filter_complete_days(daily: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Keep the ``daily_weather`` rows that have a reading for each of the day's 23, 24 or 25 hours."""
    return daily.filter(F.col("readings") >= hours_in_day("date", settings.time_zone))


def rain_hours(payloads: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute hours of rain and maximum hourly precipitation per city and day, from hourly archive payloads."""
    return (
        get_latest_observations(payloads.filter("step_s = 3600"), settings)
        .groupBy(*CITY_DAY_KEY)
        .agg(
            F.count("*").alias("readings"),
            F.expr("count_if(rain > 0) AS rain_hours"),
            F.max("precipitation").alias("max_precipitation"),
        )
    )


def _day_after_fetch(settings: Settings) -> Column:
    return F.date_add(local_date("fetched_at", settings.time_zone), 1)


def tomorrow_weather(payloads: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Aggregate each valid forecast for the local day after it was fetched.

    A stale forecast that does not cover that day produces no row.
    """
    return (
        expand_hourly_weather(payloads.filter("kind = 'forecast'"), settings)
        .filter(F.col("date") == _day_after_fetch(settings))
        .groupBy("payload_id", "city_id", "fetched_at", "date")
        .agg(*_daily_aggregates())
    )


def check_forecasts(payloads: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each forecast's ``payload_id``, with the reason in ``problem`` if ``tomorrow_weather`` drops it."""
    day_bounds = {
        "opens_s": midnight_seconds("tomorrow", settings.time_zone),
        "closes_s": midnight_seconds("tomorrow + 1", settings.time_zone),
    }
    first_reading_sql = (
        "greatest(start_s, opens_s + pmod(start_s - opens_s, greatest(step_s, 1)))"
    )
    stale_reason = F.expr(
        f"IF({first_reading_sql} >= least(end_s, closes_s), 'no reading for tomorrow', NULL)"
    )
    return (
        payloads.filter("kind = 'forecast'")
        .withColumn("tomorrow", _day_after_fetch(settings))
        .withColumns(day_bounds)
        .select(
            "payload_id",
            F.coalesce(payload_error_reason(), stale_reason).alias("problem"),
        )
    )


def get_latest_forecasts(
    payloads: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest ``tomorrow_weather`` row for each city and date."""
    daily_forecasts = tomorrow_weather(payloads, settings).select(
        *CITY_DAY_KEY, *WEATHER_COLUMNS, *RECENCY_COLUMNS
    )
    return get_max_row_per_key(daily_forecasts, CITY_DAY_KEY, RECENCY_COLUMNS)


def recent_vs_forecast(
    weather: DataFrame, forecasts: DataFrame, days: int = 7
) -> DataFrame:
    """Union each city's most recent stored days with its latest ``tomorrow_weather`` row, as a sanity check."""
    columns = ("date", "temperature_2m", "apparent_temperature", "precipitation")
    recency_rank = F.row_number().over(
        Window.partitionBy("city_id").orderBy(F.desc("date"))
    )
    recent_weather = weather.withColumn("age", recency_rank).filter(
        F.col("age") <= days
    )
    latest_forecasts = get_max_row_per_key(
        forecasts.select("city_id", *columns, *RECENCY_COLUMNS),
        ["city_id"],
        RECENCY_COLUMNS,
    )
    return recent_weather.selectExpr(
        "city_id", "'stored' AS origin", *columns
    ).unionByName(
        latest_forecasts.selectExpr("city_id", "'forecast' AS origin", *columns)
    )


def weather_features(weather: DataFrame) -> DataFrame:
    """Return the daily measures, the temperature change, and tomorrow's apparent temperature and precipitation.

    Lag and lead use the city's previous and next stored rows, regardless of gaps between dates.
    """
    window_sql = "OVER (PARTITION BY city_id ORDER BY date)"
    return weather.selectExpr(
        *CITY_DAY_KEY,
        *WEATHER_MEASURES,
        f"temperature_2m - lag(temperature_2m) {window_sql} AS temp_change_1d",
        f"lead(apparent_temperature) {window_sql} AS apparent_temperature_tomorrow",
        f"lead(precipitation) {window_sql} AS precipitation_tomorrow",
    )
