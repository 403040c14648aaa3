"""The weather queries in plain DuckDB SQL."""

from spokecast.queries.quality_sql import DATASET_SUMMARY, berlin_date_sql
from spokecast.schemas import WEATHER_COLUMNS, WEATHER_MEASURES

_WEATHER_COLUMN_LIST = ", ".join(WEATHER_COLUMNS)
_ORDER_BY_LATEST = "ORDER BY fetched_at DESC, payload_id DESC"


def _finite_or_null_sql(expr: str) -> str:
    return f"IF(isfinite({expr}), {expr}, NULL)"


def _hourly_readings_sql(payloads_relation: str) -> str:
    lengths_match = " AND ".join(
        f"len({name}) = len(instants)" for name in WEATHER_COLUMNS
    )
    unnested_columns = ", ".join(
        f"unnest({name}) AS {name}" for name in WEATHER_COLUMNS
    )
    measures = ", ".join(
        f"{_finite_or_null_sql(name)} AS {name}" for name in WEATHER_MEASURES
    )
    return f"""
    SELECT payload_id, city_id, kind, fetched_at, step_s, timestamp,
        {berlin_date_sql("timestamp")} AS date, {measures},
        {_finite_or_null_sql("weather_code")}::INT AS weather_code
    FROM (
        SELECT payload_id, city_id, kind, fetched_at, step_s,
            make_timestamp(unnest(instants) * 1000000) AS timestamp, {unnested_columns}
        FROM (SELECT DISTINCT *, range(start_s, end_s, greatest(step_s, 1)) AS instants
              FROM {payloads_relation})
        WHERE step_s > 0 AND {lengths_match})
    """


def _observed_readings_sql(payloads_relation: str) -> str:
    return f"""
    SELECT * FROM ({_hourly_readings_sql(payloads_relation)}) WHERE kind = 'archive'
    QUALIFY row_number() OVER (PARTITION BY city_id, timestamp {_ORDER_BY_LATEST}) = 1
    """


def _aggregate_weather_sql(hourly_query: str, group_keys: str) -> str:
    return f"""
    WITH hourly AS ({hourly_query}),
    codes AS (
        SELECT {group_keys}, weather_code FROM hourly WHERE weather_code IS NOT NULL
        GROUP BY {group_keys}, weather_code
        QUALIFY row_number() OVER (PARTITION BY {group_keys} ORDER BY count(*) DESC, weather_code) = 1),
    measures AS (
        SELECT {group_keys}, count(*) AS readings, avg(temperature_2m) AS temperature_2m,
            avg(apparent_temperature) AS apparent_temperature,
            sum(coalesce(precipitation, 0)) AS precipitation, sum(coalesce(rain, 0)) AS rain,
            sum(coalesce(snowfall, 0)) AS snowfall, avg(wind_speed_10m) AS wind_speed_10m,
            avg(cloud_cover) AS cloud_cover, avg(relative_humidity_2m) AS relative_humidity_2m
        FROM hourly GROUP BY {group_keys})
    SELECT * FROM measures LEFT JOIN codes USING ({group_keys})
    """


def add_trends_sql(weather_query: str) -> str:
    """Return SQL that adds the temperature change and next-day weather to a daily weather query."""
    return f"""
    SELECT * EXCLUDE (weather_code),
        temperature_2m - lag(temperature_2m) OVER city AS temp_change_1d,
        lead(apparent_temperature) OVER city AS apparent_temperature_tomorrow,
        lead(precipitation) OVER city AS precipitation_tomorrow
    FROM ({weather_query}) WINDOW city AS (PARTITION BY city_id ORDER BY date)
    """


STORED_WEATHER = f"""
SELECT city_id, date, {", ".join(f"{_finite_or_null_sql(name)} AS {name}" for name in WEATHER_MEASURES)},
    weather_code
FROM weather_days
"""

HOURLY_WEATHER = f"SELECT * EXCLUDE (fetched_at, step_s) FROM ({_hourly_readings_sql('weather_payloads')})"

WEATHER_DAILY = _aggregate_weather_sql(
    _observed_readings_sql("weather_payloads"), "city_id, date"
)

RAIN_HOURS = f"""
SELECT city_id, date, count(*) AS readings, count(*) FILTER (rain > 0) AS rain_hours,
    max(precipitation) AS max_precipitation
FROM ({_observed_readings_sql("(SELECT * FROM weather_payloads WHERE step_s = 3600)")}) GROUP BY ALL
"""

TOMORROW_WEATHER = _aggregate_weather_sql(
    f"""SELECT * FROM ({_hourly_readings_sql("weather_payloads")})
        WHERE kind = 'forecast' AND date = {berlin_date_sql("fetched_at")} + 1""",
    "payload_id, city_id, fetched_at, date",
)

RECENT_VS_FORECAST = f"""
SELECT city_id, 'stored' AS origin, date, temperature_2m, apparent_temperature, precipitation
FROM ({STORED_WEATHER}) QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY date DESC) <= 7
UNION ALL
SELECT city_id, 'forecast', date, temperature_2m, apparent_temperature, precipitation
FROM ({TOMORROW_WEATHER}) QUALIFY row_number() OVER (PARTITION BY city_id {_ORDER_BY_LATEST}) = 1
"""

WEATHER_FEATURES = add_trends_sql(STORED_WEATHER)

_HOME_READINGS = f"""
SELECT * FROM ({_observed_readings_sql("(SELECT *, 0 AS city_id FROM home_weather)")})
WHERE timestamp::DATE BETWEEN (SELECT first_date FROM ({DATASET_SUMMARY}))
    AND (SELECT last_date FROM ({DATASET_SUMMARY}))
"""

HOME_WEATHER = f"SELECT date, {_WEATHER_COLUMN_LIST} FROM ({_aggregate_weather_sql(_HOME_READINGS, 'date')})"

LATEST_FORECASTS = f"""
SELECT city_id, date, {_WEATHER_COLUMN_LIST} FROM ({TOMORROW_WEATHER})
QUALIFY row_number() OVER (PARTITION BY city_id, date {_ORDER_BY_LATEST}) = 1
"""

WEATHER_WITH_FORECASTS = f"""
WITH newest AS ({LATEST_FORECASTS})
SELECT * FROM ({STORED_WEATHER}) ANTI JOIN newest USING (city_id, date)
UNION ALL
SELECT * FROM newest
"""

WEATHER_WITH_OBSERVATIONS = f"""
SELECT * FROM (
    SELECT city_id, date, {_WEATHER_COLUMN_LIST}, true AS refreshed FROM ({WEATHER_DAILY})
    WHERE readings * 3600 >= epoch(timezone('Europe/Berlin', (date + 1)::TIMESTAMP))
        - epoch(timezone('Europe/Berlin', date::TIMESTAMP))
    UNION ALL
    SELECT *, false FROM ({STORED_WEATHER}))
QUALIFY row_number() OVER (PARTITION BY city_id, date ORDER BY refreshed DESC) = 1
"""
