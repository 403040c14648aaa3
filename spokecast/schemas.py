"""Input table schemas and shared column lists."""

WEATHER_MEASURES = (
    "temperature_2m",
    "apparent_temperature",
    "precipitation",
    "rain",
    "snowfall",
    "wind_speed_10m",
    "cloud_cover",
    "relative_humidity_2m",
)
WEATHER_COLUMNS = (*WEATHER_MEASURES, "weather_code")
WEATHER_TREND_COLUMNS = (
    "temp_change_1d",
    "apparent_temperature_tomorrow",
    "precipitation_tomorrow",
)

CALENDAR_COLUMNS = ("dow", "month", "is_weekend", "is_holiday")

# Lag offsets and rolling window sizes for the history features, measured in rows.
LAG_DAYS = (1, 2, 7, 14)
ROLLING_WINDOW_DAYS = (3, 7, 14)
HISTORY_COLUMNS = (
    *(f"lag_{lag}d" for lag in LAG_DAYS),
    *(
        f"roll_{window_size}d_{statistic}"
        for window_size in ROLLING_WINDOW_DAYS
        for statistic in ("mean", "std")
    ),
)

NUMERIC_INPUT_COLUMNS = (
    *CALENDAR_COLUMNS,
    "daylight_hours",
    *HISTORY_COLUMNS,
    "active_stations",
    *WEATHER_MEASURES,
    *WEATHER_TREND_COLUMNS,
    "apparent_temp_x_weekend",
)
MODEL_INPUT_COLUMNS = ("district", *NUMERIC_INPUT_COLUMNS)
TARGET_COLUMN = "relative_demand_tomorrow"
BASELINE_COLUMN = "lag_7d"

DISTRICT_KEY = ("city_id", "district")
DISTRICT_DAY_KEY = (*DISTRICT_KEY, "date")
CITY_DAY_KEY = ("city_id", "date")

FEATURE_COLUMNS = (
    *CITY_DAY_KEY,
    "district",
    "rentals",
    "relative_demand",
    *NUMERIC_INPUT_COLUMNS,
    "season",
    TARGET_COLUMN,
    "rentals_tomorrow",
)
OUTCOME_COLUMNS = (
    TARGET_COLUMN,
    "rentals_tomorrow",
    "active_stations",
    BASELINE_COLUMN,
)
PREDICTION_COLUMNS = (*OUTCOME_COLUMNS, "pred_rel", "pred_abs")

SNAPSHOT_SCHEMA = (
    "tag string, id string, nuid string, name string, latitude double, longitude double, "
    "bikes int, free double, extra string, timestamp timestamp_ntz"
)

_STATION_PAYLOAD_SCHEMA = "payload_id bigint, tag string, fetched_at timestamp_ntz, http_status int, body string"
_WEATHER_PAYLOAD_SCHEMA = (
    "kind string, fetched_at timestamp_ntz, start_s bigint, end_s bigint, step_s bigint, "
    + ", ".join(f"{name} array<double>" for name in WEATHER_COLUMNS)
)
_DAILY_WEATHER_SCHEMA = (
    ", ".join(f"{name} double" for name in WEATHER_MEASURES) + ", weather_code int"
)

INPUT_TABLE_SCHEMAS = {
    "station_snapshots": f"{SNAPSHOT_SCHEMA}, source_file string",
    "station_feeds": _STATION_PAYLOAD_SCHEMA,
    "hourly_feeds": f"{_STATION_PAYLOAD_SCHEMA}, landed_at timestamp_ntz",
    "district_shapes": "feature_index bigint, feature string",
    "home_weather": f"payload_id bigint, {_WEATHER_PAYLOAD_SCHEMA}",
    "weather_payloads": f"payload_id bigint, city_id bigint, {_WEATHER_PAYLOAD_SCHEMA}",
    "weather_days": f"city_id bigint, date date, {_DAILY_WEATHER_SCHEMA}",
    "district_demand": (
        "city_id bigint, date date, district string, rentals bigint, active_stations bigint"
    ),
    "forecast_log": (
        "city_id bigint, date date, district string, run_name string, issued_rate double"
    ),
    "city_maps": "city_id bigint, geojson string",
}
