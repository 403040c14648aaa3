"""DuckDB SQL equivalents of the feature queries."""

from spokecast.queries.demand_sql import DISTRICT_DAILY_DEMAND
from spokecast.queries.weather_sql import (
    HOME_WEATHER,
    STORED_WEATHER,
    WEATHER_WITH_FORECASTS,
    add_trends_sql,
)
from spokecast.schemas import FEATURE_COLUMNS, HISTORY_COLUMNS, NUMERIC_INPUT_COLUMNS

ALL_DEMAND = "SELECT * FROM district_demand"
HOME_CITY_DEMAND = f"SELECT 0 AS city_id, * FROM ({DISTRICT_DAILY_DEMAND})"
HOME_CITY_WEATHER = f"SELECT 0 AS city_id, * FROM ({HOME_WEATHER})"

_INPUT_COLUMNS = ", ".join(NUMERIC_INPUT_COLUMNS)
_HAS_INPUTS = " AND ".join(f"{name} IS NOT NULL" for name in NUMERIC_INPUT_COLUMNS)
_IS_COMPLETE = f"{_HAS_INPUTS} AND relative_demand_tomorrow IS NOT NULL"
_IS_MODELLED = "district NOT IN ('Farnwick', 'Moorlitz', 'Quellrand')"
_SPLIT_EXPR = "IF(date < DATE '2026-01-01', 'train', 'test') AS split"


def calendar_sql(demand_query: str) -> str:
    """Build SQL for the calendar features of each date in a query. Uses Meeus's algorithm for Easter."""
    return f"""
    WITH moons AS (
        SELECT date, 2 * pi() * (dayofyear(date) - 1) / 365 AS b,
            year(date) % 19 AS golden, year(date) // 100 AS century, year(date) % 100 AS rest,
            (19 * golden + century - century // 4
                - (century - (century + 8) // 25 + 1) // 3 + 15) % 30 AS moon,
            (32 + 2 * (century % 4) + 2 * (rest // 4) - moon - rest % 4) % 7 AS to_sunday,
            moon + to_sunday - 7 * ((golden + 11 * moon + 22 * to_sunday) // 451) AS delay
        FROM (SELECT DISTINCT date FROM ({demand_query})))
    SELECT date, (isodow(date) - 1)::INT AS dow, month(date)::INT AS month,
        (isodow(date) > 5)::INT AS is_weekend,
        (strftime(date, '%m-%d') IN ('01-01', '05-01', '10-03', '12-25', '12-26')
            OR strftime(date, '%m-%d') = '03-08' AND year(date) >= 2019
            OR date - make_date(year(date), 3, 22) - delay IN (-2, 1, 39, 50)
            OR date::VARCHAR IN ('2017-10-31', '2020-05-08', '2025-05-08'))::INT AS is_holiday,
        CASE WHEN month(date) IN (3, 4, 5) THEN 'spring' WHEN month(date) IN (6, 7, 8) THEN 'summer'
             WHEN month(date) IN (9, 10, 11) THEN 'autumn' ELSE 'winter' END AS season,
        24 / pi() * acos(-tan(radians(52.52)) * tan(
            0.006918 - 0.399912 * cos(b) + 0.070257 * sin(b) - 0.006758 * cos(2 * b)
            + 0.000907 * sin(2 * b) - 0.002697 * cos(3 * b) + 0.00148 * sin(3 * b)
        )) AS daylight_hours
    FROM moons
    """


def history_features_sql(source_query: str, column: str) -> str:
    """Build SQL that adds lags and rolling statistics for a column, plus targets from the next row."""
    lag_exprs = [
        f"(lag({column}, {offset}) OVER days)::DOUBLE AS lag_{offset}d"
        for offset in (1, 2, 7, 14)
    ]
    rolling_exprs = []
    for window_size in (3, 7, 14):
        frame = f"OVER (days ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING)"
        rolling_exprs += [
            f"IF(count({column}) {frame} = {window_size}, {agg_func}({column}) {frame}, NULL) AS {alias}"
            for agg_func, alias in (
                ("avg", f"roll_{window_size}d_mean"),
                ("stddev_samp", f"roll_{window_size}d_std"),
            )
        ]
    return f"""
    SELECT *, {", ".join(lag_exprs + rolling_exprs)}, lead({column}) OVER days AS relative_demand_tomorrow,
        lead(rentals) OVER days AS rentals_tomorrow
    FROM ({source_query}) WINDOW days AS (PARTITION BY city_id, district ORDER BY date)
    """


def _outage_mask_sql(demand_query: str) -> str:
    # Compute the position of the 2% quantile in integer hundredths to avoid floating-point error.
    return f"""
    WITH given AS ({demand_query}),
    totals AS (SELECT city_id, date, sum(rentals)::BIGINT AS city_total FROM given GROUP BY ALL),
    sorted AS (
        SELECT city_id, list(city_total ORDER BY city_total) AS ascending,
            2 * (count(*) - 1) // 100 + 1 AS below, 2 * (count(*) - 1) % 100 AS hundredths
        FROM totals GROUP BY city_id),
    thresholds AS (
        SELECT city_id, ascending[below]
            + coalesce(ascending[below + 1] - ascending[below], 0) * hundredths / 100 AS threshold
        FROM sorted)
    SELECT city_id, date, district, IF(city_total < threshold, NULL, rentals) AS rentals,
        active_stations, city_total, threshold, city_total < threshold AS is_outage
    FROM given JOIN totals USING (city_id, date) JOIN thresholds USING (city_id)
    """


def _rate_history_sql(demand_query: str) -> str:
    rates_query = f"SELECT *, rentals / nullif(active_stations, 0) AS relative_demand FROM ({demand_query})"
    return history_features_sql(rates_query, "relative_demand")


def _features_sql(demand_query: str, weather_query: str) -> str:
    return f"""
    WITH district_days AS ({demand_query})
    SELECT {", ".join(FEATURE_COLUMNS)} FROM (
        SELECT *, apparent_temperature * is_weekend + 0 AS apparent_temp_x_weekend
        FROM ({_rate_history_sql(_outage_mask_sql("FROM district_days"))})
        JOIN ({calendar_sql("FROM district_days")}) USING (date)
        LEFT JOIN ({add_trends_sql(weather_query)}) USING (city_id, date))
    """


OUTAGE_MASK = _outage_mask_sql(ALL_DEMAND)

CALENDAR_FEATURES = calendar_sql(ALL_DEMAND)

DEMAND_HISTORY_FEATURES = f"""
SELECT city_id, district, date, relative_demand, {", ".join(HISTORY_COLUMNS)},
    relative_demand_tomorrow, rentals_tomorrow
FROM ({_rate_history_sql(ALL_DEMAND)})
"""

FEATURE_MATRIX = _features_sql(ALL_DEMAND, STORED_WEATHER)

HOME_FEATURE_MATRIX = f"""
SELECT * EXCLUDE (city_id) FROM ({_features_sql(HOME_CITY_DEMAND, HOME_CITY_WEATHER)})
"""

MODELLING_ROWS = f"""
SELECT city_id, district, date, {_SPLIT_EXPR}, {_INPUT_COLUMNS}, relative_demand_tomorrow, rentals_tomorrow
FROM ({FEATURE_MATRIX}) WHERE {_IS_COMPLETE} AND {_IS_MODELLED}
"""

MATRIX_SUMMARY = f"""
SELECT city_id, split, count(*) AS total_rows, count(*) FILTER (complete) AS complete_rows,
    count(*) FILTER (kept) AS kept_rows, count(DISTINCT district) FILTER (kept) AS districts,
    min(date) FILTER (kept) AS first_date, max(date) FILTER (kept) AS last_date
FROM (SELECT *, {_SPLIT_EXPR}, {_IS_COMPLETE} AS complete, complete AND {_IS_MODELLED} AS kept
      FROM ({FEATURE_MATRIX}))
GROUP BY city_id, split
"""

ENCODED_FEATURES = f"""
SELECT city_id, district, date, split, district_index,
    [district_index, {_INPUT_COLUMNS}]::DOUBLE[] AS inputs, relative_demand_tomorrow AS label
FROM (SELECT *, (dense_rank() OVER (ORDER BY district) - 1)::INT AS district_index
      FROM ({MODELLING_ROWS}))
"""

SERVING_FEATURES = f"""
SELECT city_id, district, date, {_INPUT_COLUMNS}, {_HAS_INPUTS} AS ready
FROM ({_features_sql(ALL_DEMAND, WEATHER_WITH_FORECASTS)})
QUALIFY date = max(date) OVER (PARTITION BY city_id) AND {_IS_MODELLED}
"""
