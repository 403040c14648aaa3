"""DuckDB SQL equivalents of the demand profiles and the demand job reports that reuse them."""

from spokecast.functions.calendar import MONTH_NAMES
from spokecast.operators.profiles import PREVIEW_FEATURES
from spokecast.queries.demand_sql import SYSTEM_DAILY_DEMAND
from spokecast.queries.features_sql import (
    ALL_DEMAND,
    HOME_CITY_DEMAND,
    HOME_CITY_WEATHER,
    calendar_sql,
    history_features_sql,
)
from spokecast.queries.quality_sql import (
    BIKES_HISTOGRAM,
    SUMMARY_STATS_EXPRS,
    STATIONS_BY_SYSTEM_AND_MONTH,
)
from spokecast.queries.weather_sql import STORED_WEATHER
from spokecast.schemas import HISTORY_COLUMNS, WEATHER_MEASURES

_PEARSON_AGGREGATES = """count(x + y) AS pairs,
    IF(count(DISTINCT x) FILTER (y IS NOT NULL) > 1 AND count(DISTINCT y) FILTER (x IS NOT NULL) > 1,
       corr(x, y), NULL) AS r"""


def _totals_with_weather_sql(demand_query: str, weather_query: str) -> str:
    return f"""
    SELECT * FROM (
        SELECT city_id, date, sum(rentals)::BIGINT AS total_rentals FROM ({demand_query}) GROUP BY ALL)
    JOIN ({weather_query}) USING (city_id, date)
    """


def _weather_correlation_sql(demand_query: str, weather_query: str) -> str:
    return f"""
    SELECT city_id, measure, {_PEARSON_AGGREGATES}
    FROM (SELECT *, total_rentals AS y FROM ({_totals_with_weather_sql(demand_query, weather_query)}))
        UNPIVOT INCLUDE NULLS (x FOR measure IN ({", ".join(WEATHER_MEASURES)}))
    GROUP BY city_id, measure
    """


def _most_observed_district_sql(demand_query: str) -> str:
    return f"""
    SELECT city_id, district, count(*) AS days FROM ({demand_query}) GROUP BY city_id, district
    QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY count(*) DESC, district) = 1
    """


def _most_observed_rows_sql(demand_query: str) -> str:
    return f"SELECT * FROM ({demand_query}) SEMI JOIN ({_most_observed_district_sql(demand_query)}) USING (city_id, district)"


def _feature_preview_sql(demand_query: str, weather_query: str) -> str:
    return f"""
    SELECT city_id, district, date, rentals, dow, month, is_weekend, is_holiday, season,
        {", ".join(HISTORY_COLUMNS + WEATHER_MEASURES)}, rentals_tomorrow
    FROM ({history_features_sql(_most_observed_rows_sql(demand_query), "rentals")})
    JOIN ({calendar_sql(demand_query)}) USING (date)
    LEFT JOIN ({weather_query}) USING (city_id, date)
    """


def _feature_correlation_sql(demand_query: str, weather_query: str) -> str:
    return f"""
    SELECT city_id, district, feature, {_PEARSON_AGGREGATES}
    FROM (SELECT *, IF({" + ".join(PREVIEW_FEATURES)} IS NULL, NULL, rentals_tomorrow) AS y
          FROM ({_feature_preview_sql(demand_query, weather_query)}))
        UNPIVOT INCLUDE NULLS (x FOR feature IN ({", ".join(PREVIEW_FEATURES)}))
    GROUP BY city_id, district, feature
    """


def _autocorrelation_sql(demand_query: str) -> str:
    return f"""
    WITH numbered AS (
        SELECT city_id, district, rentals,
            row_number() OVER (PARTITION BY city_id, district ORDER BY date) AS number
        FROM ({demand_query}))
    SELECT city_id, district, lag_rows, {_PEARSON_AGGREGATES}
    FROM (SELECT city_id, district, lag_rows, number - lag_rows AS number, rentals AS x
          FROM (SELECT *, unnest(range(1, 22))::INT AS lag_rows FROM numbered))
    LEFT JOIN (SELECT *, rentals AS y FROM numbered) USING (city_id, district, number)
    GROUP BY city_id, district, lag_rows
    """


DISTRICT_DEMAND_STATS = f"""
SELECT city_id, district, {SUMMARY_STATS_EXPRS}
FROM (SELECT *, rentals AS value FROM district_demand) GROUP BY city_id, district
"""

WEEKDAY_PROFILE = """
SELECT city_id, district, (isodow(date) - 1)::INT AS dow, dayname(date) AS dow_name,
    count(*) AS days, avg(rentals) AS mean_rentals
FROM district_demand GROUP BY ALL
"""

MONTH_PROFILE = """
SELECT city_id, district, month(date)::INT AS month, strftime(date, '%b') AS month_name,
    count(*) AS days, avg(rentals) AS mean_rentals
FROM district_demand GROUP BY ALL
"""

_MONTH_PIVOT_COLUMNS = ", ".join(
    f"max(mean_rentals) FILTER (month_name = '{name}') AS mean_{name.lower()}"
    for name in MONTH_NAMES
)

MONTH_PIVOT = f"SELECT city_id, district, {_MONTH_PIVOT_COLUMNS} FROM ({MONTH_PROFILE}) GROUP BY ALL"

MOST_OBSERVED_DISTRICT = _most_observed_district_sql(ALL_DEMAND)

LAG_AUTOCORRELATION = _autocorrelation_sql(ALL_DEMAND)

CITY_WEATHER_DEMAND = _totals_with_weather_sql(ALL_DEMAND, STORED_WEATHER)

WEATHER_CORRELATION = _weather_correlation_sql(ALL_DEMAND, STORED_WEATHER)

FEATURE_PREVIEW = _feature_preview_sql(ALL_DEMAND, STORED_WEATHER)

FEATURE_CORRELATION = _feature_correlation_sql(ALL_DEMAND, STORED_WEATHER)

CHART_POINTS = f"""
WITH home AS MATERIALIZED ({HOME_CITY_DEMAND}), sky AS MATERIALIZED ({HOME_CITY_WEATHER})
SELECT 'bikes_histogram' AS report, tag AS series, bucket::VARCHAR AS x, snapshots::DOUBLE AS y
FROM ({BIKES_HISTOGRAM})
UNION ALL SELECT 'monthly_station_counts', tag, month::VARCHAR, stations
FROM ({STATIONS_BY_SYSTEM_AND_MONTH})
UNION ALL SELECT 'system_daily_demand', tag, date::VARCHAR, rentals FROM ({SYSTEM_DAILY_DEMAND})
UNION ALL SELECT 'district_rentals', district, date::VARCHAR, rentals FROM home
UNION ALL SELECT 'active_stations', district, date::VARCHAR, active_stations FROM home
UNION ALL SELECT 'weekday_profile', district, dayname(date), avg(rentals) FROM home GROUP BY ALL
UNION ALL SELECT 'month_profile', district, month(date)::VARCHAR, avg(rentals)
FROM home GROUP BY ALL
UNION ALL SELECT 'month_pivot', district, strftime(date, '%b'), avg(rentals) FROM home GROUP BY ALL
UNION ALL SELECT 'weather_correlation', 'city', measure, r
FROM ({_weather_correlation_sql("FROM home", "FROM sky")})
UNION ALL SELECT 'feature_correlation', district, feature, r
FROM ({_feature_correlation_sql("FROM home", "FROM sky")})
UNION ALL SELECT 'lag_autocorrelation', district, lag_rows::VARCHAR, r
FROM ({_autocorrelation_sql(_most_observed_rows_sql("FROM home"))})
UNION ALL SELECT 'weather_overview', measure, date::VARCHAR, value
FROM sky UNPIVOT INCLUDE NULLS (value FOR measure IN (
    temperature_2m, apparent_temperature, precipitation, snowfall, wind_speed_10m, cloud_cover))
"""

FIRST_AND_LAST_DISTRICT_DAYS = """
WITH numbered AS (
    SELECT row_number() OVER (ORDER BY city_id, district, date) AS position,
        city_id, district, date, rentals, active_stations
    FROM district_demand)
SELECT 'head' AS part, * FROM numbered WHERE position <= 10
UNION ALL
SELECT 'tail', * FROM numbered WHERE position > (SELECT count(*) FROM numbered) - 5
"""
