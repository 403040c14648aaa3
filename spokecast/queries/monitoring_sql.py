"""DuckDB SQL equivalents of the monitoring queries. The drift query replicates the training rows per test month."""

from spokecast.queries.features_sql import MODELLING_ROWS
from spokecast.queries.weather_sql import LATEST_FORECASTS, WEATHER_WITH_OBSERVATIONS
from spokecast.schemas import NUMERIC_INPUT_COLUMNS, TARGET_COLUMN, WEATHER_MEASURES

_MONITORED_COLUMNS = [*NUMERIC_INPUT_COLUMNS, TARGET_COLUMN]

FEATURE_DRIFT = f"""
WITH watched AS MATERIALIZED (
    SELECT city_id, split = 'test' AS is_test, date_trunc('month', date)::DATE AS period,
        unnest({_MONITORED_COLUMNS}) AS feature, unnest([{", ".join(_MONITORED_COLUMNS)}]::DOUBLE[]) AS value
    FROM ({MODELLING_ROWS})),
merged AS (
    SELECT city_id, months.period, feature, is_test, value
    FROM (SELECT DISTINCT city_id, period FROM watched WHERE is_test) AS months JOIN watched USING (city_id)
    WHERE NOT is_test OR watched.period = months.period),
stepped AS (
    SELECT *, coalesce(lead(value) OVER so_far - value, 0) * abs(
        sum(is_test::INT) OVER so_far / sum(is_test::INT) OVER whole
        - sum((NOT is_test)::INT) OVER so_far / nullif(sum((NOT is_test)::INT) OVER whole, 0)) AS area
    FROM merged
    WINDOW whole AS (PARTITION BY city_id, period, feature), so_far AS (whole ORDER BY value))
SELECT city_id, period, feature, count(*) FILTER (is_test) AS n, avg(value) FILTER (is_test) AS mean,
    count(*) FILTER (NOT is_test) AS n_train, avg(value) FILTER (NOT is_test) AS train_mean,
    stddev_samp(value) FILTER (NOT is_test) AS train_std, sum(area) AS distance,
    IF(train_std >= 1e-9, distance / train_std, NULL) AS drift
FROM stepped GROUP BY city_id, period, feature
"""

WEATHER_FORECAST_ERRORS = f"""
SELECT city_id, measure, count(error) AS n, avg(error) AS bias, avg(abs(error)) AS mae,
    sqrt(avg(error * error)) AS rmse
FROM (
    SELECT city_id, unnest({list(WEATHER_MEASURES)}) AS measure,
        unnest([{", ".join(f"forecast.{name} - observed.{name}" for name in WEATHER_MEASURES)}]) AS error
    FROM ({LATEST_FORECASTS}) AS forecast JOIN ({WEATHER_WITH_OBSERVATIONS}) AS observed USING (city_id, date)
    WHERE refreshed)
GROUP BY ALL
"""
