"""DuckDB SQL equivalents of the snapshot data quality checks."""


def berlin_date_sql(timestamp_expr: str) -> str:
    """Build a SQL expression that converts a UTC timestamp to its Europe/Berlin date."""
    return f"timezone('Europe/Berlin', timezone('UTC', {timestamp_expr}))::DATE"


MAIN_SNAPSHOTS = """
SELECT * REPLACE (
    IF(isfinite(latitude), latitude, NULL) AS latitude,
    IF(isfinite(longitude), longitude, NULL) AS longitude,
    IF(isfinite(free), free, NULL) AS free)
FROM station_snapshots
WHERE tag IN ('quillbike', 'brimrad')
"""

_SUMMARY_AGGREGATES = """count(*) AS snapshots, count(DISTINCT nuid) AS stations,
    min(timestamp)::DATE AS first_date, max(timestamp)::DATE AS last_date"""

DATASET_SUMMARY = f"SELECT {_SUMMARY_AGGREGATES} FROM ({MAIN_SNAPSHOTS})"

FILE_SUMMARY = f"""
WITH commonest AS (
    SELECT source_file, tag FROM station_snapshots GROUP BY source_file, tag
    QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY count(*) DESC, tag) = 1)
SELECT source_file, commonest.tag, {_SUMMARY_AGGREGATES}
FROM station_snapshots JOIN commonest USING (source_file)
WHERE commonest.tag IN ('quillbike', 'brimrad')
GROUP BY ALL
"""

SNAPSHOT_QUALITY_AUDIT = f"""
WITH kept AS ({MAIN_SNAPSHOTS}),
filled AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM kept) ON COLUMNS(*) INTO NAME column_name VALUE filled)
SELECT column_name,
    (SELECT count(*) FROM kept) AS total_rows,
    (SELECT count(*) FROM kept) - filled AS missing,
    IF(column_name = 'bikes', (SELECT count(*) FROM kept WHERE bikes < 0), NULL) AS negative,
    IF(column_name = 'bikes', (SELECT count(*) FROM kept WHERE bikes > 50), NULL) AS above_50,
    IF(column_name = 'bikes', (SELECT avg(IF(bikes = 0, 100, 0)) FROM kept), NULL) AS zero_percent
FROM filled
"""

SUMMARY_STATS_EXPRS = """count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
    min(value)::DOUBLE AS minimum, quantile_cont(value::DOUBLE, 0.25) AS p25,
    quantile_cont(value::DOUBLE, 0.5) AS p50, quantile_cont(value::DOUBLE, 0.75) AS p75,
    max(value)::DOUBLE AS maximum"""

NUMERIC_COLUMN_STATS = f"""
WITH kept AS ({MAIN_SNAPSHOTS})
SELECT 'bikes' AS column_name, {SUMMARY_STATS_EXPRS} FROM (SELECT bikes AS value FROM kept)
UNION ALL
SELECT 'free', {SUMMARY_STATS_EXPRS} FROM (SELECT free AS value FROM kept)
"""

BIKES_HISTOGRAM = f"""
SELECT tag, least(greatest(bikes, 0), 30) AS bucket, count(*) AS snapshots
FROM ({MAIN_SNAPSHOTS}) WHERE bikes IS NOT NULL GROUP BY ALL
"""

SNAPSHOT_GAPS = f"""
SELECT tag, nuid, timestamp,
    (epoch_us(timestamp) - lag(epoch_us(timestamp)) OVER station) / 6e7 AS gap_minutes
FROM (SELECT DISTINCT tag, nuid, timestamp FROM ({MAIN_SNAPSHOTS}) WHERE nuid IS NOT NULL)
WINDOW station AS (PARTITION BY tag, nuid ORDER BY timestamp)
QUALIFY gap_minutes IS NOT NULL
"""

SNAPSHOT_CADENCE = f"""
SELECT tag, count(*) AS gaps, quantile_cont(gap_minutes, 0.5) AS median_minutes,
    quantile_cont(gap_minutes, 0.95) AS p95_minutes,
    quantile_cont(gap_minutes, 0.99) AS p99_minutes, max(gap_minutes) AS max_minutes
FROM ({SNAPSHOT_GAPS}) GROUP BY tag
"""

STATIONS_BY_SYSTEM_AND_MONTH = f"""
SELECT tag, date_trunc('month', timestamp)::DATE AS month, count(DISTINCT nuid) AS stations
FROM ({MAIN_SNAPSHOTS}) GROUP BY ALL
"""

MONTHLY_STATION_COUNTS = f"""
SELECT month, max(stations) FILTER (tag = 'quillbike') AS quillbike,
    max(stations) FILTER (tag = 'brimrad') AS brimrad
FROM ({STATIONS_BY_SYSTEM_AND_MONTH}) GROUP BY month
"""

DAILY_QUALITY_COUNTS = f"""
SELECT tag, {berlin_date_sql("timestamp")} AS date, count(*) AS snapshots,
    count(*) - count(bikes) AS null_bikes, count(*) FILTER (bikes < 0) AS negative,
    count(*) FILTER (bikes = 0) AS zeros, count(*) FILTER (bikes > 50) AS above_50,
    count(*) - count(nuid || name || latitude || longitude) AS missing_keys,
    min(bikes) AS min_bikes, max(bikes) AS max_bikes
FROM ({MAIN_SNAPSHOTS}) GROUP BY ALL
"""
