"""DuckDB reference SQL for the demand queries, using a brute-force point-in-polygon test over all edges."""

from spokecast.queries.feeds_sql import DAILY_LIVE_SNAPSHOTS, HOURLY_SNAPSHOTS
from spokecast.queries.quality_sql import (
    SUMMARY_STATS_EXPRS,
    MAIN_SNAPSHOTS,
    berlin_date_sql,
)

_HAS_STATION_IDENTITY = (
    "nuid IS NOT NULL AND name IS NOT NULL AND latitude + longitude IS NOT NULL"
)

_EDGES_CTE = """
WITH polygons AS (
    SELECT feature_index, feature ->> '$.properties.name' AS district,
        IF((feature ->> '$.geometry.type') = 'Polygon',
           json_array(feature -> '$.geometry.coordinates'),
           feature -> '$.geometry.coordinates')::DOUBLE[][][][] AS members
    FROM district_shapes),
rings AS (
    SELECT feature_index, district, member, unnest(polygon) AS ring
    FROM (SELECT *, unnest(members) AS polygon, generate_subscripts(members, 1) AS member
          FROM polygons))
SELECT feature_index, district, member, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
FROM (SELECT *, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM rings)
"""


def _station_days_sql(snapshots_sql: str) -> str:
    return f"""
    SELECT tag, nuid, name, latitude, longitude, date,
        sum(IF(fall > 0, fall, 0))::BIGINT AS rentals, count(bikes) AS snapshots
    FROM (
        SELECT *, lag(bikes::BIGINT) OVER station_day - bikes AS fall
        FROM (SELECT *, {berlin_date_sql("timestamp")} AS date FROM ({snapshots_sql}))
        WINDOW station_day AS (
            PARTITION BY tag, nuid, date
            ORDER BY timestamp, bikes NULLS FIRST, name NULLS FIRST,
                latitude NULLS FIRST, longitude NULLS FIRST))
    WHERE {_HAS_STATION_IDENTITY} GROUP BY ALL
    """


def _stations_sql(snapshots_sql: str) -> str:
    return f"""
    WITH placed AS (
        SELECT nuid, name, latitude, longitude FROM ({snapshots_sql}) WHERE {_HAS_STATION_IDENTITY}
        QUALIFY row_number() OVER (
            PARTITION BY nuid ORDER BY tag != 'quillbike', name, latitude, longitude) = 1),
    inside AS (
        SELECT nuid, feature_index, district
        FROM (SELECT nuid, longitude AS x, latitude AS y FROM placed)
        JOIN ({_EDGES_CTE}) ON y BETWEEN least(y1, y2) AND greatest(y1, y2)
        GROUP BY nuid, feature_index, district, member
        HAVING count(*) FILTER (
                (y1 > y) != (y2 > y) AND x < x1 + (y - y1) / (y2 - y1) * (x2 - x1)) % 2 = 1
            AND NOT bool_or(x BETWEEN least(x1, x2) AND greatest(x1, x2)
                AND (x - x1) * (y2 - y1) = (y - y1) * (x2 - x1)))
    SELECT nuid, name, latitude, longitude, arg_min(district, feature_index) AS district
    FROM placed LEFT JOIN inside USING (nuid) GROUP BY ALL
    """


def _district_days_sql(snapshots_sql: str) -> str:
    return f"""
    SELECT date, district, sum(rentals)::BIGINT AS rentals, count(DISTINCT nuid) AS active_stations
    FROM ({_station_days_sql(snapshots_sql)}) JOIN ({_stations_sql(snapshots_sql)}) USING (nuid)
    WHERE district IS NOT NULL GROUP BY ALL
    """


SNAPSHOT_DROPS = f"""
SELECT *, IF(prev_bikes > bikes, prev_bikes::BIGINT - bikes, 0) AS rentals
FROM (
    SELECT tag, nuid, date, timestamp, bikes, lag(bikes) OVER (
        PARTITION BY tag, nuid, date ORDER BY timestamp, bikes NULLS FIRST) AS prev_bikes
    FROM (SELECT *, {berlin_date_sql("timestamp")} AS date FROM ({MAIN_SNAPSHOTS}))
    WHERE nuid IS NOT NULL)
"""

STATION_DAILY_DEMAND = _station_days_sql(MAIN_SNAPSHOTS)

STATION_DISTRICTS = _stations_sql(MAIN_SNAPSHOTS)

DISTRICT_DAILY_DEMAND = _district_days_sql(MAIN_SNAPSHOTS)

SYSTEM_DAILY_DEMAND = f"""
SELECT tag, date, sum(rentals)::BIGINT AS rentals FROM ({STATION_DAILY_DEMAND}) GROUP BY ALL
"""

CITY_DAILY_DEMAND = f"""
SELECT date, dayname(date) AS dow_name, sum(rentals)::BIGINT AS total_rentals,
    coalesce(sum(rentals) FILTER (district IS NOT NULL), 0)::BIGINT AS zoned_rentals,
    coalesce(sum(rentals) FILTER (district IS NULL), 0)::BIGINT AS unzoned_rentals
FROM ({STATION_DAILY_DEMAND}) JOIN ({STATION_DISTRICTS}) USING (nuid) GROUP BY date
"""

CITY_DEMAND_STATS = f"""
SELECT {SUMMARY_STATS_EXPRS}
FROM (SELECT sum(rentals) AS value FROM ({STATION_DAILY_DEMAND}) GROUP BY date)
"""

SUSPICIOUS_STATION_DAYS = f"""
SELECT row_number() OVER (ORDER BY rentals DESC, nuid, name, latitude, longitude, date)::INT AS place,
    * EXCLUDE (tag), count(*) OVER () AS flagged_total
FROM ({STATION_DAILY_DEMAND}) WHERE tag = 'quillbike' AND rentals > 50
QUALIFY place <= 10
"""

STATION_DAY_STATS = f"""
SELECT tag, {SUMMARY_STATS_EXPRS}
FROM (SELECT tag, rentals AS value FROM ({STATION_DAILY_DEMAND})) GROUP BY tag
"""

DISTRICT_COVERAGE = f"""
WITH zoned AS ({STATION_DISTRICTS})
SELECT district, count(*) AS stations, (SELECT count(*) FROM zoned) AS total_stations,
    (SELECT 100 * count(district) / count(*) FROM zoned) AS matched_percent
FROM zoned GROUP BY district
"""

DEMAND_WITH_LIVE_FEEDS = _district_days_sql(
    f"({MAIN_SNAPSHOTS}) UNION ALL BY NAME ({DAILY_LIVE_SNAPSHOTS})"
)

DEMAND_WITH_HOURLY_FEEDS = _district_days_sql(
    f"({MAIN_SNAPSHOTS}) UNION ALL BY NAME ({HOURLY_SNAPSHOTS})"
)

CLOSING_STOCK = f"""
SELECT district, date, sum(greatest(bikes, 0))::BIGINT AS bikes, count(*) FILTER (bikes <= 0) AS empty_stations
FROM (
    SELECT nuid, bikes, {berlin_date_sql("timestamp")} AS date FROM ({MAIN_SNAPSHOTS})
    WHERE {_HAS_STATION_IDENTITY} AND bikes IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tag, nuid, date ORDER BY timestamp DESC, bikes DESC) = 1)
JOIN ({STATION_DISTRICTS}) USING (nuid) GROUP BY ALL
"""

STATION_MONTHS = f"""
SELECT DISTINCT nuid, district, date_trunc('month', date)::DATE AS month
FROM ({STATION_DAILY_DEMAND}) JOIN ({STATION_DISTRICTS}) USING (nuid)
"""

_EARLIER_DEMAND = _district_days_sql(f"{MAIN_SNAPSHOTS} AND source_file < '202604'")

DEMAND_DELTAS = f"""
SELECT date, district, coalesce(later.rentals, 0) - coalesce(earlier.rentals, 0) AS rentals_delta,
    coalesce(later.active_stations, 0) - coalesce(earlier.active_stations, 0) AS stations_delta
FROM ({DISTRICT_DAILY_DEMAND}) AS later FULL JOIN ({_EARLIER_DEMAND}) AS earlier USING (date, district)
WHERE rentals_delta != 0 OR stations_delta != 0
"""

DEMAND_CHANGES = f"""
SELECT refreshed.*,
    CASE WHEN earlier.rentals IS NULL THEN 'new'
         WHEN earlier.rentals != refreshed.rentals THEN 'changed'
         WHEN earlier.active_stations != refreshed.active_stations THEN 'changed'
         ELSE 'same' END AS change
FROM ({DISTRICT_DAILY_DEMAND}) AS refreshed
LEFT JOIN ({_EARLIER_DEMAND}) AS earlier USING (date, district)
"""
