"""DuckDB SQL equivalents of the station feed queries."""

from spokecast.queries.quality_sql import berlin_date_sql

_PAYLOADS = """
SELECT payload_id, tag, fetched_at,
    IF(http_status < 400 AND json_type(list) = 'ARRAY', list::JSON[], NULL) AS entries
FROM (
    SELECT DISTINCT *, json_extract(IF(json_valid(body), body, NULL), '$.network.stations') AS list
    FROM station_feeds WHERE tag IN ('quillbike', 'brimrad'))
"""

FEED_SNAPSHOTS = f"""
SELECT payload_id, tag, entry ->> 'id' AS id, entry ->> 'id' AS nuid, entry ->> 'name' AS name,
    (entry ->> 'latitude')::DOUBLE AS latitude, (entry ->> 'longitude')::DOUBLE AS longitude,
    coalesce((entry ->> 'free_bikes')::INT, 0) AS bikes, (entry ->> 'empty_slots')::DOUBLE AS free,
    coalesce(entry ->> 'extra', '{{}}') AS extra, fetched_at AS timestamp
FROM (SELECT *, unnest(entries) AS entry FROM ({_PAYLOADS}))
"""

HOURLY_SNAPSHOTS = FEED_SNAPSHOTS.replace("station_feeds", "hourly_feeds")

FEED_POLL_OUTCOMES = f"""
SELECT fetched_at, tag, {berlin_date_sql("fetched_at")} AS poll_date, count(*) AS payloads,
    count(*) - count(entries) AS failed, coalesce(sum(len(entries)), 0)::BIGINT AS stations,
    sum(count(entries)) OVER (PARTITION BY fetched_at) = 0 AS poll_failed
FROM ({_PAYLOADS}) GROUP BY fetched_at, tag
"""

DAILY_LIVE_SNAPSHOTS = f"""
SELECT {berlin_date_sql("timestamp")} AS snapshot_date, * EXCLUDE (payload_id)
FROM ({FEED_SNAPSHOTS})
WHERE timestamp IN (
    SELECT min(fetched_at) FROM ({FEED_POLL_OUTCOMES}) WHERE NOT poll_failed GROUP BY poll_date)
"""
