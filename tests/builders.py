"""Builders for small synthetic test inputs, with defaults for fields a test does not set."""

import json
import math
import random
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from spokecast.schemas import INPUT_TABLE_SCHEMAS, WEATHER_COLUMNS, WEATHER_MEASURES
from spokecast.sources.district_maps import parse_features
from spokecast.sources.tables import create_df_from_records, replace_nan_with_null

NAN = math.nan


def table(spark: SparkSession, name: str, records: list[dict]) -> DataFrame:
    """Create a DataFrame with the named input table's schema, replacing NaN with null as on read."""
    return replace_nan_with_null(
        create_df_from_records(spark, records, INPUT_TABLE_SCHEMAS[name])
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns, sorted with nulls first, as tuples or as scalars for a single column."""
    sorted_rows = sorted(
        map(tuple, df.selectExpr(*columns).collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
    return sorted_rows if len(columns) > 1 else [row[0] for row in sorted_rows]


def day(iso_date: str) -> date:
    return date.fromisoformat(iso_date)


def make_snapshot(when: str | datetime, bikes: int | None, **other) -> dict:
    return {
        "tag": "quillbike",
        "nuid": "s1",
        "name": "Market",
        "latitude": 0.5,
        "longitude": 0.5,
        "bikes": bikes,
        "timestamp": datetime.fromisoformat(str(when)),
        "source_file": "202501-quillbike-00.parquet",
    } | other


def make_dirty_snapshots(count: int, seed: int) -> list[dict]:
    """Generate snapshots across a DST transition and a month boundary, with ties, duplicates, nulls and relocations."""
    rng = random.Random(seed)
    rows = [
        make_snapshot(
            datetime(2025, 3, 29, 20) + timedelta(minutes=rng.randrange(600) * 7),
            rng.choice([None, -1, *range(12)]),
            tag=rng.choice(["quillbike"] * 5 + ["brimrad", "Quillbike"]),
            nuid=rng.choice(["hub"] * 5 + ["a", "b", "", None]),
            name=rng.choice(["Market"] * 8 + ["", "Älm", None]),
            latitude=rng.choice([0.5] * 12 + [0.25, NAN, None]),
            longitude=rng.choice([0.5] * 6 + [1.5, 1.0]),
        )
        for _ in range(count)
    ]
    return rows + rng.choices(rows, k=count // 4)


def make_square_ring(west: float, south: float, side: float) -> list[list[float]]:
    east, north = west + side, south + side
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def make_geojson_feature(
    name: str | None, coordinates: list, kind: str = "Polygon"
) -> dict:
    geometry = {"type": kind, "coordinates": coordinates}
    return {"type": "Feature", "properties": {"name": name}, "geometry": geometry}


def make_zones_df(spark: SparkSession, *features: dict) -> DataFrame:
    """Build zones from GeoJSON features, defaulting to the adjacent unit squares ``West`` and ``East``."""
    features = features or (
        make_geojson_feature("West", [make_square_ring(0, 0, 1)]),
        make_geojson_feature("East", [make_square_ring(1, 0, 1)]),
    )
    records = [
        {"zone_index": index, "feature": json.dumps(feature)}
        for index, feature in enumerate(features)
    ]
    return parse_features(
        create_df_from_records(spark, records, "zone_index bigint, feature string")
    )


def make_station_feed_json(*stations: dict) -> str:
    return json.dumps({"network": {"stations": list(stations)}})


def make_station_entry(nuid: str, bikes: int | None = 1, **other) -> dict:
    return {
        "id": nuid,
        "name": "Market",
        "latitude": 0.5,
        "longitude": 0.5,
        "free_bikes": bikes,
    } | other


def feed(
    payload_id: int, when: str, body: str | None, status: int | None = 200, **other
) -> dict:
    return {
        "payload_id": payload_id,
        "tag": "quillbike",
        "fetched_at": datetime.fromisoformat(when),
        "http_status": status,
        "body": body,
    } | other


def make_weather_payload(
    payload_id: int,
    kind: str,
    fetched: str,
    start: str,
    hours: int,
    level: float = 1.0,
    **other
) -> dict:
    """Build an hourly weather payload beginning at ``start`` (UTC), with every value set to ``level``."""
    start_s = int(datetime.fromisoformat(start).replace(tzinfo=UTC).timestamp())
    header = {
        "payload_id": payload_id,
        "city_id": 1,
        "kind": kind,
        "fetched_at": datetime.fromisoformat(fetched),
        "start_s": start_s,
        "end_s": start_s + 3600 * hours,
        "step_s": 3600,
    }
    return header | {name: [level] * hours for name in WEATHER_COLUMNS} | other


def forecast(payload_id: int, fetched: str, level: float, **other) -> dict:
    return make_weather_payload(
        payload_id, "forecast", fetched, fetched[:10], 48, level, **other
    )


def make_weather_day(when: str | date, level: float | None = 1.0, **other) -> dict:
    measures = dict.fromkeys(WEATHER_MEASURES, level)
    return {"city_id": 1, "date": day(str(when)), "weather_code": 3} | measures | other


def make_district_day(when: str | date, rentals: int, **other) -> dict:
    key = {"city_id": 1, "district": "West", "date": day(str(when))}
    return key | {"rentals": rentals, "active_stations": 1} | other


def make_demand_series(
    rentals: list[int], start: str = "2025-01-01", **other
) -> list[dict]:
    """Build demand records for one district on consecutive days."""
    start_date = day(start)
    return [
        make_district_day(start_date + timedelta(index), count, **other)
        for index, count in enumerate(rentals)
    ]
