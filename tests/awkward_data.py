"""Generate a small synthetic test dataset with many edge cases."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from spokecast.schemas import INPUT_TABLE_SCHEMAS, WEATHER_MEASURES
from spokecast.sources.tables import create_df_from_records
from tests import builders
from tests.builders import NAN, day, make_geojson_feature, make_square_ring

_DAYS = [day("2025-11-20") + timedelta(index) for index in range(101)]


def _maybe_missing(
    rng: random.Random, value: float, missing_rate: float
) -> float | None:
    return rng.choice([None, NAN]) if rng.random() < missing_rate else value


def _snapshots(rng: random.Random) -> list[dict]:
    files = [
        "202503-quillbike-00.parquet",
        "202504-brimrad-00.parquet",
        "202604-quillbike-01.parquet",
    ]
    rows = [
        row
        | {
            "source_file": rng.choice(files),
            "free": _maybe_missing(rng, rng.randrange(9), 0.5),
        }
        for row in builders.make_dirty_snapshots(600, seed=rng.randrange(1000))
    ]
    restock_rows = [
        builders.make_snapshot(f"2025-03-31 0{hour}:00", bikes)
        for hour, bikes in ((6, 99), (7, 1))
    ]
    late_relocation = builders.make_snapshot(
        "2025-03-30", 1, nuid="a", name="", latitude=0.1, source_file=files[2]
    )
    return [*rows, *restock_rows, late_relocation]


def _feeds(rng: random.Random) -> list[dict]:
    rows = []
    for payload_id in range(40):
        entries = [
            builders.make_station_entry(
                rng.choice(["hub", "new", None]), rng.choice([None, 0, 7])
            )
            for _ in range(rng.randrange(3))
        ]
        body = builders.make_station_feed_json(*entries)
        rows.append(
            builders.feed(
                payload_id,
                str(
                    datetime(2025, 3, 30, 22, 30)
                    + timedelta(hours=8 * rng.randrange(12))
                ),
                rng.choice([body, body, body, body[:-2], "{}", None]),
                rng.choice([200, 200, 399, 400, None]),
                tag=rng.choice(["quillbike", "brimrad", "other"]),
            )
        )
    return rows + rng.choices(rows, k=10)


def _weather_payloads(rng: random.Random, base_time: datetime) -> list[dict]:
    rows = []
    for payload_id in range(60):
        start, hours = base_time + timedelta(hours=rng.randrange(96)), rng.choice(
            [0, 1, 30, 48, 70]
        )
        fetched_at = base_time + timedelta(hours=11 * rng.randrange(8))
        hourly_values = {
            name: [
                _maybe_missing(rng, rng.randrange(5) * step, 0.2) for _ in range(hours)
            ]
            for name, step in (
                dict.fromkeys(WEATHER_MEASURES, 0.1) | {"weather_code": 1.0}
            ).items()
        }
        invalid_fields = rng.choice(
            [{}] * 9 + [{"step_s": -3600}, {"rain": None}, {"snowfall": [0.0]}]
        )
        kind = rng.choice(["archive", "forecast"])
        city_id = rng.choice([1, 2, 9])
        payload = builders.make_weather_payload(
            payload_id, kind, str(fetched_at), str(start), hours, city_id=city_id
        )
        rows.append(payload | hourly_values | invalid_fields)
    return rows + rng.choices(rows, k=15)


def _generate_weather_days(rng: random.Random) -> list[dict]:
    return [
        builders.make_weather_day(date, city_id=city_id)
        | {
            name: _maybe_missing(rng, rng.uniform(-5, 9), 0.005)
            for name in WEATHER_MEASURES
        }
        | {"snowfall": 0.1}
        for city_id in (1, 2, 3, 5, 8)
        for date in _DAYS
        if rng.random() > 0.03
    ]


def _generate_district_demand(rng: random.Random) -> list[dict]:
    def make_district_rows(
        city_id: int, name: str, dates: list, rentals: int | None = None
    ) -> list[dict]:
        return [
            builders.make_district_day(
                date, rng.randrange(500) if rentals is None else rentals
            )
            | {
                "city_id": city_id,
                "district": name,
                "active_stations": rng.choice([0] + [3] * 80),
            }
            for date in dates
        ]

    return [
        *make_district_rows(1, "West", _DAYS),
        *make_district_rows(1, "west ", rng.sample(_DAYS, 80)),
        *make_district_rows(1, "Farnwick", _DAYS),
        *make_district_rows(1, "", _DAYS[28:44]),
        *make_district_rows(2, "Still", _DAYS, rentals=0),
        *make_district_rows(2, "Steady", _DAYS, rentals=1),
        *make_district_rows(3, "West", _DAYS[:35]),
        *make_district_rows(4, "Ösen", _DAYS),
        *make_district_rows(5, "West", _DAYS[50:51]),
    ]


def _generate_forecast_log(rng: random.Random, demand: list[dict]) -> list[dict]:
    def sample_rate(row: dict) -> float:
        return (
            0.0
            if row["district"] == "Still"
            else rng.choice([NAN] + [rng.uniform(-9, 99)] * 20)
        )

    run_names = ("default", "tuned", "retired")
    forecasts = [
        row | {"run_name": run_name, "issued_rate": sample_rate(row)}
        for row in demand
        for run_name in run_names
    ]
    return rng.sample(forecasts, len(forecasts) * 19 // 20)


def write_edge_case_tables(spark: SparkSession, output_dir: Path, seed: int) -> None:
    """Write all input tables to ``output_dir`` as Parquet files."""
    rng = random.Random(seed)
    shapes = [
        make_geojson_feature(
            "West", [make_square_ring(0, 0, 1), make_square_ring(0.45, 0.05, 0.1)]
        ),
        make_geojson_feature(
            "East",
            [[make_square_ring(1, 0, 1)], [make_square_ring(0.47, 0.07, 0.06)]],
            "MultiPolygon",
        ),
    ]
    geojson = json.dumps(
        {
            "features": [
                make_geojson_feature("Still", [0, 0], "Point"),
                *shapes,
                shapes[0],
            ]
        }
    )
    demand = _generate_district_demand(rng)
    tables = {
        "station_snapshots": _snapshots(rng),
        "station_feeds": (payloads := _feeds(rng)),
        "hourly_feeds": [
            payload | {"landed_at": payload["fetched_at"]} for payload in payloads
        ],
        "district_shapes": [
            {"feature_index": 7 - i, "feature": json.dumps(s)}
            for i, s in enumerate(shapes)
        ],
        "home_weather": _weather_payloads(rng, datetime(2025, 3, 28)),
        "weather_payloads": _weather_payloads(rng, datetime(2026, 2, 26)),
        "weather_days": _generate_weather_days(rng),
        "district_demand": demand,
        "forecast_log": _generate_forecast_log(rng, demand),
        "city_maps": [
            {"city_id": 1, "geojson": geojson},
            {"city_id": 2, "geojson": geojson[:-1]},
        ],
    }
    for name, records in tables.items():
        rng.shuffle(records)
        pq.write_table(
            create_df_from_records(spark, records, INPUT_TABLE_SCHEMAS[name]).toArrow(),
            output_dir / f"{name}.parquet",
        )
