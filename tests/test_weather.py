"""Tests for weather payload parsing, daily aggregation and the weather store."""

from itertools import product
from pathlib import Path

import pytest

from spokecast.operators import hourly_weather, weather
from spokecast.plans import weather_store
from spokecast.sources import weather_payloads
from tests.builders import (
    NAN,
    day,
    forecast,
    table,
    values,
    make_weather_day,
    make_weather_payload,
)


def make_payloads_df(spark, *records):
    return table(spark, "weather_payloads", list(records))


def make_archive_payload(
    start, hours, level=1.0, payload_id=1, fetched="2026-01-01", **overrides
):
    return make_weather_payload(
        payload_id, "archive", fetched, start, hours, level, **overrides
    )


def compute_daily_weather(spark, *records):
    return weather.daily_weather(
        weather.get_latest_observations(make_payloads_df(spark, *records))
    )


def collect_temperatures(df):
    return values(df, "day(date)", "temperature_2m")


def test_expands_only_payloads_whose_arrays_match_time_range(spark):
    valid_payload = make_archive_payload("2025-01-10 22:00", 2)
    unaligned_end_payload = valid_payload | {
        "payload_id": 2,
        "end_s": valid_payload["end_s"] - 3599,
    }
    invalid_payloads = [
        valid_payload | {"payload_id": 3, "step_s": 0},
        valid_payload | {"payload_id": 4, "rain": None},
        valid_payload | {"payload_id": 5, "snowfall": [1.0]},
        valid_payload | {"payload_id": 6, "end_s": valid_payload["start_s"] - 7200},
    ]
    payloads_df = make_payloads_df(
        spark,
        valid_payload,
        valid_payload,
        unaligned_end_payload,
        *invalid_payloads,
        *invalid_payloads,
    )
    hourly_df = hourly_weather.expand_hourly_weather(payloads_df)
    assert values(hourly_df, "payload_id", "hour(timestamp)", "day(date)") == [
        (1, 22, 10),
        (1, 23, 11),
        (2, 22, 10),
        (2, 23, 11),
    ]
    assert weather_payloads.report_invalid_weather(payloads_df) == {
        "step is not positive": 1,
        "a list is missing": 1,
        "a list does not fit the time range": 2,
    }


@pytest.mark.parametrize(
    "start, hours", [("2025-03-29 23:00", 23), ("2025-10-25 22:00", 25)]
)
def test_day_completeness_accounts_for_dst_transitions(spark, start, hours):
    daily_df = compute_daily_weather(spark, make_archive_payload(start, hours + 23))
    assert values(weather.filter_complete_days(daily_df), "readings", "rain") == [
        (hours, hours)
    ]
    assert weather.filter_complete_days(
        compute_daily_weather(spark, make_archive_payload(start, hours - 1))
    ).isEmpty()


def test_missing_values_sum_to_zero_average_to_null_and_lowest_code_breaks_ties(spark):
    missing_values = [None, NAN, None, NAN, NAN]
    payload = make_archive_payload(
        "2025-01-10",
        5,
        rain=missing_values,
        cloud_cover=missing_values,
        weather_code=[61, 3, 61, 3, NAN],
    )
    assert values(
        compute_daily_weather(spark, payload), "rain", "cloud_cover", "weather_code"
    ) == [(0, None, 3)]


def test_deduplication_keeps_latest_archive_per_timestamp_even_if_null(spark):
    older = make_archive_payload(
        "2025-01-10", 3, level=1.0, payload_id=9, fetched="2025-02-01"
    )
    tied = make_archive_payload(
        "2025-01-10", 2, level=50.0, payload_id=1, fetched="2025-03-01"
    )
    latest = make_archive_payload(
        "2025-01-10", 2, payload_id=2, fetched="2025-03-01", rain=[4.0, None]
    )
    assert values(
        compute_daily_weather(spark, older, tied, latest, latest), "readings", "rain"
    ) == [(3, 5)]


def test_rain_hours_come_from_hourly_archives_only(spark):
    hourly = make_archive_payload(
        "2025-01-10", 3, rain=[0.2, 0.0, NAN], precipitation=[0.2, NAN, 0.7]
    )
    three_hourly = make_archive_payload(
        "2025-01-10", 1, level=9.0, payload_id=2, step_s=10_800
    )
    result_df = weather.rain_hours(make_payloads_df(spark, hourly, three_hourly))
    assert values(result_df, "readings", "rain_hours", "max_precipitation") == [
        (3, 1, 0.7)
    ]


def test_tomorrow_is_relative_to_local_fetch_date(spark):
    stale = make_weather_payload(3, "forecast", "2025-06-10 06:00", "2025-06-07", 48)
    invalid = forecast(4, "2025-06-10 06:00", 1.0, step_s=0)
    morning = forecast(1, "2025-06-10 06:00", 1.0)
    after_midnight = forecast(2, "2025-06-10 22:30", 1.0)
    payloads_df = make_payloads_df(
        spark, morning, after_midnight, stale, stale, invalid
    )
    result_df = weather.tomorrow_weather(payloads_df)
    assert values(result_df, "payload_id", "day(date)", "readings") == [
        (1, 11, 24),
        (2, 12, 2),
    ]
    reason_counts = weather_payloads.report_unused_forecasts(payloads_df)
    assert reason_counts == {"no reading for tomorrow": 1, "step is not positive": 1}


def test_forecast_is_flagged_iff_it_produces_no_row(spark):
    base = forecast(0, "2025-03-29 06:00", 1.0)
    records = [
        make_weather_payload(0, "forecast", "2025-03-29 06:00", "2025-03-29", count)
        | {"start_s": base["start_s"] + 3600 * start, "step_s": 3600 * step}
        | {
            "end_s": base["start_s"] + 3600 * (start + step * count),
            "payload_id": index,
        }
        for index, (start, step, count) in enumerate(
            product(range(16, 50), (1, 3, 24), (0, 1, 2))
        )
    ]
    payloads_df = make_payloads_df(spark, *records)
    valid_df = weather.check_forecasts(payloads_df).filter("problem IS NULL")
    assert values(valid_df, "payload_id") == values(
        weather.tomorrow_weather(payloads_df), "payload_id"
    )


def test_weather_trends_skip_missing_dates_but_not_missing_values(spark):
    weather_rows = [
        make_weather_day("2025-01-01", 1.0),
        make_weather_day("2025-01-05", 4.0),
        make_weather_day("2025-01-06", NAN),
    ]
    other_city_row = make_weather_day("2025-01-07", 9.0, city_id=2)
    result_df = weather.weather_features(
        table(spark, "weather_days", [*weather_rows, other_city_row])
    )
    assert values(
        result_df, "day(date)", "temp_change_1d", "precipitation_tomorrow"
    ) == [
        (1, None, 4),
        (5, 3, None),
        (6, None, None),
        (7, None, None),
    ]


def test_forecast_upsert_replaces_whole_row_unless_stored_forecast_is_newer(
    spark, workspace
):
    seed_rows = [
        make_weather_day("2025-05-30", 1.0),
        make_weather_day("2025-05-31", 2.0),
    ]
    weather_store.seed_weather(workspace, table(spark, "weather_days", seed_rows))
    newer_df = make_payloads_df(
        spark,
        forecast(1, "2025-05-30 09:00", NAN),
        forecast(2, "2025-05-31 09:00", 3.0),
    )
    older_df = make_payloads_df(spark, forecast(3, "2025-05-31 05:00", 7.0))
    for payloads_df in (newer_df, older_df, newer_df):
        weather_store.upsert_forecasts(workspace, payloads_df)
        assert collect_temperatures(weather_store.load_weather(workspace)) == [
            (1, 3),
            (30, 1),
            (31, None),
        ]


def test_complete_observed_day_permanently_replaces_forecast(spark, workspace):
    forecasts_df = make_payloads_df(
        spark,
        forecast(1, "2025-06-09 06:00", 1.0),
        forecast(2, "2025-06-10 06:00", 2.0),
    )
    weather_store.upsert_forecasts(workspace, forecasts_df)
    observed_df = make_payloads_df(
        spark, make_archive_payload("2025-06-09 22:00", 30, 5.0)
    )
    refreshed_df = weather_store.refresh_observations(workspace, observed_df)
    assert values(refreshed_df, "day(date)", "temperature_2m", "refreshed") == [
        (10, 5, True),
        (11, 2, False),
    ]
    weather_store.upsert_forecasts(workspace, forecasts_df)
    assert collect_temperatures(weather_store.load_weather(workspace)) == [
        (10, 5),
        (11, 2),
    ]


def test_weather_table_is_built_once_and_ignores_partial_writes(spark, workspace):
    # Simulate the files left behind by an interrupted write.
    partial_write_dir = Path(workspace.weather.path, "data", "stopped")
    partial_write_dir.mkdir(parents=True)
    (partial_write_dir / "part-00000.parquet").write_bytes(b"PAR1")
    payloads_df = make_payloads_df(spark, make_archive_payload("2025-01-08", 240))
    built_df = weather_store.load_or_build_weather(
        workspace, payloads_df, day("2025-01-10"), day("2025-01-11")
    )
    reused_df = weather_store.load_or_build_weather(
        workspace, payloads_df, day("2025-01-08"), day("2025-01-15")
    )
    expected = [(10, 23), (11, 24), (12, 1)]
    assert (
        values(built_df, "day(date)", "rain")
        == values(reused_df, "day(date)", "rain")
        == expected
    )


def test_weather_table_is_empty_without_date_range(spark, workspace):
    payloads_df = make_payloads_df(spark, make_archive_payload("2025-01-08", 24))
    assert weather_store.load_or_build_weather(
        workspace, payloads_df, None, None
    ).isEmpty()
