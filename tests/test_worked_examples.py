"""Tests that check profiles, reports and model inputs against hand-calculated values."""

import pytest

from spokecast.operators import (
    demand,
    evaluation,
    features,
    modelling,
    profiles,
    weather,
)
from spokecast.operators.preview import ordered_preview
from spokecast.plans.demand import run_demand_job
from spokecast.plans.reports import union_reports
from spokecast.schemas import NUMERIC_INPUT_COLUMNS
from tests.builders import (
    day,
    make_district_day,
    forecast,
    make_demand_series,
    make_snapshot,
    table,
    values,
    make_weather_day,
    make_weather_payload,
    make_zones_df,
)


@pytest.fixture
def rentals(spark):
    """Return district demand for two Mondays in January 2025, a Tuesday in January 2026 and a Saturday in March."""
    rentals_by_date = {
        "2025-01-06": 2,
        "2025-01-13": 4,
        "2026-01-06": 9,
        "2025-03-01": 7,
    }
    rows = [make_district_day(date, count) for date, count in rentals_by_date.items()]
    return table(
        spark,
        "district_demand",
        [*rows, make_district_day("2025-01-06", 10, district="East")],
    )


def test_weekday_and_month_profiles_average_only_days_with_data(rentals):
    west_df = rentals.filter("district = 'West'")
    weekdays = values(
        profiles.weekday_profile(west_df), "dow", "dow_name", "days", "mean_rentals"
    )
    assert weekdays == [
        (0, "Monday", 2, 3),
        (1, "Tuesday", 1, 9),
        (5, "Saturday", 1, 7),
    ]
    months = values(
        profiles.month_profile(west_df), "month", "month_name", "days", "mean_rentals"
    )
    assert months == [(1, "Jan", 3, 5), (3, "Mar", 1, 7)]
    pivot_rows = values(
        profiles.month_pivot(rentals), "district", "mean_jan", "mean_feb", "mean_mar"
    )
    assert pivot_rows == [("East", 10, None, None), ("West", 5, None, 7)]


def test_city_totals_are_inner_joined_to_weather_on_date(spark, rentals):
    weather_df = table(
        spark,
        "weather_days",
        [make_weather_day("2025-01-06", 3.0), make_weather_day("2025-01-07", 4.0)],
    )
    joined_df = profiles.city_weather_demand(rentals, weather_df)
    assert values(joined_df, "date", "total_rentals", "rain") == [
        (day("2025-01-06"), 12, 3)
    ]


def test_weekend_temperature_interaction_is_zero_on_weekdays_and_null_without_weather(
    spark, rentals
):
    weather_df = table(
        spark,
        "weather_days",
        [make_weather_day("2025-01-06", -3.0), make_weather_day("2025-03-01", 8.0)],
    )
    features_df = features.build_features(rentals, weather_df).filter(
        "district = 'West'"
    )
    assert [
        value for _, value in values(features_df, "date", "apparent_temp_x_weekend")
    ] == [0, None, 8, None]


def test_recent_vs_forecast_returns_last_seven_days_and_latest_forecast(spark):
    stored_df = table(
        spark,
        "weather_days",
        [
            make_weather_day(f"2025-06-0{day_of_month}", day_of_month)
            for day_of_month in range(1, 10)
        ],
    )
    forecasts = [
        forecast(2, "2025-06-09 08:00", 20.0),
        forecast(1, "2025-06-09 09:00", 30.0),
    ]
    result_df = weather.recent_vs_forecast(
        stored_df, weather.tomorrow_weather(table(spark, "weather_payloads", forecasts))
    )
    expected = [
        *((day_of_month, "stored", day_of_month) for day_of_month in range(3, 10)),
        (10, "forecast", 30),
    ]
    assert values(result_df, "day(date)", "origin", "temperature_2m") == expected


def test_naive_baseline_predicts_seven_day_lag_on_test_split(spark):
    modelling_df = spark.sql("""SELECT 1L AS city_id, 2L AS active_stations, * FROM
        VALUES ('test', 1D, 2L, 2D), ('test', 5D, 10L, 2D), ('train', 9D, 18L, 0D)
        AS rows(split, relative_demand_tomorrow, rentals_tomorrow, lag_7d)""")
    metrics = values(
        evaluation.evaluate_naive_baseline(modelling_df), "n", *evaluation.ERROR_METRICS
    )
    assert metrics == [pytest.approx((2, 5**0.5, 2, -0.25, 20**0.5, 4))]


def test_feature_vector_is_district_index_then_numeric_columns_in_order(spark, rentals):
    input_exprs = (
        f"{position}D AS {name}"
        for position, name in enumerate(NUMERIC_INPUT_COLUMNS, 10)
    )
    base_exprs = (
        "city_id",
        "district",
        "date",
        "'train' AS split",
        "rentals / 2 AS relative_demand_tomorrow",
    )
    encoded_df = modelling.encode_features(
        rentals.filter("date = '2025-01-06'").selectExpr(*base_exprs, *input_exprs)
    )
    expected = [("East", [0, *range(10, 38)], 5), ("West", [1, *range(10, 38)], 1)]
    assert values(encoded_df, "district", "inputs", "label") == expected


def test_preview_head_and_tail_overlap_for_short_table(spark):
    demand_df = table(spark, "district_demand", make_demand_series([5, 7, 6]))
    preview_df = ordered_preview(
        demand_df, ["rentals"], ["rentals"], head=2, tail=2
    ).select("part", "position", "rentals")
    assert preview_df.collect() == [
        ("head", 1, 7),
        ("head", 2, 6),
        ("tail", 2, 6),
        ("tail", 3, 5),
    ]
    assert ordered_preview(demand_df.filter("false"), ["rentals"]).collect() == []


def test_system_totals_and_reports_over_three_days(spark, workspace):
    """One station has 1, 2 and 3 rentals from Monday to Wednesday; another system's station outside the city has 4."""
    rows = [
        make_snapshot(f"2025-01-0{5 + n} {hour}:00", bikes)
        for n in (1, 2, 3)
        for hour, bikes in ((10, n), (11, 0))
    ]
    outside_station = {"tag": "brimrad", "nuid": "far", "latitude": 40.0}
    rows += [
        make_snapshot("2025-01-06 10:00", 44, **outside_station),
        make_snapshot("2025-01-06 11:00", 40, **outside_station),
    ]
    snapshots_df = table(spark, "station_snapshots", rows)
    totals_df = demand.system_daily_demand(demand.station_daily_demand(snapshots_df))
    expected_totals = [
        ("brimrad", "2025-01-06", 4),
        *(("quillbike", f"2025-01-0{5 + n}", n) for n in (1, 2, 3)),
    ]
    assert values(totals_df, "tag", "string(date)", "rentals") == expected_totals

    rising_temp_payloads = [
        make_weather_payload(
            n, "archive", "2025-02-01", f"2025-01-0{4 + n} 23:00", 24, n, city_id=0
        )
        for n in (1, 2, 3)
    ]
    run_demand_job(
        workspace,
        snapshots_df,
        make_zones_df(spark),
        table(spark, "weather_payloads", rising_temp_payloads),
        with_reports=True,
    )
    points = values(union_reports(workspace), "report", "series", "x", "round(y, 9)")

    def get_report_points(name):
        return [point[1:] for point in points if point[0] == name]

    assert get_report_points("system_daily_demand") == expected_totals
    assert get_report_points("district_rentals") == [
        ("West", date, count) for _, date, count in expected_totals[1:]
    ]
    assert [
        station_count for *_, station_count in get_report_points("active_stations")
    ] == [1, 1, 1]
    assert get_report_points("weekday_profile") == [
        ("West", "Monday", 1),
        ("West", "Tuesday", 2),
        ("West", "Wednesday", 3),
    ]
    assert (get_report_points("month_profile"), get_report_points("month_pivot")) == (
        [("West", "1", 2)],
        [("West", "Jan", 2)],
    )
    assert get_report_points("bikes_histogram")[:3] == [
        ("brimrad", "30", 2),
        ("quillbike", "0", 3),
        ("quillbike", "1", 1),
    ]
    assert get_report_points("monthly_station_counts") == [
        ("brimrad", "2025-01-01", 1),
        ("quillbike", "2025-01-01", 1),
    ]
    assert ("precipitation", "2025-01-07", 48) in get_report_points("weather_overview")
    assert ("city", "temperature_2m", 1) in get_report_points("weather_correlation")
    assert ("West", "1", 1) in get_report_points("lag_autocorrelation")
