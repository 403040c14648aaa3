"""Tests for calendar features, outage masking, demand history, correlations and modelling row selection."""

import random
from dataclasses import replace
from datetime import date, timedelta

import pytest
from dateutil.easter import easter

from spokecast import DEFAULTS, Holidays
from spokecast.functions.calendar import easter_sunday
from spokecast.operators import features, modelling, profiles
from spokecast.operators.keyed import index_distinct_values
from spokecast.schemas import MODEL_INPUT_COLUMNS, TARGET_COLUMN
from tests.builders import (
    day,
    make_district_day,
    make_demand_series,
    table,
    values,
    make_weather_day,
)


def demand(spark, *records):
    return table(spark, "district_demand", list(records))


def make_constant_weather_df(spark, num_days, start="2025-01-01"):
    return table(
        spark,
        "weather_days",
        [make_weather_day(day(start) + timedelta(index)) for index in range(num_days)],
    )


def make_calendar_df(spark, year, settings=DEFAULTS):
    return features.build_calendar(
        demand(spark, *make_demand_series([0] * 365, f"{year}-01-01")), settings
    )


def collect_holidays(spark, year, settings=DEFAULTS):
    return values(
        make_calendar_df(spark, year, settings).filter("is_holiday = 1"),
        "date_format(date, 'MM-dd')",
    )


def test_easter_sunday_matches_dateutil_for_gregorian_years(spark):
    easter_df = spark.range(1583, 4100).select(
        easter_sunday("CAST(id AS INT)").alias("sunday")
    )
    assert values(easter_df, "sunday") == [easter(year) for year in range(1583, 4100)]


def test_berlin_holidays(spark):
    expected_2025 = "01-01 03-08 04-18 04-21 05-01 05-08 05-29 06-09 10-03 12-25 12-26"
    assert " ".join(collect_holidays(spark, 2025)) == expected_2025
    assert (
        " ".join(collect_holidays(spark, 2008))
        == "01-01 03-21 03-24 05-01 05-12 10-03 12-25 12-26"
    )


def test_holidays_can_be_configured_as_explicit_dates(spark):
    settings = replace(DEFAULTS, holidays=Holidays(one_offs=(date(2025, 7, 14),)))
    assert collect_holidays(spark, 2025, settings) == ["07-14"]


def test_weekdays_seasons_and_daylight(spark):
    date_filter = (
        "date_format(date, 'MM-dd') IN ('02-28', '03-01', '06-22', '11-30', '12-22')"
    )
    calendar_df = make_calendar_df(spark, 2025).filter(date_filter)
    assert values(
        calendar_df, "month", "dow", "is_weekend", "season", "round(daylight_hours, 1)"
    ) == [
        (2, 4, 0, "winter", 10.5),
        (3, 5, 1, "spring", 10.6),
        (6, 6, 1, "summer", 16.6),
        (11, 6, 1, "autumn", 7.9),
        (12, 0, 0, "winter", 7.4),
    ]
    polar_df = make_calendar_df(spark, 2025, replace(DEFAULTS, latitude=78.0))
    assert values(polar_df, "min(daylight_hours)", "max(daylight_hours)") == [
        (0, pytest.approx(24))
    ]


def test_outage_masks_all_districts_of_affected_city_only(spark):
    demand_df = demand(
        spark,
        *make_demand_series([4, 100, 110, 120, 130]),
        make_district_day("2025-01-01", 6, district="East"),
        *make_demand_series([0, 0, 50], city_id=2),
    )
    masked_df = features.mask_outages(demand_df, features.flag_outage_days(demand_df))
    assert (
        values(
            masked_df.filter("rentals IS NULL"), "city_id", "day(date)", "city_total"
        )
        == [(1, 1, 10)] * 2
    )
    summary_df = features.outage_summary(features.flag_outage_days(demand_df))
    assert values(summary_df, "city_id", "threshold", "masked_dates") == [
        (1, pytest.approx(17.2), 1),
        (2, 0, 0),
    ]


def test_total_equal_to_quantile_threshold_is_not_an_outage(spark):
    outages_df = features.flag_outage_days(
        demand(spark, *make_demand_series([0] * 7 + [1] + [10**6] * 343))
    )
    assert values(features.outage_summary(outages_df), "threshold", "masked_dates") == [
        (1, 7)
    ]


def test_rolling_statistics_require_complete_window(spark):
    records = make_demand_series([1, 2, 3, 4, 5, 6])
    records[4]["active_stations"] = 0
    history_df = features.with_demand_history(demand(spark, *records))
    assert values(history_df, "day(date)", "roll_3d_mean", "roll_3d_std") == [
        (1, None, None),
        (2, None, None),
        (3, None, None),
        (4, 2, 1),
        (5, 3, 1),
        (6, None, None),
    ]


def test_rolling_std_is_exact_for_large_and_constant_values(spark):
    large_series = make_demand_series([10**9 + 1, 10**9 + 2, 10**9 + 3, 0])
    constant_series = make_demand_series([1] * 4, district="East", active_stations=10)
    history_df = features.with_demand_history(
        demand(spark, *large_series, *constant_series)
    ).filter("day(date) = 4")
    assert values(history_df, "roll_3d_std") == [0, 1]


def test_lag_and_lead_use_row_offsets_across_date_gaps(spark):
    demand_df = demand(
        spark, *make_demand_series([1, 2]), make_district_day("2025-01-05", 3)
    )
    history_df = features.with_demand_history(demand_df)
    actual = values(history_df, "day(date)", "lag_1d", "rentals_tomorrow")
    assert actual == [(1, None, 2), (2, 1, 3), (5, 2, None)]


def test_features_do_not_leak_same_day_or_future_demand(spark):
    rentals = random.Random(3).choices(range(50, 90), k=30)
    rentals[:2] = [0, 0]
    weather_df = make_constant_weather_df(spark, 31)

    def collect_day_20_inputs(rental_counts):
        features_df = features.build_features(
            demand(spark, *make_demand_series(rental_counts)), weather_df
        )
        return values(features_df.filter("day(date) = 20"), *MODEL_INPUT_COLUMNS)

    expected = collect_day_20_inputs(rentals)
    assert None not in expected[0]
    assert collect_day_20_inputs(rentals[:19] + [999] * 11) == expected


def test_modelling_rows_allow_masked_days_but_require_history_and_target(spark):
    rentals = [50] * 24
    rentals[18] = 0
    demand_df = demand(
        spark,
        *make_demand_series(rentals, "2025-12-16"),
        *make_demand_series(rentals, "2025-12-16", district="Farnwick"),
    )
    features_df = features.build_features(
        demand_df, make_constant_weather_df(spark, 25, "2025-12-16")
    )
    assert values(
        modelling.select_modelling_rows(features_df), "district", "date", "split"
    ) == [
        ("West", day("2025-12-30"), "train"),
        ("West", day("2025-12-31"), "train"),
        ("West", day("2026-01-01"), "test"),
        ("West", day("2026-01-03"), "test"),
    ]
    summary_df = modelling.matrix_summary(features_df)
    assert values(
        summary_df, "split", "total_rows", "complete_rows", "kept_rows", "districts"
    ) == [
        ("test", 16, 4, 2, 1),
        ("train", 32, 4, 2, 1),
    ]


def test_serving_rows_use_latest_date_per_city(spark):
    demand_df = demand(
        spark,
        *make_demand_series([5] * 20),
        *make_demand_series([5] * 19, district="Closed"),
        make_district_day("2025-01-20", 5, district="New"),
        *make_demand_series([5] * 19, city_id=2),
        make_district_day("2025-01-20", 5, city_id=2, district="Moorlitz"),
    )
    serving_df = modelling.select_serving_rows(
        features.build_latest_features(demand_df, make_constant_weather_df(spark, 21))
    )
    assert values(serving_df, "city_id", "district", "ready") == [
        (1, "New", False),
        (1, "West", True),
    ]


def test_as_of_features_skip_outage_days_and_otherwise_match_feature_matrix(spark):
    rentals = [*range(10, 30), 0, 0, 99]
    demand_df = demand(
        spark,
        *make_demand_series(rentals),
        *make_demand_series([0, 0], district="Closed"),
    )
    weather_df = make_constant_weather_df(spark, 40)

    def collect_as_of(as_of_date, *columns):
        return values(
            features.build_features_as_of(demand_df, weather_df, day(as_of_date)),
            *columns,
        )

    expected_df = features.build_features(demand_df, weather_df).filter(
        "day(date) = 20"
    )
    assert collect_as_of("2025-01-20", *MODEL_INPUT_COLUMNS) == values(
        expected_df, *MODEL_INPUT_COLUMNS
    )
    history_columns = ("district", "day(history_until)", "lag_1d", "lag_2d")
    assert collect_as_of("2025-01-23", *history_columns) == [("West", 20, 29, 28)]
    assert collect_as_of("2025-01-26", *history_columns) == [("West", 23, 99, 29)]


def test_distinct_values_are_indexed_in_code_point_order_across_range_partitions(spark):
    no_coalesce_session = spark.newSession()
    no_coalesce_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    prefix_expr = "elt(int(id % 4) + 1, 'a', 'Z', '～', '😀')"
    names_df = no_coalesce_session.range(3000).selectExpr(
        f"concat({prefix_expr}, id % 1000) AS name"
    )
    indexed_names = values(
        index_distinct_values(names_df, "name", "number"), "number", "name"
    )
    assert indexed_names == list(enumerate(sorted(set(values(names_df, "name")))))


def test_encoding_does_not_shuffle_rows_by_district(spark, capsys):
    key_exprs = (
        "id AS city_id",
        "IF(id % 2 = 0, 'East', 'West') AS district",
        "DATE'2025-01-01' AS date",
        "'train' AS split",
    )
    numeric_exprs = (
        f"1D AS {name}" for name in (*MODEL_INPUT_COLUMNS[1:], TARGET_COLUMN)
    )
    df = spark.range(10).selectExpr(*key_exprs, *numeric_exprs)
    # An RDD-backed DataFrame has no size statistics, so Spark plans it as a large table.
    encoded_df = modelling.encode_features(spark.createDataFrame(df.rdd, df.schema))
    encoded_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert (
        values(encoded_df, "district", "district_index")
        == [("East", 0)] * 5 + [("West", 1)] * 5
    )


def test_correlation_drops_nulls_per_measure_and_is_null_for_constants(spark):
    weather_records = [
        make_weather_day(
            f"2025-01-0{day_of_month}",
            0.1,
            rain=-2.0 * day_of_month,
            snowfall=snow,
            cloud_cover=None,
        )
        for day_of_month, snow in zip((1, 2, 3, 4), (1.0, None, 3.0, None))
    ]
    demand_df = demand(spark, *make_demand_series([1, 2, 3, 4]))
    correlation_df = profiles.weather_correlation(
        demand_df, table(spark, "weather_days", weather_records)
    )
    by_measure = {row.measure: (row.pairs, row.r) for row in correlation_df.collect()}
    assert by_measure["rain"] == (4, pytest.approx(-1))
    assert by_measure["snowfall"] == (2, pytest.approx(1))
    assert by_measure["temperature_2m"] == (4, None)
    assert by_measure["cloud_cover"] == (0, None)


def test_short_series_yield_one_row_per_lag_and_per_feature(spark):
    demand_df = demand(spark, *make_demand_series([1, 5, 1, 5]))
    autocorrelations = values(
        profiles.lag_autocorrelation(demand_df), "lag_rows", "pairs", "round(r, 9)"
    )
    assert autocorrelations == [
        (1, 3, -1),
        (2, 2, 1),
        (3, 1, None),
        *((lag, 0, None) for lag in range(4, 22)),
    ]
    preview_df = profiles.feature_preview(demand_df, make_constant_weather_df(spark, 0))
    assert (
        values(profiles.feature_correlation(preview_df), "pairs", "r")
        == [(0, None)] * 22
    )


def test_most_observed_district_ranks_by_day_count_not_rentals(spark):
    tied_records = [
        *make_demand_series([1, 1], district="b"),
        *make_demand_series([1, 1], district="Z"),
    ]
    demand_df = demand(spark, *make_demand_series([900], district="A"), *tied_records)
    assert values(profiles.most_observed_district(demand_df), "district", "days") == [
        ("Z", 2)
    ]
