"""Tests for snapshot data quality checks, exact quantiles and approximate aggregates."""

import math
import random

import numpy as np
import pytest

from spokecast.operators import quality
from spokecast.operators.distributions import (
    describe_counts,
    describe_daily_series,
    exact_quantiles,
)
from spokecast.queries import demand as demand_queries
from spokecast.queries import demand_sql, feeds_sql, quality_sql, weather_sql
from spokecast.queries import quality as quality_queries
from spokecast.queries.feeds import live_batch_validation
from spokecast.queries.weather import forecast_batch_validation
from spokecast.sources.tables import create_df_from_records
from tests.builders import NAN, day, make_snapshot, table, values
from tests.compare import run_sql


def make_snapshots_df(spark, *bike_counts, **overrides):
    records = [
        make_snapshot("2025-01-31 23:30", count, **overrides) for count in bike_counts
    ]
    return table(spark, "station_snapshots", records)


def assert_quantile_within_tolerance(estimate, sample, p):
    sorted_sample, count = sorted(sample), len(sample)
    rank_tolerance = 0.001 * count + 1
    min_rank = max(math.floor(p * count - rank_tolerance), 1)
    max_rank = min(math.ceil(p * count + rank_tolerance), count)
    assert sorted_sample[min_rank - 1] <= estimate <= sorted_sample[max_rank - 1]


def test_audit_counts_nan_as_missing_and_blank_strings_as_present(spark):
    audit_df = quality.quality_audit(
        make_snapshots_df(spark, -1, 0, 51, None, name=" ", free=NAN)
    )
    metrics_by_column = {name: metrics for name, *metrics in audit_df.collect()}
    assert metrics_by_column["bikes"] == [4, 1, 1, 1, 25]
    assert metrics_by_column["free"] == [4, 4, None, None, None]
    assert metrics_by_column["name"] == [4, 0, None, None, None]


def test_summaries_keep_their_shape_without_main_system_snapshots(spark):
    other_system_df = make_snapshots_df(spark, 1, tag="other")
    assert [
        tuple(row) for row in quality.dataset_summary(other_system_df).collect()
    ] == [(0, 0, None, None)]
    assert (
        values(
            quality.quality_audit(other_system_df),
            "total_rows",
            "missing",
            "zero_percent",
        )
        == [(0, 0, None)] * 11
    )
    stats_df = quality.gauge_stats(other_system_df)
    assert values(stats_df, *stats_df.columns) == [
        (name, 0, *[None] * 7) for name in ("bikes", "free")
    ]
    assert quality.snapshot_cadence(quality.snapshot_gaps(other_system_df)).isEmpty()
    assert quality.approx_monthly_station_counts(other_system_df).isEmpty()


def test_histogram_clamps_outliers_and_skips_nulls(spark):
    histogram_df = quality.bikes_histogram(make_snapshots_df(spark, -1, 0, 31, None))
    assert values(histogram_df, "bucket", "snapshots") == [(0, 2), (30, 1)]


def test_station_count_is_zero_for_null_ids_and_null_for_absent_system(spark):
    counts_df = quality.monthly_station_counts(make_snapshots_df(spark, 1, nuid=None))
    assert values(counts_df, *counts_df.columns) == [(day("2025-01-01"), 0, None)]


def test_file_summary_uses_most_frequent_tag_and_counts_rows_with_other_tags(spark):
    tags_by_file = {
        "tied": ["quillbike", "brimrad"],
        "foreign": ["other", "other", "brimrad"],
    }
    records = [
        make_snapshot("2025-01-10", 1, tag=tag, source_file=name)
        for name in tags_by_file
        for tag in tags_by_file[name]
    ]
    summary_df = quality.file_summary(table(spark, "station_snapshots", records))
    assert values(summary_df, "source_file", "tag", "snapshots", "stations") == [
        ("tied", "brimrad", 2, 1)
    ]


def test_gaps_ignore_duplicates_and_dst_transitions(spark):
    timestamps = [
        "2025-03-09 01:30",
        "2025-03-09 02:30",
        "2025-03-09 02:30",
        "2025-03-30 02:30:00.000006",
    ]
    gaps_df = quality.snapshot_gaps(
        table(
            spark,
            "station_snapshots",
            [make_snapshot(timestamp, None) for timestamp in timestamps],
        )
    )
    assert values(gaps_df, "gap_minutes") == pytest.approx(
        [60, 21 * 1440 + 1e-7], abs=1e-10
    )


def test_exact_quantiles_match_numpy_on_edge_case_groups(spark):
    rng = random.Random(7)
    groups = {
        "single": [4.5],
        "wide": [rng.choice([-1, 1]) * rng.lognormvariate(0, 6) for _ in range(3000)],
        "one bucket": [57 + rng.random() * 1e-6 for _ in range(1000)],
        "ties": [0.0] * 700 + [60.0] * 700 + [None],
    }
    records = [{"name": name, "x": x} for name in groups for x in groups[name]]
    probabilities = {"low": 0.0, "p02": 0.02, "median": 0.5, "p99": 0.99, "high": 1.0}
    quantiles_df = exact_quantiles(
        create_df_from_records(spark, records, "name string, x double"),
        ["name"],
        "x",
        probabilities,
    )
    assert values(quantiles_df, "name") == sorted(groups)
    for name, count, *quantiles in quantiles_df.collect():
        sample = [x for x in groups[name] if x is not None]
        assert count == len(sample)
        assert quantiles == pytest.approx(
            np.quantile(sample, list(probabilities.values())), rel=1e-12
        )


@pytest.mark.parametrize("describe", [describe_counts, describe_daily_series])
def test_describe_handles_small_constant_and_empty_groups(spark, describe):
    groups = {
        "constant": [0.1] * 7,
        "empty": [None],
        "mixed": [1, 2, 2, 7, None],
        "single": [3],
    }
    records = [{"name": name, "x": x} for name in groups for x in groups[name]]
    stats_df = describe(
        create_df_from_records(spark, records, "name string, x double"), ["name"], "x"
    )
    assert values(stats_df, "name", "n", "std", "p25", "p75") == [
        ("constant", 7, 0, 0.1, 0.1),
        ("empty", 0, None, None, None),
        ("mixed", 4, pytest.approx(np.std([1, 2, 2, 7], ddof=1)), 1.75, 3.25),
        ("single", 1, None, 3, 3),
    ]


def test_approx_snapshot_cadence_is_within_rank_tolerance(spark, medium_dir):
    gaps_pdf = run_sql(quality_sql.SNAPSHOT_GAPS, medium_dir).to_pandas()
    months = gaps_pdf.timestamp.dt.to_period("M").dt.start_time.dt.date
    gaps_by_group = dict(list(gaps_pdf.groupby(["tag", months]).gap_minutes))
    actual = quality_queries.approx_snapshot_cadence(spark, medium_dir).collect()
    assert len(actual) == len(gaps_by_group)
    for tag, month, count, *estimates, max_gap in actual:
        assert (count, max_gap) == (
            len(gaps_by_group[tag, month]),
            pytest.approx(max(gaps_by_group[tag, month])),
        )
        for estimate, p in zip(estimates, (0.5, 0.95, 0.99)):
            assert_quantile_within_tolerance(estimate, gaps_by_group[tag, month], p)


def test_approx_station_day_quantiles_are_within_rank_tolerance(spark, medium_dir):
    daily_demand_pdf = run_sql(demand_sql.STATION_DAILY_DEMAND, medium_dir).to_pandas()
    rentals_by_tag = dict(list(daily_demand_pdf.groupby("tag").rentals))
    actual = demand_queries.approx_station_day_quantiles(spark, medium_dir).collect()
    assert len(actual) == len(rentals_by_tag)
    for tag, count, *estimates, maximum in actual:
        assert (count, maximum) == (len(rentals_by_tag[tag]), max(rentals_by_tag[tag]))
        for estimate, p in zip(estimates, (0.25, 0.5, 0.75, 0.99)):
            assert_quantile_within_tolerance(estimate, rentals_by_tag[tag], p)


def test_approx_station_counts_are_within_tolerance_for_all_grouping_sets(
    spark, medium_dir
):
    sql = f"""SELECT coalesce(tag, 'all'), coalesce(month, 'all'), count(*), count(DISTINCT nuid)
              FROM (SELECT *, strftime(timestamp, '%Y-%m') AS month FROM ({quality_sql.MAIN_SNAPSHOTS}))
              GROUP BY CUBE (tag, month)"""
    expected = sorted(
        tuple(row.values()) for row in run_sql(sql, medium_dir).to_pylist()
    )
    counts_df = quality_queries.approx_station_counts(spark, medium_dir)
    assert values(counts_df, *counts_df.columns) == [
        (*exact_fields, pytest.approx(stations, rel=0.05, abs=2))
        for *exact_fields, stations in expected
    ]


def test_batch_comparison_reports_mismatches_without_raising(spark):
    history_df = create_df_from_records(
        spark, [{"bikes": 3, "free": NAN}, {"bikes": -1}], "bikes int, free double"
    )
    live_df = create_df_from_records(
        spark, [{"bikes": "7"}, {"bikes": "many"}], "bikes string, colour string"
    )
    comparison_df = quality.compare_batches(history_df, live_df, ["bikes", "free"])
    assert values(comparison_df, *comparison_df.columns) == [
        ("bikes", True, True, "int", "string", False, -1, 3, 7, 7),
        ("colour", False, True, None, "string", False, None, None, None, None),
        ("free", True, False, "double", None, False, None, None, None, None),
    ]


@pytest.mark.parametrize(
    "query, column, history, batch",
    [
        (
            live_batch_validation,
            "bikes",
            "FROM station_snapshots",
            feeds_sql.FEED_SNAPSHOTS,
        ),
        (
            forecast_batch_validation,
            "rain",
            weather_sql.STORED_WEATHER,
            weather_sql.LATEST_FORECASTS,
        ),
    ],
    ids=["stations", "forecasts"],
)
def test_new_batches_match_historical_schema(
    spark, medium_dir, query, column, history, batch
):
    results_by_column = {
        row.column_name: row for row in query(spark, medium_dir).collect()
    }
    assert all(row.same_type for row in results_by_column.values())
    reference_series = [
        run_sql(sql, medium_dir).to_pandas()[column] for sql in (history, batch)
    ]
    assert results_by_column[column][-4:] == pytest.approx(
        [bound for series in reference_series for bound in (series.min(), series.max())]
    )
