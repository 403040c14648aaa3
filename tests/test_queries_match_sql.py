"""Tests that every query with an exact result returns the same rows as its reference SQL."""

import pytest

from spokecast.queries import (
    demand,
    demand_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    feeds,
    feeds_sql,
    monitoring,
    monitoring_sql,
    profiles,
    profiles_sql,
    quality,
    quality_sql,
    streams,
    weather,
    weather_sql,
)
from tests.awkward_data import write_edge_case_tables
from tests.compare import assert_same_rows, run_sql

EQUIVALENT_SQL = {
    demand.snapshot_drops: demand_sql.SNAPSHOT_DROPS,
    demand.station_daily_demand: demand_sql.STATION_DAILY_DEMAND,
    demand.system_daily_demand: demand_sql.SYSTEM_DAILY_DEMAND,
    demand.district_daily_demand: demand_sql.DISTRICT_DAILY_DEMAND,
    demand.city_daily_demand: demand_sql.CITY_DAILY_DEMAND,
    demand.city_demand_stats: demand_sql.CITY_DEMAND_STATS,
    demand.suspicious_station_days: demand_sql.SUSPICIOUS_STATION_DAYS,
    demand.station_day_stats: demand_sql.STATION_DAY_STATS,
    demand.station_districts: demand_sql.STATION_DISTRICTS,
    demand.district_coverage: demand_sql.DISTRICT_COVERAGE,
    demand.demand_etl: demand_sql.DISTRICT_DAILY_DEMAND,
    demand.demand_with_live_feeds: demand_sql.DEMAND_WITH_LIVE_FEEDS,
    demand.incremental_demand_refresh: demand_sql.DEMAND_CHANGES,
    demand.district_demand_deltas: demand_sql.DEMAND_DELTAS,
    demand.station_months: demand_sql.STATION_MONTHS,
    streams.stream_station_demand: demand_sql.STATION_DAILY_DEMAND,
    streams.stream_district_demand: demand_sql.DISTRICT_DAILY_DEMAND,
    streams.stream_feed_demand: demand_sql.DEMAND_WITH_HOURLY_FEEDS,
    profiles.ordered_preview: profiles_sql.FIRST_AND_LAST_DISTRICT_DAYS,
    quality.dataset_summary: quality_sql.DATASET_SUMMARY,
    quality.file_summary: quality_sql.FILE_SUMMARY,
    quality.snapshot_quality_audit: quality_sql.SNAPSHOT_QUALITY_AUDIT,
    quality.gauge_stats: quality_sql.NUMERIC_COLUMN_STATS,
    quality.bikes_histogram: quality_sql.BIKES_HISTOGRAM,
    quality.snapshot_gaps: quality_sql.SNAPSHOT_GAPS,
    quality.snapshot_cadence: quality_sql.SNAPSHOT_CADENCE,
    quality.monthly_station_counts: quality_sql.MONTHLY_STATION_COUNTS,
    streams.stream_quality_counts: quality_sql.DAILY_QUALITY_COUNTS,
    feeds.parse_station_feed: feeds_sql.FEED_SNAPSHOTS,
    feeds.feed_poll_outcomes: feeds_sql.FEED_POLL_OUTCOMES,
    feeds.daily_live_ingest: feeds_sql.DAILY_LIVE_SNAPSHOTS,
    streams.stream_feed_ingest: feeds_sql.FEED_SNAPSHOTS,
    weather.expand_hourly_weather: weather_sql.HOURLY_WEATHER,
    weather.weather_daily: weather_sql.WEATHER_DAILY,
    weather.rain_hour_features: weather_sql.RAIN_HOURS,
    weather.tomorrow_weather: weather_sql.TOMORROW_WEATHER,
    weather.recent_vs_forecast: weather_sql.RECENT_VS_FORECAST,
    weather.weather_features: weather_sql.WEATHER_FEATURES,
    weather.weather_cache_build: weather_sql.HOME_WEATHER,
    weather.weather_forecast_upsert: weather_sql.WEATHER_WITH_FORECASTS,
    weather.weather_observation_refresh: weather_sql.WEATHER_WITH_OBSERVATIONS,
    streams.stream_weather_upsert: weather_sql.WEATHER_WITH_FORECASTS,
    profiles.district_demand_stats: profiles_sql.DISTRICT_DEMAND_STATS,
    profiles.weekday_profile: profiles_sql.WEEKDAY_PROFILE,
    profiles.month_profile: profiles_sql.MONTH_PROFILE,
    profiles.month_pivot: profiles_sql.MONTH_PIVOT,
    profiles.most_observed_district: profiles_sql.MOST_OBSERVED_DISTRICT,
    profiles.lag_autocorrelation: profiles_sql.LAG_AUTOCORRELATION,
    profiles.city_weather_demand: profiles_sql.CITY_WEATHER_DEMAND,
    profiles.weather_correlation: profiles_sql.WEATHER_CORRELATION,
    profiles.feature_preview: profiles_sql.FEATURE_PREVIEW,
    profiles.feature_correlation: profiles_sql.FEATURE_CORRELATION,
    demand.etl_report_tables: profiles_sql.CHART_POINTS,
    features.outage_mask: features_sql.OUTAGE_MASK,
    features.calendar_features: features_sql.CALENDAR_FEATURES,
    features.demand_history_features: features_sql.DEMAND_HISTORY_FEATURES,
    features.feature_build: features_sql.FEATURE_MATRIX,
    features.snapshots_to_features: features_sql.HOME_FEATURE_MATRIX,
    features.modelling_rows: features_sql.MODELLING_ROWS,
    features.matrix_summary: features_sql.MATRIX_SUMMARY,
    features.encode_features: features_sql.ENCODED_FEATURES,
    features.serving_features: features_sql.SERVING_FEATURES,
    streams.stream_feature_refresh: features_sql.FEATURE_MATRIX,
    evaluation.naive_baseline: evaluation_sql.NAIVE_BASELINE,
    evaluation.forecast_series: evaluation_sql.FORECAST_SERIES,
    evaluation.district_scorecard: evaluation_sql.DISTRICT_SCORECARD,
    evaluation.headline_metrics: evaluation_sql.HEADLINE_METRICS,
    evaluation.compare_runs: evaluation_sql.RUN_COMPARISON,
    evaluation.read_district_maps: evaluation_sql.DISTRICT_OUTLINES,
    evaluation.district_map_layer: evaluation_sql.DISTRICT_MAP_LAYER,
    monitoring.feature_drift_report: monitoring_sql.FEATURE_DRIFT,
    monitoring.weather_forecast_errors: monitoring_sql.WEATHER_FORECAST_ERRORS,
}


@pytest.fixture(scope="module")
def awkward_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(spark, data_dir, seed=1)
    return str(data_dir)


@pytest.mark.parametrize("data", ["medium_dir", "awkward_dir"])
@pytest.mark.parametrize("query", EQUIVALENT_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, request, query, data):
    data_dir = request.getfixturevalue(data)
    expected = run_sql(EQUIVALENT_SQL[query], data_dir)
    assert expected.num_rows > 0
    assert_same_rows(query(spark, data_dir), expected)
