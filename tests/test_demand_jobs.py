"""Tests for rebuilding and refreshing the demand tables and for the daily pipeline cycle."""

import logging
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spokecast import DEFAULTS
from spokecast.forecasting.boosting import BoostingParams
from spokecast.operators.demand import district_daily_demand, station_daily_demand
from spokecast.operators.zoning import station_districts
from spokecast.plans.daily_cycle import DailyCycle
from spokecast.plans.demand import run_demand_job
from spokecast.plans.reports import CHARTS, union_reports
from spokecast.queries import demand_sql
from spokecast.sources.district_maps import read_home_zones
from spokecast.sources.tables import read_home_weather, read_table
from tests.builders import (
    day,
    make_dirty_snapshots,
    feed,
    make_snapshot,
    make_station_entry,
    make_station_feed_json,
    table,
    values,
    make_weather_payload,
    make_zones_df,
)
from tests.compare import assert_same_rows, run_sql
from tests.stops import stop_at

INITIAL_SNAPSHOTS = [
    make_snapshot("2025-01-10 08:00", 9),
    make_snapshot("2025-01-10 12:00", 8),
    make_snapshot("2025-01-11 08:00", 8),
    make_snapshot("2025-02-10 08:00", 5, nuid="mover"),
    make_snapshot("2025-02-10 09:00", 3, nuid="mover"),
    make_snapshot("2025-03-10 08:00", 5, nuid="leaver"),
]
LATE_SNAPSHOTS = [
    make_snapshot("2025-01-10 10:00", 2),
    make_snapshot("2025-01-11 08:00", 8),
    make_snapshot("2025-04-10 08:00", 1, nuid="mover", name="Abbey", longitude=1.5),
    make_snapshot("2025-04-10 08:00", 1, nuid="leaver", name="Abbey", longitude=9.0),
]
EXPECTED_REFRESH_ROWS = [
    (day("2025-01-10"), "West", 7, "changed"),
    (day("2025-01-11"), "West", 0, "same"),
    (day("2025-02-10"), "East", 2, "new"),
    (day("2025-04-10"), "East", 0, "new"),
]


def assert_matches_full_rebuild(spark, workspace, snapshots_df):
    station_days_df = station_daily_demand(snapshots_df)
    assert_same_rows(workspace.station_days.read(), station_days_df)
    expected_df = district_daily_demand(
        station_days_df, station_districts(snapshots_df, make_zones_df(spark))
    )
    assert_same_rows(workspace.district_demand.read().drop("city_id"), expected_df)


def test_demand_job_writes_reports_and_can_be_rerun_after_failure(
    spark, workspace, caplog
):
    caplog.set_level(logging.INFO, "spokecast")
    snapshots_df = table(spark, "station_snapshots", INITIAL_SNAPSHOTS + LATE_SNAPSHOTS)
    archive_payload = make_weather_payload(
        1, "archive", "2025-05-01", "2025-01-01", 24 * 120, city_id=0
    )
    inputs = (
        snapshots_df,
        make_zones_df(spark),
        table(spark, "weather_payloads", [archive_payload]),
    )
    with stop_at("stations"):
        run_demand_job(workspace, *inputs)
    run_demand_job(workspace, *inputs, with_reports=True)
    assert_matches_full_rebuild(spark, workspace, snapshots_df)
    assert set(values(union_reports(workspace), "report")) == set(CHARTS)
    assert (
        "Loaded 10 snapshots of 3 stations, from 2025-01-10 to 2025-04-10"
        in caplog.text
    )
    assert "2 of 3 stations lie in a district" in caplog.text
    assert "Reusing the daily weather" in caplog.text


def test_daily_cycle_resumes_from_failed_stage_and_catches_up(
    spark, medium_dir, workspace, caplog
):
    def make_cycle():
        source_dfs = (
            read_table(spark, medium_dir, name)
            for name in ("station_snapshots", "station_feeds")
        )
        city_dfs = (
            read_home_zones(spark, medium_dir),
            read_home_weather(spark, medium_dir),
        )
        return DailyCycle(
            workspace, *source_dfs, *city_dfs, BoostingParams(max_trees=2)
        )

    def run_and_list_stages(run_date):
        caplog.clear()
        make_cycle().run_day(day(run_date))
        started_stages = (
            record.args for record in caplog.records if "running the" in record.msg
        )
        return sorted((date.day, stage) for date, stage in started_stages)

    caplog.set_level(logging.INFO, "spokecast")
    with stop_at("features"):
        make_cycle().run_day(day("2026-04-29"))
    assert values(workspace.district_demand.read(), "max(date)") == [day("2026-04-29")]
    assert values(workspace.weather.read(), "max(date)") == [day("2026-04-30")]

    full_day_stages = [
        (6, stage) for stage in ("demand", "features", "poll", "publish", "weather")
    ]
    assert run_and_list_stages("2026-05-06") == [
        *full_day_stages,
        (29, "features"),
        (29, "publish"),
    ]
    assert run_and_list_stages("2026-05-06") == []

    expected_demand = run_sql(demand_sql.DEMAND_WITH_LIVE_FEEDS, medium_dir)
    assert_same_rows(workspace.district_demand.read().drop("city_id"), expected_demand)
    published_df = make_cycle().published()
    assert (
        values(published_df, "forecast_date")
        == [day("2026-04-30")] * 9 + [day("2026-05-07")] * 9
    )
    assert (
        values(published_df, "ready AND pred_abs = pred_rel * active_stations")
        == [True] * 18
    )
    # Data for 1 May covers only the first few hours, and from 29 April most stations have one snapshot per day.
    freshness_df = published_df.groupBy("date", "stale").agg(
        F.max("history_until").alias("until")
    )
    assert values(freshness_df, "day(until)", "day(date)", "stale") == [
        (28, 29, False),
        (30, 6, True),
    ]
    batch_demand_pdf = run_sql(demand_sql.DISTRICT_DAILY_DEMAND, medium_dir).to_pandas()
    modelled_pdf = batch_demand_pdf[
        ~batch_demand_pdf.district.isin(DEFAULTS.low_demand_districts)
    ]
    actual_rentals = modelled_pdf[modelled_pdf.date == day("2026-04-30")].rentals.sum()
    (predicted_rentals,) = values(published_df.where("NOT stale"), "sum(pred_abs)")
    assert predicted_rentals == pytest.approx(actual_rentals, rel=0.25)


def test_daily_cycle_ingests_late_arriving_poll(spark, small_dir, workspace):
    def run_cycle(run_date, *payloads):
        source_dfs = (
            read_table(spark, small_dir, "station_snapshots"),
            table(spark, "station_feeds", list(payloads)),
        )
        city_dfs = (
            read_home_zones(spark, small_dir),
            read_home_weather(spark, small_dir),
        )
        DailyCycle(
            workspace, *source_dfs, *city_dfs, BoostingParams(max_trees=1)
        ).run_day(day(run_date))
        return workspace.features.read().inputFiles()

    on_time_poll = feed(
        7, "2026-04-28 10:00", make_station_feed_json(make_station_entry("punctual"))
    )
    late_poll = feed(
        3, "2026-04-29 10:00", make_station_feed_json(make_station_entry("belated"))
    )
    feature_files = run_cycle("2026-04-29", on_time_poll)
    assert run_cycle("2026-04-30", on_time_poll, late_poll) == feature_files
    polled_df = workspace.station_days.read().where("nuid IN ('punctual', 'belated')")
    assert values(polled_df, "day(date)", "nuid") == [(28, "punctual"), (29, "belated")]


def test_daily_cycle_loads_history_for_reopened_district(spark, small_dir, workspace):
    today = day("2026-04-29")

    def make_station_snapshots(nuid, longitude, rentals_by_days_ago):
        return [
            make_snapshot(
                f"{today - timedelta(days_ago)} {hour}:00",
                bikes,
                nuid=nuid,
                longitude=longitude,
            )
            for days_ago, rentals in rentals_by_days_ago.items()
            for hour, bikes in ((10, rentals), (11, 0), (12, 0))
        ]

    steady_rows = [
        row
        for nuid in "abc"
        for row in make_station_snapshots(nuid, 0.5, dict.fromkeys(range(220), 1))
    ]
    reopened_rows = make_station_snapshots(
        "d",
        1.5,
        {0: 9, 1: 8}
        | dict.fromkeys(range(80, 86), 5)
        | dict.fromkeys(range(200, 220), 2),
    )
    source_dfs = (
        table(spark, "station_snapshots", steady_rows + reopened_rows),
        table(spark, "station_feeds", []),
    )
    with stop_at("daily_features", after_commit=True):
        DailyCycle(
            workspace,
            *source_dfs,
            make_zones_df(spark),
            read_home_weather(spark, small_dir),
        ).run_day(today)
    features = values(
        workspace.table("daily_features").read(),
        "district",
        "lag_1d",
        "lag_7d",
        "roll_14d_mean",
    )
    assert features == [
        ("East", 8, 5, pytest.approx((8 + 6 * 5 + 7 * 2) / 14)),
        ("West", 1, 1, 1),
    ]
