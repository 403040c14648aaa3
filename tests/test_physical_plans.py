"""Tests for query plan properties that affect scalability, such as shuffles, scans and broadcasts."""

import re

import pytest

from spokecast.queries import (
    demand,
    evaluation,
    features,
    feeds,
    profiles,
    quality,
    weather,
)
from spokecast.sources.station_feeds import parse_station_feed
from spokecast.sources.tables import read_table


def parsed_feed(spark, data_dir):
    return parse_station_feed(read_table(spark, data_dir, "station_feeds"))


@pytest.fixture(scope="module")
def large_cluster(spark):
    """Return a session with automatic broadcast joins disabled, to simulate planning for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.fixture
def plan(large_cluster, small_dir, capsys):
    def explain(query, mode="simple"):
        query(large_cluster, small_dir).explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        demand.district_daily_demand,
        demand.station_day_stats,
        quality.snapshot_cadence,
        weather.recent_vs_forecast,
        profiles.feature_correlation,
        evaluation.district_map_layer,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(plan, query):
    assert not re.search(
        "Python|InPandas|CartesianProduct|NestedLoop|SinglePartition", plan(query)
    )


@pytest.mark.parametrize(
    "query",
    [
        parsed_feed,
        weather.tomorrow_weather,
        features.demand_history_features,
        profiles.lag_autocorrelation,
        profiles.month_pivot,
    ],
)
def test_plan_has_single_shuffle(plan, query):
    assert plan(query).count("Exchange") == 1


def test_station_daily_demand_shuffles_once_to_deduplicate_and_once_for_window_and_sum(
    plan,
):
    assert plan(demand.station_daily_demand).count("Exchange") == 2


@pytest.mark.parametrize(
    "query",
    [
        demand.district_daily_demand,
        demand.city_daily_demand,
        demand.snapshot_drops,
        quality.snapshot_gaps,
    ],
)
def test_query_is_lazy_and_scans_snapshots_once(large_cluster, small_dir, query):
    get_job_ids = large_cluster.sparkContext.statusTracker().getJobIdsForGroup
    job_ids_before = set(get_job_ids())
    df = query(large_cluster, small_dir)
    assert set(get_job_ids()) <= job_ids_before
    df.collect()
    executed_plan = df._jdf.queryExecution().executedPlan().executedPlan().toString()
    assert len(re.findall("FileScan.*station_snapshots", executed_plan)) == 1


def test_snapshot_scan_uses_predicate_pushdown_and_column_pruning(plan):
    (scan,) = re.findall("FileScan.*", plan(demand.station_daily_demand))
    assert "In(tag, [brimrad,quillbike])" in scan
    assert not re.search("extra|source_file|free", scan)


@pytest.mark.parametrize("query", [parsed_feed, feeds.feed_poll_outcomes])
def test_json_body_is_parsed_once(plan, query):
    assert plan(query, "formatted").count("from_json") == 1


def test_filter_on_rolling_statistics_keeps_constraint_propagation_bounded(
    large_cluster, small_dir
):
    optimised_plan = (
        features.modelling_rows(large_cluster, small_dir)
        ._jdf.queryExecution()
        .optimizedPlan()
    )
    assert optimised_plan.constraints().size() < 500


def test_only_calendar_is_explicitly_broadcast(plan):
    assert plan(features.modelling_rows).count("BroadcastExchange") == 1
    assert "BroadcastExchange" not in plan(demand.district_daily_demand)
