"""Stages that buffer rows must scale by task count, not task size, as the input grows."""

import re

import pytest

from spokecast import session
from spokecast.operators import demand
from spokecast.session import stored
from spokecast.sources.tables import create_df_from_records
from tests.builders import day, make_snapshot, table, values

TASKS_PER_FILE = 101


@pytest.fixture
def cluster(spark, monkeypatch):
    """Return a session that treats every file as large and has automatic broadcast joins disabled."""
    monkeypatch.setattr(session, "_FILE_BYTES_PER_TASK", 1)
    monkeypatch.setattr(
        session, "estimated_bytes", lambda spark, files: TASKS_PER_FILE * len(files)
    )
    return session.clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def snapshots(cluster):
    readings = [
        make_snapshot("2025-01-10 08:00", 9),
        make_snapshot("2025-01-10 09:00", 4),
    ]
    return stored(table(cluster, "station_snapshots", readings).coalesce(1))


@pytest.fixture
def stations(cluster):
    moved_station = {
        "nuid": "s1",
        "former_district": "East",
        "district": "West",
        "moved": True,
    }
    return create_df_from_records(
        cluster,
        [moved_station],
        "nuid string, former_district string, district string, moved boolean",
    )


def get_shuffle_partitions(df, operator_pattern):
    """Return the partition count of the shuffle feeding the earliest matching operator, or 0 if a scan feeds it."""
    upstream_plan = re.split(
        operator_pattern, df._jdf.queryExecution().executedPlan().toString()
    )[-1]
    return int(
        re.search(r"hashpartitioning\(.*?, (\d+)\)|FileScan", upstream_plan)[1] or 0
    )


def test_delta_aggregation_partitions_scale_with_input_size(snapshots, stations):
    station_days_df = stored(demand.station_daily_demand(snapshots).coalesce(1))
    deltas_df = demand.compute_district_deltas(
        station_days_df, station_days_df, stations, [day("2025-01-10")]
    )
    assert get_shuffle_partitions(deltas_df, r"partial_sum\(old") == TASKS_PER_FILE
    assert values(deltas_df, "district", "rentals", "active_stations") == [
        ("East", -5, -1),
        ("West", 5, 1),
    ]


def test_district_aggregation_partitions_scale_with_input_size(snapshots, stations):
    totals_df = demand.district_daily_demand(
        stored(demand.station_daily_demand(snapshots).coalesce(1)), stations
    )
    assert get_shuffle_partitions(totals_df, "partial_sum") == TASKS_PER_FILE
    assert values(totals_df, "district", "rentals", "active_stations") == [
        ("West", 5, 1)
    ]
