"""Streaming output must match the batch result after every micro-batch, including after a mid-batch failure."""

import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from spokecast import session
from spokecast.operators.demand import district_daily_demand, station_daily_demand
from spokecast.operators.features import build_features
from spokecast.operators.quality import daily_quality_counts
from spokecast.operators.zoning import station_districts
from spokecast.plans import workspace as workspaces
from spokecast.plans.demand import rebuild_station_days
from spokecast.plans.ingest import union_live_snapshots
from spokecast.plans.weather_store import seed_weather, load_weather
from spokecast.sources.station_feeds import parse_station_feed
from spokecast.sources.tables import read_table, stream_table
from spokecast.streaming import demand, features, feeds, quality, weather
from tests import builders
from tests.builders import day, make_snapshot, table, values, make_zones_df
from tests.compare import assert_same_rows
from tests.reads import track_row_reads
from tests.stops import stop_at


@pytest.fixture
def replay(spark, tmp_path):
    """Write batches one at a time, restart the stream for each, and yield all input rows written so far.

    The second batch is interrupted right after it commits to ``stopped_table`` and is then replayed.
    """

    def run(table_name, batches, start_stream, stopped_table):
        landing_dir = tmp_path / f"{table_name}.parquet"
        landing_dir.mkdir()
        for batch_index, batch in enumerate(batches):
            pq.write_table(
                table(spark, table_name, batch).toArrow(),
                landing_dir / f"{batch_index}.parquet",
            )
            if batch_index == 1:
                with stop_at(stopped_table, after_commit=True):
                    start_stream(
                        stream_table(spark, str(tmp_path), table_name)
                    ).awaitTermination()
            start_stream(
                stream_table(spark, str(tmp_path), table_name)
            ).awaitTermination()
            yield read_table(spark, str(tmp_path), table_name)

    return run


def make_snapshot_batches():
    dirty_rows = builders.make_dirty_snapshots(300, seed=4)
    january_rows = [
        make_snapshot("2025-01-10 08:00", 5, nuid="mover"),
        make_snapshot("2025-01-10 09:00", 1, nuid="mover"),
    ]
    relocated_row = make_snapshot(
        "2025-06-01 08:00", 1, nuid="mover", name="Abbey", longitude=1.5
    )
    return [
        dirty_rows[::2] + january_rows,
        [*dirty_rows[1::2], relocated_row],
        [make_snapshot("2025-01-10", 1, tag="other")],
    ]


def test_station_demand_matches_batch(workspace, replay):
    def start_stream(stream_df):
        return demand.start_demand_stream(workspace, stream_df)

    for input_df in replay(
        "station_snapshots", make_snapshot_batches(), start_stream, "received_snapshots"
    ):
        assert_same_rows(workspace.station_days.read(), station_daily_demand(input_df))


def test_district_demand_matches_batch(spark, workspace, replay):
    def start_stream(stream_df):
        return demand.start_demand_stream(workspace, stream_df, make_zones_df(spark))

    for input_df in replay(
        "station_snapshots", make_snapshot_batches(), start_stream, "stations"
    ):
        stations_df = station_districts(input_df, make_zones_df(spark))
        expected_df = district_daily_demand(station_daily_demand(input_df), stations_df)
        assert_same_rows(workspace.district_demand.read().drop("city_id"), expected_df)


def test_stream_rejects_tables_built_by_batch_job(spark, workspace, small_dir):
    rebuild_station_days(
        workspace, table(spark, "station_snapshots", [make_snapshot("2025-01-10", 1)])
    )
    with pytest.raises(ValueError, match="workspace of its own"):
        demand.start_demand_stream(
            workspace, stream_table(spark, small_dir, "station_snapshots")
        )


def test_quality_counts_match_batch(workspace, replay):
    def start_stream(stream_df):
        return quality.start_quality_stream(workspace, stream_df)

    for input_df in replay(
        "station_snapshots",
        make_snapshot_batches(),
        start_stream,
        quality.QUALITY_REPORT_TABLE,
    ):
        assert_same_rows(
            workspace.report(quality.QUALITY_REPORT_TABLE).read(),
            daily_quality_counts(input_df),
        )


@pytest.mark.parametrize("stopped_table", [feeds.SNAPSHOTS_TABLE, feeds.PAYLOADS_TABLE])
def test_feed_ingest_matches_batch(workspace, replay, caplog, stopped_table):
    def start_stream(stream_df):
        return feeds.start_feed_ingest(workspace, stream_df)

    body = builders.make_station_feed_json(
        builders.make_station_entry("a"), builders.make_station_entry("a")
    )
    first = builders.feed(1, "2026-05-01 05:00", body)
    late = builders.feed(2, "2025-01-01 05:00", body)
    failed = builders.feed(3, "2026-05-01 11:00", body, 503)
    batches = [[first, first], [failed, late, first], [late]]
    for input_df in replay("station_feeds", batches, start_stream, stopped_table):
        assert_same_rows(
            workspace.table(feeds.SNAPSHOTS_TABLE).read(), parse_station_feed(input_df)
        )
    assert values(workspace.table(feeds.SNAPSHOTS_TABLE).read(), "payload_id") == [
        1,
        1,
        2,
        2,
    ]
    assert "Skipped 1 station payloads: error status" in caplog.text


def test_weather_stream_upserts_latest_valid_forecast(spark, workspace, replay):
    def start_stream(stream_df):
        return weather.start_weather_stream(workspace, stream_df)

    seed_rows = [
        builders.make_weather_day("2025-06-09", 1.0),
        builders.make_weather_day("2025-06-10", 2.0),
    ]
    seed_weather(workspace, table(spark, "weather_days", seed_rows))
    invalid_forecast = builders.forecast(6, "2025-06-09 10:00", 6.0, rain=None)
    batches = [
        [builders.forecast(5, "2025-06-09 09:00", 5.0), invalid_forecast],
        [
            builders.forecast(7, "2025-06-09 08:00", 7.0),
            builders.forecast(1, "2025-06-10 08:00", 3.0),
        ],
        [builders.forecast(8, "2025-06-09 09:00", 8.0)],
    ]
    temperatures_per_batch = [
        dict(values(load_weather(workspace), "day(date)", "temperature_2m"))
        for _ in replay("weather_payloads", batches, start_stream, "weather")
    ]
    assert temperatures_per_batch == [
        {9: 1, 10: 5},
        {9: 1, 10: 5, 11: 3},
        {9: 1, 10: 8, 11: 3},
    ]


def test_feature_refresh_matches_batch(spark, workspace, replay):
    dates = [day("2025-01-01") + timedelta(index) for index in range(30)]
    weather_df = table(
        spark,
        "weather_days",
        [builders.make_weather_day(date, date.day) for date in dates],
    )

    def start_stream(stream_df):
        return features.start_feature_stream(workspace, stream_df, weather_df)

    demand_rows = builders.make_demand_series(
        random.Random(1).sample(range(10, 99), 24)
    )
    other_city_rows = [
        row
        for city_id in range(2, 40)
        for row in builders.make_demand_series([3, 4], city_id=city_id)
    ]
    new_min_row = builders.make_district_day("2025-01-25", 0)
    batches = [
        demand_rows[::2] + other_city_rows,
        demand_rows[1::2] + demand_rows[:2],
        [new_min_row, new_min_row],
    ]
    for input_df in replay("district_demand", batches, start_stream, "received_demand"):
        assert_same_rows(
            workspace.features.read(), build_features(input_df.distinct(), weather_df)
        )


def test_feature_refresh_rewrites_only_affected_partitions(spark, workspace, replay):
    weather_df = table(spark, "weather_days", [builders.make_weather_day("2025-06-29")])

    def start_stream(stream_df):
        return features.start_feature_stream(workspace, stream_df, weather_df)

    # The second batch shifts the outage threshold past the 5 January value. East has no rows from February to May.
    west_rows = builders.make_demand_series(
        [50] * 4 + [5, 4, 3, 2] + [50 + index % 7 for index in range(172)]
    )
    east_rows = builders.make_demand_series([0] * 20, district="East")
    batches = [
        west_rows + east_rows,
        builders.make_demand_series([1, 1], "2025-06-30")
        + builders.make_demand_series([0], "2025-06-30", district="East"),
    ]
    unaffected_files = []
    for input_df in replay("district_demand", batches, start_stream, "features"):
        assert_same_rows(
            workspace.features.read(), build_features(input_df, weather_df)
        )
        unaffected_files.append(
            sorted(
                workspace.features.read(
                    [f"2025-0{month}" for month in (2, 3, 4, 5)]
                ).inputFiles()
            )
        )
    assert unaffected_files[0] == unaffected_files[1] != []


def test_feed_demand_handles_late_data_without_rewriting_other_partitions(
    spark, workspace, replay
):
    history_df = table(
        spark,
        "station_snapshots",
        [make_snapshot("2026-04-29 08:00", 9), make_snapshot("2026-04-30 08:00", 9)],
    )

    def start_stream(stream_df):
        return feeds.start_feed_demand(
            workspace, stream_df, history_df, make_zones_df(spark)
        )

    def make_payload(payload_id, fetched_at, bikes, **overrides):
        return builders.feed(
            payload_id,
            fetched_at,
            builders.make_station_feed_json(
                builders.make_station_entry("s1", bikes, **overrides)
            ),
        )

    first_batch = [
        make_payload(1, "2026-04-30 12:00", 8),
        make_payload(2, "2026-05-01 08:00", 8),
    ]
    late = make_payload(3, "2026-04-30 10:00", 2)
    relocated = make_payload(4, "2026-05-01 09:00", 5, name="Abbey", longitude=1.5)
    demand_per_batch, files_per_batch = [], []
    for _ in replay(
        "station_feeds",
        [first_batch, [late, relocated, first_batch[0]]],
        start_stream,
        "station_days",
    ):
        demand_per_batch.append(
            values(workspace.district_demand.read(), "day(date)", "district", "rentals")
        )
        files_per_batch.append(workspace.station_days.read(["2026-04-29"]).inputFiles())
    assert demand_per_batch[0] == [(1, "West", 0), (29, "West", 0), (30, "West", 1)]
    assert demand_per_batch[1] == [(1, "East", 3), (29, "East", 0), (30, "East", 7)]
    assert files_per_batch[0] == files_per_batch[1] != []
    assert_same_rows(
        workspace.station_days.read(),
        station_daily_demand(union_live_snapshots(workspace, history_df)),
    )


@pytest.fixture
def store_history(spark, workspace, tmp_path):
    """Run the feed demand stream on an empty source so that it only backfills demand from historical snapshots."""
    (tmp_path / "station_feeds.parquet").mkdir()

    def run(history_df):
        payloads_df = stream_table(spark, str(tmp_path), "station_feeds")
        feeds.start_feed_demand(
            workspace, payloads_df, history_df, make_zones_df(spark)
        ).awaitTermination()

    return run


def test_backfill_lists_files_and_counts_monthly_rows_in_one_scan(
    spark, workspace, store_history, monkeypatch
):
    monkeypatch.setattr(workspaces, "_SMALL_MONTH_ROWS", 2)
    rows = [
        make_snapshot("2025-01-10 08:00", 9),
        *[make_snapshot("2025-02-10 08:00", 9)] * 3,
        make_snapshot("2025-03-10 08:00", 9),
    ]
    history_df, rows_read = track_row_reads(table(spark, "station_snapshots", rows))
    store_history(history_df)
    assert rows_read.value == 2 * len(rows)
    assert workspace.station_days.partitions() == [
        "2025-01",
        "2025-02-10",
        "2025-03-10",
    ]


@pytest.mark.parametrize(
    "rows",
    [builders.make_dirty_snapshots(200, seed=5) * 2, []],
    ids=["dirty and twice", "empty"],
)
def test_backfill_of_dirty_or_empty_history_matches_batch(
    spark, workspace, store_history, rows
):
    history_df = table(spark, "station_snapshots", rows)
    store_history(history_df)
    assert_same_rows(workspace.station_days.read(), station_daily_demand(history_df))


def test_backfill_supports_snapshot_files_table_without_row_counts(
    spark, workspace, store_history
):
    rows = [
        make_snapshot("2025-01-10 08:00", 9, source_file="a"),
        make_snapshot("2025-02-10 08:00", 9, source_file="b"),
    ]
    workspace.snapshot_files.append(
        spark.sql(
            "SELECT 'a' AS source_file, DATE'2025-01-10' AS date, false AS merged"
        )
    )
    store_history(table(spark, "station_snapshots", rows))
    assert values(workspace.snapshot_files.read(), "source_file", "merged") == [
        ("a", True),
        ("b", True),
    ]
    assert workspace.station_days.partitions() == ["2025-01", "2025-02-10"]


def test_new_snapshot_date_does_not_rewrite_existing_files(workspace, replay):
    def start_stream(stream_df):
        return demand.start_demand_stream(workspace, stream_df)

    history_rows = [
        make_snapshot(day("2025-01-01") + timedelta(index), 5) for index in range(62)
    ]
    batches = replay(
        "station_snapshots",
        [history_rows, [make_snapshot("2025-03-04", 5)]],
        start_stream,
        "station_days",
    )
    files_before, files_after = (
        set(workspace.station_days.read().inputFiles()) for _ in batches
    )
    assert files_before < files_after
    assert workspace.station_days.partitions() == [
        "2025-01",
        "2025-02",
        *(f"2025-03-0{n}" for n in range(1, 5)),
    ]


def test_first_batch_is_aggregated_from_files_of_known_size(
    spark, workspace, tmp_path, monkeypatch
):
    input_files = []
    original_rebuild = demand.rebuild_station_days

    def spy_rebuild(draft_workspace, snapshots_df):
        input_files.extend(snapshots_df.inputFiles())
        return original_rebuild(draft_workspace, snapshots_df)

    monkeypatch.setattr(demand, "rebuild_station_days", spy_rebuild)
    input_df = table(
        spark,
        "station_snapshots",
        [make_snapshot("2025-01-10 08:00", 9), make_snapshot("2025-01-10 09:00", 4)],
    )
    input_df.write.parquet(str(tmp_path / "landed"))
    stream_df = spark.readStream.schema(input_df.schema).parquet(
        str(tmp_path / "landed")
    )
    demand.start_demand_stream(workspace, stream_df).awaitTermination()
    assert input_files and values(workspace.station_days.read(), "rentals") == [5]


@pytest.fixture
def no_batch_is_small(monkeypatch):
    monkeypatch.setattr(session, "_FILE_BYTES_PER_TASK", 1)
    monkeypatch.setattr(session, "estimated_bytes", lambda spark, files: 0)


@pytest.mark.usefixtures("no_batch_is_small")
def test_large_first_batch_is_scanned_once(spark, workspace, tmp_path):
    rows = [
        make_snapshot("2025-01-10 08:00", 9),
        make_snapshot("2025-01-10 09:00", 4),
        make_snapshot("2025-02-10 08:00", 4),
    ]
    table(spark, "station_snapshots", rows).write.parquet(
        str(tmp_path / "station_snapshots.parquet")
    )
    query = demand.start_demand_stream(
        workspace, stream_table(spark, str(tmp_path), "station_snapshots")
    )
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [len(rows)]
    assert workspace.station_days.partitions() == ["2025-01-10", "2025-02-10"]
    assert values(workspace.station_days.read(), "rentals") == [0, 5]


@pytest.mark.usefixtures("no_batch_is_small")
@pytest.mark.parametrize(
    "batches", [make_snapshot_batches()[:2], [[]]], ids=["dirty and late", "empty"]
)
def test_station_demand_matches_batch_after_large_first_batch(
    workspace, replay, batches
):
    def start_stream(stream_df):
        return demand.start_demand_stream(workspace, stream_df)

    for input_df in replay(
        "station_snapshots", batches, start_stream, "received_snapshots"
    ):
        assert_same_rows(workspace.station_days.read(), station_daily_demand(input_df))
