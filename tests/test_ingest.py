"""Tests for station feed parsing, snapshot file reading and the live ingest job."""

import json
import logging
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spokecast.plans.ingest import run_ingest_job
from spokecast.plans.weather_store import load_weather
from spokecast.plans.workspace import Workspace
from spokecast.sources import station_feeds
from spokecast.sources.snapshot_files import read_snapshot_folder
from tests.builders import (
    NAN,
    day,
    feed,
    forecast,
    make_station_entry,
    make_station_feed_json,
    table,
    values,
)

VALID_FEED_BODY = make_station_feed_json(make_station_entry("a"))


def feeds(spark, *records):
    return table(spark, "station_feeds", list(records))


def forecasts(spark, *records):
    return table(spark, "weather_payloads", list(records))


def test_parse_station_feed_applies_defaults_and_preserves_text(spark):
    extra = {"slots": [1, {"kind": "é"}]}
    full_entry = {
        "id": "b",
        "name": ' "Ö" 駅 ',
        "latitude": 52,
        "free_bikes": -2,
        "empty_slots": 4,
        "extra": extra,
    }
    minimal_entry = {"id": "a", "free_bikes": None, "extra": None}
    payload = feed(
        1,
        "2026-05-01 05:00",
        make_station_feed_json(minimal_entry, full_entry, full_entry),
    )
    parsed_df = station_feeds.parse_station_feed(feeds(spark, payload, payload))
    actual = values(parsed_df, "nuid", "name", "latitude", "bikes", "free", "extra")
    assert [(*row[:-1], json.loads(row[-1])) for row in actual] == [
        ("a", None, None, 0, None, {}),
        *[("b", ' "Ö" 駅 ', 52, -2, 4, extra)] * 2,
    ]


def test_invalid_payloads_are_dropped_and_counted_by_reason(spark):
    # The malformed bodies are synthetic.
    malformed_bodies = [
        VALID_FEED_BODY[:-1],
        VALID_FEED_BODY[:-3],
        VALID_FEED_BODY + "}",
        VALID_FEED_BODY + " ok",
        VALID_FEED_BODY.replace('"', "'"),
        "<html>",
        "",
        None,
    ]
    malformed_bodies += [
        VALID_FEED_BODY + ',"x":1',
        VALID_FEED_BODY + ',"whole":true} junk',
        VALID_FEED_BODY + ",0]",
    ]
    bodies_without_station_list = [
        '{"network": {}}',
        '{"network": {"stations": {"id": "a"}}}',
        f"[{VALID_FEED_BODY}]",
        "null",
    ]
    responses = [
        (body, 200) for body in malformed_bodies + bodies_without_station_list
    ] + [(VALID_FEED_BODY, 400), (VALID_FEED_BODY, None)]
    feeds_df = feeds(
        spark,
        *(
            feed(index, "2026-05-01", *response)
            for index, response in enumerate(responses)
        ),
    )
    assert station_feeds.parse_station_feed(feeds_df).isEmpty()
    assert station_feeds.report_invalid_feeds(
        station_feeds.validate_payloads(feeds_df)
    ) == {
        "invalid JSON": 11,
        "no station list": 4,
        "error status": 1,
        "no answer": 1,
    }


def test_poll_fails_only_if_all_main_systems_fail(spark):
    feeds_df = feeds(
        spark,
        feed(1, "2026-05-01 05:00", make_station_feed_json()),
        *[feed(2, "2026-05-01 05:00", None, None, tag="brimrad")] * 2,
        feed(3, "2026-05-01 22:30", VALID_FEED_BODY, 503),
        feed(4, "2026-05-01 22:30", VALID_FEED_BODY, tag="other"),
    )
    outcomes_df = station_feeds.summarize_polls(feeds_df)
    assert values(
        outcomes_df,
        "day(poll_date)",
        "tag",
        "payloads",
        "failed",
        "stations",
        "poll_failed",
    ) == [
        (1, "brimrad", 1, 1, 0, False),
        (1, "quillbike", 1, 0, 0, False),
        (2, "quillbike", 1, 1, 0, True),
    ]


def test_ingest_keeps_earliest_valid_poll_per_day(spark, workspace, caplog):
    feeds_df = feeds(
        spark,
        feed(1, "2026-05-01 05:00", None, None),
        feed(2, "2026-05-01 11:00", VALID_FEED_BODY),
        feed(3, "2026-05-01 17:00", VALID_FEED_BODY),
        feed(4, "2026-05-02 05:00", VALID_FEED_BODY, 500),
    )
    stored_df = run_ingest_job(
        workspace, feeds_df, forecasts(spark, forecast(1, "2026-05-01 06:00", 9.0))
    )
    assert values(stored_df, "snapshot_date", "hour(timestamp)") == [
        (day("2026-05-01"), 11)
    ]
    assert values(load_weather(workspace), "date", "temperature_2m") == [
        (day("2026-05-02"), 9)
    ]
    assert [record.levelno for record in caplog.records].count(logging.ERROR) == 2


def test_restart_does_not_overwrite_ingested_days_even_if_empty(spark, workspace):
    initial_polls = [
        feed(1, "2026-05-01 11:00", VALID_FEED_BODY),
        feed(2, "2026-05-02 11:00", make_station_feed_json()),
    ]
    run_ingest_job(workspace, feeds(spark, *initial_polls), forecasts(spark))
    late_arriving_polls = [
        feed(2 + day_of_month, f"2026-05-0{day_of_month} 05:00", VALID_FEED_BODY)
        for day_of_month in (1, 2, 3)
    ]
    restarted_workspace = Workspace(spark, workspace.root)
    stored_df = run_ingest_job(
        restarted_workspace,
        feeds(spark, *initial_polls, *late_arriving_polls),
        forecasts(spark),
    )
    assert values(stored_df, "day(snapshot_date)", "hour(timestamp)") == [
        (1, 11),
        (3, 5),
    ]


def test_ingest_processes_only_requested_date(spark, workspace):
    feeds_df = feeds(
        spark,
        feed(1, "2026-05-01 21:00", VALID_FEED_BODY),
        feed(2, "2026-05-01 22:30", VALID_FEED_BODY),
    )
    weather_df = forecasts(
        spark,
        forecast(1, "2026-05-01 06:00", 1.0),
        forecast(2, "2026-05-02 06:00", 2.0),
    )
    stored_df = run_ingest_job(workspace, feeds_df, weather_df, day("2026-05-02"))
    assert values(stored_df, "day(snapshot_date)", "hour(timestamp)") == [(2, 22)]
    assert values(load_weather(workspace), "date") == [day("2026-05-03")]


def test_date_without_polls_only_logs_warning(spark, workspace, caplog):
    feeds_df = feeds(spark, feed(1, "2026-05-01 05:00", VALID_FEED_BODY))
    assert run_ingest_job(
        workspace, feeds_df, forecasts(spark), day("2026-05-09")
    ).isEmpty()
    assert "No usable poll has landed" in caplog.text


def test_weather_failure_logs_warning_and_keeps_snapshot(spark, workspace, caplog):
    weather_df = forecasts(spark, forecast(1, "2026-05-01 06:00", 1.0))
    failing_weather_df = weather_df.withColumn(
        "step_s", F.raise_error("unreadable").cast("bigint")
    )
    stored_df = run_ingest_job(
        workspace,
        feeds(spark, feed(1, "2026-05-01 05:00", VALID_FEED_BODY)),
        failing_weather_df,
    )
    assert stored_df.count() == 1
    assert not workspace.weather.exists()
    assert "weather forecast was not stored" in caplog.text


@pytest.mark.parametrize("spelling", ["{}", "file://{}/"])
def test_files_with_different_schemas_are_read_as_one_table(
    spark, tmp_path, caplog, spelling
):
    folder = tmp_path / "März deliveries.parquet"
    folder.mkdir()
    caplog.set_level(logging.INFO, "spokecast")
    timestamps = [datetime(2025, 1, 1, 8)]
    old_schema_data = {
        "timestamp": timestamps,
        "tag": ["brimrad"],
        "free": pa.array([3], pa.int32()),
    }
    new_schema_data = {
        "tag": ["quillbike", "other"],
        "id": ["x", "y"],
        "free": [NAN, 1.0],
        "timestamp": timestamps * 2,
    }
    pq.write_table(pa.table(old_schema_data), folder / "old 100%+.parquet")
    (folder / "new.parquet").mkdir()
    pq.write_table(pa.table(new_schema_data), folder / "new.parquet" / "part-0.parquet")
    (folder / "notes.txt").write_text("not Parquet")
    snapshots_df = read_snapshot_folder(spark, spelling.format(folder))
    assert values(snapshots_df, "source_file", "id", "free") == [
        ("new.parquet", "x", None),
        ("old 100%+.parquet", None, 3),
    ]
    assert "Found 2 snapshot files" in caplog.text


def test_nanosecond_timestamps_are_read_with_microsecond_precision(spark, tmp_path):
    timestamp = datetime(2025, 3, 9, 2, 30, 0, 123456)
    arrow_table = pa.table(
        {"tag": ["brimrad"], "timestamp": pa.array([timestamp], pa.timestamp("ns"))}
    )
    pq.write_table(arrow_table, tmp_path / "a.parquet")
    assert values(
        read_snapshot_folder(spark, str(tmp_path), nanoseconds=True), "timestamp"
    ) == [timestamp]


def test_folder_without_parquet_files_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no Parquet files"):
        read_snapshot_folder(spark, str(tmp_path))
