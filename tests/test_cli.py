"""End-to-end tests that run CLI commands in sequence against a shared workspace."""

import json

import pyarrow.parquet as pq

from spokecast.cli import main
from spokecast.queries import demand_sql, feeds_sql
from tests.builders import (
    day,
    make_geojson_feature,
    make_snapshot,
    make_square_ring,
    table,
    values,
)
from tests.compare import assert_same_rows, run_sql


def run(workspace, *args):
    main([*map(str, args), "--workspace", workspace.root])


def test_home_city_commands(workspace, small_dir):
    run(workspace, "demand", "--data", small_dir)
    run(workspace, "ingest", "--data", small_dir, "--day", "2026-05-02")
    run(workspace, "features", "--data", small_dir)
    expected_demand = run_sql(demand_sql.DISTRICT_DAILY_DEMAND, small_dir)
    expected_snapshots = run_sql(
        f"FROM ({feeds_sql.DAILY_LIVE_SNAPSHOTS}) WHERE snapshot_date = '2026-05-02'",
        small_dir,
    )
    assert_same_rows(workspace.district_demand.read().drop("city_id"), expected_demand)
    assert_same_rows(
        workspace.live_snapshots.read().drop("source_file"), expected_snapshots
    )
    assert workspace.features.read().count() == expected_demand.num_rows


def test_multi_city_commands(workspace, small_dir):
    run(workspace, "features", "--data", small_dir, "--cities")
    run(
        workspace,
        "train",
        "--trials",
        1,
        "--max-trees",
        1,
        "--split-date",
        "2026-03-01",
    )
    run(workspace, "forecast", "--data", small_dir, "--cities")
    recorded_runs = values(
        workspace.runs.read(), "split_date", "trials", "best_iteration"
    )
    assert recorded_runs == [(day("2026-03-01"), 1, 1)]
    assert set(values(workspace.forecasts.read(), "forecast_date")) == {
        day("2026-05-01")
    }


def test_rerun_extends_study_and_overwrites_drift_report(workspace, small_dir):
    run(workspace, "features", "--data", small_dir, "--cities")
    for trials in (1, 2):
        run(workspace, "study", "quick", "--trials", trials, "--max-trees", 1)
        run(workspace, "drift")
    assert values(workspace.study("quick").trials(), "trial", "session") == [
        (0, 1),
        (1, 2),
    ]
    assert (
        workspace.models.has()
        and workspace.report("feature_drift").read().count() == 4 * 29
    )


def test_per_city_model_commands(workspace, small_dir):
    run(workspace, "features", "--data", small_dir, "--cities")
    run(workspace, "train", "--per-city", "--trials", 1, "--max-trees", 1)
    run(workspace, "score", "--per-city")
    run(workspace, "forecast", "--data", small_dir, "--cities", "--per-city")
    assert not workspace.models.has()
    assert values(
        workspace.report("headline_metrics").read(), "rmse_abs_vs_baseline < 0"
    ) == [True]
    assert set(values(workspace.forecasts.read(), "ready = isnotnull(pred_abs)")) == {
        True
    }


def test_show_sorts_rows_across_multiple_files(spark, workspace, capsys):
    def run_show(*options):
        run(workspace, "show", "reports/district_scorecard", *options)
        return [
            line.replace("|", " ").split()
            for line in capsys.readouterr().out.splitlines()[3:-2]
        ]

    scorecard_df = spark.range(1, 41).selectExpr(
        "concat('D', id % 7) AS district", "id AS place"
    )
    workspace.report("district_scorecard").overwrite(scorecard_df.repartition(6))
    worst_first = run_show("--head", 2, "--tail", 1)
    assert worst_first == [
        ["head", "1", "D1", "1"],
        ["head", "2", "D2", "2"],
        ["tail", "40", "D5", "40"],
    ]
    by_name = run_show("--order", "district:desc", "place", "--head", 1, "--tail", 1)
    assert by_name == [["head", "1", "D6", "6"], ["tail", "40", "D0", "35"]]
    assert len(run_show("--tail", 50)) == 80


def test_demand_with_custom_snapshots_systems_and_boundaries(
    spark, workspace, small_dir, tmp_path
):
    snapshot_dir = tmp_path / "deliveries"
    boundaries_path = tmp_path / "districts.geojson"
    snapshot_dir.mkdir()
    boundaries_path.write_text(
        json.dumps(
            {"features": [make_geojson_feature("Centre", [make_square_ring(0, 0, 1)])]}
        )
    )
    custom_args = (
        "--snapshot-folder",
        snapshot_dir,
        "--boundaries",
        boundaries_path,
        "--systems",
        "velo",
    )
    input_args = ("--data", small_dir, *custom_args)

    def write_snapshot(filename, timestamp, bikes):
        snapshot_df = table(
            spark, "station_snapshots", [make_snapshot(timestamp, bikes, tag="velo")]
        )
        pq.write_table(
            snapshot_df.drop("source_file").toArrow(), snapshot_dir / filename
        )

    write_snapshot("first.parquet", "2025-01-10 08:00", 9)
    run(workspace, "demand", *input_args)
    write_snapshot("second.parquet", "2025-01-10 09:00", 4)
    run(workspace, "refresh", *input_args)
    run(workspace, "show", "district_demand", "--export", tmp_path / "export")
    assert values(
        spark.read.parquet(str(tmp_path / "export")), "district", "rentals"
    ) == [("Centre", 5)]
