"""Tests for forecast error metrics and the evaluation reports built from them."""

from datetime import timedelta

import pytest

from spokecast.operators import evaluation
from spokecast.plans.runs import compare_logged_runs
from spokecast.sources.tables import create_df_from_records
from tests.builders import NAN, day, table, values

EVALUATION_SCHEMA = """city_id bigint, district string, date date, split string, relative_demand_tomorrow double,
    rentals_tomorrow bigint, active_stations bigint, lag_7d double, rate double"""


def make_outcome_records(actual, predicted, **overrides):
    """Build daily records that default to the test split, two active stations and a baseline of 0."""
    defaults = {
        "city_id": 1,
        "district": "West",
        "split": "test",
        "active_stations": 2,
        "lag_7d": 0.0,
    }
    return [
        defaults
        | {"date": day("2026-01-01") + timedelta(index), "rate": rate}
        | {"relative_demand_tomorrow": target, "rentals_tomorrow": round(2 * target)}
        | overrides
        for index, (target, rate) in enumerate(zip(actual, predicted))
    ]


def make_predictions_df(spark, *records):
    return evaluation.with_prediction(
        create_df_from_records(spark, records, EVALUATION_SCHEMA), "rate"
    )


@pytest.mark.parametrize(
    "actual, predicted, r2",
    [
        ([1, 2, 3], [2, 3, 4], -0.5),
        ([0.1] * 9, [0.1] * 9, 1),
        ([0.1] * 9, [0.2] * 9, 0),
        ([1], [1], None),
    ],
)
def test_r_squared_for_poor_fit_constant_target_and_single_row(
    spark, actual, predicted, r2
):
    scorecard_df = evaluation.district_scorecard(
        make_predictions_df(spark, *make_outcome_records(actual, predicted))
    )
    assert values(scorecard_df, "round(r2_rel, 12)") == [r2]


def test_scorecard_ranks_worst_district_first(spark):
    records = [
        *make_outcome_records([3, 3], [4, 2], district="b"),
        *make_outcome_records([3, 3], [2, 4], district="Z"),
        *make_outcome_records([3, 3], [-1, 7], district="m"),
        *make_outcome_records([3], [99], district="b", split="train"),
    ]
    scorecard_df = evaluation.district_scorecard(make_predictions_df(spark, *records))
    assert values(
        scorecard_df, "place", "district", "rmse_rel", "mae_abs", "rmse_abs_vs_baseline"
    ) == [
        (1, "m", 4, 8, 2),
        (2, "Z", 1, 2, -4),
        (3, "b", 1, 2, -4),
    ]


def test_headline_metrics_use_test_split_but_count_all_districts(spark):
    records = [
        *make_outcome_records([1, 3], [2, 4]),
        *make_outcome_records([1], [50], district="Old", split="train"),
        *make_outcome_records([1], [50], city_id=2, split="train"),
    ]
    metrics_df = evaluation.headline_metrics(make_predictions_df(spark, *records))
    assert values(
        metrics_df, "city_id", "districts", "n_test", "rmse_abs", "r2_rel"
    ) == [
        (1, 2, 2, 2, 0),
        (2, 1, 0, None, None),
    ]


def test_series_mae_is_computed_over_selected_rows_only(spark):
    west_records = [
        *make_outcome_records([1], [2]),
        *make_outcome_records([1], [4], split="train"),
    ]
    predictions_df = make_predictions_df(
        spark, *west_records, *make_outcome_records([1], [9], district="East")
    )
    assert values(evaluation.forecast_series(predictions_df), "series_mae") == [2, 16]
    assert values(
        evaluation.forecast_series(predictions_df, ["West"], include_train=True),
        "series_mae",
    ) == [4, 4]


def test_map_metric_range_includes_districts_without_geometry(spark):
    predictions_df = make_predictions_df(
        spark,
        *make_outcome_records([1], [2]),
        *make_outcome_records([1], [5], district="East")
    )
    scorecard_df = evaluation.district_scorecard(predictions_df)
    districts = ["West", "West", "east", None]
    zone_records = [
        {"city_id": 1, "zone_index": index, "district": name}
        for index, name in enumerate(districts)
    ]
    zones_df = create_df_from_records(
        spark,
        zone_records,
        "city_id bigint, zone_index int, district string, rings string",
    )
    layer_df = evaluation.district_map_layer(scorecard_df, zones_df, "mae_abs")
    assert values(layer_df, "zone_index", "metric", "metric_min", "metric_max") == [
        (0, 2, 2, 8),
        (1, 2, 2, 8),
    ]
    with pytest.raises(ValueError, match="map shows one of"):
        evaluation.district_map_layer(scorecard_df, zones_df, "n")


def test_runs_are_compared_on_common_rows_and_appended_to_run_history(spark, workspace):
    records = make_outcome_records([1, 1, 1], [0, 0, 0])
    rates_by_run = {"default": [2, 2, 2], "tuned": [1.5, NAN]}
    log_records = [
        record | {"run_name": name, "issued_rate": rate}
        for name, rates in rates_by_run.items()
        for record, rate in zip(records, rates)
    ]
    for _ in range(2):
        runs_df = compare_logged_runs(
            workspace,
            make_predictions_df(spark, *records),
            table(spark, "forecast_log", log_records),
        )
        assert values(runs_df, "run_name", "n_test", "rmse_rel") == [
            ("baseline", 1, 1),
            ("default", 1, 1),
            ("tuned", 1, 0.5),
        ]
    recorded_runs = values(
        workspace.runs.read(), "target", "split_date", "size(excluded_districts)"
    )
    assert recorded_runs == [("relative_demand_tomorrow", day("2026-01-01"), 3)] * 6
    assert compare_logged_runs(
        workspace,
        make_predictions_df(spark, *records),
        table(spark, "forecast_log", []),
    ).isEmpty()
