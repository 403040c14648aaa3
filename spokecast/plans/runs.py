"""Experiment tracking: record each run's hyperparameters, data split and metrics in the runs table."""

import logging
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from spokecast.operators.evaluation import compare_runs, with_logged_runs
from spokecast.operators.modelling import filter_test_rows
from spokecast.plans.workspace import Workspace
from spokecast.schemas import BASELINE_COLUMN, TARGET_COLUMN
from spokecast.sources.tables import create_df_from_records

log = logging.getLogger(__name__)

_RUNS_SCHEMA = """job_id string, recorded_at timestamp_ntz, run_name string,
    target string, split_date date, excluded_districts array<string>,
    settings map<string, double>, trials int, best_iteration int, model_path string,
    n_train bigint, n_test bigint, rmse_rel double, mae_rel double, r2_rel double,
    rmse_abs double, mae_abs double, baseline_rmse double, baseline_mae double"""


def record_runs(
    workspace: Workspace, runs: Sequence[dict], job_id: str | None = None
) -> DataFrame:
    """Append runs with their target, split date and excluded districts, and return the new rows.

    Passing a ``job_id`` makes the append idempotent: reruns of that job are recorded only once.
    """
    job_metadata = {
        "job_id": job_id or uuid.uuid4().hex,
        "recorded_at": datetime.now(UTC).replace(tzinfo=None),
        "target": TARGET_COLUMN,
        "split_date": workspace.settings.split_date,
        "excluded_districts": list(workspace.settings.low_demand_districts),
    }
    for run in runs:
        log.info(
            "Run %(run_name)s on %(n_test)d test rows: RMSE %(rmse_rel)s, R2 %(r2_rel)s",
            run,
        )
    runs_df = create_df_from_records(
        workspace.spark, [job_metadata | run for run in runs], _RUNS_SCHEMA
    )
    workspace.runs.append(runs_df, job_metadata["job_id"])
    return workspace.runs.read_written(job_metadata["job_id"])


def compare_logged_runs(
    workspace: Workspace,
    modelling_rows: DataFrame,
    forecast_log: DataFrame,
    run_names: Sequence[str] = ("default", "tuned"),
) -> DataFrame:
    """Record metrics for the logged runs and the baseline on the test rows common to all of them."""
    common_rows = with_logged_runs(
        filter_test_rows(modelling_rows), forecast_log, run_names
    )
    prediction_columns = {"baseline": BASELINE_COLUMN} | {
        name: name for name in run_names
    }
    run_metrics = (
        compare_runs(common_rows, prediction_columns)
        .withColumnRenamed("n", "n_test")
        .collect()
    )
    return record_runs(workspace, [run.asDict() for run in run_metrics])
