"""Monitoring job: measure feature drift to indicate when the model needs retraining."""

from pyspark.sql import DataFrame

from spokecast.operators.monitoring import feature_drift
from spokecast.plans.training import stored_modelling_rows
from spokecast.plans.workspace import Workspace


def run_drift_job(workspace: Workspace) -> DataFrame:
    """Recompute the ``feature_drift`` report from the stored feature matrix, overwrite it and return it."""
    return workspace.report("feature_drift").overwrite(
        feature_drift(stored_modelling_rows(workspace))
    )
