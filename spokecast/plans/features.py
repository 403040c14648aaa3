"""Feature job: build and store the feature matrix from demand and weather."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from spokecast.operators.features import (
    build_features,
    flag_outage_days,
    outage_summary,
)
from spokecast.operators.modelling import is_complete
from spokecast.plans.workspace import Workspace

log = logging.getLogger(__name__)


def run_feature_job(
    workspace: Workspace, demand: DataFrame, weather: DataFrame
) -> DataFrame:
    """Overwrite the stored feature matrix and return it.

    Each city's outage threshold and masked dates are written to the ``outages`` report.
    """
    outage_counts = Observation()
    row_counts = Observation()
    summary = outage_summary(flag_outage_days(demand, workspace.settings)).observe(
        outage_counts,
        F.count("*").alias("cities"),
        F.expr("nvl(sum(masked_dates), 0) AS masked"),
    )
    report = workspace.report("outages")
    outages = report.overwrite(summary).selectExpr(
        "city_id", "explode(dates) AS date", "true AS is_outage"
    )
    log.info("Masking %(masked)d outage dates in %(cities)d cities", outage_counts.get)
    log.info("Each city's outage threshold and dates are in %s", report.path)

    features = build_features(demand, weather, workspace.settings, outages).observe(
        row_counts,
        F.count("*").alias("total"),
        F.count_if(is_complete()).alias("complete"),
    )
    stored_features = workspace.features.overwrite(features)
    log.info(
        "Stored %(total)d feature rows, %(complete)d of them complete", row_counts.get
    )
    return stored_features
