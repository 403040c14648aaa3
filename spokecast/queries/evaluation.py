"""Evaluation metrics and map layers for the forecasts in ``forecast_log``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spokecast.operators import evaluation
from spokecast.plans.runs import compare_logged_runs
from spokecast.plans.workspace import Workspace
from spokecast.queries.features import modelling_rows
from spokecast.session import stored
from spokecast.sources import district_maps
from spokecast.sources.tables import read_table


def _scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    forecast_log = read_table(spark, data_dir, "forecast_log")
    return evaluation.score_from_log(
        modelling_rows(spark, data_dir), forecast_log, "tuned"
    )


def naive_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test error per city for a naive baseline that predicts demand lagged by seven rows."""
    return evaluation.evaluate_naive_baseline(modelling_rows(spark, data_dir))


def forecast_series(
    spark: SparkSession,
    data_dir: str,
    districts: Sequence[str] | None = None,
    include_train: bool = False,
) -> DataFrame:
    """Return actual and predicted rentals by district and date, with error metrics per series."""
    return evaluation.forecast_series(
        _scored_rows(spark, data_dir), districts, include_train
    )


def district_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each city's districts by test error, including the baseline error for comparison."""
    return evaluation.district_scorecard(_scored_rows(spark, data_dir))


def headline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's overall error metrics, difference from the baseline and modelled district count."""
    return evaluation.headline_metrics(_scored_rows(spark, data_dir))


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the logged untuned and tuned runs with the baseline, and record the results."""
    forecast_log = read_table(spark, data_dir, "forecast_log")
    runs = compare_logged_runs(
        Workspace.fresh(spark), modelling_rows(spark, data_dir), forecast_log
    )
    return runs.selectExpr("run_name", "n_test AS n", *evaluation.ERROR_METRICS)


def read_district_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read district outlines and bounding boxes for all cities, reporting unreadable files."""
    validated_df = stored(
        district_maps.validate_feature_collections(
            read_table(spark, data_dir, "city_maps")
        ),
        "maps",
    )
    district_maps.report_unreadable_maps(validated_df)
    return district_maps.build_zone_outlines(district_maps.explode_zones(validated_df))


def district_map_layer(
    spark: SparkSession, data_dir: str, metric: str = "r2_rel"
) -> DataFrame:
    """Join each district's test metric to its outline, with the city's range for the colour scale."""
    zones = district_maps.parse_feature_collections(
        read_table(spark, data_dir, "city_maps")
    )
    scorecard = district_scorecard(spark, data_dir)
    return evaluation.district_map_layer(
        scorecard, district_maps.build_zone_outlines(zones), metric
    )
