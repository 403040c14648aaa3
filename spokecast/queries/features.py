"""Queries for the feature matrix, its feature groups, and the training and serving datasets."""

from pyspark.sql import DataFrame, SparkSession

from spokecast.operators import features, modelling
from spokecast.plans.features import run_feature_job
from spokecast.plans.scoring import prepare_serving_rows
from spokecast.plans.training import stored_modelling_rows
from spokecast.plans.weather_store import load_weather
from spokecast.plans.workspace import Workspace
from spokecast.queries.demand import workspace_with_demand
from spokecast.queries.weather import get_workspace_with_weather
from spokecast.schemas import DISTRICT_DAY_KEY, HISTORY_COLUMNS, TARGET_COLUMN
from spokecast.sources.tables import read_demand_and_weather, read_table


def _feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.build_features(*read_demand_and_weather(spark, data_dir))


def workspace_with_features(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> Workspace:
    """Write features for all cities in ``district_demand`` to the given or a new workspace and return it."""
    workspace = workspace or Workspace.fresh(spark)
    workspace.features.overwrite(_feature_matrix(spark, data_dir))
    return workspace


def workspace_with_home_features(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> Workspace:
    """Run the home city's demand and feature jobs in the given or a new workspace and return it."""
    workspace = workspace_with_demand(spark, data_dir, workspace=workspace)
    run_feature_job(
        workspace, workspace.district_demand.read(), load_weather(workspace)
    )
    return workspace


def outage_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return district demand with rentals set to null on days when the city total is implausibly low."""
    demand = read_table(spark, data_dir, "district_demand")
    return features.mask_outages(demand, features.flag_outage_days(demand))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build weekday, month, weekend, holiday, season and daylight features for each demand date."""
    return features.build_calendar(read_table(spark, data_dir, "district_demand"))


def demand_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rentals per station with lags, rolling statistics and next-day targets, without masking outages."""
    history = features.with_demand_history(
        read_table(spark, data_dir, "district_demand")
    )
    return history.selectExpr(
        *DISTRICT_DAY_KEY,
        "relative_demand",
        *HISTORY_COLUMNS,
        TARGET_COLUMN,
        "rentals_tomorrow"
    )


def feature_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job and return the stored feature matrix."""
    return run_feature_job(
        Workspace.fresh(spark), *read_demand_and_weather(spark, data_dir)
    )


def snapshots_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the demand and feature jobs for the home city and return the stored feature matrix."""
    return workspace_with_home_features(spark, data_dir).features.read().drop("city_id")


def modelling_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete feature rows of the modelled districts, split into train and test by date."""
    return modelling.select_modelling_rows(_feature_matrix(spark, data_dir))


def matrix_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total, complete and retained feature rows per city and split."""
    return modelling.matrix_summary(_feature_matrix(spark, data_dir))


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the modelling rows as numeric feature arrays with a label."""
    return modelling.encode_features(
        stored_modelling_rows(workspace_with_features(spark, data_dir))
    )


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build model inputs for each city's latest date, using the latest forecast for next-day weather."""
    return prepare_serving_rows(
        get_workspace_with_weather(spark, data_dir),
        read_table(spark, data_dir, "district_demand"),
        read_table(spark, data_dir, "weather_payloads"),
    )
