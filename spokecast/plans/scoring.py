"""Batch inference jobs that apply the serving model or, with ``per_city``, the per-city models."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame

from spokecast.forecasting.forecaster import Forecaster
from spokecast.forecasting.per_city import CityForecasters
from spokecast.operators.demand import with_local_date
from spokecast.operators.evaluation import district_scorecard, headline_metrics
from spokecast.operators.features import build_latest_features
from spokecast.operators.modelling import filter_test_rows, select_serving_rows
from spokecast.operators.redistribution import closing_stock, redistribution_needs
from spokecast.plans.training import stored_modelling_rows
from spokecast.plans.weather_store import load_weather, upsert_forecasts
from spokecast.plans.workspace import Workspace
from spokecast.schemas import (
    DISTRICT_DAY_KEY,
    NUMERIC_INPUT_COLUMNS,
    PREDICTION_COLUMNS,
)
from spokecast.session import run_concurrently, stored


def _load_model(workspace: Workspace, per_city: bool) -> Forecaster | CityForecasters:
    return workspace.city_models.load() if per_city else workspace.models.load()


def run_scoring_job(workspace: Workspace, per_city: bool = False) -> DataFrame:
    """Score all stored modelling rows and write the dashboard tables.

    Writes the predictions to the ``scored`` table, which is returned, and their metrics to the
    ``headline_metrics`` and ``district_scorecard`` reports.
    """
    predictions = _load_model(workspace, per_city).predict(
        stored_modelling_rows(workspace)
    )
    scored = workspace.table("scored").overwrite(
        predictions.select(*DISTRICT_DAY_KEY, "split", *PREDICTION_COLUMNS)
    )
    run_concurrently(
        workspace.spark,
        [
            lambda: workspace.report("headline_metrics").overwrite(
                headline_metrics(scored)
            ),
            lambda: workspace.report("district_scorecard").overwrite(
                district_scorecard(scored)
            ),
        ],
    )
    return scored


def run_redistribution_job(workspace: Workspace, snapshots: DataFrame) -> DataFrame:
    """Compare the home city's closing stock on each test day with the predicted next-day demand.

    Overwrites and returns the ``redistribution_needs`` report.
    """
    predictions = workspace.models.load().predict(
        filter_test_rows(stored_modelling_rows(workspace))
    )
    test_snapshots = with_local_date(snapshots, workspace.settings).filter(
        f"date >= DATE'{workspace.settings.split_date}'"
    )
    stock = closing_stock(test_snapshots, workspace.stations.read())
    needs = redistribution_needs(
        predictions.select("district", "date", *PREDICTION_COLUMNS), stock
    )
    return workspace.report("redistribution_needs").overwrite(needs)


def prepare_serving_rows(
    workspace: Workspace, demand: DataFrame, payloads: DataFrame
) -> DataFrame:
    """Upsert the latest forecasts into the weather table, then build each city's latest features."""
    upsert_forecasts(workspace, payloads)
    features = build_latest_features(
        demand, load_weather(workspace), workspace.settings
    )
    return select_serving_rows(features, workspace.settings).selectExpr(
        *DISTRICT_DAY_KEY, *NUMERIC_INPUT_COLUMNS, "ready"
    )


def forecast_next_day(
    forecaster: Forecaster | CityForecasters,
    serving_rows: DataFrame,
    *extra_columns: str,
) -> DataFrame:
    """Predict next-day rentals per serving row (null unless ``ready``), passing ``extra_columns`` through."""
    # Fill nulls so all rows can be scored in one pass; predictions for non-ready rows are discarded.
    return forecaster.predict(serving_rows.fillna(0)).selectExpr(
        *DISTRICT_DAY_KEY,
        "date_add(date, 1) AS forecast_date",
        "active_stations",
        "ready",
        "IF(ready, pred_rel, NULL) AS pred_rel",
        "IF(ready, pred_abs, NULL) AS pred_abs",
        *extra_columns,
    )


def publish_forecasts(workspace: Workspace, forecasts: DataFrame) -> DataFrame:
    """Upsert forecasts by city and forecast date, and return the written rows."""
    write_id = uuid.uuid4().hex
    workspace.forecasts.upsert(forecasts, ("city_id", "forecast_date"), write_id)
    return workspace.forecasts.read_written(write_id)


def run_forecast_job(
    workspace: Workspace,
    demand: DataFrame,
    payloads: DataFrame,
    per_city: bool = False,
    provide_model: Callable[[], None] | None = None,
) -> DataFrame:
    """Publish each modelled district's forecast for the day after its city's latest demand date.

    If ``provide_model`` is given to save the model first, the features are materialized concurrently on idle cores.
    """

    def load_model() -> Forecaster | CityForecasters:
        if provide_model:
            provide_model()
        return _load_model(workspace, per_city)

    def build_features() -> DataFrame:
        features = prepare_serving_rows(workspace, demand, payloads)
        return stored(features, "serving") if provide_model else features

    forecaster, serving_rows = run_concurrently(
        workspace.spark, [load_model, build_features]
    )
    return publish_forecasts(workspace, forecast_next_day(forecaster, serving_rows))
