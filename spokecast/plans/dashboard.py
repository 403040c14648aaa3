"""Dashboard job: build the reports for the home city's dashboard using the serving model."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokecast.operators.evaluation import district_map_layer, forecast_series
from spokecast.operators.zoning import STATION_COLUMNS
from spokecast.plans.scoring import run_scoring_job
from spokecast.plans.workspace import Workspace
from spokecast.schemas import DISTRICT_KEY, DISTRICT_DAY_KEY, PREDICTION_COLUMNS
from spokecast.session import run_concurrently
from spokecast.sources.district_maps import build_zone_outlines
from spokecast.sources.tables import add_home_city_id

_COLOUR_SCALE_COLUMNS = ("metric", "metric_min", "metric_max")


def publish_dashboard(
    workspace: Workspace,
    zones: DataFrame,
    metric: str = "r2_rel",
    include_train: bool = False,
) -> DataFrame:
    """Score the stored features and overwrite the dashboard reports, without training a model.

    The reports are ``headline_metrics``, ``district_scorecard``, ``forecast_series``, ``district_map`` and
    ``station_map``. Districts without test rows are excluded from the series and the map.

    Args:
        workspace: Storage for the features, the stations and the model.
        zones: The city's districts.
        metric: The scorecard metric used to colour the map.
        include_train: Whether the series and their error metrics also cover the training period.

    Returns:
        Every stored point of the forecast series, joined with its district's stored metrics.
    """
    predictions = run_scoring_job(workspace)
    scorecard = workspace.report("district_scorecard").read()
    all_series = forecast_series(predictions, include_train=include_train)
    reports = {
        "forecast_series": all_series.join(scorecard, list(DISTRICT_KEY), "left_semi"),
        "district_map": district_map_layer(
            scorecard,
            build_zone_outlines(add_home_city_id(zones, workspace.settings)),
            metric,
        ),
        "station_map": workspace.stations.read().select(*STATION_COLUMNS),
    }
    write_tasks = (
        partial(workspace.report(name).overwrite, df) for name, df in reports.items()
    )
    series, district_map, station_map = run_concurrently(workspace.spark, write_tasks)

    map_features = district_map.groupBy(*DISTRICT_KEY, *_COLOUR_SCALE_COLUMNS).agg(
        F.min("zone_index").alias("feature_index")
    )
    station_counts = station_map.groupBy("district").agg(F.count("*").alias("stations"))
    return (
        predictions.join(
            series.select(*DISTRICT_DAY_KEY, "series_rmse", "series_mae"),
            list(DISTRICT_DAY_KEY),
        )
        .join(scorecard, list(DISTRICT_KEY))
        .join(map_features, list(DISTRICT_KEY), "left")
        .join(station_counts, "district", "left")
        .select(
            "district",
            "date",
            *PREDICTION_COLUMNS,
            "series_rmse",
            "series_mae",
            "rmse_abs_vs_baseline",
            "place",
            *_COLOUR_SCALE_COLUMNS,
            "feature_index",
            "stations",
        )
    )
