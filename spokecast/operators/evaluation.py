"""Forecast evaluation against actuals and a seasonal naive baseline (last week's value).

*Scored* rows are modelling rows with ``pred_rel``, the predicted rentals per station, and
``pred_abs``, the predicted rentals.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokecast.functions.statistics import mae, r_squared, rmse
from spokecast.functions.values import all_not_null
from spokecast.operators.modelling import filter_test_rows
from spokecast.schemas import (
    BASELINE_COLUMN,
    DISTRICT_KEY,
    DISTRICT_DAY_KEY,
    OUTCOME_COLUMNS,
    TARGET_COLUMN,
)

ERROR_METRICS = ("rmse_rel", "mae_rel", "r2_rel", "rmse_abs", "mae_abs")
MAP_METRICS = ("r2_rel", "rmse_abs", "mae_abs", "rmse_abs_vs_baseline")


def metric_aggregates(*names: str) -> list[Column]:
    """Return the named metric aggregates for scored rows. All of them ignore rows with null actuals."""

    def baseline_rmse_abs() -> Column:
        return rmse("rentals_tomorrow", f"{BASELINE_COLUMN} * active_stations")

    metric_builders = {
        "n": lambda: F.count(TARGET_COLUMN),
        "rmse_rel": lambda: rmse(TARGET_COLUMN, "pred_rel"),
        "mae_rel": lambda: mae(TARGET_COLUMN, "pred_rel"),
        "r2_rel": lambda: r_squared(TARGET_COLUMN, "pred_rel"),
        "rmse_abs": lambda: rmse("rentals_tomorrow", "pred_abs"),
        "mae_abs": lambda: mae("rentals_tomorrow", "pred_abs"),
        "baseline_rmse": lambda: rmse(TARGET_COLUMN, BASELINE_COLUMN),
        "baseline_mae": lambda: mae(TARGET_COLUMN, BASELINE_COLUMN),
        "baseline_rmse_abs": baseline_rmse_abs,
        "rmse_abs_vs_baseline": lambda: rmse("rentals_tomorrow", "pred_abs")
        - baseline_rmse_abs(),
    }
    return [metric_builders[name]().alias(name) for name in names]


def with_prediction(df: DataFrame, rate_col: str) -> DataFrame:
    """Add ``pred_rel`` and ``pred_abs`` from the predicted rate in ``rate_col``.

    Predicted rentals are the rate times today's station count, since tomorrow's is unknown at
    forecast time. Negative predictions are not clamped.
    """
    return df.withColumns(
        {
            "pred_rel": F.col(rate_col),
            "pred_abs": F.expr(f"`{rate_col}` * active_stations"),
        }
    )


def score_from_log(
    df: DataFrame, forecast_log_df: DataFrame, run_name: str
) -> DataFrame:
    """Score modelling rows with a run's logged forecasts, dropping rows that have no forecast."""
    forecasts_df = forecast_log_df.filter(
        (F.col("run_name") == run_name) & F.col("issued_rate").isNotNull()
    )
    joined_df = df.join(
        forecasts_df.select(*DISTRICT_DAY_KEY, "issued_rate"), list(DISTRICT_DAY_KEY)
    )
    return with_prediction(joined_df, "issued_rate").drop("issued_rate")


def with_logged_runs(
    df: DataFrame, forecast_log_df: DataFrame, run_names: Sequence[str]
) -> DataFrame:
    """Add one predicted rate column per run, keeping only the modelling rows that every run forecast."""
    rates_df = (
        forecast_log_df.filter(F.col("run_name").isin(*run_names))
        .groupBy(*DISTRICT_DAY_KEY)
        .agg(
            *(
                F.max(F.when(F.col("run_name") == name, F.col("issued_rate"))).alias(
                    name
                )
                for name in run_names
            )
        )
    )
    return df.join(
        rates_df.filter(all_not_null(f"`{name}`" for name in run_names)),
        list(DISTRICT_DAY_KEY),
    )


def evaluate_naive_baseline(
    df: DataFrame, forecast_col: str = BASELINE_COLUMN
) -> DataFrame:
    """Compute test metrics per city using an input column, by default last week's rate, as the forecast."""
    scored_df = with_prediction(filter_test_rows(df), forecast_col)
    return scored_df.groupBy("city_id").agg(*metric_aggregates("n", *ERROR_METRICS))


def compare_runs(df: DataFrame, rate_cols: Mapping[str, str]) -> DataFrame:
    """Compute error metrics for several runs on the same rows in a single pass.

    Args:
        df: Modelling rows with a predicted rate column for every run.
        rate_cols: Mapping from run name to its predicted rate column.
    """
    run_structs = F.array(
        *(
            F.struct(F.lit(name).alias("run_name"), F.col(column).alias("rate"))
            for name, column in rate_cols.items()
        )
    )
    scored_df = with_prediction(
        df.select(*OUTCOME_COLUMNS, F.inline(run_structs)), "rate"
    )
    return scored_df.groupBy("run_name").agg(*metric_aggregates("n", *ERROR_METRICS))


def forecast_series(
    scored_df: DataFrame,
    districts: Sequence[str] | None = None,
    include_train: bool = False,
) -> DataFrame:
    """Return actual and predicted rentals by date, with each series' RMSE and MAE over the returned rows.

    Args:
        scored_df: Scored rows.
        districts: Names of the districts to include, or ``None`` for all.
        include_train: Whether to include the training period.
    """
    df = scored_df if include_train else filter_test_rows(scored_df)
    if districts is not None:
        df = df.filter(F.col("district").isin(*districts))
    series_window = "OVER (PARTITION BY city_id, district)"
    return df.withColumn("error", F.expr("pred_abs - rentals_tomorrow")).selectExpr(
        *DISTRICT_DAY_KEY,
        "rentals_tomorrow",
        "pred_rel",
        "pred_abs",
        f"sqrt(avg(error * error) {series_window}) AS series_rmse",
        f"avg(abs(error)) {series_window} AS series_mae",
    )


def district_scorecard(scored_df: DataFrame) -> DataFrame:
    """Compute model and baseline test metrics per district; ``place`` 1 has the city's highest RMSE."""
    metrics = metric_aggregates(
        "n",
        "rmse_rel",
        "r2_rel",
        "rmse_abs",
        "mae_abs",
        "baseline_rmse_abs",
        "rmse_abs_vs_baseline",
    )
    rank_window = Window.partitionBy("city_id").orderBy(F.desc("rmse_abs"), "district")
    district_metrics_df = (
        filter_test_rows(scored_df).groupBy(*DISTRICT_KEY).agg(*metrics)
    )
    return district_metrics_df.withColumn("place", F.row_number().over(rank_window))


def headline_metrics(scored_df: DataFrame) -> DataFrame:
    """Compute each city's test metrics, difference from the baseline and district count across all splits."""
    test_outcomes = {
        outcome: F.expr(f"IF(split = 'test', {outcome}, NULL)")
        for outcome in (TARGET_COLUMN, "rentals_tomorrow")
    }
    metrics = metric_aggregates(
        "n",
        "rmse_abs",
        "mae_abs",
        "r2_rel",
        "baseline_rmse_abs",
        "rmse_abs_vs_baseline",
    )
    return (
        scored_df.withColumns(test_outcomes)
        .groupBy("city_id")
        .agg(F.count_distinct("district").alias("districts"), *metrics)
        .withColumnRenamed("n", "n_test")
    )


def district_map_layer(
    scorecard_df: DataFrame, boundaries_df: DataFrame, metric: str = "r2_rel"
) -> DataFrame:
    """Join one of ``MAP_METRICS`` to the district boundaries, with the city's range for the colour scale.

    The range covers all of the city's scored districts, including those without a boundary.
    """
    if metric not in MAP_METRICS:
        raise ValueError(f"The map shows one of {MAP_METRICS}, not {metric!r}.")
    metric_df = scorecard_df.selectExpr(
        *DISTRICT_KEY,
        f"{metric} AS metric",
        f"min({metric}) OVER (PARTITION BY city_id) AS metric_min",
        f"max({metric}) OVER (PARTITION BY city_id) AS metric_max",
    )
    return boundaries_df.join(metric_df, list(DISTRICT_KEY)).select(
        "city_id",
        "zone_index",
        "district",
        "metric",
        "metric_min",
        "metric_max",
        "rings",
    )
