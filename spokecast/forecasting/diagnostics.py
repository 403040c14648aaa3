"""Model diagnostics: learning curves and feature importance."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokecast.forecasting.binning import TrainingSet
from spokecast.forecasting.boosting import BoostingParams
from spokecast.forecasting.forecaster import Forecaster, fit_with_errors
from spokecast.schemas import MODEL_INPUT_COLUMNS


def learning_curve(
    data: TrainingSet, boosting: BoostingParams
) -> tuple[DataFrame, Forecaster]:
    """Return the train and test error per iteration up to early stopping, and the model at its best iteration.

    The errors are recorded during training, so the curve needs no extra pass over the data.
    """
    if not data.n_holdout:
        raise ValueError("There are no test rows to draw a learning curve on.")
    forecaster, errors = fit_with_errors(data, boosting)
    split_sql = "IF(is_train, 'train', 'test') AS split"
    is_best_sql = f"iteration = {forecaster.size} AS is_best"
    return (
        errors.selectExpr("iteration", split_sql, "n", "rmse", "mae", is_best_sql),
        forecaster,
    )


def feature_importance(forecaster: Forecaster) -> DataFrame:
    """Rank a model's features by total gain, the reduction in squared training error from their splits.

    A split's gain is computed from the row counts and residual sums of the leaves under its two children.
    A tree added with learning rate w realises w * (2 - w) of that gain.
    """
    splits = forecaster.splits
    depth = forecaster.boosting.depth
    learning_rate = forecaster.boosting.learning_rate
    leaves = splits.filter(F.col("node") >= 2 ** (depth - 1)).selectExpr(
        "tree",
        "inline(transform(sizes, (size, side) -> (2 * node + side AS leaf, size AS n, totals[side] AS total)))",
    )
    child_stats = (
        leaves.withColumn("up", F.expr(f"explode(sequence(0, {depth - 1}))"))
        .groupBy("tree", F.expr("shiftright(leaf, up) AS child"))
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        .filter("n > 0")
    )
    gain_sql = "greatest(sum(total * total / n) - pow(sum(total), 2) / sum(n), 0D)"
    split_gains = child_stats.groupBy(
        "tree", F.expr("shiftright(child, 1) AS node")
    ).agg((F.expr(gain_sql) * learning_rate * (2 - learning_rate)).alias("gain"))
    zero_gains = splits.sparkSession.range(
        len(MODEL_INPUT_COLUMNS), numPartitions=1
    ).selectExpr("int(id) input", "0D gain")
    feature_gains = (
        split_gains.join(splits.dropna(subset="input"), ["tree", "node"])
        .select("input", "gain")
        .unionByName(zero_gains)
        .groupBy(F.lit(list(MODEL_INPUT_COLUMNS))[F.col("input")].alias("feature"))
        .agg(F.sum("gain").alias("gain"))
    )
    # Unpartitioned windows are safe here: there is only one row per feature.
    return feature_gains.withColumns(
        {
            "share": F.expr("coalesce(try_divide(gain, sum(gain) OVER ()), 0D)"),
            "place": F.row_number().over(Window.orderBy(F.desc("gain"), "feature")),
        }
    )
