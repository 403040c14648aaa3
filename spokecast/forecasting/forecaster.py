"""Training and prediction for a single next-day demand model shared by all districts."""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from spokecast.forecasting.binning import TrainingSet, model_id_column, with_inputs
from spokecast.forecasting.boosting import BASELINE_COLUMN, BoostingParams
from spokecast.forecasting.growing import grow
from spokecast.forecasting.trees import (
    tree_heaps_sql,
    inlined_leaf_sum_sql,
    leaf_sum_sql,
)
from spokecast.operators.evaluation import with_prediction

# Splits inlined as SQL evaluate faster, but each one adds to the query planning time.
_MOST_SPELLED_SPLITS = 1024


@dataclass(frozen=True)
class Forecaster:
    """A fitted model whose trees predict the next-day rate's deviation from the district's recent mean.

    Attributes:
        splits: The trees, in the format described in ``spokecast.forecasting.trees``.
        districts: The ``category`` of every district seen in training.
        boosting: The hyperparameters used for training.
        size: The number of trees.
        n_train: The number of training rows.
        holdout_rmse: The RMSE on the hold-out rows used for early stopping, if there were any.
    """

    splits: DataFrame
    districts: DataFrame
    boosting: BoostingParams
    size: int
    n_train: int
    holdout_rmse: float | None = None

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``pred_rel`` and ``pred_abs`` to rows that have all model inputs."""
        encoded_df = with_inputs(
            rows.withColumn("model", model_id_column(per_city=False)), self.districts
        )
        if self.size * 2**self.boosting.depth <= _MOST_SPELLED_SPLITS:
            leaf_sum = self._spelled_out
        else:
            encoded_df = encoded_df.withColumn("forest", self._forest)
            leaf_sum = F.expr(leaf_sum_sql(self.boosting.depth))
        return with_predicted_rate(
            encoded_df.select(*rows.columns, leaf_sum.alias("added"))
        )

    @cached_property
    def _spelled_out(self) -> Column:
        return F.expr(inlined_leaf_sum_sql(self.splits.collect(), self.boosting.depth))

    @cached_property
    def _forest(self) -> Column:
        """All trees as one literal, so scoring needs no shuffle. Its size is bounded by the hyperparameters alone."""
        heaps = build_tree_heaps(self.splits)
        (forest_json,) = heaps.agg(F.to_json(F.collect_list("heap"))).first()
        return F.from_json(F.lit(forest_json), ArrayType(heaps.schema["heap"].dataType))

    def first_trees(self, count: int) -> "Forecaster":
        """Return this model truncated to its first ``count`` trees, without refitting."""
        if count >= self.size:
            return self
        return replace(
            self,
            splits=self.splits.filter(F.col("tree") <= count),
            size=count,
            holdout_rmse=None,
        )


def fit_with_errors(
    data: TrainingSet, boosting: BoostingParams
) -> tuple[Forecaster, DataFrame]:
    """Fit a model like ``fit``, and also return ``TrainingResult.errors`` up to the stopping iteration."""
    result = grow(data, boosting)
    (stop,) = result.stops.collect()
    best_splits = result.splits.filter(F.col("tree") <= stop.size)
    forecaster = Forecaster(
        best_splits, data.districts, boosting, stop.size, data.n_train, stop.rmse
    )
    return forecaster, result.errors.filter(F.col("iteration") <= stop.last)


def fit(data: TrainingSet, boosting: BoostingParams) -> Forecaster:
    """Fit a model, truncated at the iteration with the lowest hold-out error. Without hold-out rows, keep all trees."""
    return fit_with_errors(data, boosting)[0]


def fit_trees(data: TrainingSet, boosting: BoostingParams, count: int) -> Forecaster:
    """Fit exactly ``count`` trees."""
    result = grow(data, replace(boosting, max_trees=count, patience=count))
    return Forecaster(result.splits, data.districts, boosting, count, data.n_train)


def build_tree_heaps(splits: DataFrame) -> DataFrame:
    """Return one row per ``model`` and ``tree``, with the tree's splits as a ``heap`` array."""
    return splits.sparkSession.sql(
        tree_heaps_sql("SELECT * FROM {splits}", "model, tree"), splits=splits
    )


def with_predicted_rate(rows: DataFrame) -> DataFrame:
    """Add the prediction columns from the baseline rate plus the leaf sum in ``added``, then drop ``added``."""
    return with_prediction(
        rows.withColumn("rate", F.expr(f"{BASELINE_COLUMN} + nvl(added, 0D)")), "rate"
    ).drop("added", "rate")
