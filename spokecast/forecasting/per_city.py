"""Per-city models. All are trained in one query plan, so the number of Spark jobs is independent of the city count."""

import uuid
from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokecast.forecasting.binning import (
    BLOCK_ROWS,
    model_id_column,
    build_training_set_from_split,
    with_inputs,
)
from spokecast.forecasting.boosting import BoostingParams
from spokecast.forecasting.forecaster import build_tree_heaps, with_predicted_rate
from spokecast.forecasting.growing import grow
from spokecast.forecasting.trees import SPLIT_COLUMNS, leaf_sum_sql
from spokecast.operators.keyed import get_max_row_per_key
from spokecast.schemas import DISTRICT_DAY_KEY
from spokecast.session import run_concurrently, spread, stored
from spokecast.sources.files import CommitLog

# Approximate number of rows scored per replica of a city's trees. A task holds many such row groups at once.
_ROWS_PER_REPLICA = 2_000


class CityForecasters(NamedTuple):
    """Fitted models for any number of cities. A city's ``model`` ID is its ``city_id``.

    Attributes:
        models: One row per city, with ``n_train``, the tree count (``size``), tree ``depth`` and hold-out ``error``.
        splits: The trees of all cities.
        districts: The ``category`` of each city's districts.
    """

    models: DataFrame
    splits: DataFrame
    districts: DataFrame

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``pred_rel``, ``pred_abs`` and the model's ``n_train``, dropping rows of cities without a model."""
        matched_df = df.join(
            self.models.select("city_id", "n_train"), "city_id"
        ).select(*df.columns, "n_train")
        encoded_df = with_inputs(
            matched_df.withColumn("model", model_id_column(per_city=True)),
            self.districts,
        )
        block_counts = df.groupBy(F.expr("city_id AS model")).agg(
            F.ceil(F.count("*") / _ROWS_PER_REPLICA).alias("blocks")
        )
        block_counts = stored(
            block_counts.join(self.models.select("model", "depth"), "model"), "blocks"
        )
        heaps = build_tree_heaps(spread(self.splits, "model"))
        forests = (
            heaps.groupBy("model")
            .agg(F.collect_list("heap").alias("forest"))
            .join(block_counts, "model")
        )
        replicated_forests = forests.selectExpr(
            "model", "forest", "depth", "explode(sequence(0L, blocks - 1)) AS block"
        )

        salted_df = encoded_df.join(block_counts, "model").withColumn(
            "block", F.pmod(F.xxhash64(*DISTRICT_DAY_KEY), "blocks")
        )
        row_struct = F.struct(F.struct(*matched_df.columns).alias("given"), "inputs")
        grouped_df = (
            spread(salted_df, "model", "block")
            .groupBy("model", "block")
            .agg(F.collect_list(row_struct).alias("cases"))
        )
        leaf_sums = f"transform(cases.inputs, inputs -> {leaf_sum_sql('depth')})"
        joined_df = grouped_df.join(
            replicated_forests.hint("merge"), ["model", "block"]
        )
        scored_df = joined_df.selectExpr(
            f"inline(arrays_zip(cases.given, {leaf_sums})) AS (given, added)"
        )
        return with_predicted_rate(scored_df.select("given.*", "added"))


def fit_cities(
    df: DataFrame, candidates: Sequence[BoostingParams], block_rows: int = BLOCK_ROWS
) -> CityForecasters:
    """Fit a model for each city that has training rows, using only that city's rows.

    A city's test rows are used for early stopping and to select the best candidate hyperparameters. A city
    without test rows uses the first candidate with all its trees.
    """
    with build_training_set_from_split(
        df, per_city=True, block_rows=block_rows
    ) as data:
        results = run_concurrently(
            df.sparkSession, [partial(grow, data, boosting) for boosting in candidates]
        )
    candidate_columns = [
        {"candidate": F.lit(index), "depth": F.lit(boosting.depth)}
        for index, boosting in enumerate(candidates)
    ]
    stops = reduce(
        DataFrame.union,
        (
            result.stops.withColumns(columns)
            for result, columns in zip(results, candidate_columns)
        ),
    )
    splits = reduce(
        DataFrame.union,
        (
            result.splits.withColumns(columns)
            for result, columns in zip(results, candidate_columns)
        ),
    )
    best_candidates = get_max_row_per_key(stops, ["model"], ["-rmse", "-candidate"])
    return CityForecasters(
        best_candidates.join(data.models, "model").selectExpr(
            "model", "model city_id", "n_train", "size", "depth", "rmse error"
        ),
        splits.join(best_candidates, ["model", "candidate"])
        .filter("tree <= size")
        .select("model", "tree", *SPLIT_COLUMNS),
        data.districts,
    )


class CityModelStore:
    """Storage for per-city models. Each save replaces all of them atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._journal = CommitLog(spark, f"{path}/journal")

    def save(self, forecasters: CityForecasters) -> None:
        """Save these models, replacing all previously saved ones."""
        folder = uuid.uuid4().hex
        tables = forecasters._asdict()
        writes = (
            partial(df.write.parquet, f"{self._path}/{folder}/{name}")
            for name, df in tables.items()
        )
        run_concurrently(self._spark, writes)
        self._journal.record({"folder": folder})

    def load(self, city_id: int | None = None) -> CityForecasters:
        """Load the models of all cities, or only that of ``city_id``. Raises ``KeyError`` if that city has none."""
        entry = self._journal.latest()
        if entry is None:
            raise FileNotFoundError(f"No models are saved in {self._path}.")
        folder = f"{self._path}/{entry['folder']}"
        tables = [
            self._spark.read.parquet(f"{folder}/{name}")
            for name in CityForecasters._fields
        ]
        if city_id is not None:
            tables = [table.filter(F.col("model") == city_id) for table in tables]
            if tables[0].isEmpty():
                raise KeyError(f"City {city_id} has no model.")
        return CityForecasters(*tables)


def cities_without_model(forecasters: CityForecasters, df: DataFrame) -> DataFrame:
    """Return the cities in ``df`` that ``predict`` drops for lack of a model, with their row counts in ``rows``."""
    row_counts = df.groupBy("city_id").agg(F.count("*").alias("rows"))
    return row_counts.join(forecasters.models, "city_id", "left_anti")
