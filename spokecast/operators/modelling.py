"""Select feature rows for model training, testing and serving."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokecast.functions.values import all_not_null
from spokecast.operators.keyed import index_distinct_values
from spokecast.schemas import (
    DISTRICT_DAY_KEY,
    MODEL_INPUT_COLUMNS,
    NUMERIC_INPUT_COLUMNS,
    TARGET_COLUMN,
)
from spokecast.session import stored
from spokecast.settings import DEFAULTS, Settings


def is_complete() -> Column:
    """Return a predicate that is true when all model inputs and the target are non-null."""
    return all_not_null((*MODEL_INPUT_COLUMNS, TARGET_COLUMN))


def _is_modelled(settings: Settings) -> Column:
    return ~F.col("district").isin(*settings.low_demand_districts)


def split_by_date(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add a ``split`` column: ``train`` before the split date and ``test`` on or after it.

    A random split would leak future data into the training set.
    """
    return df.withColumn(
        "split", F.expr(f"IF(date < DATE'{settings.split_date}', 'train', 'test')")
    )


def filter_train_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return df.filter("split = 'train'")


def filter_test_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the test split."""
    return df.filter("split = 'test'")


def select_modelling_rows(
    features_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the modelled districts' rows with non-null inputs and target, adding their ``split``."""
    modelling_df = split_by_date(
        features_df.filter(is_complete() & _is_modelled(settings)), settings
    )
    return modelling_df.selectExpr(
        *DISTRICT_DAY_KEY,
        "split",
        *NUMERIC_INPUT_COLUMNS,
        TARGET_COLUMN,
        "rentals_tomorrow",
    )


def matrix_summary(features_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count the total, complete and retained modelling rows of the feature matrix per city and split."""
    return (
        split_by_date(features_df, settings)
        .withColumn("complete", is_complete())
        .withColumn("kept", F.col("complete") & _is_modelled(settings))
        .groupBy("city_id", "split")
        .agg(
            F.count("*").alias("total_rows"),
            F.count_if("complete").alias("complete_rows"),
            F.count_if("kept").alias("kept_rows"),
            F.expr("count(DISTINCT IF(kept, district, NULL)) AS districts"),
            F.expr("min(IF(kept, date, NULL)) AS first_date"),
            F.expr("max(IF(kept, date, NULL)) AS last_date"),
        )
    )


def encode_features(df: DataFrame) -> DataFrame:
    """Encode modelling rows as a numeric ``inputs`` array and a ``label``, usable with any estimator.

    Districts are indexed in name order. ``df`` is read twice, so pass a materialised table.
    """
    input_cols = ", ".join(("district_index", *NUMERIC_INPUT_COLUMNS))
    # Materialise the index so Spark knows its size and broadcasts it, avoiding a skewed shuffle by district.
    district_index_df = stored(
        index_distinct_values(df, "district", "district_index"), "districts"
    )
    return df.join(district_index_df, "district").selectExpr(
        *DISTRICT_DAY_KEY,
        "split",
        "district_index",
        f"CAST(array({input_cols}) AS ARRAY<DOUBLE>) AS inputs",
        f"{TARGET_COLUMN} AS label",
    )


def select_serving_rows(
    features_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the modelled districts' rows, flagged ``ready`` if no input is null. The target is not required."""
    return features_df.filter(_is_modelled(settings)).withColumn(
        "ready", all_not_null(MODEL_INPUT_COLUMNS)
    )
