"""Generic operators for keyed tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokecast.session import checkpoint_dataframe


def require_same_columns(table_schema: StructType, updates_schema: StructType) -> None:
    """Raise ``ValueError`` unless both schemas have the same column names and types, in any order."""
    expected, actual = (
        {f"{field.name} {field.dataType.simpleString()}" for field in schema}
        for schema in (table_schema, updates_schema)
    )
    if expected != actual:
        raise ValueError(
            f"The updates do not have the table's columns: they lack {sorted(expected - actual)} "
            f"and add {sorted(actual - expected)}."
        )


def anti_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose keys do not occur in ``other_df``."""
    return df.join(other_df.select(*keys).distinct(), list(keys), "left_anti").select(
        *df.columns
    )


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the full row with the highest ``order_by`` values for each key.

    Partial aggregation reduces a skewed key to one row per task before the shuffle.
    """
    value_cols = ", ".join(column for column in df.columns if column not in keys)
    max_row = F.expr(
        f"max_by(struct({value_cols}), struct({', '.join(order_by)})) AS winner"
    )
    return df.groupBy(*keys).agg(max_row).select(*keys, "winner.*")


def index_distinct_values(df: DataFrame, column: str, alias: str) -> DataFrame:
    """Assign zero-based indices to a column's sorted distinct values, without a single-partition sort.

    Values are numbered within range partitions, then offset by the sizes of the preceding partitions.
    The checkpoint fixes the partition boundaries, which Spark chooses by random sampling.
    """
    sorted_df = df.select(column).distinct().orderBy(column)
    partitioned_df = checkpoint_dataframe(
        sorted_df.selectExpr(
            column,
            "spark_partition_id() AS range",
            "monotonically_increasing_id() AS id",
        )
    )
    offsets_df = (
        partitioned_df.groupBy("range")
        .agg(F.count("*").alias("size"), F.max("id").alias("last_id"))
        .withColumn(
            "shift", F.sum("size").over(Window.orderBy("range")) - 1 - F.col("last_id")
        )
    )
    return partitioned_df.join(offsets_df, "range").selectExpr(
        column, f"CAST(id + shift AS INT) AS {alias}"
    )
