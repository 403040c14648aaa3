"""Readers for the input tables in a data directory, using their declared schemas."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokecast.functions.values import nan_to_null
from spokecast.schemas import INPUT_TABLE_SCHEMAS
from spokecast.settings import DEFAULTS, Settings

DEFAULT_BATCH_BYTES = 16 * 2**30


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column, so missing values have a single representation."""
    float_columns = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    return df.withColumns({name: nan_to_null(f"`{name}`") for name in float_columns})


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory of Parquet files."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table using its schema from ``INPUT_TABLE_SCHEMAS``."""
    return replace_nan_with_null(
        spark.read.schema(INPUT_TABLE_SCHEMAS[table_name]).parquet(
            get_table_path(data_dir, table_name)
        )
    )


def read_demand_and_weather(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read ``district_demand`` and ``weather_days``, the two inputs for feature engineering."""
    return read_table(spark, data_dir, "district_demand"), read_table(
        spark, data_dir, "weather_days"
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Read a table from ``INPUT_TABLE_SCHEMAS`` as a file stream, with about ``batch_bytes`` per micro-batch."""
    reader = spark.readStream.schema(INPUT_TABLE_SCHEMAS[table_name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The file source only accepts a single file if the path is a glob pattern.
    return replace_nan_with_null(
        reader.parquet(get_table_path(data_dir, f"{{{table_name}}}"))
    )


def add_home_city_id(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the home ``city_id`` column so the DataFrame works with the multi-city operators."""
    return df.select(F.lit(settings.home_city_id).cast("bigint").alias("city_id"), "*")


def read_home_weather(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read the home city's weather payloads with the same columns as ``weather_payloads``."""
    return add_home_city_id(read_table(spark, data_dir, "home_weather"), settings)


def create_df_from_records(
    spark: SparkSession, records: Sequence[dict], schema: str
) -> DataFrame:
    """Create a DataFrame from a small list of records, such as run metrics. Missing fields are null."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
