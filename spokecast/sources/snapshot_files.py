"""Readers for a landing directory of snapshot files."""

import logging
from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokecast.operators.snapshots import filter_main_systems
from spokecast.schemas import SNAPSHOT_SCHEMA
from spokecast.settings import DEFAULTS, Settings
from spokecast.sources.files import get_qualified_uri, list_directory
from spokecast.sources.tables import replace_nan_with_null

log = logging.getLogger(__name__)


def _source_file_column(folder_uri: str, file_names: Sequence[str]) -> Column:
    """Return a column with the name of the top-level file or subdirectory each row was read from."""
    start_pos = len(folder_uri.rstrip("/")) + 2
    name_expr = f"substring_index(substring(_metadata.file_path, {start_pos}), '/', 1)"
    if all(quote(name) == name for name in file_names):
        return F.expr(name_expr)
    # Paths are percent-encoded, but plus signs are literal and must not be decoded as spaces.
    return F.expr(f"url_decode(replace({name_expr}, '+', '%2B'))")


def _list_source_files(spark: SparkSession, folder: str) -> list[str]:
    file_names = [
        name
        for name in list_directory(spark, folder)
        if name.endswith(".parquet") and not name.startswith(("_", "."))
    ]
    if not file_names:
        raise FileNotFoundError(f"There are no Parquet files in {folder}.")
    return file_names


def list_snapshot_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``source_file`` values that ``read_snapshot_folder`` can return, without opening any files."""
    files_df = spark.read.format("binaryFile").load(
        f"{folder}/*.parquet", pathGlobFilter="*.parquet"
    )
    return files_df.select(
        _source_file_column(
            get_qualified_uri(spark, folder), _list_source_files(spark, folder)
        ).alias("source_file")
    )


def read_snapshot_folder(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
    nanoseconds: bool = False,
) -> DataFrame:
    """Read every ``*.parquet`` in a directory into one DataFrame of the main systems' snapshots.

    Each source may be a file or a directory of part files; its name is stored in ``source_file``. Columns
    are resolved by name, missing columns are null, and narrower numeric types are widened.

    Args:
        spark: The Spark session.
        folder: The landing directory. Non-Parquet files are ignored.
        settings: Specifies the systems to keep.
        nanoseconds: Whether the files store timestamps in nanoseconds, as written by pandas.
    """
    file_names = _list_source_files(spark, folder)
    log.info("Found %d snapshot files in %s", len(file_names), folder)

    schema = (
        SNAPSHOT_SCHEMA.replace("timestamp_ntz", "bigint")
        if nanoseconds
        else SNAPSHOT_SCHEMA
    )
    df = spark.read.schema(schema).parquet(
        f"{folder}/*.parquet", pathGlobFilter="*.parquet"
    )
    df = df.withColumn(
        "source_file", _source_file_column(get_qualified_uri(spark, folder), file_names)
    )
    if nanoseconds:
        timestamp_expr = (
            "timestampadd(MICROSECOND, timestamp DIV 1000, TIMESTAMP_NTZ'1970-01-01')"
        )
        df = df.withColumn("timestamp", F.expr(timestamp_expr))
    return replace_nan_with_null(filter_main_systems(df, settings))
