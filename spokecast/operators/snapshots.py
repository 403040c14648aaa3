"""Filters for selecting valid snapshots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokecast.functions.values import all_not_null
from spokecast.settings import DEFAULTS, Settings

IDENTITY_COLUMNS = ("nuid", "name", "latitude", "longitude")


def filter_main_systems(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Keep the rows whose ``tag`` exactly matches a main system."""
    return df.filter(F.col("tag").isin(*settings.systems))


def has_station_identity() -> Column:
    """Return a predicate that is true when the station ID, name and coordinates are all non-null."""
    return all_not_null(IDENTITY_COLUMNS)
