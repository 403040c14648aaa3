"""Exploratory analysis of district demand for all cities."""

from pyspark.sql import DataFrame, SparkSession

from spokecast.operators import preview, profiles
from spokecast.operators.distributions import describe_daily_series
from spokecast.schemas import DISTRICT_KEY, DISTRICT_DAY_KEY
from spokecast.sources.tables import read_demand_and_weather, read_table


def district_demand_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of daily rentals per district."""
    return describe_daily_series(
        read_table(spark, data_dir, "district_demand"), DISTRICT_KEY, "rentals"
    )


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean daily rentals per district and weekday."""
    return profiles.weekday_profile(read_table(spark, data_dir, "district_demand"))


def month_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean daily rentals per district and month of the year."""
    return profiles.month_profile(read_table(spark, data_dir, "district_demand"))


def month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean daily rentals into a district-by-month matrix for a heat map."""
    return profiles.month_pivot(read_table(spark, data_dir, "district_demand"))


def most_observed_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's district with the most days of data, used to prototype features."""
    return profiles.most_observed_district(
        read_table(spark, data_dir, "district_demand")
    )


def lag_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each district's rental autocorrelation at lags of 1 to 21 rows, to guide lag selection."""
    return profiles.lag_autocorrelation(read_table(spark, data_dir, "district_demand"))


def city_weather_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each city's total daily rentals with its daily weather."""
    return profiles.city_weather_demand(*read_demand_and_weather(spark, data_dir))


def weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each weather measure with total daily rentals, per city."""
    return profiles.weather_correlation(*read_demand_and_weather(spark, data_dir))


def feature_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build candidate features from absolute rentals for each city's most observed district."""
    return profiles.feature_preview(*read_demand_and_weather(spark, data_dir))


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each candidate feature with next-day rentals."""
    return profiles.feature_correlation(feature_preview(spark, data_dir))


def ordered_preview(
    spark: SparkSession, data_dir: str, head: int = 10, tail: int = 5
) -> DataFrame:
    """Return the first ``head`` and last ``tail`` demand rows, ordered by city, district and date."""
    demand = read_table(spark, data_dir, "district_demand").select(
        *DISTRICT_DAY_KEY, "rentals", "active_stations"
    )
    return preview.ordered_preview(demand, DISTRICT_DAY_KEY, head=head, tail=tail)
