"""Data quality checks on the raw snapshots. Review these before relying on demand figures."""

from pyspark.sql import DataFrame, SparkSession

from spokecast.operators import quality
from spokecast.sources.tables import read_table


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "station_snapshots")


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, station count and date range of the snapshot history."""
    return quality.dataset_summary(_snapshots(spark, data_dir))


def file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row count, station count and date range per source file, to detect incomplete files and late data."""
    return quality.file_summary(_snapshots(spark, data_dir))


def snapshot_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column and out-of-range ``bikes`` values."""
    return quality.quality_audit(_snapshots(spark, data_dir))


def gauge_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for available bikes and empty docks."""
    return quality.gauge_stats(_snapshots(spark, data_dir))


def bikes_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of bike counts per system, with values clamped to between 0 and 30."""
    return quality.bikes_histogram(_snapshots(spark, data_dir))


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time since each station's previous observation, to detect stations that stop reporting."""
    return quality.snapshot_gaps(_snapshots(spark, data_dir))


def snapshot_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median, p95, p99 and maximum gap between observations, by system."""
    return quality.snapshot_cadence(snapshot_gaps(spark, data_dir))


def approx_snapshot_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate gap quantiles by system and month."""
    return quality.approx_monthly_cadence(snapshot_gaps(spark, data_dir))


def monthly_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct stations per month, pivoted by system, to detect a shrinking network."""
    return quality.monthly_station_counts(_snapshots(spark, data_dir))


def approx_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct station counts by system and month, with totals."""
    return quality.approx_monthly_station_counts(_snapshots(spark, data_dir))
