"""Queries that run each streaming job until all available source files are processed."""

from pyspark.sql import DataFrame, SparkSession

from spokecast.plans.weather_store import load_weather
from spokecast.plans.workspace import Workspace
from spokecast.queries.weather import get_workspace_with_weather
from spokecast.sources.district_maps import read_home_zones
from spokecast.sources.tables import read_table, stream_table
from spokecast.streaming import demand, features, feeds, quality, weather


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream deduplicated station payloads into the snapshots table."""
    workspace = Workspace.fresh(spark)
    payloads = stream_table(spark, data_dir, "station_feeds")
    feeds.start_feed_ingest(workspace, payloads).awaitTermination()
    return workspace.table(feeds.SNAPSHOTS_TABLE).read()


def stream_feed_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill district demand from historical snapshots, then update it from the hourly payload stream."""
    workspace = Workspace.fresh(spark)
    payloads = stream_table(spark, data_dir, "hourly_feeds")
    history = read_table(spark, data_dir, "station_snapshots")
    zones = read_home_zones(spark, data_dir)
    feeds.start_feed_demand(workspace, payloads, history, zones).awaitTermination()
    return workspace.district_demand.read().drop("city_id")


def stream_station_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the snapshot stream into a table of rentals per station and day."""
    workspace = Workspace.fresh(spark)
    snapshots = stream_table(spark, data_dir, "station_snapshots")
    demand.start_demand_stream(workspace, snapshots).awaitTermination()
    return workspace.station_days.read()


def stream_district_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the snapshot stream into a table of rentals and active stations per district and day."""
    workspace = Workspace.fresh(spark)
    snapshots = stream_table(spark, data_dir, "station_snapshots")
    demand.start_demand_stream(
        workspace, snapshots, read_home_zones(spark, data_dir)
    ).awaitTermination()
    return workspace.district_demand.read().drop("city_id")


def stream_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the snapshot stream into a table of data quality counts per system and day."""
    workspace = Workspace.fresh(spark)
    snapshots = stream_table(spark, data_dir, "station_snapshots")
    quality.start_quality_stream(workspace, snapshots).awaitTermination()
    return workspace.report(quality.QUALITY_REPORT_TABLE).read()


def stream_weather_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed forecasts into the daily weather table."""
    workspace = get_workspace_with_weather(spark, data_dir)
    payloads = stream_table(spark, data_dir, "weather_payloads")
    weather.start_weather_stream(workspace, payloads).awaitTermination()
    return load_weather(workspace)


def stream_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored feature matrix from the stream of daily district demand."""
    workspace = Workspace.fresh(spark)
    district_demand = stream_table(spark, data_dir, "district_demand")
    daily_weather = read_table(spark, data_dir, "weather_days")
    features.start_feature_stream(
        workspace, district_demand, daily_weather
    ).awaitTermination()
    return workspace.features.read()
