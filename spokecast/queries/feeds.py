"""Queries that parse, validate and ingest raw responses from the live station API."""

from pyspark.sql import DataFrame, SparkSession

from spokecast.operators.quality import compare_batches
from spokecast.plans.ingest import run_ingest_job
from spokecast.plans.workspace import Workspace
from spokecast.session import stored
from spokecast.sources import station_feeds
from spokecast.sources.tables import read_home_weather, read_table, get_table_path


def parse_station_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid payloads into snapshot rows and report invalid ones."""
    feeds = read_table(spark, data_dir, "station_feeds")
    validated_df = stored(
        station_feeds.validate_payloads(station_feeds.deduplicate_payloads(feeds)),
        "payloads",
    )
    station_feeds.report_invalid_feeds(validated_df)
    return station_feeds.explode_stations(validated_df)


def feed_poll_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize received and failed payloads per poll and system."""
    return station_feeds.summarize_polls(read_table(spark, data_dir, "station_feeds"))


def live_batch_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the schema and value ranges of polled rows with those of the raw historical snapshots."""
    history_df = spark.read.parquet(get_table_path(data_dir, "station_snapshots")).drop(
        "source_file"
    )
    live_df = station_feeds.parse_station_feed(
        read_table(spark, data_dir, "station_feeds")
    )
    return compare_batches(
        history_df,
        live_df.drop("payload_id"),
        ("latitude", "longitude", "bikes", "free"),
    )


def daily_live_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live ingest job for all available dates and return the stored snapshots."""
    feeds = read_table(spark, data_dir, "station_feeds")
    return run_ingest_job(
        Workspace.fresh(spark), feeds, read_home_weather(spark, data_dir)
    )
