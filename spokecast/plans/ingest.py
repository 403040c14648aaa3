"""Live ingestion job: store one station poll per day and the next day's weather forecast."""

import logging
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokecast.functions.instants import local_date, within_days
from spokecast.plans.weather_store import upsert_forecasts
from spokecast.plans.workspace import Workspace
from spokecast.session import run_concurrently
from spokecast.settings import Settings
from spokecast.sources.station_feeds import parse_station_feed, summarize_polls

log = logging.getLogger(__name__)


def filter_by_fetch_date(
    payloads: DataFrame, start_date: date | None, end_date: date, settings: Settings
) -> DataFrame:
    """Keep the payloads fetched on the local dates ``start_date`` (if given) through ``end_date``.

    Spark cannot push a TIMESTAMP_NTZ filter down to Parquet. Also filtering on the ID range of the
    matching payloads enables data skipping, so the payload bodies of other days are not read.
    """
    filtered_payloads = payloads.filter(
        within_days("fetched_at", start_date, end_date, settings.time_zone)
    )
    min_id, max_id = filtered_payloads.agg(
        F.min("payload_id"), F.max("payload_id")
    ).first()
    return filtered_payloads.filter(F.col("payload_id").between(min_id, max_id))


def _find_first_valid_polls(feeds: DataFrame, settings: Settings) -> dict[str, str]:
    """Map each day to the time of its earliest poll with a valid payload, logging failed polls and payloads."""
    daily_stats = (
        summarize_polls(feeds, settings)
        .groupBy(F.expr("CAST(poll_date AS STRING) AS day"))
        .agg(
            F.expr(
                "CAST(min(IF(poll_failed, NULL, fetched_at)) AS STRING) AS first_usable"
            ),
            F.expr(
                "CAST(min(IF(poll_failed, fetched_at, NULL)) AS STRING) AS first_failed"
            ),
            F.expr("count(DISTINCT IF(poll_failed, fetched_at, NULL)) AS failed_polls"),
            F.expr("sum(failed) AS failed_payloads"),
        )
    )
    poll_time_by_day = {}
    for day, first_usable, first_failed, failed_polls, failed_payloads in sorted(
        daily_stats.collect()
    ):
        if failed_payloads:
            log.warning(
                "%s: skipped %d unusable station payloads", day, failed_payloads
            )
        if failed_polls:
            log.error(
                "%s: everything failed in %d polls, first at %s",
                day,
                failed_polls,
                first_failed,
            )
        if first_usable:
            poll_time_by_day[day] = first_usable
    return poll_time_by_day


def store_daily_snapshots(workspace: Workspace, feeds: DataFrame) -> None:
    """Store the earliest valid poll of each local day that has no partition yet, in a single write."""
    settings = workspace.settings
    table = workspace.live_snapshots
    poll_time_by_day = _find_first_valid_polls(feeds, settings)
    if not poll_time_by_day:
        log.warning("No usable poll has landed, so there is no snapshot to store")
    for day in sorted(poll_time_by_day.keys() & table.partitions()):
        log.info("%s: the snapshot is stored already", day)
        del poll_time_by_day[day]
    if table.exists() and not poll_time_by_day:
        return
    poll_times = (
        F.lit(time).cast("timestamp_ntz") for time in poll_time_by_day.values()
    )
    snapshots = parse_station_feed(
        feeds.filter(F.col("fetched_at").isin(*poll_times)), settings
    )
    with_date = snapshots.select(
        local_date("timestamp", settings.time_zone).alias("snapshot_date"), "*"
    )
    with_source_file = with_date.withColumn(
        "source_file", F.expr("concat('live-', CAST(snapshot_date AS STRING))")
    )
    table.replace_partitions(with_source_file.drop("payload_id"), also=poll_time_by_day)
    log.info("Stored the snapshots of %d days", len(poll_time_by_day))


def run_ingest_job(
    workspace: Workspace,
    feeds: DataFrame,
    weather_payloads: DataFrame,
    day: date | None = None,
) -> DataFrame:
    """Store the day's station snapshot and upsert the next day's weather forecast.

    Forecasts can be backfilled but snapshots cannot, so a weather failure only logs a warning.

    Args:
        workspace: Storage for the snapshots and the weather.
        feeds: Raw responses from the station API.
        weather_payloads: Raw responses from the weather API.
        day: The local date to ingest. Defaults to all landed days.

    Returns:
        All stored live snapshots.
    """

    def filter_to_day(payloads: DataFrame) -> DataFrame:
        return (
            payloads
            if day is None
            else filter_by_fetch_date(payloads, day, day, workspace.settings)
        )

    def store_forecast() -> None:
        try:
            upsert_forecasts(workspace, filter_to_day(weather_payloads))
        except (PySparkException, Py4JJavaError, OSError, ValueError) as exc:
            log.warning("The weather forecast was not stored: %s", exc)

    def store_poll() -> None:
        store_daily_snapshots(workspace, filter_to_day(feeds))

    run_concurrently(workspace.spark, [store_poll, store_forecast])
    return workspace.live_snapshots.read().drop("source_file")


def union_live_snapshots(workspace: Workspace, history: DataFrame) -> DataFrame:
    """Union the historical snapshots with the daily polls and streamed snapshots, by column name."""
    if workspace.live_snapshots.exists():
        daily_snapshots = workspace.live_snapshots.read().drop("snapshot_date")
        history = history.unionByName(daily_snapshots, allowMissingColumns=True)
    if workspace.feed_snapshots.exists():
        streamed_snapshots = workspace.feed_snapshots.read().withColumn(
            "source_file", F.expr("concat('feed-', payload_id)")
        )
        history = history.unionByName(
            streamed_snapshots.drop("payload_id"), allowMissingColumns=True
        )
    return history
