"""Maintain the daily weather table: an initial load, then upserts of forecasts and observations."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokecast.functions.instants import from_epoch_seconds
from spokecast.operators.keyed import get_max_row_per_key
from spokecast.operators.weather import (
    RECENCY_COLUMNS,
    filter_complete_days,
    daily_weather,
    get_latest_forecasts,
    get_latest_observations,
)
from spokecast.plans.workspace import Workspace
from spokecast.schemas import CITY_DAY_KEY, WEATHER_COLUMNS
from spokecast.session import run_concurrently
from spokecast.sources.weather_payloads import report_unused_forecasts

log = logging.getLogger(__name__)

# Source precedence for rows with the same city and date, from lowest to highest.
_SOURCE_PRIORITY = "array_position(array('history', 'forecast', 'observation'), source)"


def _with_source_metadata(daily_df: DataFrame, source: str) -> DataFrame:
    return daily_df.selectExpr(
        *CITY_DAY_KEY,
        *WEATHER_COLUMNS,
        "CAST(NULL AS TIMESTAMP_NTZ) AS fetched_at",
        "CAST(NULL AS BIGINT) AS payload_id",
        f"'{source}' AS source",
    )


def load_weather(workspace: Workspace) -> DataFrame:
    """Read the daily weather table without its source metadata columns."""
    return workspace.weather.read().drop("source", *RECENCY_COLUMNS)


def seed_weather(workspace: Workspace, daily_df: DataFrame) -> None:
    """Overwrite the weather table with ``daily_df``, tagged with the ``history`` source."""
    workspace.weather.overwrite(_with_source_metadata(daily_df, "history"))


def load_or_build_weather(
    workspace: Workspace,
    payloads: DataFrame,
    first_date: date | None,
    last_date: date | None,
) -> DataFrame:
    """Load the weather table, building it from archive payloads for this UTC date range if it is missing.

    An existing table is reused regardless of its date range. Extend it with ``refresh_observations``.
    """
    if workspace.weather.exists():
        log.info("Reusing the daily weather in %s", workspace.weather.path)
    else:
        in_date_range = F.col("timestamp").cast("date").between(first_date, last_date)
        hourly_df = get_latest_observations(payloads, workspace.settings).filter(
            in_date_range
        )
        seed_weather(workspace, daily_weather(hourly_df))
        log.info("Stored the daily weather from %s to %s", first_date, last_date)
    return load_weather(workspace)


def _merge_by_priority(stored: DataFrame, updates: DataFrame) -> DataFrame:
    return get_max_row_per_key(
        stored.unionByName(updates), CITY_DAY_KEY, (_SOURCE_PRIORITY, *RECENCY_COLUMNS)
    )


def upsert_forecasts(workspace: Workspace, payloads: DataFrame) -> None:
    """Upsert next-day forecasts into the weather table, creating the table if needed.

    A forecast replaces the entire row for its day, unless that row is a newer forecast or an observation.
    The upsert is therefore idempotent and independent of payload order.
    """
    forecasts = get_latest_forecasts(payloads, workspace.settings).withColumn(
        "source", F.lit("forecast")
    )
    run_concurrently(
        workspace.spark,
        [
            lambda: workspace.weather.merge(forecasts, _merge_by_priority),
            lambda: report_unused_forecasts(payloads, workspace.settings),
        ],
    )


def refresh_observations(
    workspace: Workspace,
    payloads: DataFrame,
    date_range: tuple[date, date] | None = None,
) -> DataFrame:
    """Upsert observed weather for every day that is complete in the archive.

    If ``date_range`` (first and last UTC date) is given, only local days overlapping it are refreshed,
    using only the archive payloads that cover them. Returns the weather table, with ``refreshed``
    flagging the observed rows.
    """
    date_filter = F.lit(True)
    if date_range is not None:
        first_date = date_range[0] - timedelta(days=1)
        last_date = date_range[1] + timedelta(days=1)
        payload_start, payload_end = (
            from_epoch_seconds(column).cast("date") for column in ("start_s", "end_s")
        )
        payloads = payloads.filter(
            (payload_start - 1 <= last_date) & (payload_end + 1 >= first_date)
        )
        date_filter = F.col("date").between(first_date, last_date)
    observations = daily_weather(
        get_latest_observations(payloads, workspace.settings)
    ).filter(date_filter)
    updates = _with_source_metadata(
        filter_complete_days(observations, workspace.settings), "observation"
    )
    workspace.weather.upsert(updates, CITY_DAY_KEY)
    return workspace.weather.read().selectExpr(
        *CITY_DAY_KEY, *WEATHER_COLUMNS, "source = 'observation' AS refreshed"
    )
