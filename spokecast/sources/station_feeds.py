"""Parsing and validation of raw responses from the live station API."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokecast.functions.instants import local_date
from spokecast.functions.values import parse_strict_json
from spokecast.operators.snapshots import filter_main_systems
from spokecast.settings import DEFAULTS, Settings
from spokecast.sources.rejects import report_rejects

# Declaring ``extra`` as a string keeps that free-form object as raw JSON.
_STATION_SCHEMA = """id: string, name: string, latitude: double, longitude: double,
    free_bikes: int, empty_slots: bigint, extra: string"""

# One field is enough to count stations; the parser skips undeclared fields.
_MINIMAL_STATION_SCHEMA = "free_bikes: int"

_REJECT_REASON_EXPR = """CASE
    WHEN http_status IS NULL THEN 'no answer'
    WHEN http_status >= 400 THEN 'error status'
    WHEN parsed.whole IS NOT TRUE THEN 'invalid JSON'
    WHEN parsed.document.network.stations IS NULL THEN 'no station list' END"""


def deduplicate_payloads(
    feeds_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate the main systems' payloads by ``payload_id``. Duplicates are dropped map-side before the shuffle."""
    return filter_main_systems(feeds_df, settings).dropDuplicates(["payload_id"])


def validate_payloads(
    feeds_df: DataFrame, station_schema: str = _STATION_SCHEMA
) -> DataFrame:
    """Parse each response body into ``stations``, recording any reject reason in ``problem``."""
    body_schema = f"struct<network: struct<stations: array<struct<{station_schema}>>>>"
    return (
        feeds_df.withColumn("parsed", parse_strict_json("body", body_schema))
        .withColumn("problem", F.expr(_REJECT_REASON_EXPR))
        .selectExpr(
            "payload_id",
            "tag",
            "fetched_at",
            "problem",
            "IF(problem IS NULL, parsed.document.network.stations, NULL) AS stations",
        )
    )


def explode_stations(validated_df: DataFrame) -> DataFrame:
    """Explode validated payloads into one snapshot per station entry. Missing bike counts default to 0."""
    stations_df = validated_df.selectExpr(
        "payload_id", "tag", "fetched_at", "inline(nvl(stations, array()))"
    )
    return stations_df.selectExpr(
        "payload_id",
        "tag",
        "id",
        "id AS nuid",
        "name",
        "latitude",
        "longitude",
        "coalesce(free_bikes, 0) AS bikes",
        "CAST(empty_slots AS DOUBLE) AS free",
        "coalesce(extra, '{}') AS extra",
        "fetched_at AS timestamp",
    )


def parse_station_feed(feeds_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Flatten the main systems' valid payloads into snapshots, keeping their ``payload_id``."""
    return explode_stations(validate_payloads(deduplicate_payloads(feeds_df, settings)))


def report_invalid_feeds(validated_df: DataFrame) -> dict[str, int]:
    """Log warnings for payloads that failed validation and return counts by reason."""
    return report_rejects(validated_df, "payload_id", "station payloads")


def summarize_polls(feeds_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count payloads, failures and stations per poll and system, and flag polls where every payload failed."""
    station_counts_df = validate_payloads(
        deduplicate_payloads(feeds_df, settings), _MINIMAL_STATION_SCHEMA
    ).selectExpr("fetched_at", "tag", "array_size(stations) AS entries")
    per_system_df = station_counts_df.groupBy("fetched_at", "tag").agg(
        local_date("fetched_at", settings.time_zone).alias("poll_date"),
        F.expr("count(*) AS payloads"),
        F.expr("count_if(entries IS NULL) AS failed"),
        F.expr("coalesce(sum(entries), 0) AS stations"),
    )
    all_failed = F.expr("bool_and(failed = payloads)").over(
        Window.partitionBy("fetched_at")
    )
    return per_system_df.withColumn("poll_failed", all_failed)
