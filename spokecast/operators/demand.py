"""Rental demand estimated from decreases in bike counts, aggregated from snapshot to city level.

Snapshots record bike counts, not trips. Each decrease in a station's count within a local day is counted
as that many rentals; increases are returns or restocking and are ignored.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokecast.functions.calendar import weekday_name
from spokecast.functions.instants import local_date, is_in_dates
from spokecast.operators.snapshots import (
    IDENTITY_COLUMNS,
    has_station_identity,
    filter_main_systems,
)
from spokecast.session import spread, stored
from spokecast.settings import DEFAULTS, Settings

STATION_DAY_KEYS = ("nuid", "date", "tag")

# ``greatest`` skips nulls, so a null current or previous count yields zero rentals.
_BIKE_DROP_EXPR = "greatest(CAST(previous AS BIGINT) - bikes, 0)"
# Break timestamp ties by ascending bike count, so conflicting readings are not counted as rentals.
_READING_COLUMNS = ("timestamp", "bikes")
_IDENTIFIED_READING_COLUMNS = (*_READING_COLUMNS, "name", "latitude", "longitude")
_DEDUP_BATCH_SIZE = 10_000


def with_local_date(snapshots: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Filter to main-system snapshots with a station id and add their local ``date``."""
    valid_df = filter_main_systems(snapshots, settings).filter("nuid IS NOT NULL")
    return valid_df.withColumn("date", local_date("timestamp", settings.time_zone))


def repartition_by_station_day(snapshots: DataFrame) -> DataFrame:
    """Shuffle snapshots into small partitions, keyed by station-day and input partition id (``origin``)."""
    return spread(
        snapshots.withColumn("origin", F.spark_partition_id()),
        *STATION_DAY_KEYS,
        "origin",
    )


def deduplicate_readings(
    snapshots: DataFrame, reading_cols: Sequence[str] = _IDENTIFIED_READING_COLUMNS
) -> DataFrame:
    """Deduplicate each station-day's readings per input partition, with the row count in ``copies``.

    Nearly all readings are distinct, so map-side aggregation would hold a task's entire input in memory. The
    rows are shuffled into small partitions and aggregated there instead. Downstream window partitions then hold
    one station-day each, so neither a busy station nor a heavily duplicated row overloads a task.
    """
    shuffled_df = repartition_by_station_day(snapshots)
    return (
        shuffled_df.groupBy(*STATION_DAY_KEYS, "origin", *reading_cols)
        .agg(F.count("*").alias("copies"))
        .drop("origin")
    )


def _with_previous_reading(
    deduped_df: DataFrame, reading_cols: Sequence[str]
) -> DataFrame:
    previous_bikes = F.lag("bikes").over(
        Window.partitionBy(*STATION_DAY_KEYS).orderBy(*reading_cols)
    )
    return spread(deduped_df, *STATION_DAY_KEYS).withColumn("previous", previous_bikes)


def snapshot_drops(snapshots: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute the rentals between each snapshot and the previous one on the same local day."""
    deduped_df = deduplicate_readings(
        with_local_date(snapshots, settings), _READING_COLUMNS
    )
    # Restore duplicates in bounded batches per task. Each follows an identical reading, so ``previous`` is ``bikes``.
    duplicates_df = (
        deduped_df.filter("copies > 1")
        .withColumn(
            "start", F.expr(f"explode(sequence(1L, copies - 1, {_DEDUP_BATCH_SIZE}L))")
        )
        .repartition(
            snapshots.sparkSession.sparkContext.defaultParallelism, "timestamp", "start"
        )
        .withColumn(
            "repeat",
            F.expr(
                f"explode(sequence(1L, least(copies - start, {_DEDUP_BATCH_SIZE}L)))"
            ),
        )
        .withColumn("previous", F.col("bikes"))
    )
    # The filter is always true, but it stops ``copies`` being pruned, so both branches reuse one scan and exchange.
    first_copies_df = _with_previous_reading(
        deduped_df.filter("copies > 0"), _READING_COLUMNS
    )
    return first_copies_df.unionByName(
        duplicates_df.drop("start", "repeat")
    ).selectExpr(
        "tag",
        "nuid",
        "date",
        "timestamp",
        "bikes",
        "previous AS prev_bikes",
        f"{_BIKE_DROP_EXPR} AS rentals",
    )


def station_daily_demand(
    snapshots: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate rentals and snapshots with a bike count by system, station, name, position and local day.

    A snapshot with no name or position still serves as the previous reading for the next one, but its own
    rentals are excluded.
    """
    return aggregate_station_days(
        deduplicate_readings(with_local_date(snapshots, settings))
    )


def aggregate_station_days(deduped_df: DataFrame) -> DataFrame:
    """Compute ``station_daily_demand`` from deduplicated readings. The window and aggregation share one shuffle."""
    return (
        _with_previous_reading(deduped_df, _IDENTIFIED_READING_COLUMNS)
        .filter(has_station_identity())
        .groupBy("tag", *IDENTITY_COLUMNS, "date")
        .agg(
            F.expr(f"sum({_BIKE_DROP_EXPR}) AS rentals"),
            F.expr("sum(nvl2(bikes, copies, 0)) AS snapshots"),
        )
    )


def filter_measurable_station_days(
    station_days: DataFrame, min_snapshots: int = 3, min_share: float = 0.5
) -> DataFrame:
    """Keep the station-days with enough data to measure rentals.

    Station-days with no rentals and fewer than ``min_snapshots`` snapshots say nothing about demand and are dropped.
    So are partial days, whose remaining snapshots total less than ``min_share`` of the daily median.
    """
    observed_df = station_days.filter(
        (F.col("snapshots") >= min_snapshots) | (F.col("rentals") > 0)
    )
    daily_df = observed_df.groupBy("date").agg(F.sum("snapshots").alias("snapshots"))
    # The unpartitioned window is safe because there is only one row per day.
    median_df = daily_df.withColumn(
        "usual", F.percentile("snapshots", 0.5).over(Window.partitionBy())
    )
    return observed_df.join(
        median_df.filter(F.col("snapshots") >= min_share * F.col("usual")),
        "date",
        "left_semi",
    )


def system_daily_demand(station_days: DataFrame) -> DataFrame:
    """Sum rentals per system and day, including stations with no district."""
    return station_days.groupBy("tag", "date").agg(F.sum("rentals").alias("rentals"))


def attach_district(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Add each station's ``district``, null if it has none."""
    return df.join(stations.select("nuid", "district"), "nuid", "left")


def _station_totals_with_district(
    station_days: DataFrame, stations: DataFrame | None
) -> DataFrame:
    """Sum rentals per station and day across systems and names, which avoids skew on the station join key."""
    rentals = F.sum("rentals").alias("rentals")
    if stations is None:
        return station_days.groupBy("nuid", "date", "district").agg(rentals)
    # Repartition first: nearly every key is unique, so map-side aggregation would hold a task's entire input in memory.
    return attach_district(
        spread(station_days, "nuid", "date").groupBy("nuid", "date").agg(rentals),
        stations,
    )


def district_daily_demand(
    station_days: DataFrame, stations: DataFrame | None = None
) -> DataFrame:
    """Aggregate rentals and the exact count of observed stations per day and district.

    If ``stations`` is omitted, ``station_days`` must already have a ``district`` column.
    """
    return (
        _station_totals_with_district(station_days, stations)
        .filter("district IS NOT NULL")
        .groupBy("date", "district")
        .agg(F.sum("rentals").alias("rentals"), F.count("*").alias("active_stations"))
    )


def compute_district_deltas(
    existing_df: DataFrame,
    recomputed_df: DataFrame,
    stations: DataFrame,
    dates: Sequence[date],
) -> DataFrame:
    """Compute the signed deltas to district totals when station-days change or stations move.

    Each affected station-day's old values are subtracted from its former district, and its new values are
    added to its current district. Unchanged values cancel out, and unchanged totals produce no row.

    Args:
        existing_df: Stored station-days, including at least those on ``dates`` and all those of moved stations.
        recomputed_df: Station-days that replace the stored rows with the same system, station and date.
        stations: The ``former_district``, ``district`` and ``moved`` flag of each affected station.
        dates: The dates covered by ``recomputed_df``.
    """
    versions_df = existing_df.selectExpr(
        *STATION_DAY_KEYS, "rentals AS old"
    ).unionByName(
        recomputed_df.selectExpr(*STATION_DAY_KEYS, "rentals AS new"),
        allowMissingColumns=True,
    )
    group_keys = ("nuid", "date", "former_district", "district")
    affected_df = versions_df.join(stations, "nuid").filter(
        F.col("moved") | is_in_dates("date", dates)
    )
    totals_df = (
        spread(affected_df, "nuid", "date")
        .groupBy(*group_keys, "tag")
        .agg(F.sum("old").alias("old"), F.expr("coalesce(sum(new), sum(old)) AS new"))
        .groupBy(*group_keys)
        .agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    )
    deltas_expr = "stack(2, former_district, -old, -1L, district, new, 1L) AS (district, rentals, active_stations)"
    return sum_demand_deltas(totals_df.selectExpr("date", deltas_expr).dropna())


def sum_demand_deltas(deltas_df: DataFrame) -> DataFrame:
    """Sum district totals and deltas, dropping district-days where both sums are 0."""
    metrics = ("rentals", "active_stations")
    totals_df = deltas_df.groupBy(*deltas_df.drop(*metrics).columns).agg(
        *(F.sum(name).alias(name) for name in metrics)
    )
    return totals_df.filter("rentals != 0 OR active_stations != 0")


def city_daily_demand(
    station_days: DataFrame, stations: DataFrame | None = None
) -> DataFrame:
    """Sum citywide rentals per day, with subtotals for stations inside and outside the districts."""
    return (
        _station_totals_with_district(station_days, stations)
        .groupBy("date")
        .agg(
            weekday_name("date").alias("dow_name"),
            F.expr("sum(rentals) AS total_rentals"),
            F.expr("sum(nvl2(district, rentals, 0)) AS zoned_rentals"),
            F.expr("sum(nvl2(district, 0, rentals)) AS unzoned_rentals"),
        )
    )


def suspicious_station_days(
    station_days: DataFrame, system: str, threshold: int = 50, top_n: int = 10
) -> DataFrame:
    """Return a system's top station-days with rentals above ``threshold``, which suggests restocking, not demand.

    ``flagged_total`` counts all station-days above the threshold, including those outside the top ``top_n``.
    """
    # Materialise once, as the count and the ranking would otherwise each recompute all station-days.
    flagged_df = stored(
        station_days.filter((F.col("tag") == system) & (F.col("rentals") > threshold)),
        "flagged",
    )
    sort_keys = (F.desc("rentals"), *IDENTITY_COLUMNS, "date")
    total_df = flagged_df.groupBy("tag").agg(F.count("*").alias("flagged_total"))
    return (
        flagged_df.orderBy(*sort_keys)
        .limit(top_n)
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("tag").orderBy(*sort_keys))
        )
        .join(total_df, "tag")
        .select(
            "place", *IDENTITY_COLUMNS, "date", "rentals", "snapshots", "flagged_total"
        )
    )


def label_changes(current_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Label each current district-day as ``new``, ``changed`` or ``same`` relative to ``previous_df``."""
    join_keys = [
        column
        for column in current_df.columns
        if column not in ("rentals", "active_stations")
    ]
    before_df = previous_df.selectExpr(
        *join_keys, "struct(rentals, active_stations) AS before"
    )
    change_expr = """CASE WHEN before IS NULL THEN 'new'
                     WHEN before = struct(rentals, active_stations) THEN 'same'
                     ELSE 'changed' END AS change"""
    return current_df.join(before_df, join_keys, "left").selectExpr(
        *current_df.columns, change_expr
    )
