"""Data quality checks on raw snapshots: volume, null counts, value ranges and reporting cadence."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField

from spokecast.functions.instants import local_date, minutes_between, utc_month
from spokecast.functions.values import clamp
from spokecast.operators.distributions import (
    describe_counts,
    approx_quantiles,
    exact_quantiles,
)
from spokecast.operators.snapshots import has_station_identity, filter_main_systems
from spokecast.settings import DEFAULTS, Settings

_CADENCE_QUANTILES = {"median_minutes": 0.5, "p95_minutes": 0.95, "p99_minutes": 0.99}

# Suspicious bike counts: negative values, empty stations, and values above a station's capacity.
_BIKE_CHECKS = {"negative": "bikes < 0", "zeros": "bikes = 0", "above_50": "bikes > 50"}


def _bike_check_aggregates() -> list[Column]:
    return [
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in _BIKE_CHECKS.items()
    ]


def dataset_summary(snapshots: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row with the main systems' snapshot count, distinct station count and UTC date range."""
    return filter_main_systems(snapshots, settings).selectExpr(
        "count(*) AS snapshots",
        "count(DISTINCT nuid) AS stations",
        "CAST(min(timestamp) AS DATE) AS first_date",
        "CAST(max(timestamp) AS DATE) AS last_date",
    )


def file_summary(snapshots: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute the ``dataset_summary`` metrics for each file whose most frequent tag is a main system.

    The metrics cover the whole file, including rows with other tags.
    """
    station_stats = snapshots.groupBy("source_file", "tag", "nuid").agg(
        F.count("*").alias("size"),
        F.min("timestamp").alias("start"),
        F.max("timestamp").alias("end"),
    )
    # Grouping sets produce a row per file and tag, and a row (with null tag) per file and station, in one scan.
    subtotals = station_stats.groupingSets(
        [("source_file", "tag"), ("source_file", "nuid")], "source_file", "tag", "nuid"
    ).agg(
        F.sum("size").alias("size"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
    )
    file_stats = subtotals.groupBy("source_file").agg(
        F.expr("min_by(tag, struct(-size, tag)) FILTER (WHERE tag IS NOT NULL) AS tag"),
        F.expr("sum(size) FILTER (WHERE tag IS NOT NULL) AS snapshots"),
        F.expr("count(nuid) AS stations"),
        F.expr("CAST(min(start) AS DATE) AS first_date"),
        F.expr("CAST(max(end) AS DATE) AS last_date"),
    )
    return filter_main_systems(file_stats, settings)


def quality_audit(snapshots: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the null count of each column, with the range check results in the ``bikes`` row."""
    null_counts_sql = ", ".join(
        f"struct('{name}' AS column_name, count_if(`{name}` IS NULL) AS missing)"
        for name in snapshots.columns
    )
    totals = filter_main_systems(snapshots, settings).agg(
        F.count("*").alias("total_rows"),
        F.expr(f"array({null_counts_sql}) AS columns"),
        *_bike_check_aggregates(),
    )
    return totals.selectExpr("*", "inline(columns)").selectExpr(
        "column_name",
        "total_rows",
        "missing",
        "IF(column_name = 'bikes', negative, NULL) AS negative",
        "IF(column_name = 'bikes', above_50, NULL) AS above_50",
        "IF(column_name = 'bikes', try_divide(100D * zeros, total_rows), NULL) AS zero_percent",
    )


def daily_quality_counts(
    snapshots: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate the quality checks per system and local day. Supports batch and streaming input."""
    return (
        filter_main_systems(snapshots, settings)
        .groupBy("tag", local_date("timestamp", settings.time_zone).alias("date"))
        .agg(
            F.count("*").alias("snapshots"),
            F.expr("count_if(bikes IS NULL) AS null_bikes"),
            *_bike_check_aggregates(),
            F.count_if(~has_station_identity()).alias("missing_keys"),
            F.min("bikes").alias("min_bikes"),
            F.max("bikes").alias("max_bikes"),
        )
    )


def gauge_stats(
    snapshots: DataFrame,
    settings: Settings = DEFAULTS,
    gauges: Sequence[str] = ("bikes", "free"),
) -> DataFrame:
    """Return one row of summary statistics per gauge column over the main systems, even for empty input."""
    readings = filter_main_systems(snapshots, settings).select(*gauges)
    placeholder_row = snapshots.sparkSession.range(1, numPartitions=1)
    unpivoted = readings.unionByName(placeholder_row, allowMissingColumns=True).unpivot(
        [], list(gauges), "column_name", "reading"
    )
    return describe_counts(unpivoted, ["column_name"], "reading")


def bikes_histogram(
    snapshots: DataFrame, settings: Settings = DEFAULTS, low: int = 0, high: int = 30
) -> DataFrame:
    """Count snapshots per system and bike count, clamping bike counts between ``low`` and ``high``."""
    return (
        filter_main_systems(snapshots, settings)
        .filter("bikes IS NOT NULL")
        .groupBy("tag", clamp("bikes", low, high).alias("bucket"))
        .agg(F.count("*").alias("snapshots"))
    )


def snapshot_gaps(snapshots: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute the minutes between each station's consecutive timestamps, including across days.

    Intraday gaps come from each day's distinct timestamps. The per-station window uses only each day's
    first and last timestamp, so its size is bounded by the number of days however often a station reports.
    """
    valid_snapshots = filter_main_systems(snapshots, settings).filter(
        "nuid IS NOT NULL"
    )
    by_day = valid_snapshots.groupBy(
        "tag", "nuid", F.col("timestamp").cast("date").alias("day")
    )
    daily_timestamps = by_day.agg(
        F.sort_array(F.collect_set("timestamp")).alias("instants")
    )
    pairs_sql = "arrays_zip(slice(instants, 2, size(instants)), instants)"
    intraday_pairs = daily_timestamps.selectExpr(
        "tag", "nuid", f"inline({pairs_sql}) AS (timestamp, previous)"
    )
    previous_day_max_sql = (
        "lag(array_max(instants)) OVER (PARTITION BY tag, nuid ORDER BY day)"
    )
    cross_day_pairs = daily_timestamps.selectExpr(
        "tag", "nuid", "array_min(instants)", previous_day_max_sql
    )
    gaps = intraday_pairs.union(cross_day_pairs).filter("timestamp > previous")
    return gaps.select(
        "tag",
        "nuid",
        "timestamp",
        minutes_between("previous", "timestamp").alias("gap_minutes"),
    )


def snapshot_cadence(gaps: DataFrame) -> DataFrame:
    """Compute the exact median, p95, p99 and maximum gap per system."""
    quantiles = _CADENCE_QUANTILES | {"max_minutes": 1.0}
    return exact_quantiles(gaps, ["tag"], "gap_minutes", quantiles).withColumnRenamed(
        "n", "gaps"
    )


def approx_monthly_cadence(gaps: DataFrame) -> DataFrame:
    """Compute approximate gap quantiles, with the exact count and maximum, per system and UTC month."""
    return gaps.groupBy("tag", utc_month("timestamp").alias("month")).agg(
        F.count("*").alias("gaps"),
        *approx_quantiles("gap_minutes", _CADENCE_QUANTILES),
        F.max("gap_minutes").alias("max_minutes"),
    )


def approx_daily_rental_quantiles(station_days: DataFrame) -> DataFrame:
    """Compute approximate quantiles of daily rentals, with the exact count and maximum, per system."""
    return station_days.groupBy("tag").agg(
        F.count("*").alias("n"),
        *approx_quantiles(
            "rentals", {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
        ),
        F.max("rentals").alias("maximum"),
    )


def monthly_station_counts(
    snapshots: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count distinct stations per UTC month, pivoted by system; null where a system has no snapshots."""
    station_months = filter_main_systems(snapshots, settings).select(
        utc_month("timestamp").alias("month"), "tag", "nuid"
    )
    has_nuid = F.expr("nvl2(nuid, 1, 0)")
    return (
        station_months.distinct()
        .groupBy("month")
        .agg(
            *(
                F.sum(F.when(F.col("tag") == tag, has_nuid)).alias(tag)
                for tag in settings.systems
            )
        )
    )


def approx_monthly_station_counts(
    snapshots: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count snapshots and approximate distinct stations per system and UTC month, with ``all`` for totals.

    Totals merge the monthly HyperLogLog sketches, whose standard error is below 1%.
    """
    monthly_sketches = (
        filter_main_systems(snapshots, settings)
        .groupBy("tag", utc_month("timestamp").alias("month"))
        .agg(
            F.count("*").alias("snapshots"),
            F.expr("hll_sketch_agg(nvl2(nuid, xxhash64(nuid), NULL), 14) AS sketch"),
        )
    )
    return (
        monthly_sketches.cube("tag", "month")
        .agg(
            F.sum("snapshots").alias("snapshots"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS stations"),
        )
        .selectExpr(
            "coalesce(tag, 'all') AS tag",
            "coalesce(date_format(month, 'yyyy-MM'), 'all') AS period",
            "snapshots",
            "stations",
        )
    )


def _profile_columns(
    df: DataFrame, prefix: str, range_columns: Sequence[str]
) -> DataFrame:
    """Return one row per column with its type and, for ``range_columns``, its numeric min and max."""

    def build_profile_sql(field: StructField) -> str:
        has_range = field.name in range_columns and isinstance(
            field.dataType, NumericType | StringType
        )
        value_sql = (
            f"nanvl(try_cast(`{field.name}` AS DOUBLE), NULL)"
            if has_range
            else "CAST(NULL AS DOUBLE)"
        )
        return f"""struct('{field.name}' AS column_name, '{field.dataType.simpleString()}' AS {prefix}_type,
                          min({value_sql}) AS {prefix}_min, max({value_sql}) AS {prefix}_max)"""

    profiles_sql = ", ".join(map(build_profile_sql, df.schema))
    return df.selectExpr(f"array({profiles_sql}) AS profiles").selectExpr(
        "inline(profiles)"
    )


def compare_batches(
    history: DataFrame, live: DataFrame, range_columns: Sequence[str]
) -> DataFrame:
    """Compare the schema and value ranges of a new batch with historical data, column by column.

    Mismatches are reported in the result, never raised.

    Args:
        history: The data stored so far.
        live: The incoming batch.
        range_columns: The numeric columns to compute the min and max for.
    """
    return (
        _profile_columns(history, "history", range_columns)
        .join(_profile_columns(live, "live", range_columns), "column_name", "full")
        .selectExpr(
            "column_name",
            "history_type IS NOT NULL AS in_history",
            "live_type IS NOT NULL AS in_live",
            "history_type",
            "live_type",
            "history_type <=> live_type AS same_type",
            "history_min",
            "history_max",
            "live_min",
            "live_max",
        )
    )
