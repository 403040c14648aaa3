"""Assignment of stations to districts, using a spatial join built from equi-joins."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokecast.functions.geometry import ring_edges, is_strictly_inside
from spokecast.operators.snapshots import (
    IDENTITY_COLUMNS,
    has_station_identity,
    filter_main_systems,
)
from spokecast.settings import DEFAULTS, Settings

# Latitude bands are about 400 m high. A power of two avoids rounding errors when computing the band.
_BANDS_PER_DEGREE = 256

# Deduplication order: a station's name and position come from the record that sorts first by these columns.
_PRECEDENCE_ORDER = "system_rank, name, latitude, longitude"

STATION_COLUMNS = (*IDENTITY_COLUMNS, "district")


def _system_rank(settings: Settings) -> Column:
    return F.array_position(F.lit(list(settings.systems)), F.col("tag"))


def deduplicate_stations(
    station_records: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate snapshots or station-days to one name and position per station.

    Keeps the first record ordered by system, name and position, so the result is independent of event
    time and arrival order. ``system_rank`` is retained so that later records can be merged with the result.
    """
    return (
        filter_main_systems(station_records, settings)
        .filter(has_station_identity())
        # Deduplicate with a hash aggregate first, since min(struct) requires a sort of its input.
        .groupBy(*IDENTITY_COLUMNS)
        .agg(F.min(_system_rank(settings)).alias("system_rank"))
        .groupBy("nuid")
        .agg(F.expr(f"min(struct({_PRECEDENCE_ORDER})) AS chosen"))
        .select("nuid", "chosen.*")
    )


def split_polygons_into_bands(zones: DataFrame) -> DataFrame:
    """Split each polygon into latitude bands, each holding only the edges that intersect it.

    A point-in-polygon test then checks a few edges instead of the entire boundary.
    """
    edges = (
        zones.selectExpr(
            "zone_index",
            "district",
            "posexplode(nvl(members, array())) AS (member, rings)",
        )
        .withColumn("ring", F.explode("rings"))
        .select(
            "zone_index",
            "district",
            "member",
            F.explode(ring_edges("ring")).alias("edge"),
        )
    )
    bands_sql = f"sequence(floor(edge.y1 * {_BANDS_PER_DEGREE}), floor(edge.y2 * {_BANDS_PER_DEGREE}))"
    return (
        edges.withColumn("band", F.expr(f"explode({bands_sql})"))
        .groupBy("band", "zone_index", "district", "member")
        .agg(
            F.expr("collect_list(edge) AS edges"),
            F.expr("min(least(edge.x1, edge.x2)) AS west"),
            F.expr("max(greatest(edge.x1, edge.x2)) AS east"),
        )
    )


def assign_districts(stations: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the ``district`` that strictly contains each station, or null if none does.

    Where zones overlap, the lowest ``zone_index`` takes precedence. Stations are equi-joined to polygons
    on the latitude band; Spark broadcasts the bands only if their measured size is small enough.

    Args:
        stations: Distinct rows with ``latitude`` and ``longitude``.
        zones: One city's zones, as read by ``spokecast.sources.district_maps``.
    """
    join_condition = F.expr(
        f"band = floor(latitude * {_BANDS_PER_DEGREE}) AND west < longitude AND longitude < east"
    )
    containing_zone_index = F.when(
        is_strictly_inside("longitude", "latitude", "edges"), F.col("zone_index")
    )
    return (
        stations.join(split_polygons_into_bands(zones), join_condition, "left")
        .select(
            *stations.columns, "district", containing_zone_index.alias("containing")
        )
        .groupBy(*stations.columns)
        .agg(F.min_by("district", "containing").alias("district"))
    )


def station_districts(
    station_records: DataFrame, zones: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the station table, with one name, position and district per station."""
    return assign_districts(deduplicate_stations(station_records, settings), zones)


def station_days_with_district(
    station_days: DataFrame, zones: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each station-day's ``nuid``, ``date``, ``rentals`` and ``district`` in a single pass.

    Each station's rows are collected into an array for the spatial join; the number of days bounds its size.
    """
    stations = (
        station_days.withColumn("system_rank", _system_rank(settings))
        .groupBy("nuid")
        .agg(
            F.expr(f"min(struct({_PRECEDENCE_ORDER})) AS chosen"),
            F.expr("collect_list(struct(date, rentals)) AS days"),
        )
    )
    with_district = assign_districts(
        stations.select("nuid", "chosen.latitude", "chosen.longitude", "days"), zones
    )
    return with_district.select("nuid", "district", F.inline("days"))


def build_station_index(
    station_records: DataFrame, zones: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build ``station_districts`` from records with a ``date``, adding the start dates of the ``months`` with data."""
    stations = (
        filter_main_systems(station_records, settings)
        .filter(has_station_identity())
        .groupBy(*IDENTITY_COLUMNS, F.trunc("date", "month").alias("month"))
        .agg(F.min(_system_rank(settings)).alias("system_rank"))
        .groupBy("nuid")
        .agg(
            F.expr(f"min(struct({_PRECEDENCE_ORDER})) AS chosen"),
            F.expr("sort_array(collect_set(month)) AS months"),
        )
    )
    return assign_districts(stations.select("nuid", "chosen.*", "months"), zones)


def merge_stations(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge new ``build_station_index`` rows with existing ones, choosing the position by precedence order.

    Returns:
        The rows to upsert for the stations in ``updates``, with their ``former_district``, whether the row
        is new or ``changed``, and whether an existing station has ``moved`` into, out of or between districts.
    """
    location_sql = f"struct({_PRECEDENCE_ORDER}, district)"
    existing_locations = existing.selectExpr(
        "nuid", f"{location_sql} AS known", "months AS known_months"
    )
    merged = updates.join(existing_locations, "nuid", "left").selectExpr(
        "nuid",
        "known",
        "known_months",
        f"least(known, {location_sql}) AS chosen",
        "sort_array(array_union(months, nvl(known_months, months))) AS months",
    )
    return merged.selectExpr(
        "nuid",
        "chosen.*",
        "months",
        "known.district AS former_district",
        "NOT (known <=> chosen AND known_months <=> months) AS changed",
        "known IS NOT NULL AND NOT known.district <=> chosen.district AS moved",
    )


def district_coverage(stations: DataFrame) -> DataFrame:
    """Count stations per district (null for unmatched stations) and compute the overall match percentage."""
    counts = stations.groupBy("district").agg(F.count("*").alias("stations"))
    # An unpartitioned window is safe here: there is only one row per district of a single city.
    global_window = Window.partitionBy()
    total = F.sum("stations").over(global_window)
    matched = F.expr("sum(nvl2(district, stations, 0))").over(global_window)
    return counts.withColumns(
        {"total_stations": total, "matched_percent": 100.0 * matched / total}
    )
