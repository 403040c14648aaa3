"""District boundaries from GeoJSON in WGS84.

All readers return *zones* with the columns ``zone_index``, ``district`` and ``members``. ``members`` is an
array of polygons, each an array of rings of ``struct<x, y>`` points, where x is the longitude.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokecast.functions.geometry import bounding_box
from spokecast.functions.values import parse_strict_json
from spokecast.sources.rejects import report_rejects
from spokecast.sources.tables import read_table

# The nesting depth of ``coordinates`` depends on the geometry type, so it is read as a string first.
_FEATURE_SCHEMA = "properties struct<name: string>, geometry struct<type: string, coordinates: string>"

_POLYGONS_EXPR = """transform(
    coalesce(
        from_json(
            IF(geometry.type = 'Polygon',
               concat('[', coalesce(geometry.coordinates, '[]'), ']'),
               geometry.coordinates),
            'array<array<array<array<double>>>>'),
        array()),
    polygon -> transform(polygon, ring -> transform(ring,
        point -> struct(get(point, 0) AS x, get(point, 1) AS y))))"""


def parse_features(features_df: DataFrame) -> DataFrame:
    """Parse each row's ``feature`` JSON into a zone, keeping only polygons and multipolygons."""
    passthrough_columns = [
        column for column in features_df.columns if column != "feature"
    ]
    # Filtering inside the generator parses each feature once; a WHERE clause would parse it again.
    polygon_features_expr = f"""inline(filter(array(from_json(feature, '{_FEATURE_SCHEMA}')),
                              area -> area.geometry.type IN ('Polygon', 'MultiPolygon')))"""
    return features_df.selectExpr(
        *passthrough_columns, polygon_features_expr
    ).selectExpr(
        *passthrough_columns,
        "properties.name AS district",
        f"{_POLYGONS_EXPR} AS members",
    )


def validate_feature_collections(maps_df: DataFrame) -> DataFrame:
    """Parse each ``geojson`` document into ``features``, recording any reject reason in ``problem``."""
    reject_reason_expr = """CASE WHEN parsed.whole IS NOT TRUE THEN 'invalid JSON'
                      WHEN parsed.document.features IS NULL THEN 'no feature list' END"""
    return (
        maps_df.withColumn(
            "parsed", parse_strict_json("geojson", "struct<features: array<string>>")
        )
        .withColumn("problem", F.expr(reject_reason_expr))
        .withColumn(
            "features", F.expr("IF(problem IS NULL, parsed.document.features, NULL)")
        )
        .drop("geojson", "parsed")
    )


def explode_zones(validated_df: DataFrame) -> DataFrame:
    """Explode validated documents into one row per zone. ``zone_index`` also counts skipped features."""
    passthrough_columns = [
        column
        for column in validated_df.columns
        if column not in ("features", "problem")
    ]
    explode_expr = "posexplode(nvl(features, array())) AS (zone_index, feature)"
    return parse_features(validated_df.selectExpr(*passthrough_columns, explode_expr))


def parse_feature_collections(maps_df: DataFrame) -> DataFrame:
    """Parse each row's FeatureCollection into zones."""
    return explode_zones(validate_feature_collections(maps_df))


def report_unreadable_maps(validated_df: DataFrame) -> dict[str, int]:
    """Log warnings for cities whose boundary file failed validation and return counts by reason."""
    return report_rejects(validated_df, "city_id", "boundary files")


def build_zone_outlines(zones_df: DataFrame) -> DataFrame:
    """Return each zone's polygon count, flattened rings and bounding box for map rendering."""
    return (
        zones_df.withColumns(
            {"polygons": F.size("members"), "rings": F.flatten("members")}
        )
        .withColumns(bounding_box("rings"))
        .drop("members")
    )


def read_home_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the home city's zones from the ``district_shapes`` table."""
    shapes_df = read_table(spark, data_dir, "district_shapes")
    return parse_features(shapes_df.withColumnRenamed("feature_index", "zone_index"))


def read_boundary_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the zones from a single GeoJSON file."""
    return parse_feature_collections(
        spark.read.text(path, wholetext=True).toDF("geojson")
    )
