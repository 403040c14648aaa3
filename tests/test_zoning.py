"""Tests for GeoJSON boundary parsing and point-in-polygon assignment of stations to districts."""

import json
import math
import random
from fractions import Fraction

from spokecast.operators.zoning import (
    assign_districts,
    deduplicate_stations,
    district_coverage,
)
from spokecast.sources import district_maps
from spokecast.sources.tables import create_df_from_records
from tests.builders import (
    NAN,
    make_geojson_feature,
    make_snapshot,
    make_square_ring,
    table,
    values,
    make_zones_df,
)


def lookup_districts(spark, points, *features):
    records = [
        {"nuid": index, "longitude": x, "latitude": y}
        for index, (x, y) in enumerate(points)
    ]
    stations_df = create_df_from_records(
        spark, records, "nuid int, longitude double, latitude double"
    )
    assigned_df = assign_districts(stations_df, make_zones_df(spark, *features))
    return [district for _, district in values(assigned_df, "nuid", "district")]


def ring_contains_point(ring, point):
    """Return whether a ring strictly contains a point, using the winding number in exact arithmetic."""
    x, y = map(Fraction, point)
    winding_number = 0
    for start, end in zip(ring, ring[1:]):
        x1, y1, x2, y2 = map(Fraction, (*start, *end))
        cross = (x1 - x) * (y2 - y) - (x2 - x) * (y1 - y)
        if cross == 0 and (x1 - x) * (x2 - x) + (y1 - y) * (y2 - y) <= 0:
            return False
        winding_number += (x1 <= x < x2 and cross < 0) - (x2 <= x < x1 and cross > 0)
    return winding_number != 0


def test_points_on_boundaries_or_in_holes_are_unmatched(spark):
    polygon_with_hole = make_geojson_feature(
        "Lake", [make_square_ring(0, 0, 4), make_square_ring(1, 1, 1)]
    )
    inside = [(3, 3), (0.5, 1), (2.5, 2)]
    outside = [
        (1.5, 1.5),
        (4, 2),
        (0, 0),
        (2, 4),
        (2, 0),
        (1, 1.5),
        (1.5, 2),
        (5, 5),
        (-1, 4),
        (1, 1e300),
    ]
    assert (
        lookup_districts(spark, inside + outside, polygon_with_hole)
        == ["Lake"] * 3 + [None] * 10
    )


def test_exclaves_match_and_overlaps_resolve_to_first_zone(spark):
    polygon_with_hole = make_geojson_feature(
        "Host", [make_square_ring(0, 0, 4), make_square_ring(1, 1, 2)]
    )
    multipolygon = make_geojson_feature(
        "Guest",
        [[make_square_ring(3.5, 0, 2)], [make_square_ring(1.5, 1.5, 1)]],
        "MultiPolygon",
    )
    points = [(2, 2), (1.2, 1.2), (3.75, 1), (4, 1), (5, 1)]
    assert lookup_districts(spark, points, polygon_with_hole, multipolygon) == [
        "Guest",
        None,
        "Host",
        "Guest",
        "Guest",
    ]


def test_concave_overlapping_polygons_match_brute_force(spark):
    rng = random.Random(5)

    def make_star_ring(centre_x):
        polar_coords = [(rng.uniform(4, 20), step * math.pi / 12) for step in range(24)]
        ring = [
            [(centre_x + round(r * math.cos(a))) / 512, round(r * math.sin(a)) / 512]
            for r, a in polar_coords
        ]
        return [*ring, ring[0]]

    rings = {"A": make_star_ring(-8), "B": make_star_ring(0), "C": make_star_ring(9)}
    points = [(x / 512, y / 512) for x in range(-24, 25) for y in range(-18, 19)]
    expected = [
        next((name for name in rings if ring_contains_point(rings[name], point)), None)
        for point in points
    ]
    assert set(expected) == {"A", "B", "C", None}
    assert (
        lookup_districts(
            spark,
            points,
            *(make_geojson_feature(name, [ring]) for name, ring in rings.items())
        )
        == expected
    )


def test_station_deduplication_orders_by_system_and_name_not_timestamp(spark):
    snapshots = [
        make_snapshot("2025-01-01", 1, name="Zoo", latitude=0.1),
        make_snapshot("2025-01-02", 1, name="Alm", latitude=0.9),
        make_snapshot("2025-01-03", 1, name="Abbey", latitude=NAN),
        make_snapshot("2025-01-04", 1, name="Aa", tag="brimrad"),
        make_snapshot("2025-01-05", 1, nuid="other", tag="brimrad "),
    ]
    stations_df = deduplicate_stations(table(spark, "station_snapshots", snapshots))
    assert values(stations_df, "nuid", "name", "latitude") == [("s1", "Alm", 0.9)]


def test_coverage_includes_row_for_unmatched_stations(spark):
    stations_df = create_df_from_records(
        spark, [{"district": name} for name in ("A", "A", "B", None)], "district string"
    )
    coverage_df = district_coverage(stations_df)
    assert values(coverage_df, *coverage_df.columns) == [
        (None, 1, 4, 75),
        ("A", 2, 4, 75),
        ("B", 1, 4, 75),
    ]


def test_only_polygon_features_of_valid_documents_become_zones(spark):
    features = [
        make_geojson_feature("Pin", [1, 2], "Point"),
        None,
        {"type": "Feature", "properties": {"name": "Void"}, "geometry": None},
        make_geojson_feature(None, [[[0, 1, 30], [2, 1, 30], [2, 3, 30], [0, 1, 30]]]),
        make_geojson_feature(
            "Isles",
            [
                [make_square_ring(0, 0, 4), make_square_ring(1, 1, 1)],
                [make_square_ring(7, -2, 1)],
            ],
            "MultiPolygon",
        ),
        make_geojson_feature("Isles", [], "MultiPolygon"),
        make_geojson_feature("Blank", []),
    ]
    document = json.dumps({"features": features}, indent=2)
    # The malformed documents are synthetic.
    documents = [
        document,
        document[:-9],
        document + "}",
        document + ',"x":1',
        '{"type": "FeatureCollection"}',
    ]
    maps_df = table(
        spark,
        "city_maps",
        [{"city_id": i, "geojson": text} for i, text in enumerate(documents)],
    )
    outlines_df = district_maps.build_zone_outlines(
        district_maps.parse_feature_collections(maps_df)
    )
    columns = (
        "city_id",
        "zone_index",
        "district",
        "polygons",
        "size(rings)",
        "min_y",
        "max_x",
    )
    assert values(outlines_df, *columns) == [
        (0, 3, None, 1, 1, 1, 2),
        (0, 4, "Isles", 2, 3, -2, 8),
        (0, 5, "Isles", 0, 0, None, None),
        (0, 6, "Blank", 1, 0, None, None),
    ]
    reason_counts = district_maps.report_unreadable_maps(
        district_maps.validate_feature_collections(maps_df)
    )
    assert reason_counts == {"invalid JSON": 3, "no feature list": 1}


def test_read_boundary_file_preserves_coordinate_precision(spark, tmp_path):
    ring = [
        [13.1, 52.000001],
        [0.1 + 0.2, 1e-7],
        [-179.99999999999997, 5],
        [13.1, 52.000001],
    ]
    path = tmp_path / "districts.geojson"
    path.write_text(
        json.dumps({"features": [make_geojson_feature("Ösen", [ring])]}, indent=1)
    )
    zone = district_maps.read_boundary_file(spark, str(path)).first()
    assert (zone.district, [list(point) for point in zone.members[0][0]]) == (
        "Ösen",
        ring,
    )
