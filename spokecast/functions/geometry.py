"""Planar geometry on rings of ``struct<x, y>`` points and ``struct<x1, y1, x2, y2>`` edges."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def ring_edges(ring: str) -> Column:
    """Return the edges between consecutive points of a ring, including the closing edge."""
    next_point = f"{ring}[(i + 1) % size({ring})]"
    return F.expr(
        f"""transform({ring}, (point, i) -> struct(
                point.x AS x1, point.y AS y1, {next_point}.x AS x2, {next_point}.y AS y2))"""
    )


def bounding_box(rings: str) -> dict[str, Column]:
    """Return ``min_x``, ``min_y``, ``max_x`` and ``max_y`` of an array of rings; null if there are no points."""
    return {
        f"{bound}_{axis}": F.expr(f"array_{bound}(flatten({rings}).{axis})")
        for bound in ("min", "max")
        for axis in "xy"
    }


def is_strictly_inside(x: str, y: str, edges: str) -> Column:
    """Return whether a point is in a polygon's interior. Points on the boundary or in a hole are outside.

    Uses ray casting: the point must not lie on an edge, and a ray going east from it must cross an odd number
    of edges. Only edges that span the point's y coordinate matter, so ``edges`` may omit all others.
    """
    cross_product = f"((e.x2 - e.x1) * ({y} - e.y1) - (e.y2 - e.y1) * ({x} - e.x1))"
    on_edge = f"""{cross_product} = 0
        AND least(e.x1, e.x2) <= {x} AND {x} <= greatest(e.x1, e.x2)
        AND least(e.y1, e.y2) <= {y} AND {y} <= greatest(e.y1, e.y2)"""
    crosses_ray = (
        f"(e.y1 > {y}) != (e.y2 > {y}) AND ({cross_product} > 0) = (e.y2 > e.y1)"
    )
    return F.expr(
        f"size(filter({edges}, e -> {crosses_ray})) % 2 = 1 AND NOT exists({edges}, e -> {on_edge})"
    )
