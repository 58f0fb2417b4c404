"""Column expressions for planar polygons and geographic coordinates.

A polygon is an `array<array<struct<x, y>>>` of closed rings, with x as longitude. Containment
follows the even-odd rule over all rings, so holes are excluded. Left and bottom edges are inclusive
and right and top edges are exclusive, so adjacent zones never contain the same point.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from forkline.functions.columns import by_name, let
from forkline.functions.text import NUMBER_PATTERN, is_finite

Edge = Column | Mapping[str, Column]
"""The `x0`, `y0`, `x1` and `y1` of an edge, as one struct or as four columns."""

EARTH_RADIUS_M = 6_371_000.0
KM_PER_DEGREE = 111.195
# A vertex within this many degrees of a line counts as on it, to allow for floating-point error.
ON_LINE_TOLERANCE = 1e-12

VERTEX_PATTERN = rf" *+{NUMBER_PATTERN} ++{NUMBER_PATTERN} *+"
# Possessive quantifiers keep the JVM regex engine from recursing once per vertex.
_RING_PATTERN = rf" *+\({VERTEX_PATTERN}(?:,{VERTEX_PATTERN}){{3,}}+\) *+"
_POLYGON_PATTERN = rf"^POLYGON *+\({_RING_PATTERN}(?:,{_RING_PATTERN})*+\) *+\z"


def read_vertex(text: Column) -> Column:
    """Parse `x y` into a struct of two doubles."""
    pair = F.trim(text)
    return F.struct(
        F.substring_index(pair, " ", 1).try_cast("double").alias("x"),
        F.substring_index(pair, " ", -1).try_cast("double").alias("y"),
    )


@by_name
def read_polygon(wkt: Column) -> Column:
    """Parse a WKT `POLYGON((x y, ...), ...)` into rings, returning null for any other input.

    Every ring must be closed and have at least four vertices.
    """

    def is_valid_ring(ring: Column) -> Column:
        coords = F.concat(ring["x"], ring["y"])
        is_closed = F.get(ring, 0) == F.try_element_at(ring, F.lit(-1))
        return (
            is_closed & is_finite(F.array_min(coords)) & is_finite(F.array_max(coords))
        )

    ring_texts = F.regexp_extract_all(wkt, F.lit(r"\(([^()]++)\)"))
    rings = F.transform(
        ring_texts, lambda text: F.transform(F.split(text, ","), read_vertex)
    )
    return F.when(
        wkt.rlike(_POLYGON_PATTERN),
        let(rings, lambda parsed: F.when(F.forall(parsed, is_valid_ring), parsed)),
    )


@by_name
def write_polygon(rings: Column) -> Column:
    """Serialize rings to WKT that round-trips exactly through `read_polygon`."""

    def format_ring(ring: Column) -> Column:
        return F.array_join(
            F.transform(ring, lambda v: F.concat_ws(" ", v["x"], v["y"])), ","
        )

    body = F.array_join(F.transform(rings, format_ring), "),(")
    return F.concat(F.lit("POLYGON(("), body, F.lit("))"))


@by_name
def bounds(rings: Column) -> dict[str, Column]:
    """Return a polygon's bounding box as the columns `min_x`, `min_y`, `max_x` and `max_y`."""
    vertices = F.flatten(rings)
    xs, ys = vertices["x"], vertices["y"]
    return {
        "min_x": F.array_min(xs),
        "min_y": F.array_min(ys),
        "max_x": F.array_max(xs),
        "max_y": F.array_max(ys),
    }


@by_name
def edges(rings: Column) -> Column:
    """Return the edges of all rings as `struct<x0, y0, x1, y1>`, each with its lower endpoint first.

    Normalizing the direction makes downstream calculations independent of winding order.
    """

    def build_edge(start: Column, end: Column) -> Column:
        x0 = start["x"]
        y0 = start["y"]
        x1 = end["x"]
        y1 = end["y"]
        forward = F.struct(
            x0.alias("x0"), y0.alias("y0"), x1.alias("x1"), y1.alias("y1")
        )
        backward = F.struct(
            x1.alias("x0"), y1.alias("y0"), x0.alias("x1"), y0.alias("y1")
        )
        return F.when(y0 <= y1, forward).otherwise(backward)

    def build_ring_edges(ring: Column) -> Column:
        n_edges = F.size(ring) - 1
        return F.zip_with(
            F.slice(ring, 1, n_edges), F.slice(ring, 2, n_edges), build_edge
        )

    return F.flatten(F.transform(rings, build_ring_edges))


def interpolate_x(edge: Edge, y: Column) -> Column:
    """Interpolate x at the given y on the line through an edge. Return null for a horizontal edge."""
    x0, y0 = edge["x0"], edge["y0"]
    return x0 + F.try_divide(y - y0, edge["y1"] - y0) * (edge["x1"] - x0)


def ray_crosses_edge(edge: Edge, x: Column, y: Column) -> Column:
    """Check whether a ray cast rightward from a point crosses an edge, excluding its upper endpoint."""
    return (edge["y0"] <= y) & (y < edge["y1"]) & (x < interpolate_x(edge, y))


def contains_point(polygon_edges: Column, x: Column, y: Column) -> Column:
    """Run a ray-casting point-in-polygon test. Return false for a null or empty edge array."""
    crossed_edges = F.filter(polygon_edges, lambda edge: ray_crosses_edge(edge, x, y))
    return polygon_edges.isNotNull() & (F.array_size(crossed_edges) % 2 == 1)


def contains(wkt: Column, x: Column, y: Column) -> Column:
    """Check whether a WKT polygon contains a point. Return false for invalid WKT or null coordinates."""
    return let(
        edges(read_polygon(wkt)),
        lambda polygon_edges: contains_point(polygon_edges, x, y),
    )


def point_ids_in_polygon(wkt: Column, points: Column, id_field: str) -> Column:
    """Return the IDs of the structs in `points` whose `lat` and `lon` lie inside a polygon."""

    def filter_contained_points(polygon_edges: Column) -> Column:
        return F.filter(
            points,
            lambda point: contains_point(polygon_edges, point["lon"], point["lat"]),
        )

    return let(edges(read_polygon(wkt)), filter_contained_points)[id_field]


def is_valid_coordinate(lat: Column, lon: Column) -> Column:
    """Check whether latitude and longitude are within their valid ranges."""
    return lat.between(-90, 90) & lon.between(-180, 180)


def is_geocoded(lat: Column, lon: Column) -> Column:
    """Check whether geocoding succeeded. Failed geocodes are out of range or at (0, 0)."""
    return is_valid_coordinate(lat, lon) & ((lat != 0) | (lon != 0))


def haversine_distance_m(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Compute the haversine distance between two points in metres."""
    sin_half_dlat = F.sin(F.radians(lat_b - lat_a) / 2)
    sin_half_dlon = F.sin(F.radians(lon_b - lon_a) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(lat_a))
        * F.cos(F.radians(lat_b))
        * sin_half_dlon
        * sin_half_dlon
    )
    return F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine))) * (
        2 * EARTH_RADIUS_M
    )
