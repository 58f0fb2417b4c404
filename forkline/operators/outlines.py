"""Simplify polygon outlines and remove self-intersections.

Both algorithms traverse a ring sequentially, which column expressions cannot do. They run on Arrow
batches with NumPy, one ring at a time, and require no shuffle.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from forkline.functions.geometry import ON_LINE_TOLERANCE

MIN_RING_VERTICES = 4

_RINGS_SCHEMA = "array<array<struct<x:double,y:double>>>"

Ring = np.ndarray
"""The vertices of a closed ring as complex numbers, x + iy."""


def simplify_polygon(rings: Column, tolerance: float) -> Column:
    """Simplify non-null polygons so that every removed vertex is within `tolerance` of the new outline.

    Each ring keeps its first vertex, its closing vertex and at least four vertices in total.
    """
    return _map_polygons(
        rings, lambda polygon: [_simplify_ring(ring, tolerance) for ring in polygon]
    )


def untangled(rings: Column) -> Column:
    """Remove self-intersections from non-null polygons by reordering their vertices.

    A hole that crosses the outer ring or an earlier hole is dropped.
    """
    return _map_polygons(rings, _remove_polygon_self_intersections)


def _map_polygons(
    rings: Column, transform: Callable[[list[Ring]], list[Ring]]
) -> Column:
    def unflatten(values, list_array: pa.Array) -> list:
        offsets = np.cumsum([0, *list_array.value_lengths().to_numpy()])
        return [values[start:end] for start, end in pairwise(offsets)]

    def to_list_array(values: pa.Array, parts: list) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, parts)], dtype=np.int32), values
        )

    @F.arrow_udf(_RINGS_SCHEMA)
    def transform_batch(polygons: pa.Array) -> pa.Array:
        flat_rings = polygons.flatten()
        x, y = (axis.to_numpy() for axis in flat_rings.flatten().flatten())
        transformed = [
            transform(polygon)
            for polygon in unflatten(unflatten(x + 1j * y, flat_rings), polygons)
        ]
        new_rings = [ring for polygon in transformed for ring in polygon]
        points = np.concatenate([np.empty(0, complex), *new_rings])
        vertices = pa.StructArray.from_arrays([points.real, points.imag], ["x", "y"])
        return to_list_array(to_list_array(vertices, new_rings), transformed)

    return transform_batch(rings)


def _simplify_ring(ring: Ring, tolerance: float) -> Ring:
    """Simplify a ring with the Douglas-Peucker algorithm, then remove redundant split vertices."""
    if (_distance_to_segments(ring[1:-1], ring[:-2], ring[2:]) > tolerance).all():
        return ring

    def find_farthest_vertex(start: int, end: int) -> tuple[float, int, int, int]:
        distances = _distance_to_segments(ring[start + 1 : end], ring[start], ring[end])
        return -distances.max(), start, start + 1 + distances.argmax(), end

    kept_indices = [0, len(ring) - 1]
    span_heap = [find_farthest_vertex(0, len(ring) - 1)]
    while span_heap and (
        len(kept_indices) < MIN_RING_VERTICES or not -span_heap[0][0] <= tolerance
    ):
        _, start, split, end = heapq.heappop(span_heap)
        kept_indices.append(split)
        for span in ((start, split), (split, end)):
            if span[1] - span[0] > 1:
                heapq.heappush(span_heap, find_farthest_vertex(*span))

    kept_indices.sort()
    position = 1
    while position < len(kept_indices) - 1 and len(kept_indices) > MIN_RING_VERTICES:
        if (
            -find_farthest_vertex(
                kept_indices[position - 1], kept_indices[position + 1]
            )[0]
            <= tolerance
        ):
            del kept_indices[position]
            position = max(position - 1, 1)
        else:
            position += 1
    return ring[kept_indices]


def _distance_to_segments(points: Ring, start: Ring, end: Ring) -> np.ndarray:
    """Return the distance from each point to the corresponding segment from `start` to `end`."""
    direction = end - start
    fraction = ((points - start) * direction.conjugate()).real / np.maximum(
        abs(direction) ** 2, 1e-300
    )
    return abs(points - start - np.clip(fraction, 0, 1) * direction)


def _remove_polygon_self_intersections(polygon: list[Ring]) -> list[Ring]:
    valid_rings: list[Ring] = []
    for ring in map(_remove_ring_self_intersections, polygon):
        if not any(
            _flag_crossing_edges(a, b, other).any()
            for other in valid_rings
            for a, b in pairwise(ring)
        ):
            valid_rings.append(ring)
    return valid_rings


def _remove_ring_self_intersections(ring: Ring) -> Ring:
    """Reverse the vertices between crossing edges (2-opt). Each move shortens the ring, so the loop terminates."""
    ring, has_changed = ring.copy(), True
    while has_changed:
        has_changed = False
        for edge_index in range(len(ring) - 1):
            crossing_indices = np.flatnonzero(
                _flag_crossing_edges(ring[edge_index], ring[edge_index + 1], ring)
            )
            if len(crossing_indices):
                first, last = sorted((edge_index, crossing_indices[0]))
                ring[first + 1 : last + 1] = ring[last:first:-1].copy()
                has_changed = True
    return ring


def _flag_crossing_edges(a: complex, b: complex, ring: Ring) -> np.ndarray:
    """Flag the edges of a ring that properly cross the segment from a to b."""

    def orientation(start, end, point):
        cross_product = (np.conjugate(end - start) * (point - start)).imag
        return np.sign(cross_product) * (
            abs(cross_product) > ON_LINE_TOLERANCE * abs(end - start)
        )

    c, d = ring[:-1], ring[1:]
    return (orientation(a, b, c) * orientation(a, b, d) < 0) & (
        orientation(c, d, a) * orientation(c, d, b) < 0
    )
