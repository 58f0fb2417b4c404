"""Brute-force reference implementations of the library's algorithms, in plain Python."""

from __future__ import annotations

import json
import math
import random
import re
from collections import defaultdict
from collections.abc import Hashable, Iterable
from datetime import datetime, timezone
from fractions import Fraction
from itertools import combinations, pairwise

import pyarrow.parquet as pq
from pyspark.sql.types import ArrayType, DataType, DoubleType, StringType, StructType

from forkline.plans.profiles.schema import PROFILE_SCHEMA

Rings = list[list[tuple[float, float]]]


def wkt(rings: Rings) -> str:
    return (
        "POLYGON("
        + ",".join("(" + ",".join(f"{x} {y}" for x, y in ring) + ")" for ring in rings)
        + ")"
    )


def rings_of(text: str) -> Rings:
    ring_texts = re.findall(r"\(([^()]+)\)", text)
    return [
        [tuple(map(float, pair.split())) for pair in ring_text.split(",")]
        for ring_text in ring_texts
    ]


def box(
    min_x: float, min_y: float, max_x: float, max_y: float
) -> list[tuple[float, float]]:
    return [
        (min_x, min_y),
        (max_x, min_y),
        (max_x, max_y),
        (min_x, max_y),
        (min_x, min_y),
    ]


def random_star_ring(
    rng: random.Random, x: float, y: float, radius: float, num_vertices: int
) -> list:
    """Generate a random star-shaped ring around a point."""
    ring = []
    for i in range(num_vertices):
        angle = math.tau * i / num_vertices
        distance = radius * rng.uniform(0.5, 1)
        ring.append((x + distance * math.cos(angle), y + distance * math.sin(angle)))
    return [*ring, ring[0]]


def random_irregular_polygons(
    rng: random.Random, count: int, spread: float = 0.2
) -> list[Rings]:
    """Generate polygons near the origin, some with holes, self-intersections, many vertices or outlier vertices."""
    polygons = []
    for i in range(count):
        x = rng.uniform(-spread, spread)
        y = rng.uniform(-spread, spread)
        radius = 0.3 if i % 17 == 0 else rng.uniform(0.01, 0.05)
        rings = [
            random_star_ring(
                rng, x, y, radius, 120 if i % 19 == 0 else rng.randint(5, 14)
            )
        ]
        if i % 3 == 0:
            rings.append(random_star_ring(rng, x, y, radius / 3, 5))
        if i % 7 == 0:
            rings[0][1], rings[0][3] = rings[0][3], rings[0][1]
        if i % 11 == 0:
            rings[0][2] = rng.choice(
                [(x + 100, y + 0.01), (x, y - 250), (x - 80, y + 70)]
            )
        polygons.append(rings)
    return polygons


def edges_of(rings: Rings) -> list:
    return [edge for ring in rings for edge in pairwise(ring)]


def crossings_at(rings: Rings, y: float) -> list[float]:
    return sorted(
        x0 + (y - y0) / (y1 - y0) * (x1 - x0)
        for (x0, y0), (x1, y1) in edges_of(rings)
        if (y0 > y) != (y1 > y)
    )


def contains(rings: Rings, x: float, y: float) -> bool:
    return sum(x < crossing for crossing in crossings_at(rings, y)) % 2 == 1


def union_area(polygons: list[Rings], lines_per_slab: int = 24) -> float:
    slab_bounds = sorted({y for rings in polygons for ring in rings for _, y in ring})
    area = 0.0
    for min_y, max_y in pairwise(slab_bounds):
        step = (max_y - min_y) / lines_per_slab
        for scanline in range(lines_per_slab):
            crossings = [
                crossings_at(rings, min_y + (scanline + 0.5) * step)
                for rings in polygons
            ]
            max_end = -math.inf
            for start, end in sorted(
                span for xs in crossings for span in zip(xs[::2], xs[1::2])
            ):
                area += max(end - max(start, max_end), 0) * step
                max_end = max(max_end, end)
    return area


def is_self_intersecting(rings: Rings) -> bool:
    return any(
        max(_orientation_products(a, b)) < 0
        for a, b in combinations(edges_of(rings), 2)
        if _bboxes_intersect(a, b)
    )


def polygons_intersect(left: Rings, right: Rings) -> bool:
    return (
        any(contains(left, *ring[0]) for ring in right)
        or any(contains(right, *ring[0]) for ring in left)
        or any(
            max(_orientation_products(a, b)) <= 0
            for a in edges_of(left)
            for b in edges_of(right)
            if _bboxes_intersect(a, b)
        )
    )


def distance_to_segment(point: tuple, start: tuple, end: tuple) -> float:
    dx, dy = end[0] - start[0], end[1] - start[1]
    fraction = ((point[0] - start[0]) * dx + (point[1] - start[1]) * dy) / (
        dx * dx + dy * dy or 1
    )
    fraction = min(max(fraction, 0), 1)
    return math.dist(point, (start[0] + fraction * dx, start[1] + fraction * dy))


def connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to the set of all nodes connected to it."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            smaller, larger = sorted((components[a], components[b]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components


def group_by_key(pairs: Iterable[tuple]) -> dict[Hashable, set]:
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


def classify_dbscan_points(
    points: dict[int, tuple], radius: float, min_points: int
) -> list[tuple]:
    neighbors = {
        a: [b for b in points if math.dist(points[a], points[b]) <= radius]
        for a in points
    }
    core_points = {a for a in points if len(neighbors[a]) >= min_points}
    clusters = connected_components(
        core_points,
        [(a, b) for a in core_points for b in neighbors[a] if b in core_points],
    )
    cluster_ids = {a: min(members) for a, members in clusters.items()}
    labels = []
    for a in points:
        cluster_id = min(
            (cluster_ids[b] for b in neighbors[a] if b in core_points), default=None
        )
        labels.append(
            (
                a,
                (
                    "core"
                    if a in core_points
                    else "noise" if cluster_id is None else "border"
                ),
                cluster_id,
            )
        )
    return labels


def greedy_picks(sets: dict[int, set], max_sets: int) -> list[tuple]:
    covered, selected = set(), []
    while len(selected) < max_sets:
        best_key = min(sets, key=lambda key: (-len(sets[key] - covered), key))
        marginal_gain = len(sets[best_key] - covered)
        if not marginal_gain:
            break
        covered |= sets[best_key]
        selected.append((len(selected) + 1, best_key, marginal_gain, len(covered)))
    return selected


def profile_lines(data_dir: str) -> list[dict]:
    """Read the non-blank lines, oldest first, each with its `raw` object and its typed `profile`."""
    lines = pq.read_table(f"{data_dir}/profile_lines.parquet").to_pylist()
    for line in lines:
        try:
            raw = json.loads(line["json_text"])
        except ValueError:
            raw = None
        line["raw"] = raw if isinstance(raw, dict) else None
        line["profile"] = typed(line["raw"] or {}, PROFILE_SCHEMA)
        brand_matches = [
            marker in line["file_path"] for marker in ("xxx", "yyy", "zzz")
        ]
        line["brand"] = (
            f"type{brand_matches.index(True) + 1}" if any(brand_matches) else None
        )
    non_blank_lines = [line for line in lines if line["json_text"].strip(" \t")]
    return sorted(
        non_blank_lines,
        key=lambda line: (line["export_date"], line["file_path"], line["line_no"]),
    )


def get_latest_lines(lines: list[dict]) -> dict[str, dict]:
    return {
        line["profile"]["system_id"]: line
        for line in lines
        if line["profile"]["system_id"] is not None
    }


def typed(value: object, data_type: DataType) -> object:
    if value is None or not _matches_type(value, data_type):
        return None
    if isinstance(data_type, StructType):
        return {
            field.name: typed(value.get(field.name), field.dataType)
            for field in data_type
        }
    if isinstance(data_type, ArrayType):
        return [typed(element, data_type.elementType) for element in value]
    if isinstance(data_type, StringType):
        return (
            value
            if isinstance(value, str)
            else json.dumps(value, separators=(",", ":"))
        )
    return float(value) if isinstance(data_type, DoubleType) else value


def fits(value: object, data_type: DataType) -> bool:
    if value is None or not _matches_type(value, data_type):
        return value is None
    if isinstance(data_type, StructType):
        return all(fits(value.get(field.name), field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return all(fits(element, data_type.elementType) for element in value)
    return True


def flatten_profile(
    raw: dict,
    top_level_fields: list[str],
    attribute_fields: list[str],
    timestamp_fields: list[str],
) -> dict:
    """Flatten a profile, leaving `user_aliases` and `data_json` as Python objects rather than JSON strings."""
    attributes = raw.get("custom_attributes") or {}
    row = {name: typed(raw.get(name), StringType()) for name in top_level_fields}
    row |= {
        name: typed(attributes.get(name), StringType()) for name in attribute_fields
    }
    row |= {
        name: _parse_utc(
            "1970-01-01" if attributes.get(name) is None else attributes[name]
        )
        for name in timestamp_fields
    }
    aliases = [
        {key: a.get(key) for key in ("alias_label", "alias_name")}
        for a in raw.get("user_aliases") or []
    ]
    row["user_aliases"] = aliases or None
    extra_fields = {
        key: value for key, value in raw.items() if key not in row and value is not None
    }
    extra_fields["custom_attributes"] = {
        k: v for k, v in attributes.items() if k not in row and v is not None
    }
    if "custom_events" in extra_fields:
        extra_fields["custom_events"] = [
            {k: e.get(k) for k in ("name", "first", "last")}
            for e in raw["custom_events"]
        ]
    return row | {"data_json": extra_fields}


def _parse_utc(text: str) -> datetime | None:
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _matches_type(value: object, data_type: DataType) -> bool:
    python_types = {
        "struct": [dict],
        "array": [list],
        "boolean": [bool],
        "long": [int],
        "double": [int, float],
    }
    return type(value) in python_types.get(data_type.typeName(), [type(value)])


def _bboxes_intersect(a: tuple, b: tuple) -> bool:
    return all(
        min(first[0][axis], first[1][axis]) <= max(second[0][axis], second[1][axis])
        for axis in (0, 1)
        for first, second in ((a, b), (b, a))
    )


def _orientation_products(a: tuple, b: tuple) -> list[Fraction]:
    def cross_product(*points: tuple) -> Fraction:
        (px, py), (qx, qy), (rx, ry) = (
            (Fraction(str(x)), Fraction(str(y))) for x, y in points
        )
        return (qx - px) * (ry - py) - (qy - py) * (rx - px)

    return [
        cross_product(*line, edge[0]) * cross_product(*line, edge[1])
        for line, edge in ((a, b), (b, a))
    ]
