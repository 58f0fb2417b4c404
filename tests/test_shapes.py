import math
import random
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from forkline.functions.geometry import read_polygon
from forkline.operators.area import union_area
from forkline.operators.segments import find_intersecting_shapes, self_crossing
from forkline.plans.coverage.inputs import get_eligible_zones
from forkline.plans.zones.checks import zone_validation
from forkline.plans.zones.repair import repair_zones
from forkline.plans.zones.shapes import (
    restaurant_service_area,
    simplify_zones,
    zone_overlap_pairs,
)
from forkline.sources.tables import load
from tests import brute_force
from tests.brute_force import box, rings_of, wkt
from tests.comparison import assert_same_rows, collect_records, collect_sorted_tuples

BOW_TIE = [(0, 0), (0.04, 0.03), (0, 0.03), (0.05, 0), (0, 0)]


def with_rings(frame, rows: list[tuple]):
    wkt_rows = [
        (owner, shape_id, wkt(rings)) for shape_id, (owner, rings) in enumerate(rows)
    ]
    shapes_df = frame("owner int, shape_id int, wkt string", wkt_rows)
    return shapes_df.withColumn("rings", read_polygon(F.col("wkt")))


def test_only_proper_crossings_count_as_self_intersections(frame):
    polygons = [
        [BOW_TIE],
        [box(0, 0, 1, 1), box(0.5, 0.5, 2, 2)],
        [box(0, 0, 1, 1), box(0, 0.2, 0.5, 0.5)],
        [[(0, 0), (0.2, 0), (0.1, 0.1), (0.2, 0.2), (0, 0.2), (0.1, 0.1), (0, 0)]],
        [
            [
                (100.1, 30.1),
                (100.7, 30.7),
                (100.3, 30.3),
                (100.9, 30.9),
                (100.1, 30.9),
                (100.1, 30.1),
            ]
        ],
        [[(1, 1)] * 4],
        *brute_force.random_irregular_polygons(random.Random(1), 80),
    ]
    result_df = self_crossing(
        with_rings(frame, [(0, rings) for rings in polygons]), "shape_id", "rings"
    )
    expected = [
        (shape_id,)
        for shape_id, rings in enumerate(polygons)
        if brute_force.is_self_intersecting(rings)
    ]
    assert [shape_id for (shape_id,) in expected if shape_id < 6] == [0, 1]
    assert_same_rows(collect_sorted_tuples(result_df), expected)


def test_intersection_includes_crossing_touching_and_containment_but_excludes_holes(
    frame,
):
    rng = random.Random(2)
    rows = [
        (1, [box(5, 5, 5.25, 5.25), box(5.1, 5.1, 5.2, 5.2)]),
        (2, [box(5.12, 5.12, 5.15, 5.15)]),
        (3, [box(5.25, 5.25, 5.3, 5.3)]),
        (4, [box(5.01, 5.01, 5.02, 5.02)]),
        (5, [box(5.25, 4, 9, 5.01)]),
        *(
            (rng.choice([0, 0, None, *range(6, 12)]), p)
            for p in brute_force.random_irregular_polygons(rng, 70)
        ),
    ]
    result_df = find_intersecting_shapes(
        with_rings(frame, rows).withColumn("metro", F.lit("a")), "metro"
    )
    expected = [
        ("a", a, b)
        for (a, (owner_a, rings_a)), (b, (owner_b, rings_b)) in combinations(
            enumerate(rows), 2
        )
        if (owner_a is None or owner_a != owner_b)
        and brute_force.polygons_intersect(rings_a, rings_b)
    ]
    assert expected[:3] == [("a", 0, 2), ("a", 0, 3), ("a", 0, 4)]
    assert_same_rows(collect_sorted_tuples(result_df), expected)


def test_zones_with_identical_wkt_overlap_only_if_parseable(spark, tables):
    square = wkt([box(0, 0, 0.02, 0.02)])
    nearby = wkt([box(0.01, 0.01, 0.03, 0.03)])
    # Synthetic test data: the last two WKT strings are deliberately truncated.
    zones = [
        (1, square),
        (1, square),
        (1, nearby),
        (2, square),
        (3, square[:-3]),
        (4, square[:-3]),
    ]
    source = tables(
        restaurant=[
            (restaurant_id, "1", False, 2, None, None, None, None)
            for restaurant_id in (1, 2, 3, 4)
        ],
        postal_code_dim=[("1", "town")],
        geom=[(geom_id, *zone) for geom_id, zone in enumerate(zones)],
    )
    assert collect_sorted_tuples(zone_overlap_pairs(spark, source)) == [
        ("town", 1, 2, 2)
    ]


def test_union_area_is_accurate_to_half_a_percent(frame):
    rng = random.Random(3)
    polygon_with_hole = [box(0, 0, 0.04, 0.04), box(0.01, 0.01, 0.03, 0.03)]
    polygons_by_owner = [
        [
            polygon_with_hole,
            [ring[::-1] for ring in polygon_with_hole],
            [box(0.02, 0.02, 0.05, 0.05)],
        ],
        [[BOW_TIE]],
        [[box(-300, -400, 300, 400)]],
        [[box(0, 0, 0.01, 0.01)], [box(60, 60, 60.01, 60.02)]],
        [[box(0, 0, 0.05, 0.05), box(0.0001, 0.0001, 0.0499, 0.0499)]],
        brute_force.random_irregular_polygons(rng, 11, spread=0.02)[1:],
        *([rings] for rings in brute_force.random_irregular_polygons(rng, 36)),
    ]
    shapes_df = with_rings(
        frame,
        [
            (owner, rings)
            for owner, polygons in enumerate(polygons_by_owner)
            for rings in polygons
        ],
    )
    actual = dict(
        collect_sorted_tuples(union_area(shapes_df, "owner", "shape_id", "rings"))
    )
    assert actual == pytest.approx(
        dict(enumerate(map(brute_force.union_area, polygons_by_owner))), rel=0.005
    )
    assert actual[0] == pytest.approx(0.0018)


def test_service_areas_match_brute_force(spark, data_dir):
    parseable_df = get_eligible_zones(spark, data_dir).filter(
        read_polygon(F.col("wkt")).isNotNull()
    )
    wkts_by_restaurant = brute_force.group_by_key(
        collect_sorted_tuples(parseable_df.select("restaurant_id", "wkt"))
    )
    actual = collect_sorted_tuples(restaurant_service_area(spark, data_dir))
    assert {restaurant_id: count for restaurant_id, count, _ in actual} == {
        r: len(wkts) for r, wkts in wkts_by_restaurant.items()
    }
    for restaurant_id, _, area_km2 in actual:
        polygons = list(map(rings_of, wkts_by_restaurant[restaurant_id]))
        latitudes = [y for rings in polygons for ring in rings for _, y in ring]
        scale = 111.195**2 * abs(
            math.cos(math.radians((min(latitudes) + max(latitudes)) / 2))
        )
        assert area_km2 == pytest.approx(
            brute_force.union_area(polygons) * scale, rel=0.005
        )


def assert_simplified(ring: list, simplified: list) -> None:
    indices, remaining = [0], iter(range(1, len(ring) - 1))
    indices += [
        next(index for index in remaining if ring[index] == vertex)
        for vertex in simplified[1:-1]
    ]
    indices.append(len(ring) - 1)

    def max_deviation(start: int, end: int) -> float:
        inner_vertices = ring[start + 1 : end]
        return max(
            (
                brute_force.distance_to_segment(v, ring[start], ring[end])
                for v in inner_vertices
            ),
            default=0,
        )

    assert len(simplified) >= 4 and simplified[0] == simplified[-1] == ring[0]
    assert all(max_deviation(start, end) <= 0.0001 for start, end in pairwise(indices))
    assert len(simplified) == 4 or all(
        max_deviation(start, end) > 0.00005 for start, end in zip(indices, indices[2:])
    )


def test_simplified_zones_are_within_tolerance_and_have_no_redundant_vertices(
    spark, tables, data_dir
):
    circle = [
        (0.02 * math.cos(n * math.tau / 2000), 0.02 * math.sin(n * math.tau / 2000))
        for n in range(2000)
    ]
    tiny_hole = [(x / 1000, y / 1000) for x, y in circle[::100]]
    edge_cases = [
        [[*circle, circle[0]], [*tiny_hole, tiny_hole[0]]],
        [[(1, 1)] * 6],
        [[(0, 0), (1, 0), (2, 0), (3, 0), (0, 0)]],
    ]
    zones = collect_sorted_tuples(load(spark, data_dir, "geom")) + [
        (-n, 1, wkt(rings)) for n, rings in enumerate(edge_cases)
    ]
    wkt_by_id = {geom_id: text for geom_id, _, text in zones}

    actual = {
        row["geom_id"]: row
        for row in collect_records(simplify_zones(spark, tables(geom=zones)))
    }

    assert actual[0]["vertices_after"] < 80 and len(actual) > 0.9 * len(zones)
    for geom_id, row in actual.items():
        before, after = rings_of(wkt_by_id[geom_id]), rings_of(row["wkt"])
        assert [row["vertices_before"], row["vertices_after"]] == [
            sum(map(len, p)) for p in (before, after)
        ]
        for ring, simplified in zip(before, after, strict=True):
            assert_simplified(ring, simplified)


def test_repair_zones_fixes_each_defect_type(spark, tables):
    a, b, c, d, _ = ring = box(-85.02, 29.01, -85.0, 29.04)
    # Synthetic test data: deliberately corrupted variants of one zone.
    repairable = {
        "respelled": " " + wkt([ring]).lower(),
        "salvaged,closed": wkt([ring])[:-5],
        "closed": wkt([ring[:-1]]),
        "swapped_axes": wkt([[(y, x) for x, y in ring]]),
        "dropped_strays": wkt([[(15, 29), a, b, c, d, (15, 29)]]),
        "untangled": wkt([[a, c, b, d, a], box(-85.01, 29.02, -84.9, 29.03)]),
        "closed,swapped_axes,dropped_strays,untangled": wkt(
            [[(y, x) for x, y in (a, c, b, (15, 29), d)]]
        ),
    }
    unrepairable = [
        None,
        "POLYGON EMPTY",
        "POINT(1 2)",
        "POLYGON((1 1,2 2,3",
        "POLYGON((",
        wkt([box(0, 0, 50, 50)]),
    ]
    wkts = [*repairable.values(), wkt([ring]), *unrepairable]
    source = tables(
        geom=[(geom_id, 1, text) for geom_id, text in enumerate(wkts)],
        restaurant=[(1, "1", False, 2, "name", "tacos", 29.02, -85.01)],
    )

    rows = sorted(
        collect_records(repair_zones(spark, source)), key=lambda row: row["geom_id"]
    )

    for row, repairs in zip(rows, repairable):
        assert (row["status"], row["repairs"], rings_of(row["g"])) == (
            "repaired",
            repairs,
            [ring],
        )
    unchanged = [
        (row["status"], row["repairs"], row["g"]) for row in rows[len(repairable) :]
    ]
    assert unchanged == [
        ("sound", None, wkt([ring])),
        *(("beyond_repair", None, text) for text in unrepairable),
    ]


def test_repaired_zones_pass_validation_and_valid_zones_are_unchanged(spark, large_dir):
    usable_statuses = {"ok", "duplicate", "no_restaurant"}
    status_before = {
        geom_id: status
        for geom_id, _, status in collect_sorted_tuples(
            zone_validation(spark, large_dir)
        )
    }
    repaired_df = repair_zones(spark, large_dir)
    source = {
        "geom": repaired_df.select("geom_id", "cust_id", "g"),
        "restaurant": load(spark, large_dir, "restaurant"),
    }
    status_after = {
        geom_id: status
        for geom_id, _, status in collect_sorted_tuples(zone_validation(spark, source))
    }
    for geom_id, status, repairs in collect_sorted_tuples(
        repaired_df.select("geom_id", "status", "repairs")
    ):
        # A zone with swapped axes can be a valid polygon in the wrong location, which validation cannot detect.
        assert repairs == "swapped_axes" or (status == "sound") == (
            status_before[geom_id] in usable_statuses
        )
        assert (status != "beyond_repair") == (status_after[geom_id] in usable_statuses)
    assert set(status_after.values()) <= usable_statuses | {
        "missing",
        "not_polygon",
        "unreadable",
    }
