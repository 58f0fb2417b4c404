import random
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forkline.functions.geometry import (
    contains,
    point_ids_in_polygon,
    read_polygon,
    write_polygon,
)
from forkline.operators.containment import PolygonIndex, containment_join
from forkline.plans.coverage.inputs import active_diners, get_eligible_zones
from forkline.plans.coverage.lists import (
    collect_diners_in_redrawn_zones,
    chunk_metro_points,
)
from forkline.plans.coverage.reach import approx_restaurant_reach
from forkline.plans.coverage.sql import ACTIVE_DINERS, ADDRESSES_IN_REDRAWN_ZONES
from tests import brute_force
from tests.brute_force import box, wkt
from tests.comparison import assert_matches_sql, assert_same_rows, collect_sorted_tuples

POINT_SCHEMA = "point int, lon double, lat double"
ZONE_SCHEMA = "zone int, wkt string"

# Synthetic WKT strings that are intentionally malformed or unsupported.
UNPARSEABLE_WKT = [
    None,
    "POLYGON EMPTY",
    "POLYGON(())",
    "POINT(1 1)",
    "MULTIPOLYGON(((0 0,4 0,4 4,0 0)))",
    "polygon((0 0,4 0,4 4,0 0))",
    " POLYGON((0 0,4 0,4 4,0 0))",
    "POLYGON((0 0,4 0,4 4,0 0))\n",
    "POLYGON((0 0,4 0,4 4,0 4))",
    "POLYGON((0 0,4 0,0 0))",
    "POLYGON((0 0,4 0,4 4,0 0)",
    "POLYGON((0 0,4 0,4 4,0 0),(1 1,2 1,2 2,1 2))",
    "POLYGON((0 0 1,4 0 1,4 4 1,0 0 1))",
    "POLYGON((0 0,1e999 0,4 4,0 0))",
    "POLYGON((0 0,NaN 0,4 4,0 0))",
]


def run_containment_join(frame, points: list, polygons: list, **options) -> list[tuple]:
    points_df = frame(
        POINT_SCHEMA, [(point_id, *point) for point_id, point in enumerate(points)]
    )
    zones_df = frame(ZONE_SCHEMA, list(enumerate(map(wkt, polygons))))
    return collect_sorted_tuples(
        containment_join(points_df, zones_df, **options).select("point", "zone")
    )


def expected_pairs(points: list, polygons: list) -> list[tuple]:
    return [
        (point_id, zone_id)
        for point_id, point in enumerate(points)
        for zone_id, rings in enumerate(polygons)
        if brute_force.contains(rings, *point)
    ]


def test_invalid_wkt_parses_to_null_and_matches_no_points(frame):
    zones_df = frame(ZONE_SCHEMA, list(enumerate(UNPARSEABLE_WKT)))
    assert zones_df.filter(read_polygon(F.col("wkt")).isNotNull()).isEmpty()
    assert containment_join(frame(POINT_SCHEMA, [(1, 3.0, 1.0)]), zones_df).isEmpty()


def test_wkt_round_trip_handles_whitespace_and_number_formats(frame):
    zones_df = frame(
        ZONE_SCHEMA, [(1, "POLYGON ( ( -0  0. , +4e0 .0,4 1E-7 ,0.0 0 ) ) ")]
    )
    serialized_wkt = write_polygon(read_polygon(F.col("wkt")))
    vertices = F.inline(read_polygon(serialized_wkt)[0])
    assert [tuple(row) for row in zones_df.select(vertices).collect()] == [
        (0, 0),
        (4, 0),
        (4, 1e-7),
        (0, 0),
    ]


def test_join_handles_polygon_with_many_vertices(frame):
    rings = [brute_force.random_star_ring(random.Random(1), 0, 0, 0.1, 30_000)]
    points = [(0.001 * step, 0.0007 * step) for step in range(0, 100, 5)]
    assert_same_rows(
        run_containment_join(frame, points, [rings]), expected_pairs(points, [rings])
    )


@pytest.mark.parametrize("side", [1 / 32, 0.03, 4, 150])
def test_join_includes_left_and_bottom_edges_and_excludes_holes(frame, side):
    unscaled_points = [
        (2, 1),
        (0, 2),
        (2, 0),
        (0, 0),
        (3, 2),
        (4, 2),
        (2, 4),
        (4, 4),
        (0, 4),
        (2, 2),
        (2.5, 2.5),
        (5, 2),
    ]
    points = [(x * side / 4, y * side / 4) for x, y in unscaled_points]
    rings = [
        box(0, 0, side, side),
        box(2 * side / 4, 2 * side / 4, 3 * side / 4, 3 * side / 4),
    ]
    reordered_rings = [[*ring[2:], *ring[1:3]][::-1] for ring in rings]
    assert run_containment_join(frame, points, [rings, reordered_rings]) == [
        (point_id, zone_id) for point_id in range(5) for zone_id in (0, 1)
    ]


@pytest.mark.parametrize("cell_size", [0.004, 1 / 64, 3])
def test_join_matches_brute_force(frame, cell_size):
    rng = random.Random(2)
    polygons = [
        *brute_force.random_irregular_polygons(rng, 60),
        [box(-1e30, -1e30, 1e30, 0.1)],
        [box(300, 300, 300.01, 301)],
    ]
    points = [(rng.uniform(-0.4, 0.4), rng.uniform(-0.4, 0.4)) for _ in range(600)]
    points += [(rng.uniform(-90, 110), rng.uniform(-0.2, 0.2)) for _ in range(200)]
    points += [(300.005, 300.5), (1e20, -1e20), (-500.0, 0.1)]
    assert_same_rows(
        run_containment_join(frame, points, polygons, cell_size=cell_size),
        expected_pairs(points, polygons),
    )


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.lists(
            st.tuples(st.integers(-8, 8), st.integers(-8, 8)), min_size=3, max_size=9
        ),
        max_size=12,
    ),
    st.sampled_from([1 / 128, 1 / 8, 32]),
)
def test_degenerate_rings_on_cell_borders_follow_the_even_odd_rule(
    frame, outlines, unit
):
    polygons = [
        [[(x * unit, y * unit) for x, y in [*ring, ring[0]]]] for ring in outlines
    ]
    points = [
        ((x + 0.013) * unit, y / 2 * unit) for x in range(-9, 9) for y in range(-17, 18)
    ]
    assert_same_rows(
        run_containment_join(frame, points, polygons), expected_pairs(points, polygons)
    )


def test_join_keys_duplicates_and_nulls_follow_inner_join_semantics(frame):
    points = [("a", 1, 1.0, 1.0)] * 2 + [
        ("b", 2, 1.0, 1.0),
        (None, 3, 1.0, 1.0),
        ("a", 4, None, 1.0),
    ]
    zones = [(metro, 7, wkt([box(0, 0, 2, 2)])) for metro in ("a", "a", None)]
    join_inputs = frame(f"metro string, {POINT_SCHEMA}", points), frame(
        f"metro string, {ZONE_SCHEMA}", zones
    )
    pairs_df = containment_join(*join_inputs, on=["metro"])
    assert collect_sorted_tuples(pairs_df) == [("a", 1, 1.0, 1.0, 7)] * 4


def test_salting_skewed_cell_preserves_results(frame):
    rng = random.Random(3)
    polygons = brute_force.random_irregular_polygons(rng, 20, spread=0.02)
    points = [(0.001, 0.002)] * 300 + [
        (rng.uniform(-0.1, 0.1), rng.uniform(-0.1, 0.1)) for _ in range(300)
    ]
    index = PolygonIndex.build(
        frame(ZONE_SCHEMA, list(enumerate(map(wkt, polygons))))
    ).stored()
    pairs_df = index.match(
        frame(POINT_SCHEMA, [(n, *point) for n, point in enumerate(points)]),
        rows_per_task=25,
    )
    assert_same_rows(
        collect_sorted_tuples(pairs_df.select("point", "zone")),
        expected_pairs(points, polygons),
    )


@pytest.mark.parametrize("widths", [[], [0.1], [2], [20], [0.1, 20], [0.1, 2, 20]])
def test_materialized_index_probes_only_populated_tiers(frame, widths):
    polygons = [[box(0, 0, width, 0.1)] for width in widths]
    points = [(x, 0.05) for x in (-1.0, 0.05, 1.0, 10.0, 30.0)]
    index = PolygonIndex.build(
        frame(ZONE_SCHEMA, list(enumerate(map(wkt, polygons))))
    ).stored()
    pairs_df = index.match(
        frame(POINT_SCHEMA, [(n, *point) for n, point in enumerate(points)])
    )
    assert len(index.tiers) == max(1, len(widths))
    assert_same_rows(
        collect_sorted_tuples(pairs_df.select("point", "zone")),
        expected_pairs(points, polygons),
    )


def test_scalar_and_array_containment_match_brute_force(frame):
    rng = random.Random(4)
    polygons = brute_force.random_irregular_polygons(rng, 15, spread=0.05)
    points = [(rng.uniform(-0.1, 0.1), rng.uniform(-0.1, 0.1)) for _ in range(80)]
    point_structs = [
        {"point": point_id, "lon": x, "lat": y}
        for point_id, (x, y) in enumerate(points)
    ]
    df = frame(
        f"{ZONE_SCHEMA}, points array<struct<point: int, lon: double, lat: double>>",
        [(zone_id, wkt(rings), point_structs) for zone_id, rings in enumerate(polygons)]
        + [(99, "POLYGON EMPTY", point_structs)],
    )
    array_matches_df = df.select(
        F.explode(point_ids_in_polygon(F.col("wkt"), F.col("points"), "point")), "zone"
    )
    scalar_matches_df = df.select("*", F.inline("points")).filter(
        contains(F.col("wkt"), F.col("lon"), F.col("lat"))
    )
    assert_same_rows(
        collect_sorted_tuples(array_matches_df), expected_pairs(points, polygons)
    )
    assert_same_rows(
        collect_sorted_tuples(scalar_matches_df.select("point", "zone")),
        expected_pairs(points, polygons),
    )


def test_approx_reach_error_is_bounded_by_points_near_edges(spark, rough_dir):
    points = collect_sorted_tuples(active_diners(spark, rough_dir).dropna().distinct())
    zones_df = get_eligible_zones(spark, rough_dir).withColumn(
        "is_readable", read_polygon("wkt").isNotNull()
    )
    restaurant_zones = brute_force.group_by_key(
        ((restaurant, metro), is_parseable and text)
        for restaurant, text, metro, is_parseable in collect_sorted_tuples(zones_df)
    )
    location_counts = {
        metro: Counter(
            (lon, lat) for _, lat, lon, diner_metro in points if diner_metro == metro
        )
        for _, metro in restaurant_zones
    }

    actual = collect_sorted_tuples(approx_restaurant_reach(spark, rough_dir))

    assert {row[:2] for row in actual} == set(restaurant_zones)
    for restaurant, metro, estimate in actual:
        polygons = [
            brute_force.rings_of(text)
            for text in restaurant_zones[restaurant, metro]
            if text
        ]
        edges = [edge for rings in polygons for edge in brute_force.edges_of(rings)]
        interior_count = near_edge_count = 0
        for location, diner_count in location_counts[metro].items():
            if any(
                brute_force.distance_to_segment(location, *edge) <= 0.001
                for edge in edges
            ):
                near_edge_count += diner_count
            elif any(brute_force.contains(rings, *location) for rings in polygons):
                interior_count += diner_count
        assert interior_count <= estimate <= interior_count + near_edge_count


def test_chunk_size_does_not_affect_points_or_ids(spark, small_dir):
    chunks_df = chunk_metro_points(spark, small_dir, part_size=40)
    assert (
        chunks_df.count()
        == chunks_df.select("cbsa_name", "part_no").distinct().count()
        > chunks_df.filter("part_no = 1").count()
    )
    assert_matches_sql(
        chunks_df.select(F.inline("points"), "cbsa_name"), ACTIVE_DINERS, small_dir
    )
    assert_matches_sql(
        collect_diners_in_redrawn_zones(spark, small_dir, part_size=3),
        ADDRESSES_IN_REDRAWN_ZONES,
        small_dir,
    )


def test_cell_with_many_distinct_zones_is_split_across_partitions(frame, configured):
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    zones_df = frame(
        ZONE_SCHEMA,
        [(n, wkt([box(0.001, 0.001, 0.005 + n / 1e6, 0.01)])) for n in range(8_000)],
    )
    pairs_df = containment_join(
        frame(POINT_SCHEMA, [(n, 0.002, 0.002) for n in range(5)]), zones_df
    )
    partition_sizes = [
        size
        for _, size in collect_sorted_tuples(
            pairs_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 20_000
