"""Test nearest-neighbour search, DBSCAN and k-means against brute-force reference implementations."""

import math
import random

import numpy as np
import pytest

from forkline.operators.density import cluster_by_density
from forkline.operators.kmeans import kmeans
from forkline.operators.nearest import find_nearest_sites
from forkline.plans.coverage.gaps import uncovered_hotspots, find_uncovered_points
from forkline.plans.coverage.inputs import active_diners
from forkline.plans.models.placement import delivery_hub_sites
from tests import brute_force
from tests.comparison import assert_same_rows, collect_sorted_tuples

LOCATION_SCHEMA = "metro string, id bigint, lat double, lon double"


def random_points(
    rng: random.Random, count: int, lat: float, lon: float, spread: float
) -> list[tuple]:
    return [
        (lat + rng.uniform(-spread, spread), lon + rng.uniform(-spread, spread))
        for _ in range(count)
    ]


def to_location_rows(**metros: list[tuple]) -> list[tuple]:
    return [
        (metro, n, *point)
        for metro, points in metros.items()
        for n, point in enumerate(points)
    ]


def haversine_metres(a: tuple, b: tuple) -> float:
    (lat_a, lon_a), (lat_b, lon_b) = map(math.radians, a), map(math.radians, b)
    hav = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * 6_371_000 * math.asin(math.sqrt(min(hav, 1)))


@pytest.mark.parametrize("sites_per_cell", [3, 48, 10_000])
def test_nearest_sites_match_brute_force_for_near_and_distant_points(
    frame, sites_per_cell
):
    rng = random.Random(1)
    town = (
        random_points(rng, 300, 40, -100, 0.3)
        + random_points(rng, 100, 40, -100, 0.001)
        + [(40.1, -100.1)] * 30
    )
    world = [
        (0.0, 179.99),
        (0.0, -179.9),
        (89.9, 10.0),
        (89.9, -170.0),
        *random_points(rng, 80, 0, 0, 80),
    ]
    sites = to_location_rows(town=town, world=world, village=[(5.0, 5.0)])
    edge_cases = [
        (0.0, 0.0),
        (-40.0, 80.0),
        (0.0, -180.0),
        (90.0, 0.0),
        (40.1, -100.1),
        (40.1, -100.1),
    ]
    points = to_location_rows(
        town=random_points(rng, 80, 40, -100, 0.5) + edge_cases,
        world=edge_cases,
        village=edge_cases,
        empty=edge_cases,
    )

    result_df = find_nearest_sites(
        frame(LOCATION_SCHEMA, points),
        frame(LOCATION_SCHEMA, sites),
        "metro",
        "id",
        3,
        sites_per_cell,
    )

    expected = []
    for metro, *point in {(metro, lat, lon) for metro, _, lat, lon in points}:
        ranked = sorted(
            (haversine_metres(point, site[2:]), site[1])
            for site in sites
            if site[0] == metro
        )
        expected += [
            (metro, *point, site_id, rank)
            for rank, (_, site_id) in enumerate(ranked[:3], start=1)
        ]
    assert_same_rows(collect_sorted_tuples(result_df.drop("distance_m")), expected)


@pytest.mark.parametrize("members_per_box", [1, 32])
def test_density_clusters_match_brute_force_dbscan(frame, members_per_box):
    rng = random.Random(2)
    metros = {
        "sparse": random_points(rng, 350, 30, -90, 0.025),
        "blobs": [
            p
            for n in range(8)
            for p in random_points(rng, 50, 0, (n - 4) * 0.00345, 0.0005)
        ],
        "spots": [(1.0, 1.0)] * 200
        + [(1.002, 1.0), (1.004, 1.0)]
        + [(2.0, 2.0)] * 3
        + [(1e300, -1e300)],
    }
    result_df = cluster_by_density(
        frame(LOCATION_SCHEMA, to_location_rows(**metros)),
        "metro",
        "id",
        0.0025,
        4,
        members_per_box,
    )
    expected = [
        (metro, *assignment)
        for metro, points in metros.items()
        for assignment in brute_force.classify_dbscan_points(
            dict(enumerate(points)), 0.0025, 4
        )
    ]
    assert_same_rows(collect_sorted_tuples(result_df), expected)


def test_hotspots_cluster_each_uncovered_diner_once(spark, rough_dir):
    points_df = (
        find_uncovered_points(spark, rough_dir)
        .select("cbsa_name", "diner_id", "lat", "lon")
        .dropna()
    )
    points_by_metro = {}
    for metro, diner_id, *point in sorted(
        collect_sorted_tuples(points_df), reverse=True
    ):
        points_by_metro.setdefault(metro, {})[diner_id] = point
    expected = [
        (m, *assignment)
        for m, points in points_by_metro.items()
        for assignment in brute_force.classify_dbscan_points(points, 0.0025, 4)
    ]
    assert_same_rows(
        collect_sorted_tuples(uncovered_hotspots(spark, rough_dir)), expected
    )


def assert_centred(coordinates: list[tuple], clusters: list[tuple], k: int) -> None:
    points = np.array(coordinates)
    cluster_ids, lats, lons, sizes = zip(*sorted(clusters))
    centroids = list(zip(lats, lons))
    squared_distances = ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)
    assert list(cluster_ids) == list(
        range(1, min(k, len(set(coordinates))) + 1)
    ) and centroids == sorted(centroids)
    for index, (centroid, size) in enumerate(zip(centroids, sizes)):
        members = points[squared_distances.argmin(axis=1) == index]
        assert (
            len(members) == size > 0
            and math.dist(members.mean(axis=0), centroid) <= 0.001
        )
    assert (
        squared_distances.min(axis=1).sum()
        <= ((points - points.mean(axis=0)) ** 2).sum() / 3 + 1e-18
    )


def test_kmeans_centroids_converge_to_cluster_means(frame):
    rng = random.Random(3)
    metros = {
        "town": random_points(rng, 1500, 30, -90, 0.03) + [(-85.0, 29.0)],
        "tower": [(1.0, 1.0)] * 3000 + random_points(rng, 8, 1, 1, 1e-6),
        "hamlet": [(0.1, 0.1)] * 3 + [(0.2, 0.1)],
        "house": [(0.3, 0.7)] * 3,
    }
    actual = collect_sorted_tuples(
        kmeans(frame(LOCATION_SCHEMA, to_location_rows(**metros)), "metro", 8, 0.001)
    )
    for metro, points in metros.items():
        assert_centred(points, [row[1:] for row in actual if row[0] == metro], 8)


def test_hubs_serve_every_diner_with_valid_coordinates(spark, rough_dir):
    valid_df = active_diners(spark, rough_dir).filter(
        "abs(lat) <= 90 AND abs(lon) <= 180 AND (lat, lon) <> (0D, 0D)"
    )
    points = collect_sorted_tuples(valid_df.distinct())
    hubs = collect_sorted_tuples(delivery_hub_sites(spark, rough_dir))
    assert {hub[0] for hub in hubs} == {point[3] for point in points}
    for metro in {hub[0] for hub in hubs}:
        assert_centred(
            [p[1:3] for p in points if p[3] == metro],
            [h[1:] for h in hubs if h[0] == metro],
            8,
        )
