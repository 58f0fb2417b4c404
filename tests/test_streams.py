"""Tests for late, duplicate and delete events, using a spatial dataset small enough to verify by hand."""

from datetime import datetime, timedelta

import pytest

from forkline.operators.containment import PolygonIndex
from forkline.plans.coverage.inputs import Scope
from forkline.plans.coverage.lists import collect_diners_in_redrawn_zones
from forkline.plans.coverage.pairs import (
    get_coverage_table,
    delivery_coverage,
    publish_delivery_coverage,
)
from forkline.plans.coverage.periods import coverage_periods
from forkline.plans.coverage.refresh import coverage_incremental_refresh
from forkline.plans.zones.checks import order_zone_audit
from forkline.sources.storage import Folder
from forkline.streaming import addresses, geofences
from tests.brute_force import box, wkt
from tests.comparison import collect_sorted_tuples

WEST, EAST, NOWHERE = "0.01", "0.05", "0.09"
WEST_ZONE = wkt([box(0, 0, 0.02, 0.02)])
EAST_ZONE = wkt([box(0.04, 0, 0.06, 0.02)])
FAR_AWAY = range(30, 80)


def hour(offset: float) -> datetime:
    return datetime(2024, 6, 1) + timedelta(hours=offset)


def move(
    change_id: int, diner_id: int, lon: str | None, changed: float, received: float
) -> tuple:
    return (
        change_id,
        diner_id,
        lon is None,
        "0.01",
        lon,
        "1",
        hour(changed),
        hour(received),
    )


@pytest.fixture
def town(tables) -> dict:
    # All accounts, emails and addresses are synthetic test data.
    return tables(
        restaurant=[
            (restaurant_id, "1", False, 2, "name", "tacos", 0.01, 0.01)
            for restaurant_id in (10, 20)
        ],
        geom=[(1, 10, WEST_ZONE), (2, 20, EAST_ZONE)],
        postal_code_dim=[("1", "town")] * 2,
        login_user=[
            (diner_id, f"{diner_id}@mail.example", None) for diner_id in (1, 2, 3)
        ],
        diner_order_agg=[
            (f"{diner_id}@mail.example", hour(-24 * diner_id), *[None] * 5)
            for diner_id in (1, 2, 3)
        ],
        diner_last_address=[
            (diner_id, "0.01", WEST, "1") for diner_id in (1, 2, 3, 3, None)
        ],
        address_change=[
            move(2, 1, EAST, changed=2, received=2),
            move(4, 2, None, changed=2, received=2),
            move(5, 1, NOWHERE, changed=2, received=5),
            move(1, 1, EAST, changed=1, received=9),
            move(3, 2, EAST, changed=1.5, received=9),
            move(3, 2, EAST, changed=1.5, received=9),
        ],
        geom_change=[
            (2, 1, True, None, None, hour(4), hour(4)),
            (3, 3, False, 20, WEST_ZONE, hour(5), hour(5)),
            (1, 1, False, 10, EAST_ZONE, hour(2), hour(9)),
        ],
        order_extract=[
            (
                offset,
                "20240602_0000",
                1,
                10,
                "b",
                None,
                str(hour(offset)),
                *[None] * 7,
                "0.01",
                lon,
            )
            for offset, lon in ((1, WEST), (2, WEST), (3, EAST), (4, EAST), (5, "n/a"))
        ],
    )


@pytest.fixture
def country(town, tables) -> dict:
    """Extend `town` with distant synthetic diners, each in a separate restaurant's delivery zone."""
    distant_tables = tables(
        restaurant=[(n, "1", False, 2, "name", "tacos", None, None) for n in FAR_AWAY],
        geom=[(n, n, wkt([box(0, n, 0.02, n + 0.02)])) for n in FAR_AWAY],
        login_user=[(n, "1@mail.example", None) for n in FAR_AWAY],
        diner_last_address=[(n, f"{n}.01", WEST, "1") for n in FAR_AWAY],
    )
    return {name: df.union(distant_tables[name]) for name, df in town.items()}


@pytest.mark.parametrize("waves", [1, 3])
def test_late_change_does_not_overwrite_newer_or_restore_deleted_address(
    spark, town, waves
):
    assert collect_sorted_tuples(
        addresses.stream_last_address(spark, town, waves=waves).select(
            "diner_id", "lon"
        )
    ) == [
        (1, NOWHERE),
        (3, WEST),
        (3, WEST),
        (None, WEST),
    ]


@pytest.mark.parametrize("waves", [1, 3])
def test_late_change_corrects_and_retracts_later_transitions(spark, town, waves):
    transitions_df = geofences.stream_geofence_transitions(spark, town, waves=waves)
    assert collect_sorted_tuples(
        transitions_df.select("change_id", "restaurant_id", "transition")
    ) == [
        (1, 10, "exit"),
        (1, 20, "enter"),
        (3, 10, "exit"),
        (3, 20, "enter"),
        (4, 20, "exit"),
        (5, 20, "exit"),
    ]


def test_late_update_does_not_restore_deleted_zone(spark, town):
    assert collect_sorted_tuples(geofences.stream_zone_reach(spark, town)) == [
        (2, 20, None, 0),
        (3, 20, hour(5), 3),
    ]


@pytest.mark.parametrize(
    "job", [addresses.stream_address_activity, geofences.stream_address_coverage]
)
def test_replaying_change_feed_is_idempotent(spark, town, workspace, job):
    initial_rows = collect_sorted_tuples(job(spark, town, workspace, waves=3))
    assert (
        initial_rows
        and collect_sorted_tuples(job(spark, town, workspace, waves=1)) == initial_rows
    )


def test_incremental_refresh_joins_only_points_and_zones_near_changes(
    spark, country, workspace, monkeypatch
):
    table = get_coverage_table(workspace)
    input_counts = []
    original_match = PolygonIndex.match
    publish_delivery_coverage(spark, country, table=table)

    def spy_on_match(index, points, *args):
        input_counts.extend(
            [points.count(), index.bands.select("restaurant_id").distinct().count()]
        )
        return original_match(index, points, *args)

    monkeypatch.setattr(PolygonIndex, "match", spy_on_match)
    assert coverage_incremental_refresh(spark, country, table=table).count() == 4
    assert 0 < max(input_counts) <= 3
    assert set(collect_sorted_tuples(table.read().drop("cbsa_name"))) == {
        (3, 20),
        *((n, n) for n in FAR_AWAY),
    }


def test_coverage_periods_reflect_both_change_feeds_and_ignore_moves_within_zone(
    spark, town
):
    assert collect_sorted_tuples(coverage_periods(spark, town)) == [
        (1, 10, hour(0), hour(1)),
        (1, 20, hour(1), hour(2)),
        (2, 10, hour(0), hour(1.5)),
        (2, 20, hour(1.5), hour(2)),
        (3, 10, hour(0), hour(2)),
        (3, 20, hour(5), None),
    ]


def test_each_zone_update_lists_diners_still_covered(spark, town, tables):
    geometries = [
        (1, wkt([box(0, 0, 0.03, 0.03)])),
        (1, EAST_ZONE),
        (1, None),
        (2, WEST_ZONE),
        (9, WEST_ZONE),
    ]
    updates = [
        (n, zone_id, False, 10, geometry, hour(n), hour(n))
        for n, (zone_id, geometry) in enumerate(geometries)
    ]
    result_df = collect_diners_in_redrawn_zones(
        spark, town | {"geom_change": tables(geom_change=updates * 2)["geom_change"]}
    )
    assert collect_sorted_tuples(
        result_df.select("change_id", "address_count", "kept_ids")
    ) == [
        (0, 3, [1, 2, 3]),
        (1, 3, []),
        (2, 3, []),
        (3, 0, []),
        (4, 0, []),
    ]


def test_incremental_refresh_is_idempotent(spark, town, workspace):
    table = get_coverage_table(workspace)
    assert collect_sorted_tuples(
        coverage_incremental_refresh(spark, town, table=table).drop("cbsa_name")
    ) == [
        (1, 10, "removed"),
        (2, 10, "removed"),
        (3, 10, "removed"),
        (3, 20, "added"),
    ]
    assert coverage_incremental_refresh(spark, town, table=table).isEmpty()
    assert (
        collect_sorted_tuples(table.read()) == [(3, 20, "town")]
        and len(table.runs()) == 2
    )


def test_order_audit_uses_zone_as_of_order_time(spark, town):
    verdicts = collect_sorted_tuples(
        order_zone_audit(spark, town).select("order_id", "verdict")
    )
    assert verdicts == list(
        enumerate(["inside", "outside", "inside", "no_zone", "unknown"], start=1)
    )


def test_lookback_window_includes_order_at_start_boundary(spark, town):
    scope = Scope(as_of=hour(0), lookback_days=2, metros=("town",))
    assert (
        collect_sorted_tuples(delivery_coverage(spark, town, scope))
        == [(1, 10)] * 2 + [(2, 10)] * 2
    )
