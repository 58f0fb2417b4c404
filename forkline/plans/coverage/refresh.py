"""Incrementally refresh the published coverage from the address and zone change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.functions.text import to_number
from forkline.operators.change_feed import apply_changes
from forkline.operators.containment import PolygonIndex, filter_candidate_polygons
from forkline.operators.skew import lookup
from forkline.plans.coverage.inputs import (
    ALL_METROS,
    DELIVERY_TABLES,
    Scope,
    get_diner_points,
    get_eligible_zones,
)
from forkline.plans.coverage.pairs import (
    COVERAGE_COLUMNS,
    get_coverage_table,
    publish_delivery_coverage,
)
from forkline.sinks.runs import run_id_after
from forkline.sinks.snapshots import SnapshotTable
from forkline.sources.scratch import Workspace, materialize
from forkline.sources.tables import Source, load


def refresh_coverage(
    table: SnapshotTable, source: Source, scope: Scope = ALL_METROS
) -> DataFrame:
    """Apply both change feeds to a published coverage table, and return the added and removed pairs.

    Diners with address changes are matched against nearby zones, and the zones of restaurants with
    zone changes against nearby diners. The large tables are scanned only to fetch these few rows.
    If coverage is unchanged, as when the same changes are replayed, no run is published.
    """
    spark = table.spark
    address_changes = load(spark, source, "address_change")
    zone_changes = load(spark, source, "geom_change")
    tables = {name: load(spark, source, name) for name in DELIVERY_TABLES}
    addresses = apply_changes(tables["diner_last_address"], address_changes, "diner_id")
    geometries = apply_changes(tables["geom"], zone_changes, "geom_id")
    replaced_zones = lookup(
        tables["geom"], zone_changes.select("geom_id").distinct(), "geom_id", "semi"
    )
    restaurant_ids = replaced_zones.select("cust_id").union(
        zone_changes.select("cust_id")
    )
    changed_restaurants = materialize(
        restaurant_ids.selectExpr(
            "cust_id AS restaurant_id", "true AS redrawn"
        ).distinct()
    )
    changed_diners = materialize(
        address_changes.selectExpr("diner_id", "true AS moved").distinct()
    )

    def build_index(geom_df: DataFrame) -> PolygonIndex:
        return PolygonIndex.build(
            get_eligible_zones(spark, tables | {"geom": geom_df}, scope)
        ).stored()

    changed_zone_index = build_index(
        lookup(
            geometries,
            changed_restaurants.toDF("cust_id", "redrawn"),
            "cust_id",
            "semi",
        )
    )
    new_addresses = apply_changes(
        tables["diner_last_address"].limit(0), address_changes, "diner_id"
    )
    parsed_addresses = addresses.withColumns(
        {"x": to_number("lon"), "y": to_number("lat")}
    )
    nearby_addresses = changed_zone_index.near(parsed_addresses, "x", "y").drop(
        "x", "y"
    )
    points = materialize(
        _get_points_for_addresses(
            materialize(nearby_addresses.union(new_addresses)), tables, scope
        )
    )
    moved_points = lookup(points, changed_diners, "diner_id", "semi")
    nearby_zone_index = build_index(
        filter_candidate_polygons(geometries, "geom_id", "g", moved_points)
    )
    new_pairs = changed_zone_index.match(points, ["cbsa_name"]).unionByName(
        nearby_zone_index.match(moved_points, ["cbsa_name"])
    )

    snapshot = table.read()
    old_pairs = lookup(
        lookup(snapshot, changed_diners, "diner_id", "left"),
        changed_restaurants,
        "restaurant_id",
        "left",
    )
    changes = materialize(
        _diff_coverage(old_pairs.filter("moved OR redrawn"), new_pairs)
    )

    if not changes.isEmpty():
        unchanged_pairs = snapshot.join(
            changes.filter("change_type = 'removed'"), list(COVERAGE_COLUMNS), "anti"
        )
        added_pairs = changes.filter("change_type = 'added'").drop("change_type")
        table.publish(
            unchanged_pairs.unionByName(added_pairs), run_id_after(table.runs())
        )
    return changes


def coverage_incremental_refresh(
    spark: SparkSession,
    source: Source,
    scope: Scope = ALL_METROS,
    table: SnapshotTable | None = None,
) -> DataFrame:
    """Refresh the coverage table from the change feeds, running a full load first if no run is published."""
    table = table or get_coverage_table(Workspace.fresh(spark, "coverage"))
    if not any(run.is_published() for run in table.runs()):
        publish_delivery_coverage(spark, source, scope, table)
    return refresh_coverage(table.open(), source, scope)


def _get_points_for_addresses(
    addresses: DataFrame, tables: dict[str, DataFrame], scope: Scope
) -> DataFrame:
    """Return active diner points for a small set of addresses, pre-filtering accounts and orders to match."""
    diner_ids = addresses.selectExpr("diner_id AS login_user_id")
    accounts = materialize(
        lookup(tables["login_user"], diner_ids, "login_user_id", "semi")
    )
    orders = lookup(
        tables["diner_order_agg"],
        accounts.selectExpr("email AS diner_email"),
        "diner_email",
        "semi",
    )
    overrides = {
        "diner_last_address": addresses,
        "login_user": accounts,
        "diner_order_agg": orders,
    }
    return get_diner_points(addresses.sparkSession, tables | overrides, scope)


def _diff_coverage(old_pairs: DataFrame, new_pairs: DataFrame) -> DataFrame:
    def tag_pairs(pairs: DataFrame, is_new: bool) -> DataFrame:
        return pairs.select(*COVERAGE_COLUMNS, F.lit(is_new).alias("is_new"))

    change_type = (
        F.when(F.col("in_new"), "added").otherwise("removed").alias("change_type")
    )
    return (
        tag_pairs(old_pairs, False)
        .union(tag_pairs(new_pairs, True))
        .groupBy(*COVERAGE_COLUMNS)
        .agg(
            F.bool_or(~F.col("is_new")).alias("in_old"),
            F.bool_or("is_new").alias("in_new"),
        )
        .filter("in_old <> in_new")
        .select(*COVERAGE_COLUMNS, change_type)
    )
