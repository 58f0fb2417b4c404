"""Delivery coverage for consumers that need arrays of points or IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.functions.geometry import point_ids_in_polygon
from forkline.operators.lists import collect_sorted_chunks
from forkline.operators.skew import broadcast_if_small, lookup
from forkline.plans.coverage.inputs import (
    ALL_METROS,
    Scope,
    active_diners,
    get_diner_points,
    get_eligible_zones,
    get_metro_zones,
    get_zones_with_ids,
)
from forkline.plans.coverage.pairs import join_points_to_zones, with_row_id
from forkline.sources.scratch import materialize_all
from forkline.sources.tables import Source, load

POINTS_PER_CHUNK = 10_000

_POINT_COLUMNS = ("diner_id", "lat", "lon")


def chunk_metro_points(
    spark: SparkSession,
    source: Source,
    scope: Scope = ALL_METROS,
    part_size: int = POINTS_PER_CHUNK,
) -> DataFrame:
    """Collect each metro area's active diner locations into numbered chunks, sorted by diner and position."""
    chunks = collect_sorted_chunks(
        active_diners(spark, source, scope),
        ["cbsa_name"],
        F.struct(*_POINT_COLUMNS),
        "points",
        part_size,
    )
    return chunks.select(
        "cbsa_name",
        "part_no",
        F.size("points").cast("bigint").alias("point_count"),
        "points",
    )


def collect_diners_by_zone(
    spark: SparkSession, source: Source, scope: Scope = ALL_METROS
) -> DataFrame:
    """Collect the IDs of active diners in each zone, skipping metro areas with no active diners.

    Each zone produces one row regardless of its diner count. Use `get_zone_matches` to get
    the pairs without building an array.
    """
    keys = ["zone_id", "cbsa_name"]
    diners = with_row_id(active_diners(spark, source, scope))
    points, zones = materialize_all(diners, get_zones_with_ids(spark, source, scope))
    diners_by_zone = (
        join_points_to_zones(points, zones)
        .groupBy(keys)
        .agg(F.sort_array(F.collect_list("diner_id")).alias("ids"))
    )

    active_metro_zones = lookup(
        zones, points.select("cbsa_name").distinct(), "cbsa_name", "semi"
    )
    diner_ids = F.coalesce("ids", F.array())
    return active_metro_zones.join(diners_by_zone.hint("merge"), keys, "left").select(
        "restaurant_id",
        "wkt",
        "cbsa_name",
        diner_ids.alias("diner_ids"),
        F.size(diner_ids).cast("bigint").alias("diner_count"),
    )


def explode_zone_lists(
    spark: SparkSession, source: Source, scope: Scope = ALL_METROS
) -> DataFrame:
    """Explode each zone's array into one row per diner ID. Empty arrays produce no rows."""
    diners_by_zone = collect_diners_by_zone(spark, source, scope)
    return diners_by_zone.select(
        F.explode("diner_ids").alias("diner_id"), "restaurant_id", "cbsa_name"
    )


def collect_diners_in_redrawn_zones(
    spark: SparkSession,
    source: Source,
    scope: Scope = ALL_METROS,
    part_size: int = POINTS_PER_CHUNK,
) -> DataFrame:
    """For each zone redraw, collect the diner IDs of the zone's current addresses that remain inside.

    The point-in-polygon test is batched: one polygon against one array of points at a time.
    Each redraw produces one row regardless of `part_size`, with an empty array if no diners remain.
    """
    points, zones = materialize_all(
        get_diner_points(spark, source, scope), get_metro_zones(spark, source, scope)
    )
    addresses = (
        join_points_to_zones(points, zones)
        .select("geom_id", *_POINT_COLUMNS)
        .distinct()
    )
    chunks = collect_sorted_chunks(
        addresses, ["geom_id"], F.struct(*_POINT_COLUMNS), "points", part_size
    )

    redraws = (
        load(spark, source, "geom_change")
        .filter("NOT is_delete")
        .select("change_id", "geom_id", "g")
        .distinct()
    )
    retained_ids = F.sort_array(
        F.flatten(
            F.collect_list(
                point_ids_in_polygon(F.col("g"), F.col("points"), "diner_id")
            )
        )
    )
    return (
        lookup(redraws, chunks.hint("merge"), "geom_id")
        .unionByName(redraws.drop("g"), allowMissingColumns=True)
        .groupBy("change_id", "geom_id")
        .agg(
            F.sum(F.coalesce(F.array_size("points"), F.lit(0))).alias("address_count"),
            retained_ids.alias("kept_ids"),
        )
        .withColumn("kept_count", F.size("kept_ids").cast("bigint"))
    )


def get_zones_with_metro_size(
    spark: SparkSession, source: Source, scope: Scope = ALL_METROS
) -> DataFrame:
    """Return each zone with the number of active diner addresses in its metro area."""
    diners_by_metro = active_diners(spark, source, scope).groupBy("cbsa_name")
    metro_counts = broadcast_if_small(
        diners_by_metro.agg(F.count("*").alias("metro_point_count"))
    )
    return get_eligible_zones(spark, source, scope).join(metro_counts, "cbsa_name")
