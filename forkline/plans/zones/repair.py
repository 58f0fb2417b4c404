"""Repair invalid delivery zones and publish the corrected table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.functions.columns import let, evaluate_once
from forkline.functions.geometry import (
    VERTEX_PATTERN,
    is_valid_coordinate,
    read_vertex,
    write_polygon,
)
from forkline.operators.outlines import untangled
from forkline.operators.segments import self_crossing
from forkline.operators.skew import lookup
from forkline.plans.zones.checks import MAX_ZONE_SPAN, check_extent
from forkline.plans.zones.shapes import read_zones_with_rings
from forkline.sinks.runs import run_id_after
from forkline.sinks.snapshots import SnapshotTable
from forkline.sources.scratch import Workspace, materialize, scratch_scope
from forkline.sources.tables import Source, load


def repair_zones(
    spark: SparkSession, source: Source, workspace: Workspace | None = None
) -> DataFrame:
    """Repair the zones, publish them as `repaired_geom`, and return that table.

    No rows are dropped. `status` is `sound`, `repaired` or `beyond_repair`, and only repaired
    zones get new WKT. `repairs` lists the fixes applied, in this order:

    * `respelled`: the keyword was in lower case or had leading spaces;
    * `salvaged`: the WKT was truncated or malformed, and its complete vertices were kept;
    * `closed`: a ring's first and last vertices differed;
    * `swapped_axes`: the zone is near its restaurant, or has valid coordinates, only with x and y swapped;
    * `dropped_strays`: outlier vertices were removed;
    * `untangled`: self-intersections were removed.
    """
    workspace = workspace or Workspace.fresh(spark, "zones")
    table = SnapshotTable.within(workspace, "repaired_geom", max_files=None)
    with scratch_scope():
        table.publish(compute_repaired_zones(spark, source), run_id_after(table.runs()))
    return table.read()


def compute_repaired_zones(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the rows that `repair_zones` publishes. Only self-intersecting zones are processed outside the JVM."""
    restaurant_locations = load(spark, source, "restaurant").select(
        "cust_id", "lat", "lon"
    )
    zones = lookup(
        read_zones_with_rings(spark, source), restaurant_locations, "cust_id", "left"
    )
    zones = _recover_malformed_polygons(zones)
    zones = _apply_repair(zones, "closed", F.transform("rings", _close_ring))
    zones = _apply_repair(zones, "swapped_axes", _fix_swapped_axes(F.col("rings")))
    zones = _apply_repair(
        zones, "dropped_strays", _remove_outlier_vertices(F.col("rings"))
    )

    rings = F.col("rings")
    is_usable = _has_area(F.get(rings, 0)) & check_extent(rings).isNull()
    zones = materialize(
        zones.withColumn("rings", F.when(is_usable, F.filter(rings, _has_area)))
    )
    self_intersecting = materialize(
        self_crossing(zones.dropna(subset="rings"), "geom_id", "rings")
    )
    intersections_fixed = zones.join(self_intersecting, "geom_id").withColumns(
        {"rings": untangled(rings), "repairs": F.array_append("repairs", "untangled")}
    )

    is_repaired = rings.isNotNull() & (F.size("repairs") > 0)
    status = (
        F.when(is_repaired, "repaired")
        .when(rings.isNull(), "beyond_repair")
        .otherwise("sound")
    )
    return intersections_fixed.unionByName(
        zones.join(self_intersecting, "geom_id", "anti")
    ).select(
        "geom_id",
        "cust_id",
        F.when(is_repaired, write_polygon(rings)).otherwise(F.col("g")).alias("g"),
        status.alias("status"),
        F.when(is_repaired, F.array_join("repairs", ",")).alias("repairs"),
    )


def _recover_malformed_polygons(zones: DataFrame) -> DataFrame:
    """Fill `rings` for unparseable polygons from the vertices terminated by a comma or closing parenthesis."""
    wkt = F.upper(F.trim("g"))
    vertex_regex = F.lit(rf"(?:^|,)({VERTEX_PATTERN})(?=[,)])")
    recovered_rings = F.transform(
        F.regexp_extract_all(wkt, F.lit(r"\(\s*+([^()]++\)?)")),
        lambda ring: F.transform(F.regexp_extract_all(ring, vertex_regex), read_vertex),
    )
    is_malformed = F.col("rings").isNull() & wkt.startswith("POLYGON")
    is_complete = wkt.rlike(r"\) *\)\z") & (
        F.size(F.flatten(recovered_rings)) == F.size(F.split(wkt, ","))
    )
    repairs = F.array(
        F.when(is_malformed & ~F.col("g").startswith("POLYGON"), "respelled"),
        F.when(is_malformed & ~is_complete, "salvaged"),
    )
    with_repairs = zones.withColumn("repairs", F.array_compact(repairs))
    return with_repairs.withColumn(
        "rings",
        evaluate_once(F.coalesce("rings", F.when(is_malformed, recovered_rings))),
    )


def _apply_repair(
    zones: DataFrame, repair_name: str, repaired_rings: Column
) -> DataFrame:
    """Replace `rings`, appending the repair's name to `repairs` for rows that changed."""
    updated_repairs = F.when(
        F.col("_mended") != F.col("rings"), F.array_append("repairs", repair_name)
    )
    columns = {
        "repairs": updated_repairs.otherwise(F.col("repairs")),
        "rings": F.col("_mended"),
    }
    return (
        zones.withColumn("_mended", evaluate_once(repaired_rings))
        .withColumns(columns)
        .drop("_mended")
    )


def _close_ring(ring: Column) -> Column:
    first_vertex = F.get(ring, 0)
    is_open = first_vertex != F.try_element_at(ring, F.lit(-1))
    return F.when(is_open, F.array_append(ring, first_vertex)).otherwise(ring)


def _fix_swapped_axes(rings: Column) -> Column:
    def is_swapped(centre: Column) -> Column:
        x, y = centre["x"], centre["y"]
        near_restaurant = F.hypot(x - F.col("lon"), y - F.col("lat")) <= MAX_ZONE_SPAN
        near_restaurant_if_swapped = (
            F.hypot(y - F.col("lon"), x - F.col("lat")) <= MAX_ZONE_SPAN
        )
        return (near_restaurant_if_swapped & ~near_restaurant) | (
            is_valid_coordinate(x, y) & ~is_valid_coordinate(y, x)
        )

    def swap_axes(ring: Column) -> Column:
        return F.transform(
            ring, lambda v: F.struct(v["y"].alias("x"), v["x"].alias("y"))
        )

    return F.when(
        let(_median_centre(rings), is_swapped), F.transform(rings, swap_axes)
    ).otherwise(rings)


def _remove_outlier_vertices(rings: Column) -> Column:
    """Trim a polygon with an invalid extent to the vertices near its centre, if they are the majority."""

    def drop_outliers(centre: Column) -> Column:
        def is_near_centre(vertex: Column) -> Column:
            offsets = (F.abs(vertex[axis] - centre[axis]) for axis in "xy")
            return F.greatest(*offsets) <= MAX_ZONE_SPAN / 2

        vertices = F.array_distinct(F.flatten(rings))
        trimmed_rings = F.transform(
            rings, lambda ring: let(F.filter(ring, is_near_centre), _close_ring)
        )
        return F.when(
            F.size(F.filter(vertices, is_near_centre)) * 2 > F.size(vertices),
            trimmed_rings,
        )

    return F.coalesce(
        F.when(
            check_extent(rings).isNotNull(), let(_median_centre(rings), drop_outliers)
        ),
        rings,
    )


def _median_centre(rings: Column) -> Column:
    """Return the per-axis median of the outer ring's vertices, which is robust to outliers."""
    outer_ring = F.get(rings, 0)
    vertices = F.slice(outer_ring, 2, F.size(outer_ring))
    median_index = (F.size(vertices) / 2).cast("int")
    return F.struct(
        *(
            F.get(F.sort_array(vertices[axis]), median_index).alias(axis)
            for axis in "xy"
        )
    )


def _has_area(ring: Column) -> Column:
    return F.size(ring) >= 4
