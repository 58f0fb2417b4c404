"""Parse, measure, compare and simplify delivery polygons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.functions.columns import evaluate_once
from forkline.functions.geometry import (
    KM_PER_DEGREE,
    bounds,
    read_polygon,
    write_polygon,
)
from forkline.operators.area import union_area
from forkline.operators.outlines import simplify_polygon
from forkline.operators.segments import find_intersecting_shapes
from forkline.operators.skew import lookup, salted_join, ensure_min_partitions
from forkline.plans.coverage.inputs import (
    ALL_METROS,
    Scope,
    get_metro_zones,
    get_zones_with_ids,
)
from forkline.sources.scratch import materialize
from forkline.sources.tables import Source, load


def read_zones_with_rings(spark: SparkSession, source: Source) -> DataFrame:
    """Load the zones with a `rings` column, which is null where the WKT is not a parseable polygon."""
    return ensure_min_partitions(load(spark, source, "geom")).withColumn(
        "rings", evaluate_once(read_polygon("g"))
    )


def parse_polygons(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each zone's WKT into rings with a bounding box, flagging WKT that cannot be parsed."""
    rings = F.col("rings")
    return read_zones_with_rings(spark, source).select(
        "geom_id",
        rings.isNotNull().alias("is_readable"),
        rings,
        (F.array_size(rings) - 1).alias("hole_count"),
        _vertex_count(rings).alias("vertex_count"),
        *(bound.alias(name) for name, bound in bounds(rings).items()),
    )


def simplify_zones(
    spark: SparkSession, source: Source, tolerance: float = 0.0001
) -> DataFrame:
    """Simplify each parseable zone, staying within `tolerance` degrees of its original boundary."""
    parsed_zones = read_zones_with_rings(spark, source).dropna(subset="rings")
    return parsed_zones.withColumn(
        "lean", simplify_polygon(F.col("rings"), tolerance)
    ).select(
        "geom_id",
        _vertex_count(F.col("rings")).alias("vertices_before"),
        _vertex_count(F.col("lean")).alias("vertices_after"),
        write_polygon("lean").alias("wkt"),
    )


def restaurant_service_area(
    spark: SparkSession, source: Source, scope: Scope = ALL_METROS
) -> DataFrame:
    """Compute each restaurant's delivery area in square kilometres, counting overlaps between zones once."""
    shapes = materialize(
        get_metro_zones(spark, source, scope)
        .groupBy("restaurant_id", "wkt")
        .agg(F.min("geom_id").alias("zone_id"))
        .select(
            "restaurant_id",
            "zone_id",
            evaluate_once(read_polygon("wkt")).alias("rings"),
        )
        .dropna(subset="rings")
    )
    bbox = bounds("rings")
    restaurants = shapes.groupBy("restaurant_id").agg(
        F.count("*").alias("zone_count"),
        ((F.min(bbox["min_y"]) + F.max(bbox["max_y"])) / 2).alias("lat"),
    )
    areas = union_area(
        ensure_min_partitions(shapes), "restaurant_id", "zone_id", "rings"
    )
    area_km2 = (
        F.coalesce("area", F.lit(0.0))
        * KM_PER_DEGREE**2
        * F.abs(F.cos(F.radians("lat")))
    )
    restaurant_areas = restaurants.join(areas, "restaurant_id", "left")
    return restaurant_areas.select(
        "restaurant_id", "zone_count", area_km2.alias("area_km2")
    )


def zone_overlap_pairs(
    spark: SparkSession, source: Source, scope: Scope = ALL_METROS
) -> DataFrame:
    """Find the pairs of restaurants in a metro area whose zones overlap or touch.

    Zones are deduplicated by WKT, so duplicates need no extra intersection tests.
    """
    zones = materialize(get_zones_with_ids(spark, source, scope))
    min_restaurant_id = F.min("restaurant_id")
    shapes = zones.groupBy("cbsa_name", "wkt").agg(
        F.min("zone_id").alias("shape_id"),
        F.when(min_restaurant_id == F.max("restaurant_id"), min_restaurant_id).alias(
            "owner"
        ),
    )
    shared_shapes = shapes.filter(
        F.when(F.col("owner").isNull(), read_polygon("wkt")).isNotNull()
    )
    pairs = find_intersecting_shapes(shapes, "cbsa_name").union(
        shared_shapes.select("cbsa_name", "shape_id", "shape_id")
    )

    shape_restaurants = materialize(
        lookup(zones, shapes, ["cbsa_name", "wkt"]).select(
            "cbsa_name", "shape_id", "restaurant_id"
        )
    )
    for side in "ab":
        join_keys = ["cbsa_name", f"shape_{side}"]
        pairs = salted_join(
            materialize(pairs), shape_restaurants.toDF(*join_keys, side), join_keys
        )
    return (
        pairs.filter("a < b OR (a > b AND shape_a <> shape_b)")
        .groupBy(
            "cbsa_name",
            F.least("a", "b").alias("restaurant_a"),
            F.greatest("a", "b").alias("restaurant_b"),
        )
        .agg(F.count("*").alias("zone_pair_count"))
    )


def _vertex_count(rings: Column) -> Column:
    return F.array_size(F.flatten(rings))
