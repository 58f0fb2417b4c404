"""Find invalid zones, and orders that were placed outside their restaurant's zones."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.functions.columns import first_match
from forkline.functions.geometry import bounds, is_valid_coordinate, read_polygon
from forkline.operators.change_feed import (
    time_buckets_for_timestamp,
    time_buckets_for_period,
    build_validity_periods,
)
from forkline.operators.containment import PolygonIndex
from forkline.operators.segments import self_crossing
from forkline.operators.skew import lookup, ensure_min_partitions
from forkline.plans.orders.extract import read_typed_orders
from forkline.plans.zones.shapes import read_zones_with_rings
from forkline.sources.scratch import materialize
from forkline.sources.tables import Source, load

MAX_ZONE_SPAN = 1.0


def check_extent(rings: Column) -> Column:
    """Return `out_of_range` or `oversized` if the bounding box is invalid for a delivery zone, else null."""
    min_x, min_y, max_x, max_y = bounds(rings).values()
    return first_match(
        [
            (
                ~(
                    is_valid_coordinate(min_y, min_x)
                    & is_valid_coordinate(max_y, max_x)
                ),
                "out_of_range",
            ),
            (F.greatest(max_x - min_x, max_y - min_y) > MAX_ZONE_SPAN, "oversized"),
        ]
    )


def zone_validation(spark: SparkSession, source: Source) -> DataFrame:
    """Label each zone with its first validation error or `ok`, so invalid shapes get fixed rather than ignored."""
    wkt, rings = F.col("g"), F.col("rings")
    validation_error = first_match(
        [
            (wkt.isNull(), "missing"),
            (~wkt.startswith("POLYGON"), "not_polygon"),
            (rings.isNull(), "unreadable"),
        ],
        default=check_extent(rings),
    )
    zones = materialize(
        read_zones_with_rings(spark, source).select(
            "geom_id",
            "cust_id",
            rings,
            validation_error.alias("fault"),
            F.sha2(wkt, 256).alias("digest"),
        )
    )
    self_intersecting = self_crossing(zones.filter("fault IS NULL"), "geom_id", "rings")
    deduplicated = zones.groupBy("cust_id", "digest").agg(
        F.min("geom_id").alias("geom_id")
    )
    restaurants = load(spark, source, "restaurant").selectExpr(
        "cust_id", "true AS is_owned"
    )
    status = first_match(
        [
            (F.col("fault").isNotNull(), F.col("fault")),
            (F.col("is_crossing"), "self_crossing"),
            (F.col("is_owned").isNull(), "no_restaurant"),
            (F.col("is_original").isNull(), "duplicate"),
        ],
        default="ok",
    )
    return (
        lookup(zones, restaurants, "cust_id", "left")
        .join(
            self_intersecting.selectExpr("geom_id", "true AS is_crossing"),
            "geom_id",
            "left",
        )
        .join(
            deduplicated.selectExpr("geom_id", "true AS is_original"), "geom_id", "left"
        )
        .select("geom_id", "cust_id", status.alias("zone_status"))
    )


def order_zone_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Check each order's address against its restaurant's zones as of the time it was placed.

    The verdict is `unknown` if a value is missing, `no_zone` if the restaurant had no parseable
    polygon at that time, and otherwise `inside` or `outside`.
    """
    keys = ["order_id", "cust_id", "placed_at", "lat", "lon"]
    orders = materialize(read_typed_orders(spark, source, *keys).distinct())
    zones = ensure_min_partitions(load(spark, source, "geom"))
    zone_changes = load(spark, source, "geom_change")
    periods = build_validity_periods(zones, zone_changes, "geom_id")
    parseable_periods = materialize(
        periods.filter(read_polygon("g").isNotNull()).drop("geom_id")
    )
    zone_versions = parseable_periods.withColumn(
        "slot",
        F.explode(time_buckets_for_period(F.col("valid_from"), F.col("valid_to"))),
    )

    complete_orders = orders.dropna()
    bucketed_orders = complete_orders.withColumn(
        "slot", F.explode(time_buckets_for_timestamp(F.col("placed_at")))
    )
    join_keys = ["cust_id", "slot"]
    in_validity_period = F.expr(
        "(placed_at < valid_from OR placed_at >= valid_to) IS NOT TRUE"
    )
    orders_with_zone = materialize(
        lookup(
            bucketed_orders,
            zone_versions.drop("g").distinct(),
            join_keys,
            "semi",
            in_validity_period,
        )
    )
    orders_inside_zone = PolygonIndex.build(zone_versions, "g").match(
        orders_with_zone, join_keys, condition=in_validity_period
    )

    # Each stage is a subset of the previous one, so an order's verdict is the last stage it appears in.
    stages = {
        "unknown": orders,
        "no_zone": complete_orders,
        "outside": orders_with_zone,
        "inside": orders_inside_zone,
    }
    stage_dfs = [
        df.select(*keys, F.lit(index).alias("stage"))
        for index, df in enumerate(stages.values())
    ]
    verdict = F.lit(list(stages))[F.max("stage")].alias("verdict")
    return reduce(DataFrame.union, stage_dfs).groupBy(*keys).agg(verdict)
