"""Propose delivery hub sites and improved delivery zones from diner addresses and order locations."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.functions.columns import evaluate_once
from forkline.functions.geometry import (
    is_valid_coordinate,
    is_geocoded,
    read_polygon,
    write_polygon,
)
from forkline.operators.containment import containment_join
from forkline.operators.kmeans import kmeans
from forkline.operators.skew import lookup
from forkline.plans.coverage.inputs import (
    ALL_METROS,
    Scope,
    read_accounts,
    get_diner_points,
    read_active_restaurants,
    read_geocoded_addresses,
    get_past_customers,
    read_polygon_zones,
    read_postal_metros,
    parse_coordinates,
)
from forkline.plans.orders.extract import read_typed_orders
from forkline.plans.zones.checks import MAX_ZONE_SPAN
from forkline.sources.scratch import materialize
from forkline.sources.tables import Source

# Addresses farther than this from a restaurant, in degrees, are relocations or errors and do not affect zone shapes.
MAX_DELIVERY_DISTANCE = 0.15
# The quantile of customer distances that a restaurant's zone should cover.
DEMAND_QUANTILE = 0.9
# Shrinkage weight: at this many addresses, a restaurant's radius and its metro area's are weighted equally.
METRO_WEIGHT = 10
ZONE_SIDES = 16
ZONE_MARGIN = 0.002


def delivery_hub_sites(
    spark: SparkSession,
    source: Source,
    scope: Scope = ALL_METROS,
    hubs: int = 8,
    tolerance: float = 0.001,
) -> DataFrame:
    """Place delivery hubs at the k-means centroids of the diner locations in each metro area.

    Addresses with coordinates out of range or at (0, 0) are failed geocodes and are excluded.
    """
    points = get_diner_points(spark, source, scope).drop("zip").distinct()
    geocoded = points.filter(is_geocoded(F.col("lat"), F.col("lon")))
    centroids = kmeans(geocoded, "cbsa_name", hubs, tolerance)
    return centroids.withColumnsRenamed({"number": "hub_no", "size": "point_count"})


def propose_zones(
    spark: SparkSession, source: Source, scope: Scope = ALL_METROS, min_gain: int = 2
) -> DataFrame:
    """Propose a delivery polygon for each active restaurant with orders from outside its zones.

    A restaurant's delivery radius covers most of its customers' addresses, and is shrunk towards
    the metro area's radius for small samples. The proposal is a convex polygon enclosing the
    restaurant, the addresses within that radius and its existing zones, so coverage never shrinks.
    It is `new` for a restaurant with no valid zone and `wider` otherwise, and is returned only if
    it covers at least `min_gain` more addresses. `address_count`, `covered_before` and
    `covered_after` count the demand points in total, in the existing zones and in the proposal.
    """
    restaurants = materialize(_get_restaurant_locations(spark, source, scope))
    demand = materialize(_get_demand_points(spark, source, restaurants))
    zones = materialize(_get_valid_zones(spark, source, restaurants))

    vertices = zones.select(
        "restaurant_id", F.inline(F.flatten("rings")), F.lit(True).alias("is_zone")
    )
    points_to_enclose = vertices.union(
        _filter_within_reach(demand).selectExpr("restaurant_id", "lon", "lat", "false")
    ).union(restaurants.selectExpr("restaurant_id", "home_lon", "home_lat", "false"))
    proposal_type = (
        F.when(F.bool_or("is_zone"), "wider").otherwise("new").alias("proposal")
    )
    extents = points_to_enclose.groupBy("restaurant_id").agg(
        proposal_type, _directional_extents().alias("extents")
    )
    proposals = materialize(
        extents.withColumn("wkt", _outline(F.col("extents"))).drop("extents")
    )

    def tag_polygons(polygons: DataFrame, is_proposed: bool) -> DataFrame:
        return polygons.select(
            "restaurant_id", "wkt", F.lit(is_proposed).alias("is_proposed")
        )

    all_polygons = tag_polygons(zones, False).union(tag_polygons(proposals, True))
    counts = (
        containment_join(demand, all_polygons, on=["restaurant_id"])
        .distinct()
        .unionByName(demand, allowMissingColumns=True)
        .groupBy("restaurant_id", "cbsa_name")
        .agg(
            F.count_if(F.col("is_proposed").isNull()).alias("address_count"),
            F.count_if(~F.col("is_proposed")).alias("covered_before"),
            F.count_if("is_proposed").alias("covered_after"),
        )
    )
    qualifying_counts = counts.filter(
        F.col("covered_after") - F.col("covered_before") >= min_gain
    )
    return proposals.join(qualifying_counts, "restaurant_id")


def _get_restaurant_locations(
    spark: SparkSession, source: Source, scope: Scope
) -> DataFrame:
    metros = (
        read_postal_metros(spark, source, scope)
        .groupBy("zip")
        .agg(F.min("cbsa_name").alias("cbsa_name"))
    )
    restaurants = read_active_restaurants(spark, source).filter(
        is_valid_coordinate(F.col("lat"), F.col("lon"))
    )
    return lookup(restaurants, metros, "zip").selectExpr(
        "cust_id AS restaurant_id", "cbsa_name", "lat AS home_lat", "lon AS home_lon"
    )


def _get_demand_points(
    spark: SparkSession, source: Source, restaurants: DataFrame
) -> DataFrame:
    """Return the distinct addresses of each restaurant's recent orders and past customers.

    Emails shared by several accounts, such as the guest email, are excluded as their address is ambiguous.
    """
    columns = ["restaurant_id", "diner_id", "lat", "lon"]
    order_points = read_typed_orders(spark, source, "cust_id", *columns[1:]).toDF(
        *columns
    )
    unique_diner_id = F.when(F.count("*") == 1, F.min("diner_id")).alias("diner_id")
    unique_accounts = (
        read_accounts(spark, source).groupBy("email").agg(unique_diner_id).dropna()
    )
    addresses = parse_coordinates(read_geocoded_addresses(spark, source)).dropna(
        subset=["lat", "lon"]
    )
    account_addresses = lookup(
        addresses.select(columns[1:]).distinct(), unique_accounts, "diner_id"
    )
    customer_points = lookup(
        get_past_customers(spark, source), account_addresses, "email"
    )

    distance = F.hypot(
        F.col("lat") - F.col("home_lat"), F.col("lon") - F.col("home_lon")
    )
    demand = lookup(
        order_points.union(customer_points.select(columns)).distinct(),
        restaurants,
        "restaurant_id",
    )
    return demand.select(*columns, "cbsa_name", distance.alias("distance")).dropna(
        subset="distance"
    )


def _get_valid_zones(
    spark: SparkSession, source: Source, restaurants: DataFrame
) -> DataFrame:
    """Return the parseable zones whose vertices are all near their restaurant."""

    def is_near(vertex: Column) -> Column:
        distance = F.hypot(
            vertex["y"] - F.col("home_lat"), vertex["x"] - F.col("home_lon")
        )
        return distance < MAX_ZONE_SPAN / 2 - ZONE_MARGIN

    zones = read_polygon_zones(spark, source).selectExpr(
        "cust_id AS restaurant_id", "g AS wkt"
    )
    parsed = lookup(zones, restaurants, "restaurant_id").withColumn(
        "rings", evaluate_once(read_polygon("wkt"))
    )
    return parsed.filter(F.forall(F.flatten("rings"), is_near)).select(
        "restaurant_id", "wkt", "rings"
    )


def _filter_within_reach(addresses: DataFrame) -> DataFrame:
    demand = addresses.filter(F.col("distance") <= MAX_DELIVERY_DISTANCE)
    # Round up to steps of about 10 m so the exact percentile only has to count 1,500 distinct values.
    radius = F.percentile(F.ceil(F.col("distance") * 10_000) / 10_000, DEMAND_QUANTILE)
    restaurant_radii = demand.groupBy("restaurant_id", "cbsa_name").agg(
        radius.alias("own"), F.count("*").alias("n")
    )
    metro_radii = demand.groupBy("cbsa_name").agg(radius.alias("usual"))
    smoothed_radius = F.expr(
        f"(n * own + {METRO_WEIGHT} * usual) / (n + {METRO_WEIGHT})"
    ).alias("reach")
    distance_limits = lookup(restaurant_radii, metro_radii, "cbsa_name").select(
        "restaurant_id", smoothed_radius
    )
    return lookup(demand, distance_limits, "restaurant_id").filter(
        F.col("distance") <= F.col("reach") + 1e-9
    )


def _directional_extents() -> Column:
    """Aggregate the points' maximum projection, plus a margin, in `ZONE_SIDES` evenly spaced directions."""
    angles = [side * math.tau / ZONE_SIDES for side in range(ZONE_SIDES)]
    projections = (
        F.col("x") * math.cos(angle) + F.col("y") * math.sin(angle) for angle in angles
    )
    return F.array(*(F.max(projection) + ZONE_MARGIN for projection in projections))


def _outline(extents: Column) -> Column:
    """Build a WKT polygon by intersecting the bounding lines at consecutive extents."""
    step = math.tau / ZONE_SIDES

    def compute_vertex(index: Column) -> Column:
        side = index % ZONE_SIDES
        extent = extents[side]
        next_extent = extents[(side + 1) % ZONE_SIDES]
        x = (
            extent * F.sin((side + 1) * step) - next_extent * F.sin(side * step)
        ) / math.sin(step)
        y = (
            next_extent * F.cos(side * step) - extent * F.cos((side + 1) * step)
        ) / math.sin(step)
        return F.struct(F.round(x, 6).alias("x"), F.round(y, 6).alias("y"))

    return write_polygon(
        F.array(F.transform(F.sequence(F.lit(0), F.lit(ZONE_SIDES)), compute_vertex))
    )
