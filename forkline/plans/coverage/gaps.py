"""Delivery coverage gaps, their causes, and alternatives for uncovered diners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forkline.functions.columns import first_match
from forkline.functions.geometry import is_valid_coordinate
from forkline.operators.containment import containment_join
from forkline.operators.density import cluster_by_density
from forkline.operators.nearest import find_nearest_sites
from forkline.operators.ranking import top_k
from forkline.operators.skew import lookup
from forkline.plans.coverage.inputs import (
    ALL_METROS,
    Scope,
    read_accounts,
    get_diner_points,
    get_eligible_zones,
    last_orders,
    get_metro_zones,
    read_parsed_addresses,
    read_postal_metros,
)
from forkline.plans.coverage.pairs import join_points_to_zones, get_zone_matches
from forkline.sources.scratch import materialize
from forkline.sources.tables import Source


def find_uncovered_points(
    spark: SparkSession, source: Source, scope: Scope = ALL_METROS
) -> DataFrame:
    """Return the addresses of active diners who have no delivery coverage at any address."""
    points = materialize(get_diner_points(spark, source, scope))
    covered = join_points_to_zones(
        points, get_eligible_zones(spark, source, scope)
    ).select("diner_id")
    return lookup(points, covered.distinct(), "diner_id", "anti")


def postal_coverage_gaps(
    spark: SparkSession, source: Source, scope: Scope = ALL_METROS
) -> DataFrame:
    """Rank postal codes within each metro area by the number of uncovered active diners."""
    points = materialize(get_diner_points(spark, source, scope))
    covered = join_points_to_zones(points, get_eligible_zones(spark, source, scope))
    diner_keys = ["cbsa_name", "zip", "diner_id"]
    postal_counts = (
        points.select(*diner_keys, F.lit(False).alias("is_covered"))
        .union(covered.select(*diner_keys, F.lit(True)))
        .groupBy(*diner_keys)
        .agg(F.bool_or("is_covered").alias("is_covered"))
        .groupBy("cbsa_name", F.col("zip").alias("postal_code"))
        .agg(
            F.count("*").alias("diner_count"),
            F.count_if("is_covered").alias("covered_count"),
        )
    )
    diner_count = F.col("diner_count")
    covered_count = F.col("covered_count")
    gap_window = Window.partitionBy("cbsa_name").orderBy(
        (diner_count - covered_count).desc(), "postal_code"
    )
    return postal_counts.withColumns(
        {
            "covered_share": covered_count / diner_count,
            "gap_rank": F.row_number().over(gap_window),
        }
    )


def diner_dropout_audit(
    spark: SparkSession, source: Source, scope: Scope = ALL_METROS
) -> DataFrame:
    """Label each account as `covered` or with the first reason it is excluded from coverage."""
    addresses = read_parsed_addresses(spark, source)
    metro_zips = read_postal_metros(spark, source, scope).select(
        "zip", F.lit(True).alias("in_metro")
    )
    has_coordinates = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    address_flags = (
        lookup(addresses, metro_zips.distinct(), "zip", "left")
        .groupBy("diner_id")
        .agg(
            F.bool_or(has_coordinates).alias("is_located"),
            F.bool_or(has_coordinates & F.col("in_metro").isNotNull()).alias(
                "is_placed"
            ),
        )
    )
    covered = get_zone_matches(spark, source, scope).select("diner_id").distinct()
    last_order = F.col("last_order_date")
    outcome = first_match(
        [
            (F.col("is_located").isNull(), "no_address"),
            (~F.col("is_located"), "no_coordinates"),
            (~F.col("is_placed"), "no_metro"),
            (last_order.isNull(), "no_orders"),
            (~scope.is_recent(last_order), "lapsed"),
            (F.col("is_covered").isNull(), "outside_zones"),
        ],
        default="covered",
    )
    return (
        lookup(
            read_accounts(spark, source), last_orders(spark, source), "email", "left"
        )
        .join(address_flags, "diner_id", "left")
        .join(covered.withColumn("is_covered", F.lit(True)), "diner_id", "left")
        .select("diner_id", last_order, outcome.alias("outcome"))
    )


def cross_metro_coverage(
    spark: SparkSession, source: Source, scope: Scope = ALL_METROS
) -> DataFrame:
    """Find deliverable diner-restaurant pairs excluded from coverage because their metro areas differ."""
    points = get_diner_points(spark, source, scope).withColumnRenamed(
        "cbsa_name", "diner_metro"
    )
    zones = get_eligible_zones(spark, source, scope).withColumnRenamed(
        "cbsa_name", "restaurant_metro"
    )
    pair_keys = ["diner_id", "restaurant_id"]
    matches = containment_join(materialize(points), zones)
    matches = materialize(matches.select(*pair_keys, "diner_metro", "restaurant_metro"))
    is_same_metro = F.col("diner_metro") == F.col("restaurant_metro")
    return lookup(
        matches.filter(~is_same_metro).distinct(),
        matches.filter(is_same_metro).distinct(),
        pair_keys,
        "anti",
    )


def nearest_restaurants_uncovered(
    spark: SparkSession, source: Source, scope: Scope = ALL_METROS, k: int = 3
) -> DataFrame:
    """Find the `k` nearest eligible restaurants in each uncovered diner's metro area, for pickup offers."""
    has_valid_coordinates = is_valid_coordinate(F.col("lat"), F.col("lon"))
    points = materialize(
        find_uncovered_points(spark, source, scope).filter(has_valid_coordinates)
    )
    zones = get_metro_zones(spark, source, scope, details=["lat", "lon"]).filter(
        has_valid_coordinates
    )
    restaurants = zones.select("cbsa_name", "restaurant_id", "lat", "lon").distinct()

    nearest = find_nearest_sites(points, restaurants, "cbsa_name", "restaurant_id", k)
    distances = (
        lookup(points, nearest, ["cbsa_name", "lat", "lon"])
        .groupBy("diner_id", "restaurant_id")
        .agg(F.min("distance_m").alias("distance_m"))
    )
    ranked = top_k(
        distances, ["diner_id"], ["distance_m", "restaurant_id"], k, "nearness_rank"
    )
    return ranked.select("diner_id", "nearness_rank", "restaurant_id", "distance_m")


def uncovered_hotspots(
    spark: SparkSession,
    source: Source,
    scope: Scope = ALL_METROS,
    radius: float = 0.0025,
    min_diners: int = 4,
) -> DataFrame:
    """Find dense clusters of uncovered diners to target for restaurant recruitment.

    Each diner is counted once per metro area, at their minimum (`lat`, `lon`) position.
    """
    geocoded = find_uncovered_points(spark, source, scope).dropna(subset=["lat", "lon"])
    diner_locations = geocoded.groupBy("cbsa_name", "diner_id").agg(
        F.min(F.struct("lat", "lon")).alias("home")
    )
    points = diner_locations.select("cbsa_name", "diner_id", "home.*")
    clusters = cluster_by_density(points, "cbsa_name", "diner_id", radius, min_diners)
    return clusters.withColumnsRenamed(
        {"role": "point_role", "cluster_id": "hotspot_id"}
    )
