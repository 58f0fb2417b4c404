"""Coverage analyses: restaurant reach, diner choice, competitor overlap and delivery markets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.operators.components import link_by_shared_key, with_component_aggregates
from forkline.operators.sets import find_top_k_overlapping_sets, greedy_max_coverage
from forkline.operators.skew import lookup
from forkline.plans.coverage.inputs import (
    ALL_METROS,
    Scope,
    read_accounts,
    get_diner_points,
    get_eligible_zones,
    get_past_customers,
)
from forkline.plans.coverage.pairs import (
    coverage,
    get_deliverable_pairs,
    join_points_to_zones,
)
from forkline.sources.scratch import materialize
from forkline.sources.tables import Source


def restaurant_reach(
    spark: SparkSession, source: Source, scope: Scope = ALL_METROS
) -> DataFrame:
    """Count each eligible restaurant's zones and the active diners that it can deliver to.

    Also counts how many of those diners it covers exclusively and how many are its past customers.
    """
    pairs = materialize(get_deliverable_pairs(spark, source, scope))
    choice_counts = pairs.groupBy("diner_id").agg(F.count("*").alias("choices"))
    enriched_pairs = lookup(
        pairs, choice_counts.join(read_accounts(spark, source), "diner_id"), "diner_id"
    )
    customers = get_past_customers(spark, source).withColumn("has_ordered", F.lit(True))
    reach = (
        lookup(enriched_pairs, customers, ["email", "restaurant_id"], "left")
        .groupBy("restaurant_id")
        .agg(
            F.count("*").alias("diner_count"),
            F.count_if(F.col("choices") == 1).alias("exclusive_count"),
            F.count("has_ordered").alias("customer_count"),
        )
    )
    zones = (
        get_eligible_zones(spark, source, scope)
        .select("restaurant_id", "wkt")
        .distinct()
    )
    zone_counts = zones.groupBy("restaurant_id").agg(F.count("*").alias("zone_count"))
    return zone_counts.join(reach, "restaurant_id", "left").fillna(0)


def approx_restaurant_reach(
    spark: SparkSession,
    source: Source,
    scope: Scope = ALL_METROS,
    tolerance: float = 0.001,
) -> DataFrame:
    """Estimate how many diner addresses each restaurant covers, without enumerating the pairs.

    Addresses are counted per grid cell and only the cell center is tested. Every address is within
    `tolerance` degrees of its cell center, so only those that close to a zone boundary can be
    misclassified.
    """
    cell_size = tolerance * 1.4
    points = get_diner_points(spark, source, scope).drop("zip").distinct()
    cell_center = [
        (F.rint(F.col(axis) / cell_size) * cell_size).alias(axis)
        for axis in ("lat", "lon")
    ]
    cells = materialize(
        points.groupBy("cbsa_name", *cell_center).agg(F.count("*").alias("points"))
    )
    zones = materialize(get_eligible_zones(spark, source, scope))

    keys = ["restaurant_id", "cbsa_name"]
    covered_cells = (
        join_points_to_zones(cells, zones).distinct().select(*keys, "points")
    )
    zero_filled_counts = covered_cells.union(zones.select(*keys, F.lit(0)))
    return zero_filled_counts.groupBy(*keys).agg(
        F.sum("points").alias("point_estimate")
    )


def diner_choice(
    spark: SparkSession, source: Source, scope: Scope = ALL_METROS
) -> DataFrame:
    """Count the restaurants and cuisines available to each active diner, including diners with none."""
    points = materialize(get_diner_points(spark, source, scope))
    zones = get_eligible_zones(spark, source, scope, details=["cuisine"])
    matches = join_points_to_zones(points, zones).select(
        "diner_id", "restaurant_id", "cuisine"
    )
    cuisine = F.col("cuisine")
    restaurant_count = F.col("n")
    return (
        matches.unionByName(points.select("diner_id"), allowMissingColumns=True)
        .distinct()
        .groupBy("diner_id", "cuisine")
        .agg(F.count("restaurant_id").alias("n"))
        .groupBy("diner_id")
        .agg(
            F.sum(restaurant_count).alias("restaurant_count"),
            F.count(cuisine).alias("cuisine_count"),
            F.min(F.when(cuisine.isNotNull(), F.struct(-restaurant_count, cuisine)))[
                "cuisine"
            ].alias("top_cuisine"),
        )
    )


def restaurant_audience_overlap(
    spark: SparkSession, source: Source, scope: Scope = ALL_METROS, k: int = 5
) -> DataFrame:
    """Find each restaurant's top `k` competitors by overlap in the diners they cover."""
    top_competitors = find_top_k_overlapping_sets(
        get_deliverable_pairs(spark, source, scope), "restaurant_id", "diner_id", k
    )
    return top_competitors.toDF(
        "restaurant_id", "overlap_rank", "competitor_id", "shared_count", "jaccard"
    )


def delivery_markets(
    spark: SparkSession, source: Source, scope: Scope = ALL_METROS
) -> DataFrame:
    """Group restaurants into markets: connected components linked by diners they both cover.

    A market's ID is its minimum `restaurant_id`. Each diner is counted once, under the
    lowest `restaurant_id` that covers them.
    """
    pairs = materialize(get_deliverable_pairs(spark, source, scope))
    diner_assignments = pairs.groupBy("diner_id").agg(
        F.min("restaurant_id").alias("restaurant_id")
    )
    restaurants = (
        diner_assignments.unionByName(
            pairs.select("restaurant_id"), allowMissingColumns=True
        )
        .groupBy("restaurant_id")
        .agg(F.count("diner_id").alias("diners"))
    )
    markets = with_component_aggregates(
        restaurants,
        "restaurant_id",
        link_by_shared_key(pairs, "restaurant_id", ["diner_id"]),
        market_id=F.min("restaurant_id"),
        restaurant_count=F.count("*"),
        diner_count=F.sum("diners"),
    )
    return markets.drop("diners")


def greedy_restaurant_cover(
    spark: SparkSession,
    source: Source,
    scope: Scope = ALL_METROS,
    max_restaurants: int = 10,
) -> DataFrame:
    """Greedily select restaurants to promote per metro area, maximizing newly covered diners at each step."""
    pairs = coverage(spark, source, scope)
    selected = greedy_max_coverage(
        pairs, "cbsa_name", "restaurant_id", "diner_id", max_restaurants
    )
    return selected.withColumnsRenamed({"gain": "new_diners", "total": "total_diners"})
