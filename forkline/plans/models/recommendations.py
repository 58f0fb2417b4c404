"""Recommend restaurants that deliver to a diner and that the diner has not ordered from.

A logistic regression is trained on the restaurants that cover each diner, with past orders as
labels. Features include cuisine affinity, restaurant popularity and distance. Only covering
restaurants are scored, so the cost scales with the size of the coverage table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.functions.geometry import haversine_distance_m
from forkline.operators.classifier import score_with_logistic_regression
from forkline.operators.ranking import top_k
from forkline.operators.skew import lookup
from forkline.plans.coverage.inputs import (
    ALL_METROS,
    Scope,
    read_accounts,
    get_diner_points,
    get_eligible_zones,
    get_past_customers,
)
from forkline.plans.coverage.pairs import join_points_to_zones
from forkline.plans.models.reporting import log_model_metrics
from forkline.sources.scratch import materialize
from forkline.sources.tables import Source, load

NUM_RECOMMENDATIONS = 3


def deliverable_recommendations(
    spark: SparkSession,
    source: Source,
    scope: Scope = ALL_METROS,
    k: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Return the top `k` untried restaurants per active diner, and log hit metrics against later orders."""
    candidates = _score_candidates(spark, source, scope)
    recommendations = materialize(_select_top_k(candidates, k))
    log_model_metrics(
        "recommendations",
        _compute_hit_metrics(spark, source, candidates, recommendations),
    )
    return recommendations


def recommendation_quality(
    spark: SparkSession,
    source: Source,
    scope: Scope = ALL_METROS,
    k: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Count the recommendations that match a later order, and report the lift over a random baseline."""
    candidates = _score_candidates(spark, source, scope)
    return _compute_hit_metrics(spark, source, candidates, _select_top_k(candidates, k))


def _score_candidates(spark: SparkSession, source: Source, scope: Scope) -> DataFrame:
    cuisines = load(spark, source, "restaurant").selectExpr(
        "cust_id AS restaurant_id", "cuisine"
    )
    history = materialize(
        lookup(get_past_customers(spark, source), cuisines, "restaurant_id")
    )
    labels = history.selectExpr("email", "restaurant_id", "1 AS tried")
    candidates = materialize(_generate_candidates(spark, source, scope))
    enriched = lookup(
        candidates,
        _build_diner_features(candidates, history, read_accounts(spark, source)),
        "diner_id",
    )
    enriched = enriched.withColumn(
        "of_cuisine", F.try_element_at("by_cuisine", "cuisine")
    ).drop("by_cuisine")
    enriched = lookup(
        enriched,
        materialize(_build_restaurant_features(candidates, history)),
        "restaurant_id",
    )
    enriched = lookup(enriched, labels, ["email", "restaurant_id"], "left").fillna(
        {"tried": 0}
    )

    # Exclude the pair's own order from each count (leave-one-out) to prevent label leakage.
    loo_counts = {
        name: F.expr(f"coalesce({name} - tried, 0)")
        for name in ("of_cuisine", "of_diner", "customers")
    }
    features = {
        "taste": F.log1p(loo_counts["of_cuisine"]),
        "taste_share": loo_counts["of_cuisine"] / (loo_counts["of_diner"] + 1),
        "curiosity": F.log1p(loo_counts["of_diner"]),
        "appeal": F.log1p(loo_counts["customers"]),
        "exposure": F.log("audience"),
        "competition": F.log("choices"),
        "distance": F.log1p(F.col("distance_m") / 1000),
        "has_no_distance": F.col("distance_m").isNull(),
    }
    passthrough_columns = ["diner_id", "restaurant_id", "tried"]
    return score_with_logistic_regression(
        enriched, passthrough_columns, features, "tried", F.lit(True)
    ).filter("tried = 0")


def _build_diner_features(
    candidates: DataFrame, history: DataFrame, emails: DataFrame
) -> DataFrame:
    """Count each diner's candidates, and the restaurants they have ordered from, in total and by cuisine."""
    map_entry = F.when(F.col("cuisine").isNotNull(), F.struct("cuisine", "count"))
    aggregates = F.sum("count").alias("of_diner"), F.map_from_entries(
        F.collect_list(map_entry)
    ).alias("by_cuisine")
    cuisine_counts = (
        history.groupBy("email", "cuisine").count().groupBy("email").agg(*aggregates)
    )
    candidate_counts = candidates.groupBy("diner_id").agg(F.count("*").alias("choices"))
    return lookup(
        candidate_counts.join(emails, "diner_id"), cuisine_counts, "email", "left"
    )


def _build_restaurant_features(candidates: DataFrame, history: DataFrame) -> DataFrame:
    """Count each restaurant's covered diners and past customers."""
    audience_counts = candidates.groupBy("restaurant_id").agg(
        F.count("*").alias("audience")
    )
    customer_counts = history.groupBy("restaurant_id").agg(
        F.count("*").alias("customers")
    )
    return audience_counts.join(customer_counts, "restaurant_id", "left")


def _generate_candidates(
    spark: SparkSession, source: Source, scope: Scope
) -> DataFrame:
    """List each diner's covering restaurants with their cuisine and distance."""
    zones = get_eligible_zones(spark, source, scope, details=["cuisine", "lat", "lon"])
    zones = zones.withColumnsRenamed({"lat": "home_lat", "lon": "home_lon"})
    distance = haversine_distance_m(*map(F.col, ("lat", "lon", "home_lat", "home_lon")))
    return (
        join_points_to_zones(materialize(get_diner_points(spark, source, scope)), zones)
        .groupBy("diner_id", "restaurant_id", "cuisine")
        .agg(F.min(distance).alias("distance_m"))
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    ranked = top_k(
        candidates, ["diner_id"], [F.desc("score"), "restaurant_id"], k, "pick_rank"
    )
    return ranked.select("diner_id", "pick_rank", "restaurant_id", "score")


def _compute_hit_metrics(
    spark: SparkSession,
    source: Source,
    candidates: DataFrame,
    recommendations: DataFrame,
) -> DataFrame:
    join_keys = ["diner_id", "restaurant_id"]
    orders = load(spark, source, "order_extract")
    later_orders = orders.selectExpr(
        "diner_id", "cust_id AS restaurant_id", "true AS ordered"
    ).distinct()
    per_diner = (
        candidates.join(later_orders, join_keys, "left")
        .join(recommendations.drop("score"), join_keys, "left")
        .groupBy("diner_id")
        .agg(
            F.count("pick_rank").alias("picks"),
            F.count(F.when(F.col("ordered"), F.col("pick_rank"))).alias("hits"),
            (F.count("ordered") * F.count("pick_rank") / F.count("*")).alias(
                "by_chance"
            ),
        )
    )
    return per_diner.agg(
        F.sum("picks").alias("pick_count"),
        F.sum("hits").alias("hit_count"),
        F.sum("by_chance").alias("random_hit_count"),
        F.try_divide(F.sum("hits"), F.sum("by_chance")).alias("lift"),
    )
