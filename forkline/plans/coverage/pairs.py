"""Delivery coverage: pair each active diner with every eligible restaurant that delivers to them.

A point only matches zones in its own metro area, even if a polygon crosses the metro boundary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.operators.containment import containment_join
from forkline.plans.coverage.inputs import (
    ALL_METROS,
    DELIVERY_TABLES,
    HOME_METRO,
    Scope,
    active_diners,
    get_diner_points,
    get_eligible_zones,
)
from forkline.sinks.runs import run_id_at
from forkline.sinks.snapshots import SnapshotTable
from forkline.sources.scratch import Workspace, materialize_all, scratch_scope
from forkline.sources.tables import Source, register_sources

COVERAGE_COLUMNS = ("diner_id", "restaurant_id", "cbsa_name")


def join_points_to_zones(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Join each point to every zone in the same metro area that contains it."""
    return containment_join(points, zones, on=["cbsa_name"])


def with_row_id(diners: DataFrame) -> DataFrame:
    """Add a unique row ID before materializing, so that salting can distribute exact duplicates."""
    return diners.withColumn("serial", F.monotonically_increasing_id())


def get_zone_matches(
    spark: SparkSession, source: Source, scope: Scope = ALL_METROS
) -> DataFrame:
    """Join each distinct active diner address to every eligible zone that contains it."""
    return join_points_to_zones(
        *materialize_all(
            get_diner_points(spark, source, scope),
            get_eligible_zones(spark, source, scope),
        )
    )


def coverage(
    spark: SparkSession, source: Source, scope: Scope = ALL_METROS
) -> DataFrame:
    """Return the distinct deliverable (`diner_id`, `restaurant_id`, `cbsa_name`) combinations."""
    return get_zone_matches(spark, source, scope).select(*COVERAGE_COLUMNS).distinct()


def get_deliverable_pairs(
    spark: SparkSession, source: Source, scope: Scope = ALL_METROS
) -> DataFrame:
    """Return deliverable (`diner_id`, `restaurant_id`) pairs, deduplicated across metro areas."""
    return (
        get_zone_matches(spark, source, scope)
        .select("diner_id", "restaurant_id")
        .distinct()
    )


def delivery_coverage(
    spark: SparkSession, source: Source, scope: Scope = HOME_METRO
) -> DataFrame:
    """Pair the active diners of a metro area with the restaurants whose zones contain them.

    Returns one row per address row and zone, so a diner in two zones of the same restaurant
    appears twice. Inputs are read through the catalog; a directory source is registered first.
    """
    tables = register_sources(spark, source, DELIVERY_TABLES)
    diners = with_row_id(active_diners(spark, tables, scope))
    zones = get_eligible_zones(spark, tables, scope)
    pairs = join_points_to_zones(*materialize_all(diners, zones))
    return pairs.select(
        F.col("diner_id").cast("bigint"), F.col("restaurant_id").cast("bigint")
    )


def get_coverage_table(workspace: Workspace, **options) -> SnapshotTable:
    """Return the workspace's snapshot table for published coverage."""
    return SnapshotTable.within(workspace, "delivery_coverage", **options)


def publish_delivery_coverage(
    spark: SparkSession,
    source: Source,
    scope: Scope = ALL_METROS,
    table: SnapshotTable | None = None,
) -> DataFrame:
    """Publish coverage under a run ID derived from the as-of time and return the current snapshot.

    If `table` is omitted, an output table is created in scratch space.
    """
    table = table or get_coverage_table(Workspace.fresh(spark, "coverage"))
    with scratch_scope():
        table.publish(coverage(spark, source, scope), run_id_at(scope.as_of))
    return table.read()


def coverage_stage_counts(
    spark: SparkSession, source: Source, scope: Scope = ALL_METROS
) -> DataFrame:
    """Count points, zones and pairs per metro area to size and validate a coverage run.

    Duplicate points are joined once and weighted by their row count.
    """
    diners = active_diners(spark, source, scope)
    weighted_points = diners.groupBy(*diners.columns).agg(F.count("*").alias("copies"))
    points, zones = materialize_all(
        weighted_points, get_eligible_zones(spark, source, scope)
    )
    pairs = (
        join_points_to_zones(points, zones)
        .groupBy(*COVERAGE_COLUMNS)
        .agg(F.sum("copies").alias("n"))
    )
    stage_counts = (
        points.selectExpr("cbsa_name", "copies", "0", "0", "0")
        .union(zones.selectExpr("cbsa_name", "0", "1", "0", "0"))
        .union(pairs.selectExpr("cbsa_name", "0", "0", "n", "1"))
        .toDF(
            "cbsa_name",
            "point_count",
            "zone_count",
            "pair_count",
            "distinct_pair_count",
        )
    )
    return stage_counts.groupBy("cbsa_name").agg(
        *(F.sum(name).alias(name) for name in stage_counts.columns[1:])
    )
