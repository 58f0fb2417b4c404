"""Approximate aggregates that use mergeable sketches to avoid sorting or deduplicating all profiles."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.functions.text import is_finite
from forkline.plans.profiles.campaigns import explode_campaigns
from forkline.plans.profiles.staging import read_archived_lines
from forkline.plans.profiles.versions import (
    get_current_profiles,
    parse_profile_versions,
)
from forkline.sinks.merged import MergedTable
from forkline.sources.scratch import Workspace
from forkline.sources.tables import Source

# A sketch keeps the 2**13 smallest hashes: 64 KB, exact up to that count, then within about 1%.
SKETCH_LG_NOM_ENTRIES = 13
PERCENTILES = (25, 50, 75, 90, 99)
# The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def approx_campaign_reach(
    spark: SparkSession, source: Source, workspace: Workspace | None = None
) -> DataFrame:
    """Estimate the distinct profiles that each campaign reached, per export and overall (`all`).

    One theta sketch per campaign and export is merged into a persisted table, and all estimates
    are read from that table. Previously processed exports therefore still count after their
    source lines are deleted, and reprocessing an export is idempotent.
    """

    def union_sketches(df: DataFrame) -> DataFrame:
        merged = F.theta_union_agg("sketch", SKETCH_LG_NOM_ENTRIES).alias("sketch")
        return df.groupBy(df.drop("sketch").columns).agg(merged)

    workspace = workspace or Workspace.fresh(spark, "profiles")
    versions = parse_profile_versions(
        read_archived_lines(spark, source), "campaigns_received"
    )
    sketches = (
        explode_campaigns(versions, "export_date")
        .groupBy("campaign_id", "export_date")
        .agg(
            F.theta_sketch_agg(F.xxhash64("system_id"), SKETCH_LG_NOM_ENTRIES).alias(
                "sketch"
            )
        )
    )
    table = MergedTable(
        spark, workspace.path("campaign_reach"), sketches.schema, union_sketches
    )
    table.merge(uuid.uuid4(), sketches)

    periods = F.explode(F.array(F.col("export_date").cast("string"), F.lit("all")))
    period_sketches = union_sketches(
        table.read().select("campaign_id", periods.alias("export_period"), "sketch")
    )
    return period_sketches.withColumn(
        "reach_estimate", F.theta_sketch_estimate("sketch")
    ).drop("sketch")


def approx_revenue_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate lifetime revenue percentiles per brand, for use as value tier thresholds."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    return (
        get_current_profiles(spark, source, "total_revenue")
        .filter(is_finite(F.col("total_revenue")))
        .groupBy("brand")
        .agg(
            F.count("*").alias("profile_count"),
            F.lit(list(PERCENTILES)).alias("pct"),
            F.percentile_approx(
                "total_revenue", probabilities, PERCENTILE_ACCURACY
            ).alias("revenue"),
        )
        .select("brand", "profile_count", F.inline(F.arrays_zip("pct", "revenue")))
        .select("brand", "pct", "profile_count", "revenue")
    )
