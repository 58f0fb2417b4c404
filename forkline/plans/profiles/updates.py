"""Export diner attributes from the warehouse to their marketing profiles (reverse ETL)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.functions.times import to_utc_time
from forkline.operators.skew import lookup
from forkline.plans.coverage.inputs import ALL_METROS, Scope, read_accounts, last_orders
from forkline.plans.coverage.pairs import get_zone_matches
from forkline.plans.profiles.versions import get_current_profiles
from forkline.sinks.runs import Run, run_id_at
from forkline.sources.scratch import Workspace, materialize
from forkline.sources.storage import Folder
from forkline.sources.tables import Source

_TIME_FORMAT = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss'Z'"}


def export_profile_updates(
    spark: SparkSession,
    source: Source,
    scope: Scope = ALL_METROS,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Write one JSON line per current profile matched to an account; return the payloads with ids and brand.

    A payload lists the restaurants that deliver to the diner, and includes the last order date unless the
    profile has the same or a later one. Files are written to a new run folder in the workspace's `profile_updates`.
    """
    profiles = get_current_profiles(
        spark, source, "external_id", "custom_attributes"
    ).select(
        "system_id",
        "external_id",
        "brand",
        to_utc_time("custom_attributes.last_order_date").alias("known_date"),
    )
    restaurant_ids = F.sort_array(F.collect_set("restaurant_id")).alias("restaurants")
    diners = (
        lookup(
            read_accounts(spark, source), last_orders(spark, source), "email", "left"
        )
        .join(
            get_zone_matches(spark, source, scope)
            .groupBy("diner_id")
            .agg(restaurant_ids),
            "diner_id",
            "left",
        )
        .withColumn("external_id", F.col("diner_id").cast("string"))
    )
    attributes = F.struct(
        F.coalesce("restaurants", F.array()).alias("deliverable_restaurants"),
        F.expr(
            "if(known_date >= last_order_date, NULL, last_order_date) AS last_order_date"
        ),
    )
    payload = F.to_json(
        F.struct("system_id", "external_id", attributes.alias("custom_attributes")),
        _TIME_FORMAT,
    )
    matched_profiles = lookup(profiles, diners, "external_id")
    updates = materialize(
        matched_profiles.select(
            "system_id", "brand", "diner_id", payload.alias("payload")
        )
    )

    output_folder = Folder.at(
        spark, (workspace or Workspace.fresh(spark, "profiles")).path("profile_updates")
    )
    run = Run.start(output_folder, run_id_at(scope.as_of))
    updates.select("payload").write.mode("append").text(run.folder.uri)
    run.mark_published()
    return updates
