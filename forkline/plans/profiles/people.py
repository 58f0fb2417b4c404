"""Identity resolution, activity rollups and push audiences for current profiles."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.functions.times import to_utc_time
from forkline.operators.components import link_by_shared_key, with_component_aggregates
from forkline.operators.ranking import latest
from forkline.plans.profiles.schema import CONSENTING_STATES
from forkline.plans.profiles.versions import get_current_profiles
from forkline.sources.scratch import materialize
from forkline.sources.tables import Source

# Maps each activity kind to its array column and its item, amount, and first and last timestamp fields.
ACTIVITY_KINDS = {
    "event": ("custom_events", "name", "count", "first", "last"),
    "purchase": ("purchases", "name", "count", "first", "last"),
    "app": ("apps", "platform", "sessions", "first_used", "last_used"),
}

# Sentinel values that mean "unknown" and are shared by unrelated profiles.
PLACEHOLDER_IDENTIFIERS = ("", "guest@checkout.example", "00000000-0000-0000")


def profile_activity_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate the custom events, purchases and app sessions of current profiles by brand and item."""

    def normalize_activities(kind: str) -> Column:
        array_column, *fields = ACTIVITY_KINDS[kind]
        field_mapping = dict(zip(("item", "amount", "first", "last"), fields))
        return _transform_non_null(
            array_column,
            lambda entry: F.struct(
                F.lit(kind).alias("kind"),
                *(entry[field].alias(alias) for alias, field in field_mapping.items()),
            ),
        )

    array_columns = [array_column for array_column, *_ in ACTIVITY_KINDS.values()]
    group_keys = ["brand", "kind", "item"]
    return (
        get_current_profiles(spark, source, *array_columns)
        .select(
            "system_id",
            "brand",
            F.inline(F.concat(*map(normalize_activities, ACTIVITY_KINDS))),
        )
        .groupBy("system_id", *group_keys)
        .agg(
            F.sum(F.coalesce("amount", F.lit(0))).alias("amount"),
            F.min(to_utc_time("first")).alias("first"),
            F.max(to_utc_time("last")).alias("last"),
        )
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("profile_count"),
            F.sum("amount").alias("total_amount"),
            F.min("first").alias("first_at"),
            F.max("last").alias("last_at"),
        )
    )


def push_audience(spark: SparkSession, source: Source) -> DataFrame:
    """List the push tokens that may be messaged, each once, with its owner and device.

    A token belongs to the most recently exported profile that lists it. If that owner may not
    be messaged, the token is dropped and does not fall back to an earlier owner.
    """
    entry = F.col("entry")
    fields = ["push_tokens", "push_subscribe", "uninstalled_at", "devices"]
    matched_device = F.get(
        F.filter("devices", lambda device: device["device_id"] == entry["device_id"]), 0
    )
    is_reachable = (
        entry["notifications_enabled"]
        & F.col("push_subscribe").isin(*CONSENTING_STATES)
        & F.col("uninstalled_at").isNull()
    )
    candidate_owners = (
        get_current_profiles(spark, source, *fields)
        .select("*", F.posexplode("push_tokens").alias("position", "entry"))
        .filter(entry["token"] != "")
        .select(
            "entry.token",
            "system_id",
            "brand",
            "entry.platform",
            matched_device["model"].alias("device_model"),
            is_reachable.alias("is_reachable"),
            F.struct("export_date", "system_id", -F.col("position")).alias("strength"),
        )
    )
    owners = latest(candidate_owners, ["token"], ["strength"])
    return owners.filter("is_reachable").drop("is_reachable", "strength")


def profile_identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster profiles into connected components by shared emails, account ids, devices and aliases.

    The cluster id is the smallest `system_id` in the cluster. Placeholder identifiers are ignored.
    """

    def build_identifier(kind: str, *parts: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.array(*parts).alias("parts"))

    def is_valid_identifier(identifier: Column) -> Column:
        return F.forall(
            identifier["parts"], lambda part: ~part.isin(*PLACEHOLDER_IDENTIFIERS)
        )

    email = F.translate(F.trim("email"), string.ascii_uppercase, string.ascii_lowercase)
    identifiers = F.concat(
        F.array(
            build_identifier("email", email),
            build_identifier("account", F.col("external_id")),
        ),
        _transform_non_null(
            "devices", lambda device: build_identifier("device", device["device_id"])
        ),
        _transform_non_null(
            "user_aliases",
            lambda a: build_identifier("alias", a["alias_label"], a["alias_name"]),
        ),
    )
    profiles = materialize(
        get_current_profiles(
            spark, source, "email", "external_id", "devices", "user_aliases"
        ).select(
            "system_id", F.filter(identifiers, is_valid_identifier).alias("identifiers")
        )
    )
    profile_identifiers = profiles.select("system_id", F.inline("identifiers"))
    return with_component_aggregates(
        profiles.select("system_id"),
        "system_id",
        link_by_shared_key(profile_identifiers, "system_id", ["kind", "parts"]),
        cluster_id=F.min("system_id"),
        cluster_size=F.count("*"),
    )


def _transform_non_null(
    array_column: str, transform: Callable[[Column], Column]
) -> Column:
    """Transform an array's non-null elements, treating a null array as empty."""
    return F.coalesce(
        F.transform(F.array_compact(array_column), lambda entry: transform(entry)),
        F.array(),
    )
