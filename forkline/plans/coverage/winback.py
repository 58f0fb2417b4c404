"""Join profiles and delivery zones to build a win-back email audience of lapsed diners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.operators.skew import lookup
from forkline.plans.coverage.inputs import (
    ALL_METROS,
    Scope,
    read_accounts,
    get_eligible_zones,
    last_orders,
    read_geocoded_addresses,
    read_postal_metros,
    parse_coordinates,
)
from forkline.plans.coverage.pairs import join_points_to_zones
from forkline.plans.profiles.schema import CONSENTING_STATES
from forkline.plans.profiles.versions import get_current_profiles
from forkline.sources.scratch import materialize
from forkline.sources.tables import Source


def get_mailable_emails(spark: SparkSession, source: Source) -> DataFrame:
    """Return the emails for which at least one current profile has consented and none has unsubscribed."""
    state = F.col("email_subscribe")
    return (
        get_current_profiles(spark, source, "email", "email_subscribe")
        .groupBy("email")
        .agg(
            F.min(F.when(state.isin(*CONSENTING_STATES), F.col("system_id"))).alias(
                "system_id"
            ),
            F.count_if(state == "unsubscribed").alias("refusals"),
        )
        .filter("system_id IS NOT NULL AND refusals = 0")
        .drop("refusals")
    )


def winback_audience(
    spark: SparkSession, source: Source, scope: Scope = ALL_METROS
) -> DataFrame:
    """Return the mailable lapsed diners, with the number of restaurants that deliver to them."""
    lapsed = last_orders(spark, source).filter(
        ~scope.is_recent(F.col("last_order_date"))
    )
    audience = get_mailable_emails(spark, source).join(lapsed, "email")
    accounts = lookup(read_accounts(spark, source), audience, "email")
    addresses = parse_coordinates(
        lookup(read_geocoded_addresses(spark, source), accounts, "diner_id")
    )
    metro_addresses = lookup(
        addresses, read_postal_metros(spark, source, scope).distinct(), "zip"
    )
    points = materialize(
        metro_addresses.select(*audience.columns, "cbsa_name", "lat", "lon").distinct()
    )
    return (
        join_points_to_zones(points, get_eligible_zones(spark, source, scope))
        .groupBy(*audience.columns)
        .agg(F.count_distinct("restaurant_id").alias("restaurant_count"))
    )
