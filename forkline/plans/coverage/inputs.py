"""Inputs to delivery coverage: eligible zones and active diner addresses.

Postal codes and emails are compared as exact strings, and nulls never match.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.functions.text import to_number
from forkline.functions.times import timestamp_literal
from forkline.operators.skew import lookup
from forkline.sources.tables import Source, register_sources, load

DELIVERY_TABLES = (
    "restaurant",
    "geom",
    "postal_code_dim",
    "diner_last_address",
    "login_user",
    "diner_order_agg",
)
ZONE_COLUMNS = ("restaurant_id", "wkt", "cbsa_name")

# Package states in which a restaurant accepts orders.
ACTIVE_RESTAURANT_STATES = (2, 3, 4, 5)
# Number of days a diner remains active after their last order.
LOOKBACK_DAYS = 380
# A fixed default keeps results reproducible. Scheduled runs and the CLI pass their own timestamp.
DEFAULT_AS_OF = datetime(2024, 6, 1)


@dataclass(frozen=True)
class Scope:
    """The as-of time, lookback window and metro areas (None for all) that a job covers."""

    as_of: datetime = DEFAULT_AS_OF
    lookback_days: int = LOOKBACK_DAYS
    metros: tuple[str, ...] | None = None

    def is_recent(self, timestamp: Column) -> Column:
        """Check whether a timestamp is at or after the start of the lookback window, including future times."""
        return timestamp >= timestamp_literal(
            self.as_of - timedelta(days=self.lookback_days)
        )

    def includes(self, metro: Column) -> Column:
        """Check whether a metro area is in scope. Rural areas (null metro) are always excluded."""
        return metro.isNotNull() if self.metros is None else metro.isin(*self.metros)


ALL_METROS = Scope()
HOME_METRO = Scope(metros=("Velmora-Ostrand VL-OS",))


def count_input_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Count rows in each of the six input tables to detect empty inputs before a run."""

    def count_table_rows(name: str) -> DataFrame:
        count_df = load(spark, source, name).agg(F.count("*").alias("row_count"))
        return count_df.select(F.lit(name).alias("table_name"), "row_count")

    counts = reduce(DataFrame.union, map(count_table_rows, DELIVERY_TABLES))
    return counts.withColumn("is_empty", F.col("row_count") == 0)


def read_postal_metros(
    spark: SparkSession, source: Source, scope: Scope = ALL_METROS
) -> DataFrame:
    """Read `zip` and `cbsa_name` for the metro areas in scope, preserving duplicates."""
    postal_codes = load(spark, source, "postal_code_dim").filter(
        scope.includes(F.col("cbsa_name"))
    )
    return postal_codes.select(F.col("postal_code").alias("zip"), "cbsa_name")


def read_catalog_restaurants(spark: SparkSession, source: Source) -> DataFrame:
    """Read the restaurant table from the catalog by its qualified name."""
    return load(spark, register_sources(spark, source, ["restaurant"]), "restaurant")


def read_active_restaurants(spark: SparkSession, source: Source) -> DataFrame:
    """Read non-test restaurants that accept orders. Rows with a null test flag or state are dropped."""
    is_active = ~F.col("test_restaurant") & F.col("package_state_type_id").isin(
        *ACTIVE_RESTAURANT_STATES
    )
    return load(spark, source, "restaurant").filter(is_active)


def read_polygon_zones(spark: SparkSession, source: Source) -> DataFrame:
    """Read zones whose WKT starts with `POLYGON`, without validating the rest of the string."""
    return load(spark, source, "geom").filter(F.col("g").startswith("POLYGON"))


def get_metro_zones(
    spark: SparkSession,
    source: Source,
    scope: Scope = ALL_METROS,
    details: Sequence[str] = (),
) -> DataFrame:
    """Return one row per polygon and metro area for each active restaurant.

    `details` lists additional restaurant columns to include.
    """
    return join_zones_to_metros(spark, source, scope, details).select(
        "geom_id", *ZONE_COLUMNS, *details
    )


def get_eligible_zones(
    spark: SparkSession,
    source: Source,
    scope: Scope = ALL_METROS,
    details: Sequence[str] = (),
) -> DataFrame:
    """Return the distinct delivery polygons of active restaurants with their metro areas.

    Polygons are deduplicated by WKT string, so copies that differ in whitespace are separate zones.
    """
    return (
        join_zones_to_metros(spark, source, scope, details)
        .select(*ZONE_COLUMNS, *details)
        .distinct()
    )


def get_home_metro_zones(spark: SparkSession, source: Source) -> DataFrame:
    """Return the eligible zones for the home metro area only."""
    return get_eligible_zones(spark, source, HOME_METRO)


def get_zones_with_ids(
    spark: SparkSession, source: Source, scope: Scope = ALL_METROS
) -> DataFrame:
    """Return eligible zones with a `zone_id` surrogate key to avoid shuffling long WKT strings."""
    grouped_zones = get_metro_zones(spark, source, scope).groupBy(*ZONE_COLUMNS)
    return grouped_zones.agg(F.min("geom_id").alias("zone_id"))


def read_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Read each account's `diner_id` and `email`."""
    return load(spark, source, "login_user").select(
        F.col("login_user_id").alias("diner_id"), "email"
    )


def last_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return the `last_order_date` for each `email`."""
    orders_by_email = load(spark, source, "diner_order_agg").groupBy(
        F.col("diner_email").alias("email")
    )
    return orders_by_email.agg(F.max("last_order_date_ct").alias("last_order_date"))


def get_past_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct (`email`, `restaurant_id`) pairs in the full order history."""
    orders = load(spark, source, "diner_order_agg")
    return orders.selectExpr(
        "diner_email AS email", "cust_id AS restaurant_id"
    ).distinct()


def get_active_emails(
    spark: SparkSession, source: Source, scope: Scope = ALL_METROS
) -> DataFrame:
    """Return the distinct emails with an order in the lookback window.

    The last order is recent if and only if any order is, so the filter can be pushed down to the scan.
    """
    orders = load(spark, source, "diner_order_agg")
    recent_orders = orders.filter(scope.is_recent(F.col("last_order_date_ct")))
    return recent_orders.select(F.col("diner_email").alias("email")).dropna().distinct()


def get_active_accounts(
    spark: SparkSession, source: Source, scope: Scope = ALL_METROS
) -> DataFrame:
    """Return accounts with an order in the lookback window. Accounts with the same email share activity."""
    return lookup(
        read_accounts(spark, source),
        get_active_emails(spark, source, scope),
        "email",
        "semi",
    )


def read_geocoded_addresses(spark: SparkSession, source: Source) -> DataFrame:
    """Read addresses with non-null `lat` and `lon`, including unparseable values."""
    return load(spark, source, "diner_last_address").filter(
        "lat IS NOT NULL AND lon IS NOT NULL"
    )


def parse_coordinates(addresses: DataFrame) -> DataFrame:
    """Parse the `lat` and `lon` strings as numbers. Unparseable values become null."""
    return addresses.withColumns({axis: to_number(axis) for axis in ("lat", "lon")})


def read_parsed_addresses(spark: SparkSession, source: Source) -> DataFrame:
    """Read all addresses with their coordinates parsed as numbers."""
    return parse_coordinates(load(spark, source, "diner_last_address"))


def get_active_addresses(
    spark: SparkSession, source: Source, scope: Scope = ALL_METROS
) -> DataFrame:
    """Return the geocoded addresses of active diners."""
    addresses = lookup(
        read_geocoded_addresses(spark, source),
        get_active_accounts(spark, source, scope),
        "diner_id",
        "semi",
    )
    return parse_coordinates(addresses).select("diner_id", "lat", "lon", "zip")


def active_diners(
    spark: SparkSession, source: Source, scope: Scope = ALL_METROS
) -> DataFrame:
    """Return the geocoded addresses of active diners with their metro areas.

    Duplicate address or postal rows produce duplicate output rows. Unparseable coordinates are kept as null.
    """
    metro_addresses = lookup(
        get_active_addresses(spark, source, scope),
        read_postal_metros(spark, source, scope),
        "zip",
    )
    return metro_addresses.select("diner_id", "lat", "lon", "cbsa_name")


def get_diner_points(
    spark: SparkSession, source: Source, scope: Scope = ALL_METROS
) -> DataFrame:
    """Return active diner locations with their `zip`, deduplicated to avoid join fan-out."""
    metros = read_postal_metros(spark, source, scope).distinct()
    return lookup(get_active_addresses(spark, source, scope), metros, "zip").distinct()


def join_zones_to_metros(
    spark: SparkSession,
    source: Source,
    scope: Scope = ALL_METROS,
    details: Sequence[str] = (),
) -> DataFrame:
    """Join the polygons of active restaurants to their metro areas, keeping all zone table columns."""
    restaurants = read_active_restaurants(spark, source).select(
        "cust_id", "zip", *details
    )
    metro_restaurants = lookup(
        restaurants, read_postal_metros(spark, source, scope).distinct(), "zip"
    )
    zones = lookup(read_polygon_zones(spark, source), metro_restaurants, "cust_id")
    return zones.withColumnsRenamed({"cust_id": "restaurant_id", "g": "wkt"})
