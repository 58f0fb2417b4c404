"""Delivery coverage over time, accounting for changes to both addresses and zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.functions.times import timestamp_literal
from forkline.operators.change_feed import (
    merge_overlapping_periods,
    build_validity_periods,
)
from forkline.operators.containment import PolygonIndex
from forkline.operators.skew import lookup
from forkline.plans.coverage.inputs import (
    ALL_METROS,
    ZONE_COLUMNS,
    Scope,
    get_active_accounts,
    read_postal_metros,
    parse_coordinates,
    join_zones_to_metros,
)
from forkline.sources.scratch import materialize
from forkline.sources.tables import Source, load


def coverage_periods(
    spark: SparkSession, source: Source, scope: Scope = ALL_METROS
) -> DataFrame:
    """Return the coverage periods for each diner-restaurant pair, starting at the as-of time.

    A single spatial join matches address and zone versions with overlapping validity periods.
    An address or zone change that preserves coverage does not split a period. Open-ended periods
    have a null `valid_to`.
    """
    start = timestamp_literal(scope.as_of)

    def load_versions(table: str, change_table: str, key: str) -> DataFrame:
        periods = build_validity_periods(
            load(spark, source, table), load(spark, source, change_table), key
        )
        unexpired = periods.filter(
            F.col("valid_to").isNull() | (F.col("valid_to") > start)
        )
        return unexpired.withColumn("valid_from", F.greatest("valid_from", start))

    addresses = load_versions("diner_last_address", "address_change", "diner_id")
    active_addresses = parse_coordinates(
        lookup(addresses, get_active_accounts(spark, source, scope), "diner_id", "semi")
    )
    points = (
        lookup(
            active_addresses, read_postal_metros(spark, source, scope).distinct(), "zip"
        )
        .drop("zip")
        .distinct()
    )

    static_tables = {
        name: load(spark, source, name) for name in ("restaurant", "postal_code_dim")
    }
    metro_zones = join_zones_to_metros(
        spark,
        static_tables | {"geom": load_versions("geom", "geom_change", "geom_id")},
        scope,
    )
    zones = metro_zones.selectExpr(
        *ZONE_COLUMNS, "valid_from AS drawn_from", "valid_to AS drawn_to"
    ).distinct()

    overlap_start = F.greatest("valid_from", "drawn_from")
    overlap_end = F.least("valid_to", "drawn_to")
    has_overlap = overlap_end.isNull() | (overlap_start < overlap_end)
    pairs = PolygonIndex.build(materialize(zones)).match(
        materialize(points), ["cbsa_name"], condition=has_overlap
    )
    return merge_overlapping_periods(
        pairs.withColumns({"valid_from": overlap_start, "valid_to": overlap_end}),
        ["diner_id", "restaurant_id"],
    )
