"""Stream-static spatial joins: address changes against zones, and zone changes against diners.

The static side is prepared and materialized once, at job startup. Diner tables are partitioned
into `buckets`, and each micro-batch reads only the buckets it needs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from forkline.operators.change_feed import CHANGE_ORDER, as_initial_state
from forkline.operators.containment import PolygonIndex, strip_index
from forkline.operators.ranking import latest, with_adjacent_value
from forkline.operators.skew import lookup, ensure_min_partitions
from forkline.plans.coverage.inputs import (
    get_diner_points,
    get_eligible_zones,
    get_metro_zones,
    read_postal_metros,
    parse_coordinates,
)
from forkline.sinks.merged import MergedTable
from forkline.sources.buckets import BUCKETS, BucketedRows, Buckets
from forkline.sources.scratch import Workspace, materialize, scratch_scope
from forkline.sources.tables import Source, load
from forkline.streaming.replay import WAVES, replay

MATCH_SCHEMA = (
    "change_id bigint, restaurant_id bigint, diner_id bigint, changed_at timestamp_ntz"
)

_CHANGE_COLUMNS = ("change_id", "diner_id", "changed_at")
_ADDRESS_COLUMNS = ("is_delete", "lat", "lon", "zip")


@dataclass(frozen=True)
class GeofenceIndex:
    """A materialized spatial index of eligible zones, reused to match addresses across micro-batches."""

    zones: PolygonIndex
    metros: DataFrame

    @classmethod
    def prepare(cls, spark: SparkSession, source: Source) -> GeofenceIndex:
        """Build the index from a snapshot of the source's current zones."""
        zone_index = PolygonIndex.build(get_eligible_zones(spark, source)).stored()
        return cls(zone_index, read_postal_metros(spark, source).distinct())

    def match(self, addresses: DataFrame) -> DataFrame:
        """Join non-deleted addresses to the `restaurant_id` of each zone that contains them."""
        metro_addresses = lookup(
            parse_coordinates(addresses.filter("NOT is_delete")), self.metros, "zip"
        )
        return self.zones.match(materialize(metro_addresses), on=["cbsa_name"])


class AddressCoverage:
    """A persisted table of the restaurants that deliver to each new address."""

    def __init__(self, workspace: Workspace, source: Source):
        schema = StructType.fromDDL(MATCH_SCHEMA)
        location = workspace.path("address_coverage")
        self.table = MergedTable(workspace.spark, location, schema, DataFrame.distinct)
        self._geofences = GeofenceIndex.prepare(workspace.spark, source)

    def writer(self, changes: DataFrame) -> DataStreamWriter:
        """Return a stream writer that merges the zone matches of address changes, ignoring duplicates."""
        return self.table.stream_writer(changes, self._geofences.match)


class GeofenceTransitions:
    """A persisted table of the restaurant geofences a diner enters and exits with each address change.

    A change's transitions depend only on its own address and the previous one, so a micro-batch
    recomputes only its own changes and the change immediately after each late-arriving one.
    """

    def __init__(
        self, workspace: Workspace, source: Source, num_buckets: int = BUCKETS
    ):
        spark = workspace.spark
        diner_buckets = Buckets(("diner_id",), num_buckets)
        self._geofences = GeofenceIndex.prepare(spark, source)
        initial_addresses = as_initial_state(load(spark, source, "diner_last_address"))
        self._initial = BucketedRows(initial_addresses, diner_buckets)
        location = workspace.path("geofence_changes")
        self._changes = MergedTable(
            spark, location, initial_addresses.schema, DataFrame.distinct, diner_buckets
        )
        self._transitions = MergedTable(
            spark,
            workspace.path("geofence_transitions"),
            StructType.fromDDL(f"{MATCH_SCHEMA}, transition string, batch_id bigint"),
            _filter_latest_batch_per_change,
        )

    def writer(self, changes: DataFrame) -> DataStreamWriter:
        """Return a stream writer that applies each micro-batch of address changes."""
        return changes.writeStream.foreachBatch(self.apply)

    def read(self) -> DataFrame:
        """Read the current transitions, including corrections from late-arriving changes."""
        return self._transitions.read().dropna(subset="transition").drop("batch_id")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of changes. Idempotent, so it is safe to retry after a failure."""
        with scratch_scope():
            self._changes.merge(batch_id, batch)
            affected_changes = materialize(self._affected_steps(batch))
            # Every recomputed change also gets a tombstone row (null transition), which retracts
            # its earlier transitions even if it now has none.
            updates = self._transitions_of(affected_changes).unionByName(
                affected_changes.select(*_CHANGE_COLUMNS), allowMissingColumns=True
            )
            self._transitions.merge(
                batch_id, updates.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            )

    def _affected_steps(self, batch: DataFrame) -> DataFrame:
        history = lookup(
            self._changes.read(around=batch),
            batch.select("diner_id").distinct(),
            "diner_id",
            "semi",
        )
        with_previous = with_adjacent_value(
            history,
            ["diner_id"],
            CHANGE_ORDER,
            F.struct("change_id", *_ADDRESS_COLUMNS),
            "before",
        )
        dependencies = with_previous.withColumn(
            "arrived", F.explode(F.array("change_id", "before.change_id"))
        )
        batch_change_ids = batch.select(F.col("change_id").alias("arrived")).distinct()
        return (
            lookup(dependencies, batch_change_ids, "arrived", "semi")
            .drop("arrived")
            .distinct()
        )

    def _transitions_of(self, changes: DataFrame) -> DataFrame:
        first_changes = changes.filter("before IS NULL").select(*_CHANGE_COLUMNS)
        initial_addresses = lookup(
            self._initial.around(first_changes).select("diner_id", *_ADDRESS_COLUMNS),
            first_changes,
            "diner_id",
        ).distinct()
        addresses = (
            changes.select(
                *_CHANGE_COLUMNS, *_ADDRESS_COLUMNS, F.lit(True).alias("is_after")
            )
            .union(
                changes.select(
                    *_CHANGE_COLUMNS,
                    *(f"before.{name}" for name in _ADDRESS_COLUMNS),
                    F.lit(False),
                )
            )
            .union(
                initial_addresses.select(
                    *_CHANGE_COLUMNS, *_ADDRESS_COLUMNS, F.lit(False)
                )
            )
        )
        return (
            self._geofences.match(addresses)
            .groupBy(*_CHANGE_COLUMNS, "restaurant_id")
            .agg(
                F.bool_or(~F.col("is_after")).alias("was_in"),
                F.bool_or("is_after").alias("is_in"),
            )
            .filter("was_in <> is_in")
            .withColumn("transition", F.when(F.col("is_in"), "enter").otherwise("exit"))
        )


class ZoneReach:
    """A persisted table of each zone's latest version and its active diner count."""

    def __init__(
        self, workspace: Workspace, source: Source, num_buckets: int = BUCKETS
    ):
        self._spark = spark = workspace.spark
        self._fixed = {
            name: load(spark, source, name)
            for name in ("restaurant", "postal_code_dim")
        }
        points = get_diner_points(spark, source).withColumn("strip", strip_index("lat"))
        self._points = BucketedRows(
            points, Buckets(("cbsa_name", "strip"), num_buckets)
        )
        initial_zones = as_initial_state(
            ensure_min_partitions(load(spark, source, "geom"))
        )
        schema = initial_zones.drop("g").schema.add("diner_count", "long")
        get_latest_per_zone = partial(latest, keys=["geom_id"], order=CHANGE_ORDER)
        self.table = MergedTable(
            spark, workspace.path("zone_reach"), schema, get_latest_per_zone
        )
        if not self.table.has_merged("initial"):
            self.table.merge("initial", self._with_diner_counts(initial_zones))

    def writer(self, changes: DataFrame) -> DataStreamWriter:
        """Return a stream writer that upserts each micro-batch's changed zones with recomputed diner counts."""

        def recompute_diner_counts(batch: DataFrame) -> DataFrame:
            return self._with_diner_counts(latest(batch, ["geom_id"], CHANGE_ORDER))

        return self.table.stream_writer(changes, recompute_diner_counts)

    def read(self) -> DataFrame:
        """Read the zones that are not deleted."""
        zones = self.table.read().filter("NOT is_delete")
        return zones.selectExpr(
            "geom_id", "cust_id AS restaurant_id", "changed_at", "diner_count"
        )

    def _with_diner_counts(self, zones: DataFrame) -> DataFrame:
        metro_zones = get_metro_zones(self._spark, self._fixed | {"geom": zones})
        zone_index = PolygonIndex.build(
            metro_zones.select("geom_id", "wkt", "cbsa_name")
        ).stored()
        candidate_points = materialize(
            zone_index.near(self._points.around(zone_index.strips(["cbsa_name"])))
        )
        matches = zone_index.match(candidate_points, on=["cbsa_name"])
        counts = matches.groupBy("geom_id").agg(
            F.count_distinct("diner_id").alias("diner_count")
        )
        return zones.join(counts, "geom_id", "left").fillna({"diner_count": 0})


def stream_address_coverage(
    spark: SparkSession,
    source: Source,
    workspace: Workspace | None = None,
    waves: int = WAVES,
) -> DataFrame:
    """Stream address changes and return the restaurants that deliver to each new address."""
    workspace = workspace or Workspace.fresh(spark, "geofences")
    job = AddressCoverage(workspace, source)
    change_feed = load(spark, source, "address_change")
    replay(change_feed, "received_at", job.writer, workspace, "address_coverage", waves)
    return job.table.read()


def stream_geofence_transitions(
    spark: SparkSession,
    source: Source,
    workspace: Workspace | None = None,
    waves: int = WAVES,
) -> DataFrame:
    """Track diners entering and exiting delivery zones, correcting for late-arriving changes."""
    workspace = workspace or Workspace.fresh(spark, "geofences")
    job = GeofenceTransitions(workspace, source)
    change_feed = load(spark, source, "address_change")
    replay(
        change_feed, "received_at", job.writer, workspace, "geofence_transitions", waves
    )
    return job.read()


def stream_zone_reach(
    spark: SparkSession,
    source: Source,
    workspace: Workspace | None = None,
    waves: int = WAVES,
) -> DataFrame:
    """Maintain each zone's active diner count as zones are inserted, updated and deleted."""
    workspace = workspace or Workspace.fresh(spark, "geofences")
    job = ZoneReach(workspace, source)
    change_feed = load(spark, source, "geom_change")
    replay(change_feed, "received_at", job.writer, workspace, "zone_reach", waves)
    return job.read()


def _filter_latest_batch_per_change(rows: DataFrame) -> DataFrame:
    latest_batch_ids = rows.groupBy("change_id").agg(
        F.max("batch_id").alias("batch_id")
    )
    return lookup(rows, latest_batch_ids, ["change_id", "batch_id"], "semi")
