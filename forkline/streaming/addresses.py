"""Update the address table from its change feed, and monitor that feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from forkline.functions.times import truncate_to_hour
from forkline.operators.change_feed import as_initial_state, settle
from forkline.operators.ranking import latest
from forkline.operators.skew import lookup
from forkline.plans.coverage.inputs import read_postal_metros, parse_coordinates
from forkline.sinks.merged import MergedTable
from forkline.sources.buckets import Buckets
from forkline.sources.scratch import Workspace, materialize, scratch_scope
from forkline.sources.tables import Source, load
from forkline.streaming.replay import WAVES, replay

LATE_AFTER = "1 HOUR"
ACTIVITY_SCHEMA = """cbsa_name string, window_start timestamp_ntz, change_count bigint,
    diner_count bigint, unlocated_count bigint, late_count bigint"""
FACT_SCHEMA = """cbsa_name string, window_start timestamp_ntz, day date, change_id bigint,
    diner_id bigint, is_unlocated boolean, is_late boolean"""
# A high bucket count makes collisions between days rare. Only non-empty buckets get a directory.
DAY_BUCKETS = Buckets(("day",), 2**16)


def last_address_table(workspace: Workspace, initial_df: DataFrame) -> MergedTable:
    """Open the persisted address table, seeding it with `initial_df` on first use.

    Its `stream_writer` applies a stream of address changes.
    """
    initial_state_df = as_initial_state(initial_df)
    location = workspace.path("last_address")
    table = MergedTable(
        workspace.spark,
        location,
        initial_state_df.schema,
        partial(settle, key="diner_id"),
    )
    table.merge("initial", initial_state_df)
    return table


def stream_last_address(
    spark: SparkSession,
    source: Source,
    workspace: Workspace | None = None,
    waves: int = WAVES,
) -> DataFrame:
    """Return the last-address table after applying the change feed, including late, duplicate and delete events."""
    workspace = workspace or Workspace.fresh(spark, "addresses")
    table = last_address_table(workspace, load(spark, source, "diner_last_address"))
    changes_df = load(spark, source, "address_change")
    replay(
        changes_df, "received_at", table.stream_writer, workspace, "last_address", waves
    )
    return (
        table.read()
        .filter(~F.col("is_delete"))
        .select("diner_id", "lat", "lon", "zip", "changed_at")
    )


class AddressActivity:
    """Maintain counts of changes, diners, failed geocodes and late arrivals per metro area and hour.

    Deduplicated changes are bucketed by day, and each batch recomputes only the affected hours from
    those days' buckets. The stream is therefore stateless, and counts changes however late they arrive.
    """

    def __init__(self, workspace: Workspace, source: Source):
        spark = workspace.spark
        self._metros = read_postal_metros(spark, source).distinct()
        fact_schema, activity_schema = map(
            StructType.fromDDL, (FACT_SCHEMA, ACTIVITY_SCHEMA)
        )
        self.facts = MergedTable(
            spark,
            workspace.path("address_facts"),
            fact_schema,
            DataFrame.distinct,
            DAY_BUCKETS,
        )
        # Counts never decrease, so the row with the highest count is a window's latest version.
        keep_latest = partial(
            latest, keys=["cbsa_name", "window_start"], order=["change_count"]
        )
        self.table = MergedTable(
            spark, workspace.path("address_activity"), activity_schema, keep_latest
        )

    def writer(self, changes_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that applies each micro-batch of address changes."""
        return changes_df.writeStream.foreachBatch(self.apply)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of changes. Idempotent, so it is safe to retry after a failure."""
        with scratch_scope():
            new_facts_df = materialize(self._facts_of(batch_df))
            self.facts.merge(batch_id, new_facts_df)
            affected_facts_df = lookup(
                self.facts.read(new_facts_df),
                new_facts_df.select("window_start").distinct(),
                "window_start",
                "semi",
            )
            hourly_counts_df = affected_facts_df.groupBy(
                "cbsa_name", "window_start"
            ).agg(
                F.count("*").alias("change_count"),
                F.count_distinct("diner_id").alias("diner_count"),
                F.count_if("is_unlocated").alias("unlocated_count"),
                F.count_if("is_late").alias("late_count"),
            )
            self.table.merge(batch_id, hourly_counts_df)

    def _facts_of(self, changes_df: DataFrame) -> DataFrame:
        return lookup(
            parse_coordinates(changes_df), self._metros, "zip", "left"
        ).select(
            "cbsa_name",
            truncate_to_hour(F.col("changed_at")).alias("window_start"),
            F.col("changed_at").cast("date").alias("day"),
            "change_id",
            "diner_id",
            F.expr("NOT is_delete AND (lat IS NULL OR lon IS NULL) AS is_unlocated"),
            F.expr(f"received_at > changed_at + INTERVAL {LATE_AFTER} AS is_late"),
        )


def stream_address_activity(
    spark: SparkSession,
    source: Source,
    workspace: Workspace | None = None,
    waves: int = WAVES,
) -> DataFrame:
    """Aggregate the address feed into hourly event-time windows per metro area, and return the counts."""
    workspace = workspace or Workspace.fresh(spark, "addresses")
    job = AddressActivity(workspace, source)
    changes_df = load(spark, source, "address_change")
    replay(changes_df, "received_at", job.writer, workspace, "address_activity", waves)
    return job.table.read()
