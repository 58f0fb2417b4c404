"""Publish the runs of the order extract as snapshots, and maintain the published tables.

Every job takes the workspace that holds the tables, and resumes from their existing state.
If no workspace is given, the job starts in fresh scratch space.
"""

from __future__ import annotations

from dataclasses import astuple, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forkline.plans.orders.extract import (
    FILES_PER_RUN,
    ORDER_SCHEMA,
    PARTITION_COLUMNS,
    split_order_runs,
    open_order_table,
)
from forkline.sinks.quality_gate import QualityGate
from forkline.sinks.runs import RUN_COLUMN
from forkline.sinks.snapshots import SnapshotTable
from forkline.sources.scratch import Workspace, scratch_scope
from forkline.sources.tables import Source, create_report_df

FIRST_DELIVERY_CHANNEL = 1
FRAGMENTED_FILES = 200


def reconciliation_aggregates() -> list[Column]:
    """Return the aggregates used to reconcile a published run with its input."""
    return [
        F.count("*").alias("row_count"),
        F.count_distinct("order_id").alias("order_count"),
        F.sum("order_total").alias("total_sum"),
    ]


def summarize_history(table: SnapshotTable) -> DataFrame:
    """Compute totals for each run in the history table, and flag the current run."""
    current_run = table.current_run()
    is_current = (
        F.col(RUN_COLUMN)
        .eqNullSafe(current_run and current_run.run_id)
        .alias("is_current")
    )
    return (
        table.read_history()
        .groupBy(RUN_COLUMN, is_current)
        .agg(*reconciliation_aggregates())
    )


def publish_orders(
    spark: SparkSession, source: Source, workspace: Workspace | None = None, **options
) -> SnapshotTable:
    """Publish every new run, oldest first, to an order table with the given `SnapshotTable` options."""
    table = open_order_table(spark, workspace, **options)
    with scratch_scope():
        table.catch_up(split_order_runs(spark, source))
    return table


def publish_snapshot(
    spark: SparkSession, source: Source, workspace: Workspace | None = None
) -> DataFrame:
    """Publish each run as a full snapshot, and return the current table."""
    return publish_orders(spark, source, workspace).read()


def summarize_retained_runs(
    spark: SparkSession, source: Source, workspace: Workspace | None = None
) -> DataFrame:
    """Publish each run without history, and return totals for each retained run directory."""
    retained_orders = publish_orders(spark, source, workspace).read_stored()
    return retained_orders.groupBy(RUN_COLUMN).agg(*reconciliation_aggregates())


def publish_snapshot_history(
    spark: SparkSession, source: Source, workspace: Workspace | None = None
) -> DataFrame:
    """Publish each run, and return the history table, which exposes the retained runs by run id."""
    return publish_orders(spark, source, workspace, with_history=True).read_history()


def publish_partitioned_snapshot(
    spark: SparkSession, source: Source, workspace: Workspace | None = None
) -> DataFrame:
    """Publish each run partitioned by brand and day. The current table has only the latest run's partitions."""
    table = publish_orders(spark, source, workspace, partition_by=PARTITION_COLUMNS)
    return table.read().select(StructType.fromDDL(ORDER_SCHEMA).names)


def publish_partitioned_history(
    spark: SparkSession, source: Source, workspace: Workspace | None = None
) -> DataFrame:
    """Publish each run with history, partitioned by brand and day, and return totals per retained partition."""
    table = publish_orders(
        spark, source, workspace, with_history=True, partition_by=PARTITION_COLUMNS
    )
    return (
        table.read_history()
        .groupBy(RUN_COLUMN, *PARTITION_COLUMNS)
        .agg(*reconciliation_aggregates())
    )


def publish_in_two_deliveries(
    spark: SparkSession, source: Source, workspace: Workspace | None = None
) -> DataFrame:
    """Publish each run's first sales channel, append its remaining rows, and summarize the history."""
    table = open_order_table(spark, workspace, with_history=True)
    is_first_delivery = F.col("channel_code").eqNullSafe(FIRST_DELIVERY_CHANNEL)
    with scratch_scope():
        runs = split_order_runs(spark, source)
        # An interrupted job may have left a run without its second delivery. The append is idempotent, so retry it.
        published = sorted(runs.keys() & table.retained_runs().keys())
        pending = table.pending(runs)
        for run_id in [*published, *pending]:
            if run_id in pending:
                result = table.publish(
                    runs[run_id].filter(is_first_delivery),
                    run_id,
                    serve=not table.is_late(run_id),
                )
                if run_id in result.expiry.run_ids:
                    continue
            table.append(
                runs[run_id].filter(~is_first_delivery),
                run_id,
                delivery="other_channels",
                serve=False,
            )
    return summarize_history(table)


def publish_backfill(
    spark: SparkSession, source: Source, workspace: Workspace | None = None
) -> DataFrame:
    """Backfill the oldest run after all others. It becomes current, so it is exempt from expiry."""
    table = open_order_table(spark, workspace, with_history=True)
    with scratch_scope():
        runs = list(split_order_runs(spark, source).items())
        table.catch_up(dict(runs[1:]))
        table.publish_all(table.pending(dict(runs[:1])))
    return summarize_history(table).drop("order_count")


def snapshot_rollback(
    spark: SparkSession, source: Source, workspace: Workspace | None = None
) -> DataFrame:
    """Publish every run, roll back to the previous run if there is one, and return the current table."""
    table = publish_orders(spark, source, workspace, with_history=True)
    run_ids = list(table.retained_runs())
    if len(run_ids) > 1:
        table.roll_back(run_ids[-2])
    return table.read()


def publish_quality_gate(
    spark: SparkSession, source: Source, workspace: Workspace | None = None
) -> DataFrame:
    """Audit and publish each new run, rejecting runs with too few rows or too many unparseable totals."""
    gate = QualityGate(
        open_order_table(spark, workspace, with_history=True), "order_total"
    )
    with scratch_scope():
        pending = gate.pending(split_order_runs(spark, source))
        audits = [gate.offer(run_df, run_id) for run_id, run_df in pending.items()]
    return create_report_df(
        spark,
        map(astuple, audits),
        "run_id string, row_count bigint, bad_total_count bigint, verdict string,"
        " current_run_id string",
    )


def compact_history(
    spark: SparkSession, source: Source, workspace: Workspace | None = None
) -> DataFrame:
    """Publish every run as many small files, compact them, and return totals and file counts per run."""
    fragmented = publish_orders(
        spark,
        source,
        workspace,
        with_history=True,
        keep=None,
        max_files=FRAGMENTED_FILES,
        exact_files=True,
    )
    table = replace(fragmented, max_files=FILES_PER_RUN, exact_files=False)
    table.compact()
    history = table.read_history().withColumn("file", F.col("_metadata.file_path"))
    # A compacted run has so few files that collect_set is cheaper than a distinct count.
    file_count = F.size(F.collect_set("file")).alias("file_count")
    return history.groupBy(RUN_COLUMN).agg(*reconciliation_aggregates(), file_count)
