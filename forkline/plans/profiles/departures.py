"""Erase deleted diners from the published orders and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.operators.change_feed import CHANGE_ORDER
from forkline.operators.ranking import latest
from forkline.plans.orders.publishing import publish_orders
from forkline.plans.profiles.staging import stage_profiles_daily, open_staging_table
from forkline.sinks.erasure import erase_ids
from forkline.sinks.runs import RUN_COLUMN
from forkline.sinks.snapshots import SnapshotTable
from forkline.sources.scratch import Workspace
from forkline.sources.tables import Source, load, create_report_df


def find_deleted_diners(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ids of diners whose latest address change is a delete."""
    latest_changes = latest(
        load(spark, source, "address_change"), ["diner_id"], CHANGE_ORDER
    )
    return latest_changes.filter("is_delete").select("diner_id")


def erase_diners(
    spark: SparkSession,
    source: Source,
    workspace: Workspace | None = None,
    diners: DataFrame | None = None,
) -> DataFrame:
    """Refresh orders and profiles, erase the given diners from every run, and return a per-run report.

    `diners` must have a `diner_id` column and defaults to the deleted diners.
    """
    workspace = workspace or Workspace.fresh(spark, "erasure")
    ids = (find_deleted_diners(spark, source) if diners is None else diners).select(
        "diner_id"
    )
    orders = publish_orders(spark, source, workspace, with_history=True)
    stage_profiles_daily(spark, source, workspace)
    external_ids = ids.selectExpr("string(diner_id) AS external_id")
    return _erase_and_report("orders", orders, ids).union(
        _erase_and_report("profiles", open_staging_table(workspace), external_ids)
    )


def _erase_and_report(data_set: str, table: SnapshotTable, ids: DataFrame) -> DataFrame:
    erased_counts = erase_ids(table, ids).removed
    current_run = table.current_run()
    runs = table.retained_runs()
    report = create_report_df(
        table.spark,
        [
            (data_set, run_id, run == current_run, *erased_counts.get(run_id, (0, 0)))
            for run_id, run in runs.items()
        ],
        "data_set string, run_id string, is_current boolean, erased_count bigint, erased_diners bigint",
    )
    count_exprs = F.count("*").alias("kept_count"), F.count_distinct(
        *ids.columns
    ).alias("kept_ids")
    remaining_counts = table.read_stored().groupBy(RUN_COLUMN).agg(*count_exprs)
    return (
        report.join(remaining_counts, RUN_COLUMN, "left")
        .fillna(0)
        .select(*report.columns, "kept_count", "kept_ids")
    )
