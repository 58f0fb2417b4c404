"""Track changes to orders across overlapping runs of the extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forkline.functions.columns import first_match
from forkline.operators.conform import cast_columns
from forkline.operators.skew import lookup
from forkline.plans.orders.extract import ORDER_SCHEMA, split_order_runs
from forkline.plans.orders.publishing import publish_orders
from forkline.sinks.merged import MergedTable
from forkline.sinks.runs import RUN_COLUMN
from forkline.sources.batches import build_key_sequence
from forkline.sources.scratch import Workspace, scratch_scope
from forkline.sources.tables import Source


def diff_runs(history: DataFrame, key: str) -> DataFrame:
    """List the keys added, removed or changed between consecutive runs of a history table.

    Each key's rows are compared as a set, using null-safe equality. Each row is counted for its own
    run and for the next, so two aggregations replace a self-join without collecting rows per key.
    """
    run_pairs = build_key_sequence(history, RUN_COLUMN).dropna(subset="before")
    pairs_by_run = run_pairs.select(
        F.explode(F.array("before", RUN_COLUMN)).alias(RUN_COLUMN),
        F.col("before").alias("previous_run_id"),
        run_pairs[RUN_COLUMN].alias("next_run_id"),
    )
    is_next_run = F.col(RUN_COLUMN) == F.col("next_run_id")
    data_columns = history.drop(RUN_COLUMN).columns
    counts = (
        lookup(history, pairs_by_run, RUN_COLUMN)
        .groupBy("previous_run_id", "next_run_id", *data_columns)
        .agg(
            F.bool_or(~is_next_run).alias("before"),
            F.bool_or(is_next_run).alias("after"),
        )
        .groupBy(F.col("next_run_id").alias(RUN_COLUMN), key, "previous_run_id")
        .agg(
            F.count_if("before").alias("rows_before"),
            F.count_if("after").alias("rows_after"),
            F.bool_or(F.col("before") != F.col("after")).alias("differs"),
        )
    )
    cases = [
        (F.col("rows_before") == 0, "added"),
        (F.col("rows_after") == 0, "removed"),
    ]
    change_type = first_match(cases, "changed").alias("change_type")
    return counts.filter("differs").select(
        RUN_COLUMN, key, "previous_run_id", change_type, "rows_before", "rows_after"
    )


def snapshot_run_diff(
    spark: SparkSession, source: Source, workspace: Workspace | None = None
) -> DataFrame:
    """Publish every run with full history, and list the orders that differ between consecutive runs."""
    table = publish_orders(spark, source, workspace, with_history=True, keep=None)
    return diff_runs(table.read_history(), "order_id")


def newest_order_rows(rows: DataFrame) -> DataFrame:
    """Return the distinct rows from each order's latest run, with the order's first and last run ids."""
    run_ranges = rows.groupBy("order_id").agg(
        F.min("first_run_id").alias("first_run_id"),
        F.max("last_run_id").alias("last_run_id"),
    )
    return lookup(
        rows.drop("first_run_id").distinct(), run_ranges, ["order_id", "last_run_id"]
    )


def merge_order_runs(
    spark: SparkSession, source: Source, workspace: Workspace | None = None
) -> DataFrame:
    """Upsert each run into a cumulative table unaffected by run retention, and return that table.

    Runs may arrive out of order, and already merged runs are skipped.
    """
    workspace = workspace or Workspace.fresh(spark, "orders")
    schema = StructType.fromDDL(
        f"{ORDER_SCHEMA}, first_run_id string, last_run_id string"
    )
    table = MergedTable(spark, workspace.path("all_orders"), schema, newest_order_rows)
    with scratch_scope():
        for run_id, run_df in split_order_runs(spark, source).items():
            run_range_columns = dict.fromkeys(
                ("first_run_id", "last_run_id"), F.lit(run_id)
            )
            table.merge(
                run_id, cast_columns(run_df, schema).withColumns(run_range_columns)
            )
    return table.read()
