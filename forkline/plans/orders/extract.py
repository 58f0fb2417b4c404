"""Read the untyped runs of the upstream order extract and cast them to the order table's schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forkline.operators.conform import (
    cast_columns,
    conform_to_schema,
    count_cast_failures,
)
from forkline.operators.skew import lookup
from forkline.sinks.runs import RUN_COLUMN
from forkline.sinks.snapshots import SnapshotTable
from forkline.sources.batches import split_into_batches
from forkline.sources.scratch import Workspace, materialize
from forkline.sources.tables import Source, load

ORDER_SCHEMA = """order_id bigint, diner_id bigint, cust_id bigint, brand string, dt date,
    placed_at timestamp_ntz, order_status string, channel_code string, order_total decimal(12,2),
    item_count int, reward_points bigint, tip_rate float, is_pickup boolean, lat double,
    lon double"""
PARTITION_COLUMNS = ("brand", "dt")
RUN_RETENTION_COUNT = 7
FILES_PER_RUN = 10


def open_order_table(
    spark: SparkSession, workspace: Workspace | None = None, **options
) -> SnapshotTable:
    """Open or create the order table in `workspace`, which defaults to a fresh workspace."""
    workspace = workspace or Workspace.fresh(spark, "orders")
    defaults = {
        "keep": RUN_RETENTION_COUNT,
        "max_files": None if options.get("partition_by") else FILES_PER_RUN,
    }
    table = SnapshotTable.within(workspace, "orders", **(defaults | options))
    return table.create(StructType.fromDDL(ORDER_SCHEMA))


def split_order_runs(spark: SparkSession, source: Source) -> dict[str, DataFrame]:
    """Split the extract into its runs, oldest first."""
    runs = split_into_batches(load(spark, source, "order_extract"), F.col(RUN_COLUMN))
    return {run_id: run_df.drop(RUN_COLUMN) for run_id, run_df in runs.items()}


def read_typed_orders(spark: SparkSession, source: Source, *columns: str) -> DataFrame:
    """Read the given columns from all runs of the extract, cast to the order table's types."""
    extract = load(spark, source, "order_extract").select(*columns)
    return cast_columns(extract, StructType.fromDDL(ORDER_SCHEMA))


def cast_to_table(
    spark: SparkSession, source: Source, workspace: Workspace | None = None
) -> DataFrame:
    """Cast the extract's columns to the order table's types, matching by name.

    Values that fail to cast become null and no rows are dropped. `run_id` comes last, unchanged.
    """
    target_schema = open_order_table(spark, workspace).read().schema
    typed_orders = cast_columns(load(spark, source, "order_extract"), target_schema)
    return typed_orders.select(*target_schema.names, RUN_COLUMN)


def conform_orders(
    spark: SparkSession, source: Source, workspace: Workspace | None = None
) -> DataFrame:
    """Conform the extract to the order table's exact columns, column order and types."""
    return conform_to_schema(
        load(spark, source, "order_extract"),
        open_order_table(spark, workspace).read().schema,
    )


def cast_failure_report(
    spark: SparkSession, source: Source, workspace: Workspace | None = None
) -> DataFrame:
    """Report, per run and column, the values that would silently be cast to null in the order table."""
    target_schema = open_order_table(spark, workspace).read().schema
    return count_cast_failures(
        load(spark, source, "order_extract"), target_schema, by=[RUN_COLUMN]
    )


def get_first_order(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first row of the typed extract, sorted by all columns, as a preview of the table."""
    orders = cast_to_table(spark, source)
    return orders.orderBy(*orders.columns).limit(1)


def rank_runs(
    spark: SparkSession, source: Source, keep: int = RUN_RETENTION_COUNT
) -> DataFrame:
    """Rank the extract's runs newest first, and flag those that retention would expire."""
    rank = F.row_number().over(Window.orderBy(F.desc(RUN_COLUMN)))
    run_ids = load(spark, source, "order_extract").select(RUN_COLUMN).distinct()
    return run_ids.withColumn("newest_rank", rank).withColumn(
        "is_expired", F.col("newest_rank") > keep
    )


def count_rows_by_partition(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows that each run would write to each partition. An empty brand is stored as null."""
    partition_keys = read_typed_orders(spark, source, RUN_COLUMN, *PARTITION_COLUMNS)
    normalized = partition_keys.withColumn("brand", F.nullif("brand", F.lit("")))
    return normalized.groupBy(*partition_keys.columns).agg(
        F.count("*").alias("row_count")
    )


def run_partition_inventory(
    spark: SparkSession, source: Source, keep: int = RUN_RETENTION_COUNT
) -> DataFrame:
    """Preview publishing and retention without writing or deleting anything."""
    return lookup(
        count_rows_by_partition(spark, source),
        materialize(rank_runs(spark, source, keep)),
        RUN_COLUMN,
    )
