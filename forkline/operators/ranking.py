"""Skew-resistant latest-row, top-k, lag/lead and running-total operators that avoid one task per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forkline.operators.skew import lookup
from forkline.sources.scratch import materialize


def latest(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: Column
) -> DataFrame:
    """Return the complete row with the greatest `order` for each key.

    `totals` are aggregates over all rows of the key, and replace columns of the same name.
    With partial aggregation, a hot key sends only one row per task to the shuffle.
    """
    value_cols = [
        name for name in rows.columns if name not in keys and name not in totals
    ]
    latest_row = F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_winner")
    aggregates = [total.alias(name) for name, total in totals.items()]
    return (
        rows.groupBy(*keys)
        .agg(latest_row, *aggregates)
        .select(*keys, "_winner.*", *totals)
    )


def top_k(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Keep the first k rows of each key and number them from 1 in `rank_col`.

    Spark applies the limit in every task before the shuffle, so a hot key is not shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def with_adjacent_value(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    output_col: str,
    following: bool = False,
) -> DataFrame:
    """Add the `value` of the previous row with the same key, or of the next row if `following` is set.

    A plain `lag` would sort a hot key's whole history in one task. Here the rows are split into
    evenly sized range partitions and sorted only within each. When a key spans several partitions,
    one row passes the value across each boundary. Keys must not be null.
    """
    offset_fn, boundary_agg = (F.lead, F.min_by) if following else (F.lag, F.max_by)
    helper_cols = {
        "_range": F.spark_partition_id(),
        "_own": F.struct(value.alias("value")),
    }
    partitioned = materialize(
        rows.repartitionByRange(*keys, *order).withColumns(helper_cols)
    )
    cross_partition_window = Window.partitionBy(*keys).orderBy("_range")
    boundary_values = (
        partitioned.groupBy(*keys, "_range")
        .agg(boundary_agg("_own", F.struct(*order)).alias("_own"))
        .select(
            *keys,
            "_range",
            offset_fn("_own").over(cross_partition_window).alias("_outside"),
        )
        .dropna(subset="_outside")
    )
    local_window = Window.partitionBy(*keys, "_range").orderBy(*order)
    local_values = partitioned.withColumn(
        "_inside", offset_fn("_own").over(local_window)
    )
    joined = lookup(
        local_values, materialize(boundary_values), [*keys, "_range"], "left"
    )
    return joined.select(
        *rows.columns, F.coalesce("_inside", "_outside")["value"].alias(output_col)
    )


def with_running_total(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of `value_col` per key, up to and including each row's `order` value.

    As in `with_adjacent_value`, a hot key is summed per range partition, and only the subtotals are combined.
    Keys must not be null.
    """
    partitioned = materialize(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    cross_partition_window = Window.partitionBy(*keys).orderBy("_range")
    partition_offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(F.sum(value_col).alias("_own"))
        .select(
            *keys,
            "_range",
            (F.sum("_own").over(cross_partition_window) - F.col("_own")).alias(
                "_outside"
            ),
        )
        .filter("_outside <> 0")
    )
    local_sums = partitioned.withColumn(
        "_inside",
        F.sum(value_col).over(Window.partitionBy(*keys, "_range").orderBy(*order)),
    )
    joined = lookup(
        local_sums, materialize(partition_offsets), [*keys, "_range"], "left"
    )
    return joined.select(
        *rows.columns, F.expr("_inside + coalesce(_outside, 0)").alias(output_col)
    )
