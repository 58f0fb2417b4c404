"""Collect rows into sorted arrays of bounded length."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkline.operators.ranking import with_running_total
from forkline.sources.scratch import materialize


def collect_sorted_chunks(
    df: DataFrame, keys: Sequence[str], item: Column, output_col: str, part_size: int
) -> DataFrame:
    """Sort each key's items, keeping duplicates, and split them into arrays in `output_col`.

    A key's chunks are numbered from 1 in `part_no`. All but the last have exactly `part_size`
    items, and concatenating them in order gives the full list. No task has to hold a key's full
    list, even if all its items are equal. Keys must not be null.
    """
    item_counts = materialize(
        df.groupBy(*keys, item.alias("_item")).agg(F.count("*").alias("_copies"))
    )
    with_offsets = with_running_total(item_counts, keys, ["_item"], "_copies", "_end")
    part_no = F.expr(
        f"explode(sequence((_end - _copies) div {part_size} + 1, (_end - 1) div {part_size} + 1))"
    )
    repeat_count = F.expr(
        f"least(_end, part_no * {part_size}) - greatest(_end - _copies, (part_no - 1) * {part_size})"
    )
    items = F.sort_array(
        F.flatten(F.collect_list(F.array_repeat("_item", repeat_count.cast("int"))))
    )
    return (
        with_offsets.withColumn("part_no", part_no)
        .groupBy(*keys, "part_no")
        .agg(items.alias(output_col))
    )
