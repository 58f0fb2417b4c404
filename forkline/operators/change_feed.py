"""Change data capture (CDC) feeds of full-row upserts and deletes, which may be late or duplicated.

A feed has its table's columns plus `change_id`, `changed_at` and `is_delete`. For each key, the
latest change by `CHANGE_ORDER` takes precedence, regardless of arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkline.functions.columns import first_match
from forkline.functions.times import EPOCH, timestamp_literal
from forkline.operators.ranking import latest, with_adjacent_value, with_running_total
from forkline.operators.skew import lookup

CHANGE_ORDER = ("changed_at", "change_id")

# Time bucket sizes in seconds, from two seconds to about three weeks.
_TIME_BUCKET_SECONDS = (2, 2**6, 2**11, 2**16, 2**21)


def as_initial_state(snapshot: DataFrame) -> DataFrame:
    """Add the change feed columns to a snapshot, marking its rows as the state before any change."""
    return snapshot.withColumns(
        {
            "changed_at": F.lit(None).cast("timestamp_ntz"),
            "change_id": F.lit(None).cast("bigint"),
            "is_delete": F.lit(False),
        }
    )


def settle(rows: DataFrame, key: str) -> DataFrame:
    """Keep the latest change for each key, or all of its initial rows if it has no changes.

    If the latest change is a delete, it is kept as a tombstone so an older change cannot restore the key.
    """
    changes = rows.filter("change_id IS NOT NULL")
    initial = rows.filter("change_id IS NULL")
    unchanged = lookup(initial, changes.select(key).distinct(), key, "anti")
    return latest(changes, [key], CHANGE_ORDER).unionByName(unchanged)


def apply_changes(snapshot: DataFrame, feed: DataFrame, key: str) -> DataFrame:
    """Return the snapshot with all of the feed's upserts and deletes applied."""
    upserts = (
        latest(feed, [key], CHANGE_ORDER)
        .filter(~F.col("is_delete"))
        .select(snapshot.columns)
    )
    return lookup(snapshot, feed.select(key).distinct(), key, "anti").union(upserts)


def build_validity_periods(snapshot: DataFrame, feed: DataFrame, key: str) -> DataFrame:
    """Build an SCD Type 2 history, with each version valid from `valid_from` to `valid_to` (exclusive).

    A null bound means the period is unbounded on that side.
    """
    changes = feed.select(*snapshot.columns, "is_delete", *CHANGE_ORDER).distinct()
    change_versions = with_adjacent_value(
        changes, [key], CHANGE_ORDER, F.col("changed_at"), "valid_to", following=True
    )
    change_versions = change_versions.filter(~F.col("is_delete")).withColumnRenamed(
        "changed_at", "valid_from"
    )
    first_changes = feed.groupBy(key).agg(F.min("changed_at").alias("valid_to"))
    initial_versions = lookup(snapshot, first_changes, key, "left")
    versions = change_versions.unionByName(initial_versions, allowMissingColumns=True)
    non_empty_periods = versions.filter("(valid_from = valid_to) IS NOT TRUE")
    return non_empty_periods.select(*snapshot.columns, "valid_from", "valid_to")


def merge_overlapping_periods(periods: DataFrame, keys: list[str]) -> DataFrame:
    """Merge overlapping or adjacent periods per key. `valid_from` is required; a null `valid_to` is open-ended.

    A sweep line counts the periods open at each timestamp, and a merged period ends when that count reaches 0.
    """
    boundaries = periods.selectExpr(
        *keys, "stack(2, valid_from, 1, valid_to, -1) AS (moment, step)"
    )
    deltas = (
        boundaries.dropna(subset="moment")
        .groupBy(*keys, "moment")
        .agg(F.sum("step").alias("step"))
    )
    open_counts = with_running_total(
        deltas.filter("step <> 0"), keys, ["moment"], "step", "open"
    )
    transitions = open_counts.filter("open IN (0, step)")
    intervals = with_adjacent_value(
        transitions, keys, ["moment"], F.col("moment"), "valid_to", following=True
    )
    return intervals.filter("open > 0").select(
        *keys, F.col("moment").alias("valid_from"), "valid_to"
    )


def time_buckets_for_period(start: Column, end: Column) -> Column:
    """Return the one or two time buckets covering a period, using the smallest size that exceeds its duration.

    For any timestamp in the period, `time_buckets_for_timestamp` returns exactly one of them. Adding the
    bucket to the join key avoids comparing a timestamp with every version of a frequently updated key.
    """
    start_seconds = _epoch_seconds(start)
    end_seconds = _epoch_seconds(end)
    cases = [
        (
            end_seconds - start_seconds < size,
            F.array(
                _time_bucket_id(start_seconds, size), _time_bucket_id(end_seconds, size)
            ),
        )
        for size in _TIME_BUCKET_SECONDS
    ]
    return F.array_distinct(first_match(cases, default=F.array(_unbounded_bucket_id())))


def time_buckets_for_timestamp(timestamp: Column) -> Column:
    """Return the time buckets containing a timestamp: one per size, plus the unbounded bucket."""
    seconds = _epoch_seconds(timestamp)
    return F.array(
        *(_time_bucket_id(seconds, size) for size in _TIME_BUCKET_SECONDS),
        _unbounded_bucket_id(),
    )


def _epoch_seconds(timestamp: Column) -> Column:
    return (timestamp - timestamp_literal(EPOCH)).cast("bigint")


def _time_bucket_id(seconds: Column, size: int) -> Column:
    """Return the bucket's midpoint as its ID, which is unique across bucket sizes."""
    return F.floor(seconds / size) * size + size // 2


def _unbounded_bucket_id() -> Column:
    return F.lit(0).cast("bigint")
