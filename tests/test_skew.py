"""Test that a hot key holding a third of all rows is distributed across tasks without changing the results."""

import random
from datetime import datetime, timedelta
from itertools import batched, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from forkline.operators.change_feed import (
    time_buckets_for_timestamp,
    time_buckets_for_period,
)
from forkline.operators.lists import collect_sorted_chunks
from forkline.operators.ranking import (
    latest,
    top_k,
    with_adjacent_value,
    with_running_total,
)
from forkline.operators.skew import (
    broadcast_if_small,
    lookup,
    salted_join,
    ensure_min_partitions,
)
from tests.comparison import assert_same_rows, get_physical_plan, collect_sorted_tuples


@pytest.fixture
def skewed(spark):
    return spark.range(0, 90_000, numPartitions=16).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id % 1000)")
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_matches_plain_join_with_different_key_types(frame, how):
    df = frame(
        "a int, b string, v int",
        [(1, "x", 1), (1, "x", 1), (2, "x", 2), (None, "x", 3), (1, None, 4)],
    )
    lookup_df = frame(
        "a bigint, b string, w int",
        [(1, "x", 5), (1, "x", 6), (None, "x", 7), (1, None, 8)],
    )
    assert_same_rows(
        collect_sorted_tuples(lookup(df, lookup_df, ["a", "b"], how)),
        collect_sorted_tuples(df.join(lookup_df, ["a", "b"], how)),
    )


def test_lookup_enables_aqe_skew_join_where_plain_join_does_not(skewed, configured):
    configured(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    counts_df = skewed.groupBy("key").count()
    plain_join_df = skewed.join(counts_df, "key")
    skew_join_df = lookup(skewed, counts_df, "key")
    assert collect_sorted_tuples(
        plain_join_df.select(skew_join_df.columns)
    ) == collect_sorted_tuples(skew_join_df)
    plain_join_df.collect()
    assert "skew=true" in get_physical_plan(
        skew_join_df
    ) and "skew=true" not in get_physical_plan(plain_join_df)

    chained_df = lookup(skew_join_df, counts_df.toDF("key", "again"), "key", "left")
    chained_df.collect()
    assert get_physical_plan(chained_df).count("skew=true") == 2 * get_physical_plan(
        skew_join_df
    ).count("skew=true")


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed, configured):
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    right_df = spark.range(3000).selectExpr("id % 1000 AS key", "id AS partner")
    joined_df = salted_join(skewed, right_df, ["key"], rows_per_task=500)
    partition_sizes = [
        size
        for _, size in collect_sorted_tuples(
            joined_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == joined_df.distinct().count() == 270_000
    assert max(partition_sizes) < 270_000 / 4


def test_salted_join_distributes_high_fanout_key_across_partitions(spark, configured):
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    left_df = spark.range(40).selectExpr("id", "id % 2 AS key")
    right_df = spark.range(20_010).selectExpr("id div 20000 AS key", "id AS partner")
    joined_df = salted_join(left_df, right_df, ["key"], rows_per_task=10)
    partition_sizes = [
        size
        for _, size in collect_sorted_tuples(
            joined_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert (
        sum(partition_sizes) == joined_df.distinct().count() == 400_200
        and max(partition_sizes) < 400_200 / 3
    )


def test_broadcast_if_small_respects_size_threshold(spark, skewed):
    lookup_df = spark.range(1000).selectExpr(
        "id AS key", "repeat('x', 1000) AS compressible"
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        skewed.join(broadcast_if_small(lookup_df), "key")
    )
    assert "Broadcast" not in get_physical_plan(
        skewed.join(broadcast_if_small(lookup_df, max_bytes=100_000), "key")
    )


def test_scan_with_enough_partitions_is_not_shuffled(spark):
    parallelism = spark.sparkContext.defaultParallelism
    assert "Exchange" not in get_physical_plan(
        ensure_min_partitions(spark.range(0, 1000, numPartitions=parallelism))
    )


def test_latest_and_top_k_reduce_rows_before_shuffle(skewed):
    latest_df = latest(skewed, ["key"], ["id"], first=F.min("id"))
    top_k_df = top_k(skewed, ["key"], ["id"], 2, "rank")
    assert "partial_max_by" in get_physical_plan(
        latest_df
    ) and "Partial" in get_physical_plan(top_k_df)
    assert collect_sorted_tuples(latest_df.filter("key = 0")) == [(0, 89_997, 0)]
    assert collect_sorted_tuples(top_k_df.filter("key = 0")) == [(0, 0, 1), (3, 0, 2)]


@pytest.mark.parametrize(("following", "shift"), [(False, F.lag), (True, F.lead)])
def test_adjacent_values_match_lag_and_lead_across_partition_boundaries(
    frame, configured, following, shift
):
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    rows = [
        (rng.choice("aaab"), time, rng.choice([None, 1, 2]))
        for time in rng.sample(range(900), 150)
    ]
    df = frame("key string, time int, value int", rows)
    result_df = with_adjacent_value(
        df, ["key"], ["time"], F.col("value"), "other", following
    )
    expected_df = df.withColumn(
        "other", shift("value").over(Window.partitionBy("key").orderBy("time"))
    )
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(expected_df)


def test_time_buckets_match_each_covering_period_once_with_few_false_positives(frame):
    rng = random.Random(2)
    boundaries = [datetime(1969, 12, 1)]
    for _ in range(300):
        boundaries.append(
            boundaries[-1] + timedelta(seconds=10 ** rng.uniform(-1, 6.5))
        )
    periods_df = frame(
        "start timestamp_ntz, end timestamp_ntz",
        list(pairwise([None, *boundaries, None])),
    )
    timestamps_df = frame(
        "at timestamp_ntz",
        [(b - timedelta(microseconds=n),) for b in boundaries for n in (0, 1)],
    )
    candidates_df = timestamps_df.withColumn(
        "slot", F.explode(time_buckets_for_timestamp(F.col("at")))
    ).join(
        periods_df.withColumn(
            "slot", F.explode(time_buckets_for_period(F.col("start"), F.col("end")))
        ),
        "slot",
    )
    assert collect_sorted_tuples(
        candidates_df.filter("(at < start OR at >= end) IS NOT TRUE").select("at")
    ) == collect_sorted_tuples(timestamps_df)
    assert candidates_df.count() < 20 * timestamps_df.count()


def test_running_totals_match_window_sum_across_partition_boundaries(
    skewed, configured
):
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = skewed.filter("id < 3000").selectExpr(
        "key", "id div 7 AS time", "id % 5 - 2 AS value"
    )
    expected_df = df.withColumn(
        "total", F.sum("value").over(Window.partitionBy("key").orderBy("time"))
    )
    assert collect_sorted_tuples(
        with_running_total(df, ["key"], ["time"], "value", "total")
    ) == collect_sorted_tuples(expected_df)


def test_hot_key_values_are_split_into_numbered_sorted_chunks(frame, configured):
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    items = {
        "hot": [7] * 2000 + list(range(1001)),
        "full": list(range(200, 0, -1)),
        "small": [2, 1, 2],
    }
    df = frame(
        "key string, item int", [(key, item) for key in items for item in items[key]]
    )
    expected = [
        (key, *chunk)
        for key in items
        for chunk in enumerate(batched(sorted(items[key]), 200), start=1)
    ]
    assert_same_rows(
        collect_sorted_tuples(
            collect_sorted_chunks(df, ["key"], F.col("item"), "items", part_size=200)
        ),
        expected,
    )
