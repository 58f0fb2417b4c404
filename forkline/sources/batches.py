"""Process a table in batches, such as by run or by day, without a full scan per batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forkline.sources.scratch import materialize, scratch_folder

# Writing a partitioned copy of a table costs roughly this many full scans.
MAX_REREADS = 3


def build_key_sequence(df: DataFrame, key: str) -> DataFrame:
    """Return a key's distinct values, such as days or run IDs, with the previous (`before`) and next (`after`)."""
    window = Window.orderBy(key)
    lag_lead_cols = F.lag(key).over(window).alias("before"), F.lead(key).over(
        window
    ).alias("after")
    return materialize(df.select(key).distinct().select(key, *lag_lead_cols))


def batch_fingerprints(df: DataFrame, key: Column, file_col: str) -> dict[object, int]:
    """Map each key value to a hash of its file names and per-file row counts."""
    file_counts_df = df.groupBy(key.alias("batch"), file_col).count()
    return dict(
        file_counts_df.groupBy("batch")
        .agg(F.bit_xor(F.xxhash64(file_col, "count")))
        .collect()
    )


def split_into_batches(df: DataFrame, key: Column) -> dict[object, DataFrame]:
    """Return one DataFrame per value of a non-null key, in ascending key order.

    If the table is partitioned or clustered by the key, each batch's filter prunes the other batches' files.
    A large table whose batches are interleaved is first staged as a copy partitioned by batch.
    """
    spark = df.sparkSession
    splits_df = df.select(key.alias("batch"), F.spark_partition_id().alias("split"))
    stats_df = splits_df.groupBy("batch").agg(
        F.count_distinct("split").alias("splits"), F.max("split").alias("last")
    )
    batches = sorted(stats_df.collect())
    num_splits = max((row.last + 1 for row in batches), default=0)
    num_split_reads = sum(row.splits for row in batches)
    if num_split_reads <= MAX_REREADS * max(
        num_splits, spark.sparkContext.defaultParallelism
    ):
        return {row.batch: df.filter(key == row.batch) for row in batches}

    keyed_df = df.withColumn("batch_key", key)
    location = scratch_folder(spark, "batches").uri
    keyed_df.write.mode("append").partitionBy("batch_key").parquet(location)
    staged_df = spark.read.schema(keyed_df.schema).parquet(location)
    return {
        row.batch: staged_df.filter(F.col("batch_key") == row.batch).drop("batch_key")
        for row in batches
    }
