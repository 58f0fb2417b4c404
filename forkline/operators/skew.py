"""Join helpers that keep tasks balanced when join keys are skewed."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkline.functions.columns import quote_name
from forkline.sources.scratch import materialize

ROWS_PER_TASK = 10_000
MATCHES_PER_TASK = 1_000
MAX_SALTED_KEYS = 100_000
MAX_SALTS = 4_096
MAX_BROADCAST_BYTES = 64 * 2**20


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join `rows` to `table` so that adaptive query execution (AQE) can split skewed partitions.

    Spark splits a skewed join partition only if both sides come directly from a shuffle and
    no later step relies on the join's partitioning. Aggregating by the join key just before or
    after the join silently disables this optimization. Joining on both the keys and their hash
    gives the join its own partitioning. A side that turns out to be small is still broadcast.

    `how` is `inner`, `left`, `semi` or `anti`. `condition` is an additional join predicate.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"_looked_up_{key}" for key in keys}
    hash_keys = _get_same_type_keys(rows, table, keys)
    # The seed differs between successive lookups on the same key but is stable for a repeated subplan.
    seed = zlib.crc32(repr((rows.columns, table.columns, how)).encode())
    predicates = [
        f"{_build_hash_expr(hash_keys, seed)} = {_build_hash_expr(map(key_aliases.get, hash_keys), seed)}"
    ]
    predicates += [
        f"{quote_name(key)} = {quote_name(alias)}" for key, alias in key_aliases.items()
    ]
    join_condition = F.expr(" AND ".join(predicates))
    if condition is not None:
        join_condition &= condition
    return rows.join(table.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def salted_join(
    rows: DataFrame,
    matches: DataFrame,
    on: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
    matches_per_task: int = MATCHES_PER_TASK,
) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys to spread them across tasks.

    AQE detects skew from input bytes, which is a poor measure for a join with high fan-out.
    This function counts rows per key on both sides first. For the hottest keys, each side is
    salted by row hash and replicated across the other side's salts. Other keys are not split.
    Both sides are read twice, so materialize inputs that are expensive to compute.
    """
    key_hash = F.expr(_build_hash_expr(_get_same_type_keys(rows, matches, on))).alias(
        "_key"
    )
    tagged_keys = rows.select(key_hash, F.lit(True).alias("is_row")).union(
        matches.select(key_hash, F.lit(False))
    )
    # The limit bounds the broadcast size. Any remaining hot keys are left to AQE.
    hot_keys = (
        tagged_keys.groupBy("_key")
        .agg(
            F.expr(
                f"least(ceil(count_if(is_row) / {rows_per_task}), {MAX_SALTS}) AS _row_salt"
            ),
            F.expr(
                f"least(ceil(count_if(NOT is_row) / {matches_per_task}), {MAX_SALTS}) AS _partner_salt"
            ),
        )
        .filter("_row_salt * _partner_salt > 1")
        .orderBy(F.expr("-_row_salt * _partner_salt"), "_key")
        .limit(MAX_SALTED_KEYS)
        .toArrow()
    )
    if hot_keys.num_rows == 0:
        return rows.join(matches, list(on))

    salt_counts = F.broadcast(rows.sparkSession.createDataFrame(hot_keys))

    def add_salts(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        with_counts = (
            df.select("*", key_hash)
            .join(salt_counts, "_key", "left")
            .drop("_key")
            .fillna(1, [salt_col, other_salt_col])
        )
        salted = with_counts.withColumn(
            salt_col, F.pmod(F.expr(_build_hash_expr(df.columns)), F.col(salt_col))
        )
        return salted.withColumn(
            other_salt_col, F.explode(F.sequence(F.lit(0), F.col(other_salt_col) - 1))
        )

    salt_cols = ["_row_salt", "_partner_salt"]
    return (
        add_salts(rows, *salt_cols)
        .join(add_salts(matches, *reversed(salt_cols)).hint("merge"), [*on, *salt_cols])
        .drop(*salt_cols)
    )


def broadcast_if_small(
    table: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if the table fits in `max_bytes`, or a sort-merge hint otherwise.

    The table is materialized and measured as JSON, because its compressed size would be an underestimate.
    """
    materialized = materialize(table)
    size_bytes = (
        materialized.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
        or 0
    )
    return materialized.hint("broadcast" if size_bytes <= max_bytes else "merge")


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if `df` has at most half that many partitions.

    Call this before expensive per-row work. An input with enough partitions is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )


def _get_same_type_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[str]:
    """Return keys with the same type on both sides, since equal values of different types hash differently."""
    return [
        key
        for key in keys
        if left.schema[key].simpleString() == right.schema[key].simpleString()
    ]


def _build_hash_expr(keys: Iterable[str], seed: int = 0) -> str:
    return f"xxhash64({', '.join([str(seed), *map(quote_name, keys)])})"
