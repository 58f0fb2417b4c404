"""Set overlap and maximum coverage operators over distinct (set, member) rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forkline.operators.ranking import top_k
from forkline.operators.skew import lookup, salted_join
from forkline.sources.scratch import materialize

MAX_POSTING_LIST_SIZE = 256


def find_top_k_overlapping_sets(
    memberships: DataFrame,
    set_id_col: str,
    member_col: str,
    k: int,
    max_list_size: int = MAX_POSTING_LIST_SIZE,
) -> DataFrame:
    """Find the exact top k sets by shared member count for each set; ties go to the smaller id.

    The result has `set_id_col`, `rank`, `other_id`, `shared` and `jaccard`.

    Members are aggregated into posting lists of set ids, and identical lists are counted together.
    Hot members, those in more than `max_list_size` sets, are never expanded into set pairs.
    Instead, sets with the same hot members form an equivalence class, overlap is counted per pair
    of classes, and each class adds only the candidates that could rank on hot members alone.
    """
    df = materialize(
        memberships.select(
            F.col(set_id_col).alias("id"), F.col(member_col).alias("member")
        )
    )
    posting_lists, hot_rows = _build_posting_lists(df, ["member"], max_list_size)
    overlaps = _count_shared_members(posting_lists)
    if hot_rows:
        overlaps = _add_hot_member_counts(overlaps, hot_rows, k)

    top_overlaps = top_k(overlaps, ["id"], [F.desc("shared"), "other_id"], k, "rank")
    set_sizes = df.groupBy("id").agg(F.count("*").alias("size"))
    with_sizes = lookup(
        lookup(top_overlaps, set_sizes, "id"),
        set_sizes.toDF("other_id", "other_size"),
        "other_id",
    )
    jaccard = F.expr("shared / (size + other_size - shared)").alias("jaccard")
    return with_sizes.select(
        F.col("id").alias(set_id_col), "rank", "other_id", "shared", jaccard
    )


def greedy_max_coverage(
    memberships: DataFrame,
    group_col: str,
    set_id_col: str,
    member_col: str,
    max_picks: int,
    max_list_size: int = MAX_POSTING_LIST_SIZE,
) -> DataFrame:
    """Greedily select sets in each group, each time taking the one with the most uncovered members.

    The result has `group_col`, `pick_no`, `set_id_col`, `gain` and the running `total`. Ties go to
    the smaller id. Members are aggregated into posting lists, and identical lists are counted
    together. Each iteration handles all groups in one scan of those lists and shuffles only
    partial counts. Members of more than `max_list_size` sets stay as individual rows.
    """
    df = materialize(
        memberships.select(
            group_col, F.col(set_id_col).alias("id"), F.col(member_col).alias("member")
        )
    )
    posting_lists, hot_rows = _build_posting_lists(
        df, [group_col, "member"], max_list_size
    )
    posting_lists = materialize(posting_lists)

    empty_picks = F.array().cast(
        f"array<struct<pick_no: int, {df.schema['id'].simpleString()}, gain: bigint>>"
    )
    selected = (
        posting_lists.select(group_col).distinct().withColumn("picks", empty_picks)
    )
    for pick_no in range(1, max_picks + 1):
        uncovered_lists = lookup(posting_lists, selected, group_col).filter(
            "NOT arrays_overlap(ids, picks.id)"
        )
        candidates = uncovered_lists.select(
            group_col, F.explode("ids").alias("id"), "count"
        )
        if hot_rows is not None:
            covered_hot_rows = lookup(hot_rows, selected, group_col).filter(
                "array_contains(picks.id, id)"
            )
            uncovered_hot_rows = lookup(
                hot_rows, covered_hot_rows, [group_col, "member"], "anti"
            )
            candidates = candidates.union(
                uncovered_hot_rows.select(group_col, "id", F.lit(1))
            )
        selected = materialize(
            _append_best_candidate(selected, candidates, group_col, pick_no)
        )

    running_total = (
        F.sum("gain")
        .over(Window.partitionBy(group_col).orderBy("pick_no"))
        .alias("total")
    )
    exploded = selected.select(group_col, F.inline("picks"))
    return exploded.select(
        group_col, "pick_no", F.col("id").alias(set_id_col), "gain", running_total
    )


def _append_best_candidate(
    selected: DataFrame, candidates: DataFrame, group_col: str, pick_no: int
) -> DataFrame:
    """Append the set with the greatest gain, if there is one, to each group's array of `picks`."""
    gains = candidates.groupBy(group_col, "id").agg(F.sum("count").alias("gain"))
    ranked = gains.selectExpr(
        group_col,
        f"array(struct({pick_no} AS pick_no, id, gain)) AS pick",
        "(-gain, id) AS rank",
    )
    updated_picks = F.concat(
        F.first("picks", ignorenulls=True),
        F.coalesce(F.min_by("pick", "rank"), F.array()),
    )
    return (
        ranked.unionByName(selected, allowMissingColumns=True)
        .groupBy(group_col)
        .agg(updated_picks.alias("picks"))
    )


def _build_posting_lists(
    df: DataFrame, keys: list[str], max_list_size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return non-hot member counts per posting list (`ids`), and the rows of hot members, if any."""
    hot_members = materialize(
        df.groupBy(keys).count().filter(F.col("count") > max_list_size).select(keys)
    )
    hot_rows = None
    if not hot_members.isEmpty():
        df, hot_rows = lookup(df, hot_members, keys, "anti"), materialize(
            lookup(df, hot_members, keys, "semi")
        )
    posting_lists = (
        df.groupBy(keys)
        .agg(F.sort_array(F.collect_list("id")).alias("ids"))
        .drop("member")
    )
    return posting_lists.groupBy(posting_lists.columns).count(), hot_rows


def _count_shared_members(posting_lists: DataFrame) -> DataFrame:
    return (
        posting_lists.withColumn("id", F.explode("ids"))
        .select("id", F.explode("ids").alias("other_id"), "count")
        .filter("id <> other_id")
        .groupBy("id", "other_id")
        .agg(F.sum("count").alias("shared"))
    )


def _add_hot_member_counts(
    overlaps: DataFrame, hot_rows: DataFrame, k: int
) -> DataFrame:
    # Collapse hot members in exactly the same sets, such as all diners in one building, into one weighted member.
    fingerprints = hot_rows.groupBy("member").agg(
        _set_fingerprint(F.col("id")).alias("sets")
    )
    weights = fingerprints.groupBy("sets").agg(
        F.min("member").alias("member"), F.count("*").alias("weight")
    )
    weighted = materialize(lookup(hot_rows, weights.drop("sets"), "member"))

    classes = materialize(
        weighted.groupBy("id").agg(_set_fingerprint(F.col("member")).alias("kind"))
    )
    class_members = materialize(
        lookup(weighted, classes, "id").select("member", "kind", "weight").distinct()
    )
    class_overlaps = materialize(
        salted_join(
            class_members,
            class_members.selectExpr("member", "kind AS other_kind"),
            ["member"],
        )
        .groupBy("kind", "other_kind")
        .agg(F.sum("weight").alias("hubs"))
    )

    # Keep k + 1 candidates, because a set can appear among its own class's candidates.
    other_classes = classes.toDF("other_id", "other_kind")
    representatives = top_k(
        other_classes, ["other_kind"], ["other_id"], k + 1, "rank"
    ).drop("rank")
    class_candidates = top_k(
        lookup(class_overlaps, representatives, "other_kind"),
        ["kind"],
        [F.desc("hubs"), "other_id"],
        k + 1,
        "rank",
    )
    hot_candidates = lookup(classes, class_candidates, "kind").selectExpr(
        "id", "other_id", "0"
    )
    candidates = (
        overlaps.union(hot_candidates.filter("id <> other_id"))
        .groupBy("id", "other_id")
        .agg(F.sum("shared").alias("shared"))
    )
    with_classes = lookup(
        lookup(candidates, classes, "id", "left"), other_classes, "other_id", "left"
    )
    with_hot_counts = lookup(
        with_classes, class_overlaps, ["kind", "other_kind"], "left"
    )
    return with_hot_counts.selectExpr(
        "id", "other_id", "shared + coalesce(hubs, 0) AS shared"
    )


def _set_fingerprint(value: Column) -> Column:
    """Aggregate distinct values into an order-independent 128-bit fingerprint of their set."""
    return F.array(
        *(F.bit_xor(F.xxhash64(F.lit(salt), value)) for salt in ("first", "second"))
    )
