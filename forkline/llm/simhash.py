"""Detect near-duplicate documents using SimHash and deletion-variant signatures.

Fingerprints are split into only d // 2 + 1 segments, so any pair within Hamming distance d has a segment
that differs by at most one bit. Each distinct fingerprint is indexed by its segments and their variants
with one wildcard bit. An equi-join on these signatures generates candidates, and a bit count verifies them.

Identical fingerprints are deduplicated first. Oversized buckets are never expanded into pairs: their
members are re-indexed with longer signatures until all buckets are small, without losing any matches.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkline.functions.columns import let
from forkline.llm.batches import make_row_udf
from forkline.llm.corpus import DOC_KEY, with_doc_key, restore_input_columns, text_bytes
from forkline.operators.components import with_component_aggregates
from forkline.operators.ranking import top_k
from forkline.operators.skew import lookup
from forkline.sources.scratch import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
BUCKET_SIZE = 64
_BUCKET_KEY = ["wildcard", "mask", "signature"]


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Text is split on ASCII whitespace, and A-Z is lowercased. A text shorter than a shingle is treated as
    one shingle. Null and blank texts have fingerprint 0, which is matched like any other. A component with
    only null ids has a null `component_id`. Other columns are ignored.
    """
    clustered_df = _cluster_fingerprints(
        docs, shingle_words, max_distance, component_id=F.min("doc_id")
    )
    return clustered_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per `simhash_groups` component: the one with the smallest id.

    Ties are broken by the smallest text hash, then by the smallest row hash.
    """
    clustered_df = _cluster_fingerprints(
        docs, shingle_words, max_distance, first=F.min(F.struct(*DOC_KEY))
    )
    keyed_df = with_doc_key(docs)
    deduplicated_df = top_k(
        keyed_df,
        DOC_KEY,
        [F.xxhash64(F.struct(*keyed_df.drop("text").columns).cast("string"))],
        1,
        "copy",
    )
    # Nearly every document is its component's representative, so this table is too large to broadcast.
    representatives_df = clustered_df.select("first.*").distinct().hint("merge")
    return restore_input_columns(
        deduplicated_df.join(representatives_df, list(DOC_KEY), "semi"), docs
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash, setting each bit that is set in more than half of the shingle hashes."""
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), ">u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
    )


def find_hamming_pairs(
    fingerprints_df: DataFrame, max_distance: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return pairs `a < b` of distinct `fingerprint` values within Hamming distance `max_distance`.

    The result may contain duplicates. `bucket_size` bounds the work per signature without affecting which pairs are found.
    """
    if not 0 <= max_distance < 16:
        raise ValueError("max_distance must be between 0 and 15")
    # A bucket above this size has enough varying bits to add at least one to each refined mask.
    is_small_bucket = F.col("size") <= max(bucket_size, 2 ** (max_distance + 1))
    index_df = (
        fingerprints_df.select("fingerprint")
        .distinct()
        .select("fingerprint", F.inline(_signature_variants(max_distance)))
    )
    pair_dfs = []
    while True:
        members_df = materialize(_filter_candidate_buckets(index_df))
        pair_dfs.append(
            _verify_candidates(members_df.filter(is_small_bucket), max_distance)
        )
        oversized_df = members_df.filter(~is_small_bucket)
        if oversized_df.isEmpty():
            return reduce(DataFrame.union, pair_dfs)
        refined_mask = F.explode(_refine_masks(max_distance)).alias("mask")
        index_df = oversized_df.select(
            "fingerprint", "wildcard", refined_mask
        ).distinct()


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int, **aggregates: Column
) -> DataFrame:
    fingerprint_udf = make_row_udf(
        lambda: partial(fingerprint, shingle_words=shingle_words), "long"
    )
    fingerprints_df = materialize(
        with_doc_key(docs).select(
            "doc_id", *DOC_KEY, fingerprint_udf(text_bytes()).alias("fingerprint")
        )
    )
    edges_df = find_hamming_pairs(fingerprints_df, max_distance)
    return with_component_aggregates(
        fingerprints_df, "fingerprint", edges_df, join=_shuffle_join, **aggregates
    )


def _signature_variants(max_distance: int) -> Column:
    """Return each signature variant's `mask` of retained bits and the `wildcard` bit, if any, in which pairs must differ."""
    segments = np.array_split(np.arange(FINGERPRINT_BITS), max_distance // 2 + 1)
    variants = []
    for segment_index, segment in enumerate(segments):
        bits = (np.int64(1) << segment).tolist()
        # For an even distance, if all other segments differ by two bits, the first matches exactly and needs no wildcard.
        wildcards = bits if segment_index or max_distance % 2 else []
        variants += [
            f"struct({bit}L AS wildcard, {sum(bits) ^ bit}L AS mask)"
            for bit in [0, *wildcards]
        ]
    return F.expr(f"array({', '.join(variants)})")


def _filter_candidate_buckets(index_df: DataFrame) -> DataFrame:
    signatures_df = index_df.withColumn("signature", F.expr("fingerprint & mask"))
    varying_bits = F.expr("bit_or(fingerprint) ^ bit_and(fingerprint)")
    buckets_df = signatures_df.groupBy(*_BUCKET_KEY).agg(
        F.count("*").alias("size"), varying_bits.alias("varied")
    )
    return _shuffle_join(
        signatures_df,
        buckets_df.filter("size > 1 AND varied & wildcard = wildcard"),
        _BUCKET_KEY,
    )


def _shuffle_join(
    rows: DataFrame, table: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Run `lookup` as a sort-merge join so that neither side is broadcast.

    Both sides grow with the corpus, but Spark underestimates them: it uses the compressed size of the
    fingerprints and assumes one index entry per fingerprint when there are dozens.
    """
    return lookup(rows, table.hint("merge"), on, how)


def _verify_candidates(members_df: DataFrame, max_distance: int) -> DataFrame:
    left_df, right_df = (
        members_df.select(*_BUCKET_KEY, F.col("fingerprint").alias(side))
        for side in "ab"
    )
    match_condition = f"a < b AND (a ^ b) & wildcard = wildcard AND bit_count(a ^ b) <= {max_distance}"
    return (
        left_df.join(right_df.hint("merge"), _BUCKET_KEY)
        .filter(match_condition)
        .select("a", "b")
    )


def _refine_masks(max_distance: int) -> Column:
    """Split a bucket's varying bits across k + 1 masks, where k bits may still differ, so every match agrees on one."""
    n_parts = F.when(F.col("wildcard") == 0, max_distance + 1).otherwise(max_distance)
    bits = F.transform(
        F.sequence(F.lit(0), F.lit(FINGERPRINT_BITS - 1)),
        lambda n: F.call_function("shiftleft", F.expr("1L"), n),
    )
    free_bits_expr = F.filter(
        bits, lambda bit: bit.bitwiseAND(F.expr("varied ^ wildcard")) != 0
    )

    def extend_mask(free_bits: Column, part: Column) -> Column:
        assigned_bits = F.filter(free_bits, lambda _, index: index % n_parts == part)
        return F.aggregate(
            assigned_bits, F.expr("~varied"), lambda mask, bit: mask.bitwiseOR(bit)
        )

    return let(
        free_bits_expr,
        lambda free_bits: F.transform(
            F.sequence(F.lit(0), n_parts - 1), lambda part: extend_mask(free_bits, part)
        ),
    )
