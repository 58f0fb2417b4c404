import random
from itertools import combinations

import pytest
import xxhash

from forkline.llm.queries import near_duplicate_groups
from forkline.llm.simhash import (
    find_hamming_pairs,
    drop_near_duplicates,
    simhash_groups,
)
from tests.comparison import assert_same_rows, get_physical_plan, collect_sorted_tuples
from tests.llm.helpers import ascii_lower, split_on_whitespace, windows


def reference_fingerprint(text):
    words = split_on_whitespace(ascii_lower(text))
    shingles = windows(words, min(3, len(words))) if words else []
    hash_bits = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(column)] for column in zip(*hash_bits)
        ),
        2,
    )


def reference_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for a, b in combinations(components, 2):
        if (a ^ b).bit_count() <= 2:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    doc_fingerprints = [
        (doc_id, fingerprint) for (doc_id, _), fingerprint in zip(rows, fingerprints)
    ]
    return [
        (
            doc_id,
            fingerprint,
            min(
                (
                    other_id
                    for other_id, other_fingerprint in doc_fingerprints
                    if other_fingerprint in components[fingerprint]
                    and other_id is not None
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in doc_fingerprints
    ]


def test_groups_match_all_pairs_comparison(spark, data_dir, stored):
    groups = reference_groups(stored("documents", "doc_id", "text"))
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in groups
    ]
    assert_same_rows(
        collect_sorted_tuples(near_duplicate_groups(spark, data_dir)), expected
    )


def test_handles_edge_case_rows(corpus, odd_texts):
    rows = [*odd_texts, (1, "Two WORDS"), (2, "two\x0bwords"), (3, "É"), (4, "é")]
    actual = [
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in collect_sorted_tuples(
            simhash_groups(corpus(rows))
        )
    ]
    assert_same_rows(actual, reference_groups(rows))


@pytest.mark.parametrize(
    ("distance", "bucket_size"), [(0, 64), (1, 4), (2, 64), (2, 8), (3, 16), (4, 64)]
)
def test_finds_all_hamming_pairs_in_dense_cluster(frame, distance, bucket_size):
    rng = random.Random(distance)
    variable_bits = [0, 1, 5, 9, 17, 20, 30, 31, 32, 40, 63]
    values = {
        sum(1 << bit for bit in variable_bits if rng.random() < 0.3)
        ^ 0x0123456789ABCDEF
        for _ in range(400)
    }
    signed_values = sorted(value - (value >> 63 << 64) for value in values)
    expected = {
        (a, b)
        for a, b in combinations(signed_values, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    }
    fingerprints_df = frame(
        "fingerprint long", [(value,) for value in signed_values * 2]
    )
    assert (
        set(
            collect_sorted_tuples(
                find_hamming_pairs(fingerprints_df, distance, bucket_size)
            )
        )
        == expected
    )


def test_deduplication_keeps_exactly_one_row_per_group(corpus, prose):
    text = prose(3_000)
    other_text = prose(50)
    null_id_text = prose(50)
    duplicates = [(doc_id, text) for doc_id in range(10, 200)]
    rows = [
        *duplicates,
        (7, f"{text} more"),
        (7, f"{text} more", "mirror"),
        (8, other_text),
        (None, other_text),
        (5, None),
        (6, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        corpus([*rows, (None, null_id_text), (None, null_id_text)])
    )
    assert_same_rows(
        collect_sorted_tuples(deduplicated_df.drop("source")),
        [(5, None), (7, f"{text} more"), (8, other_text), (None, null_id_text)],
    )


def test_grouping_does_not_broadcast(corpus, prose, stored_plans):
    texts = [prose(30) for _ in range(5)]
    groups_df = simhash_groups(corpus(list(enumerate(texts * 2))))
    assert_same_rows(
        collect_sorted_tuples(groups_df.drop("fingerprint")),
        [(n, n % 5) for n in range(10)],
    )
    assert stored_plans and not any(
        "Broadcast" in plan for plan in [*stored_plans, get_physical_plan(groups_df)]
    )
