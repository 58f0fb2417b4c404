import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from forkline.llm.packing import assemble_sequences, pack_best_fit, pack_documents
from forkline.llm.queries import packed_pieces
from tests.comparison import assert_same_rows, collect_records, collect_sorted_tuples
from tests.llm.helpers import token_bytes


def assert_packed(pieces_df, rows, capacity):
    """Assert that each token is in exactly one piece and sequences have no gaps, then return the sequence lengths."""
    actual = collect_sorted_tuples(pieces_df.drop("ids"))
    expected = []
    for doc_id, text in rows:
        token_ids = token_bytes(text, 0)
        for start in range(0, len(token_ids) // 4, capacity):
            piece = token_ids[4 * start : 4 * (start + capacity)]
            expected.append(
                (doc_id, start, len(piece) // 4, zlib.crc32(piece), len(token_ids) // 4)
            )
    assert_same_rows([piece[:5] for piece in actual], expected)
    sequence_lengths = defaultdict(int)
    for _, _, length, _, _, sequence_id, offset in sorted(
        actual, key=lambda piece: piece[5:]
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return list(sequence_lengths.values())


@given(
    st.integers(1, 33).flatmap(
        lambda max_length: st.tuples(
            st.lists(st.integers(1, max_length)), st.just(max_length)
        )
    )
)
def test_assigns_each_piece_to_best_fit_sequence(case):
    lengths, capacity = case
    remaining_capacity = {}
    for length, (sequence_id, offset) in zip(lengths, pack_best_fit(lengths, capacity)):
        best_fit_capacity = min(
            (free for free in remaining_capacity.values() if free >= length),
            default=capacity,
        )
        assert (
            remaining_capacity.get(sequence_id, capacity)
            == best_fit_capacity
            == capacity - offset
        )
        remaining_capacity[sequence_id] = best_fit_capacity - length


def test_packs_corpus_with_under_one_percent_padding(spark, data_dir, stored):
    lengths = assert_packed(
        packed_pieces(spark, data_dir), stored("documents", "doc_id", "text"), 1024
    )
    assert sum(lengths) > 0.99 * 1024 * len(lengths)


def test_packs_edge_case_rows_across_multiple_groups(corpus, odd_texts):
    assert_packed(
        pack_documents(corpus(odd_texts), capacity=100, pieces_per_group=200),
        odd_texts,
        100,
    )


def test_sequences_are_padded_unless_length_is_power_of_two(corpus):
    for text, padding in (("a b c", []), ("a b c d", [9, 9, 9])):
        (sequence,) = collect_records(
            assemble_sequences(pack_documents(corpus([(1, text)]), 8), 8, pad_id=9)
        )
        assert (
            sequence["ids"] == token_bytes(text, 0) + np.array(padding, "<u4").tobytes()
        )
    (sequence,) = collect_records(
        assemble_sequences(pack_documents(corpus([(1, "a b"), (2, "a b c d")]), 8), 8)
    )
    assert sequence["ids"] == token_bytes("a b c d", 0) + token_bytes(
        "a b", 0
    ) and sequence["offsets"] == [0, 5]
