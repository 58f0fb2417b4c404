import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from forkline.llm import near_passages
from forkline.llm.aligned_passages import find_similar_passages
from forkline.llm.compact_windows import build_compact_windows
from forkline.llm.corpus import read_table
from forkline.llm.minima import mix_hashes
from forkline.llm.near_passages import SimilarityConfig, remove_near_passages
from forkline.llm.queries import near_passage_report
from forkline.llm.shingle_index import ShingleIndex
from forkline.llm.word_hashes import word_hashes
from tests.comparison import assert_same_rows, collect_records, collect_sorted_tuples
from tests.llm.helpers import normalized_words, sha256, windows


def repeated_positions(docs):
    return {
        (row["doc_id"], word_pos)
        for row in collect_records(remove_near_passages(docs))
        for span in row["repeated_spans"]
        for word_pos in range(span["start"], span["end"])
    }


def reference_repeated_positions(rows):
    """Find near-duplicate word positions by comparing each passage with all earlier ones aligned on a shared shingle."""
    shingles_by_doc = {
        doc_id: windows(normalized_words(text), 5) for doc_id, text in sorted(rows)
    }
    postings, positions = defaultdict(list), set()
    for doc_id, doc_shingles in shingles_by_doc.items():
        starts_by_alignment = defaultdict(set)
        for pos, shingle in enumerate(doc_shingles):
            for source_id, source_pos in postings[shingle]:
                starts_by_alignment[source_id, source_pos - pos].update(
                    range(
                        max(0, pos - 45, pos - source_pos),
                        min(pos, len(doc_shingles) - 46) + 1,
                    )
                )
        for (source_id, shift), starts in starts_by_alignment.items():
            for start in starts:
                query_window, source_window = (
                    doc_shingles[start : start + 46],
                    shingles_by_doc[source_id][start + shift : start + shift + 46],
                )
                intersection = {*query_window} & {*source_window}
                if (
                    len(source_window) == 46
                    and len(intersection) / len({*query_window, *source_window}) >= 0.8
                ):
                    shared_positions = [
                        start + offset
                        for offset, shingle in enumerate(query_window)
                        if shingle in intersection
                    ]
                    positions.update(
                        (doc_id, word_pos)
                        for word_pos in range(
                            shared_positions[0], shared_positions[-1] + 5
                        )
                    )
        for pos, shingle in enumerate(doc_shingles):
            postings[shingle].append((doc_id, pos))
    return positions


def minhashes_collide(*passages):
    """Return whether two passages match on at least two of their five MinHash values."""
    left_hashes, right_hashes = (
        near_passages._hash_shingles(passage.encode(), SimilarityConfig())
        for passage in passages
    )
    return (
        sum(
            mix_hashes(left_hashes, seed).min() == mix_hashes(right_hashes, seed).min()
            for seed in range(5)
        )
        >= 2
    )


def replace_word(passage, pos, word):
    words = passage.split()
    return " ".join([*words[:pos], word, *words[pos + 1 :]])


def tree_nodes(values, left, right, min_length):
    if right - left >= min_length:
        min_index = min(range(left, right), key=values.__getitem__)
        yield from tree_nodes(values, left, min_index, min_length)
        yield left, min_index, right
        yield from tree_nodes(values, min_index + 1, right, min_length)


@given(
    st.lists(
        st.lists(st.integers(0, 9), min_size=4, max_size=40), min_size=1, max_size=4
    ),
    st.integers(1, 4),
)
def test_compact_windows_match_cartesian_tree_nodes_meeting_min_length(
    sequences, min_length
):
    values = sum(sequences, [])
    offsets = np.cumsum([0, *map(len, sequences)])
    expected = [
        (sequence_index, *node)
        for sequence_index in range(len(sequences))
        for node in tree_nodes(
            values, offsets[sequence_index], offsets[sequence_index + 1], min_length
        )
    ]
    assert (
        list(
            zip(
                *build_compact_windows(
                    np.array(values, np.uint64) << 32, offsets, min_length
                )
            )
        )
        == expected
    )


@given(st.lists(st.text() | st.text("abcXYZ019é, ", max_size=80), max_size=5))
def test_vectorized_word_hashes_match_xxhash(texts):
    texts = [*texts, " ".join("Zyxwvutsrqponmlkjihg"[:length] for length in range(21))]
    hashes, offsets = word_hashes([text.encode() for text in texts])
    expected = [
        [xxhash.xxh3_64_intdigest(word.encode()) for word in normalized_words(text)]
        for text in texts
    ]
    assert [
        text_hashes.tolist() for text_hashes in np.split(hashes, offsets[1:-1])
    ] == expected


@given(
    st.lists(st.tuples(st.integers(0, 6), st.integers(0, 6)), min_size=6),
    st.sampled_from([0.3, 0.8, 1.0]),
)
def test_vectorized_passage_comparison_matches_set_based_jaccard(pairs, threshold):
    query_shingles, source_shingles = zip(*pairs)
    expected = []
    for start, (query_window, source_window) in enumerate(
        zip(windows(query_shingles, 6), windows(source_shingles, 6))
    ):
        if (
            len({*query_window} & {*source_window})
            / len({*query_window, *source_window})
            >= threshold
        ):
            shared_positions = [
                start + offset
                for offset, shingle in enumerate(query_window)
                if shingle in source_window
            ]
            expected.append((shared_positions[0], shared_positions[-1]))
    actual = find_similar_passages(
        np.uint32(query_shingles),
        np.uint32(source_shingles),
        np.arange(len(query_shingles) - 5),
        6,
        threshold,
    )
    assert list(zip(*actual)) == expected


def test_only_long_words_fall_back_to_scalar_hashing(prose, monkeypatch):
    calls, hash_word = [], xxhash.xxh3_64_intdigest
    monkeypatch.setattr(
        xxhash, "xxh3_64_intdigest", lambda word: calls.append(word) or hash_word(word)
    )
    batch = pa.record_batch(
        {"doc": [1], "version": [1], "text": [f"{prose(200)} {'x' * 17}".encode()]}
    )
    assert list(
        near_passages._generate_window_batches(SimilarityConfig(), [batch])
    ) and calls == [b"x" * 17]


def test_source_windows_after_last_query_are_not_indexed(monkeypatch):
    indexed, original_add = [], ShingleIndex.add
    monkeypatch.setattr(
        ShingleIndex,
        "add",
        lambda index, shingles: indexed.append(shingles[0])
        or original_add(index, shingles),
    )
    shingle_buffers = [
        np.arange(start, start + 46, dtype=np.uint32).tobytes() for start in (0, 100)
    ]
    rows = [
        (1, 0, 0, 0, shingle_buffers[0], None, True),
        (2, 0, 0, 0, shingle_buffers[0], bytes(50), False),
    ]
    rows.append((3, 0, 0, 0, shingle_buffers[1], None, True))
    assert list(near_passages._search_tile(SimilarityConfig(), rows)) == [
        (2, 0, 0, 50, 1)
    ] and indexed == [0]


def test_recall_and_precision_on_corpus(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    actual = repeated_positions(docs)
    expected = reference_repeated_positions(
        collect_sorted_tuples(docs.select("doc_id", "text"))
    )
    assert actual <= expected and len(actual) >= 0.99 * len(expected) > 0


def test_detects_edited_passages(corpus, prose):
    rng, rows = random.Random(1), []
    for doc_id in range(100):
        words = prose(rng.randint(52, 120)).split()
        rows.append((doc_id, f"{prose(20)} {' '.join(words)} {prose(20)}"))
        edit_pos = rng.randrange(len(words))
        words[edit_pos : edit_pos + rng.randint(0, 1)] = prose(
            rng.randint(0, 1)
        ).split()
        rows.append((1_000 + doc_id, f"{prose(doc_id)} {', '.join(words)}. {prose(9)}"))
    actual = repeated_positions(corpus(rows))
    expected = reference_repeated_positions(rows)
    assert actual <= expected and len(actual) >= 0.98 * len(expected) > 0


def test_deduplicates_frequent_passage_and_preserves_short_repeats(corpus, prose):
    passage = prose(50)
    phrase = prose(40)
    prefixes = [prose(n % 7) for n in range(150)]
    suffixes = [f"{prose(30)} {phrase} {prose(30)}" for _ in prefixes]
    rows = [
        (n, f"{prefix} ({passage}) {suffix}")
        for n, (prefix, suffix) in enumerate(zip(prefixes, suffixes))
    ]
    expected = [
        (n, 0, f"{prefix} () {suffix}")
        for n, (prefix, suffix) in enumerate(zip(prefixes, suffixes))
    ]
    result_df = remove_near_passages(corpus(rows)).selectExpr(
        "doc_id", "array_min(source_ids)", "clean_text"
    )
    assert_same_rows(
        collect_sorted_tuples(result_df), [(0, None, rows[0][1]), *expected[1:]]
    )


def test_detects_exact_repeat_despite_earlier_partial_matches(corpus, prose):
    words = prose(60).split()
    fragments = [
        f"{' '.join(words[start : start + 5])} {prose(60)}"
        for start in range(56)
        for _ in range(12)
    ]
    rows = [*enumerate(fragments), (1_000, " ".join(words)), (1_001, " ".join(words))]
    assert repeated_positions(corpus(rows)) == {
        (1_001, word_pos) for word_pos in range(60)
    }


def test_matches_successive_edits_to_previous_version(corpus, prose):
    rows, required_matches = [], set()
    for base_id in range(0, 600, 10):
        rows.append((base_id, prose(50)))
        for doc_id, edit_pos in enumerate((8, 19, 30, 41), base_id + 1):
            rows.append((doc_id, replace_word(rows[-1][1], edit_pos, prose(1))))
            if minhashes_collide(rows[-2][1], rows[-1][1]):
                required_matches.add((doc_id, 50, doc_id - 1))
    matches_df = remove_near_passages(corpus(rows)).selectExpr(
        "doc_id", "n_repeated_words", "explode(source_ids)"
    )
    expected = {
        (doc_id, 50, doc_id - 1) for doc_id, _ in reference_repeated_positions(rows)
    }
    assert (
        required_matches
        and required_matches <= set(collect_sorted_tuples(matches_df)) <= expected
    )


@pytest.mark.parametrize("tile_windows", [2**13, 2])
def test_detects_edited_passage_despite_earlier_partial_matches(
    corpus, prose, monkeypatch, tile_windows
):
    monkeypatch.setattr(near_passages, "_TILE_WINDOWS", tile_windows)
    texts, required_positions = [], set()
    for _ in range(6):
        passage = prose(50)
        texts += [
            f"{prose(25)} {' '.join(fragment)} {prose(25)}"
            for fragment in windows(passage.split(), 30)
        ]
        texts.append(passage)
        for edit_pos in (10, 20, 30, 40):
            texts.append(replace_word(passage, edit_pos, prose(1)))
            if minhashes_collide(passage, texts[-1]):
                required_positions.update(
                    (len(texts) - 1, word_pos) for word_pos in range(50)
                )
    rows = list(enumerate(texts))
    actual = repeated_positions(corpus(rows))
    expected = reference_repeated_positions(rows)
    assert required_positions and required_positions <= actual <= expected


def test_later_source_extends_span_matched_by_earliest_source(corpus, prose):
    passage = prose(70)
    prefixes = [prose(3) for _ in range(5)]
    rows = [
        (n, f"{prose(30)} {prefixes[n % 5]} {passage} {prose(30)}") for n in range(20)
    ]
    assert repeated_positions(corpus(rows)) == reference_repeated_positions(rows)


def test_removes_every_occurrence_of_passage_from_earlier_document(corpus, prose):
    passage, phrase = prose(55), prose(7)
    rows = [
        (1, f"{passage} {f'{phrase} ' * 10}"),
        (2, f"{passage} {prose(20)} {passage} {prose(9)}"),
    ]
    rows.append((3, f"{prose(30)} {f'{phrase} ' * 200}"))
    assert repeated_positions(corpus(rows)) == reference_repeated_positions(rows)


def test_handles_edge_case_rows(corpus, odd_texts, prose):
    rows = [
        *odd_texts,
        (1, "la " * 3_000),
        (2, "LA! " * 60),
        (3, f"{prose(60)} " * 3),
        (950, odd_texts[8][1]),
    ]
    result_df = remove_near_passages(corpus(rows))
    assert result_df.count() == len(rows)
    changed_df = result_df.filter("NOT clean_text <=> text").selectExpr(
        "doc_id", "source_ids", "length(clean_text) < 20"
    )
    assert_same_rows(
        collect_sorted_tuples(changed_df),
        [(2, [1], True), (950, [906], True), (None, [906], True)],
    )


def test_report_digest_reflects_cleaned_text(spark, small_dir):
    texts = dict(
        collect_sorted_tuples(
            read_table(spark, small_dir, "documents").select("doc_id", "text")
        )
    )
    report = collect_sorted_tuples(near_passage_report(spark, small_dir))
    assert len(report) == len(texts)
    for doc_id, n_words, n_spans, source_ids, digest in report:
        assert (
            (n_words > 0)
            == (n_spans > 0)
            == bool(source_ids)
            == (digest != sha256(texts[doc_id]))
        )
        assert all(source_id < doc_id for source_id in source_ids)
