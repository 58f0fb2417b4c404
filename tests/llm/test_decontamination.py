from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forkline.llm import decontamination
from forkline.llm.corpus import read_table
from forkline.llm.decontamination import (
    OverlapLimits,
    decontaminate,
    find_contamination,
)
from forkline.llm.queries import contamination_report
from forkline.llm.suffix_automaton import ItemAutomaton
from tests.comparison import assert_same_rows, get_physical_plan, collect_sorted_tuples
from tests.llm.helpers import normalized_words, sha256, windows

ITEM_SCHEMA = "item_id long, text string"


def make_window_matcher(items, width=10):
    """Build a matcher that looks up every n-gram of a text and returns the matched positions and item IDs."""
    items_by_ngram = defaultdict(set)
    for item_id, words in items:
        for ngram in windows(words, min(width, len(words))) if words else ():
            items_by_ngram[ngram].add(item_id)
    lengths = set(map(len, items_by_ngram))

    def search(words):
        matches = [
            (start, ngram)
            for length in lengths
            for start, ngram in enumerate(windows(words, length))
            if ngram in items_by_ngram
        ]
        positions = {
            start + offset for start, ngram in matches for offset in range(len(ngram))
        }
        return positions, {
            item_id for _, ngram in matches for item_id in items_by_ngram[ngram]
        }

    return search


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.text("abc", max_size=9), max_size=6),
    st.text("abcd", max_size=30),
    st.integers(1, 5),
)
def test_automaton_matches_reference_ngram_search(texts, document, width):
    items = list(enumerate(texts))
    spans, item_ids = ItemAutomaton(items, width).matches(document)
    assert (
        {pos for span in spans for pos in range(*span)},
        item_ids,
    ) == make_window_matcher(items, width)(document)


def test_report_matches_reference_ngram_search(spark, data_dir, stored):
    search = make_window_matcher(
        (item_id, normalized_words(text))
        for item_id, text in stored("benchmark", "item_id", "text")
    )
    expected = []
    for doc_id, text in stored("documents", "doc_id", "text"):
        positions, item_ids = search(words := normalized_words(text))
        item_ids_digest = sha256(",".join(sorted(map(str, item_ids))))
        expected.append(
            (
                doc_id,
                len(words),
                len(positions),
                len(item_ids),
                item_ids_digest,
                bool(positions),
            )
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(
        collect_sorted_tuples(contamination_report(spark, data_dir)), expected
    )


@pytest.mark.parametrize("block_bytes", [2**20, 250])
def test_handles_edge_case_rows_regardless_of_block_count(
    frame, corpus, odd_texts, prose, block_bytes
):
    passage = prose(25)
    items = [
        (10, passage),
        (9, passage.upper()),
        (9, "X!"),
        (None, odd_texts[4][1][:150]),
        (3, None),
        (4, "..."),
    ]
    rows = [*odd_texts, (1, f"{prose(5)}, {passage.replace(' ', ' - ')} x")]
    search = make_window_matcher(
        (item_id, normalized_words(text)) for item_id, text in items
    )
    expected = [
        (doc_id, len(positions), sorted(map(str, matches - {None})))
        for doc_id, text in rows
        for positions, matches in [search(normalized_words(text))]
    ]
    matches = find_contamination(
        corpus(rows), frame(ITEM_SCHEMA, items), OverlapLimits(block_bytes=block_bytes)
    )
    assert_same_rows(
        collect_sorted_tuples(matches.select("doc_id", "n_hit", "item_ids")), expected
    )


@pytest.mark.parametrize("block_bytes", [2**20, 100])
def test_removes_spans_and_drops_heavily_contaminated_documents(
    frame, corpus, prose, block_bytes
):
    head = prose(6)
    tail = prose(6)
    inner = prose(12)
    before = prose(30)
    after = prose(30)
    rows = [
        (1, f"{before}. {inner}! {after}"),
        (2, f"{inner} and little else"),
        (3, f"{before} {head} {inner} {tail} {after}"),
        (4, before),
        (5, None),
    ]
    items = frame(ITEM_SCHEMA, [(1, inner), (2, f"{head} {tail}")])
    clean_df = decontaminate(
        corpus(rows), items, OverlapLimits(block_bytes=block_bytes)
    )
    assert collect_sorted_tuples(clean_df.drop("source")) == [
        (1, f"{before}. ! {after}"),
        (4, before),
        (5, None),
    ]


def test_multi_block_benchmark_is_not_broadcast(
    spark, frame, corpus, prose, monkeypatch
):
    texts = [prose(12) for _ in range(8)]
    clean_text = prose(40)
    broadcast_values = []
    docs = corpus([(1, f"{texts[2]}, {texts[7]}. {clean_text}"), (2, clean_text)])
    items = frame(ITEM_SCHEMA, list(enumerate(texts)))
    original_broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: broadcast_values.append(value) or original_broadcast(value),
    )
    clean_df = decontaminate(docs, items, OverlapLimits(block_bytes=200))
    assert_same_rows(
        collect_sorted_tuples(clean_df.drop("source")),
        [(1, f". {clean_text}"), (2, clean_text)],
    )
    assert not any(broadcast_values)


def test_salted_blocks_match_single_block_results(spark, data_dir, monkeypatch):
    monkeypatch.setattr(decontamination, "_SHARE_BYTES", 2_000)
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    salted_df = find_contamination(docs, items, OverlapLimits(block_bytes=2_000))
    assert_same_rows(
        collect_sorted_tuples(salted_df),
        collect_sorted_tuples(find_contamination(docs, items)),
    )


def test_empty_benchmark_produces_no_matches(frame, corpus):
    result_df = find_contamination(corpus([(1, "some words")]), frame(ITEM_SCHEMA, []))
    assert collect_sorted_tuples(
        result_df.select("n_words", "n_hit", "item_ids", "clean_text")
    ) == [(2, 0, [], "some words")]


def test_documents_are_scanned_once_and_not_shuffled(spark, small_dir):
    plan = get_physical_plan(contamination_report(spark, small_dir))
    assert "Exchange" not in plan and plan.count(") ArrowEvalPython") == 1
