import os
import re
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forkline.llm import exact_repeats
from forkline.llm.exact_repeats import remove_exact_repeats
from forkline.llm.queries import exact_repeat_report
from forkline.llm.suffix_arrays import (
    compute_lcp_array,
    merge_sorted_runs,
    suffix_array,
)
from tests.comparison import assert_same_rows, collect_sorted_tuples
from tests.llm.helpers import document_order, sha256

BYTE_VALUES = st.sampled_from([0, 1, 255])


def reference_removal(rows, width):
    """Return each row's ID, size, removed spans and retained bytes, using a set of all previously seen windows."""
    seen, results = set(), {}
    for row in sorted(set(rows), key=document_order):
        data = (row[1] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if (window := data[start : start + width]) in seen:
                removal_mask[start : start + width] = b"\1" * width
            seen.add(window)
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", removal_mask)
        ]
        results[row] = (
            row[0],
            len(data),
            spans,
            bytes(
                byte for byte, is_removed in zip(data, removal_mask) if not is_removed
            ),
        )
    return [results[row] for row in rows]


def run_removal(docs, *args):
    return collect_sorted_tuples(
        remove_exact_repeats(docs, *args).select(
            "doc_id", "n_bytes", "removed_spans", "kept_bytes"
        )
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.tuples(st.lists(BYTE_VALUES, min_size=1, max_size=9), st.integers(1, 12)),
        min_size=1,
        max_size=6,
    )
)
def test_suffix_and_lcp_arrays_match_brute_force(patterns):
    segments = [bytes(pattern) * count for pattern, count in patterns]
    suffixes = [
        segment[start:] for segment in segments for start in range(len(segment))
    ]
    data = np.frombuffer(b"".join(segments), np.uint8)
    suffix_lengths = np.array(list(map(len, suffixes)))
    order = suffix_array(data, suffix_lengths)
    assert order.tolist() == sorted(range(len(suffixes)), key=suffixes.__getitem__)
    adjacent_pairs = zip([b"", *sorted(suffixes)], sorted(suffixes))
    expected = [min(20, len(os.path.commonprefix(pair))) for pair in adjacent_pairs]
    assert compute_lcp_array(data, suffix_lengths, order, 20).tolist() == expected


@given(
    st.lists(
        st.lists(st.tuples(BYTE_VALUES, BYTE_VALUES, BYTE_VALUES), min_size=1).map(
            sorted
        ),
        min_size=1,
    )
)
def test_merge_sorted_runs_matches_global_sort(runs):
    rows = [row for run in runs for row in run]
    order = merge_sorted_runs(
        np.array(rows, np.uint8), np.repeat(np.arange(len(runs)), list(map(len, runs)))
    )
    assert order.tolist() == sorted(range(len(rows)), key=rows.__getitem__)


def test_report_matches_reference_implementation(spark, data_dir, stored):
    reference_rows = reference_removal(stored("documents", "doc_id", "text"), 100)
    expected = [
        (doc_id, size, size - len(kept_bytes), len(spans), sha256(kept_bytes))
        for doc_id, size, spans, kept_bytes in reference_rows
    ]
    assert_same_rows(
        collect_sorted_tuples(exact_repeat_report(spark, data_dir)), expected
    )


def test_handles_edge_case_rows_and_intra_document_repeats(corpus, odd_texts, prose):
    line = "".join(map(str, range(60)))
    texts = [
        "a" * 100,
        "b" * 101,
        "ab" * 70_000,
        line[:99],
        line[:99],
        f"-{line[:100]}",
        line[:100],
        prose(20) * 3,
    ]
    rows = [
        *odd_texts,
        *enumerate(texts),
        (50, odd_texts[8][1][60_000:70_000]),
        (-1, line[50:]),
        (-2, line[:50]),
    ]
    assert_same_rows(run_removal(corpus(rows)), reference_removal(rows, 100))


@pytest.mark.parametrize(("width", "shard_bytes"), [(100, 2_000), (24, 5_000)])
def test_deduplicates_frequent_passage_across_shards_and_tasks(
    corpus, prose, configured, width, shard_bytes
):
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    short_passage = prose(30)[:85]
    long_passage = prose(30)
    rows = [
        (
            n % 70,
            f"{prose(6)}{short_passage}{prose(6)}{long_passage * (n % 2)}{prose(3)}",
        )
        for n in range(80)
    ]
    assert_same_rows(
        run_removal(corpus(rows), width, shard_bytes), reference_removal(rows, width)
    )


def test_identical_segments_are_sorted_once(monkeypatch):
    monkeypatch.setattr(
        exact_repeats, "suffix_array", suffix_array_spy := Mock(wraps=suffix_array)
    )
    monkeypatch.setattr(
        exact_repeats.TaskContext, "get", lambda: Mock(partitionId=lambda: 0)
    )
    doc_ids = [1, 1, 2, 3, 4]
    segments = [b"0123456789"] * 3 + [b"-012345678"] * 2
    shard = pa.record_batch(
        dict(
            doc=doc_ids,
            version=[0] * 5,
            start=[5] * 5,
            signature=[7] * 5,
            bytes=segments,
        )
    )
    output_rows = [
        row
        for batch in exact_repeats._search_shards(8, 1_000, [shard])
        for row in batch.to_pylist()
    ]
    repeats = sorted(
        (row["doc"], row["start"], row["count"])
        for row in output_rows
        if row["window"] is None
    )
    assert repeats == [(2, 5, 3), (3, 6, 2), (4, 5, 3)]
    assert [call.args[0].tobytes() for call in suffix_array_spy.call_args_list] == [
        b"0123456789-012345678"
    ]


def test_clean_text_drops_partial_utf8_characters(corpus):
    result_df = remove_exact_repeats(
        corpus([(1, "é01234567è"), (2, "xũ01234567éy"), (3, None)]), min_bytes=8
    )
    assert collect_sorted_tuples(
        result_df.select("doc_id", "kept_bytes", "clean_text")
    )[1:] == [(2, b"x\xc5\xa9y", "xy"), (3, b"", None)]
