"""Exact substring deduplication across a corpus, using sharded suffix arrays.

Sharding by document would require merging every pair of shards, so the data is sharded by content:

1. Each window of `min_bytes` has an anchor, the minimum hash of its short substrings. Equal windows have
   equal anchors. Consecutive windows with the same anchor form a segment.
2. Segments whose anchor occurs more than once are sorted by anchor and split into evenly sized shards.
3. In each shard, a suffix array and its LCP array group equal windows. All but the earliest in a group
   are duplicates. Identical segments have identical suffixes, so only the earliest is suffix-sorted.
4. An anchor can cross a shard boundary, and a hot anchor spans many shards. Each shard emits the distinct
   windows of its boundary anchors as a sorted run, and the runs are merged by binary search.

Hashes are used only for partitioning. Windows are always compared byte for byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkline.llm.batches import (
    build_binary_array,
    chunk_by_weight,
    split_batches_by_bytes,
    flat_map_rows,
    flatten_binary_array,
    make_row_udf,
)
from forkline.llm.corpus import (
    DOC_KEY,
    join_on_doc_key,
    with_doc_key,
    restore_input_columns,
    text_bytes,
)
from forkline.llm.minima import (
    hash_ngrams,
    find_minimizer_runs,
    mix_hashes,
    filter_repeated_signatures,
    classify_occurrences,
)
from forkline.llm.suffix_arrays import (
    compute_lcp_array,
    read_uint64_words,
    merge_sorted_runs,
    suffix_array,
)
from forkline.llm.words import remove_byte_spans, merge_spans

SHARD_BYTES = 2**20
_SCAN_CHUNK_BYTES = 2**16
_POSITION_COLUMNS = [*DOC_KEY, "start"]
_SEGMENTS_SCHEMA = "doc long, version long, start int, signature long"

# A finding is either `count` duplicate windows from `start`, or one `window` at index `place` in the sorted run of a `shard`.
_FINDINGS_SCHEMA = "doc long, version long, start long, count long, shard long, place long, window binary"


def remove_exact_repeats(
    docs: DataFrame, min_bytes: int = 100, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every substring of `min_bytes` that also starts earlier in the same document or in an earlier one.

    Texts are compared as unmodified UTF-8 bytes. Adds `n_bytes`, the maximal `removed_spans`, `kept_bytes`
    and `clean_text`, which is `kept_bytes` decoded without any characters split by a span boundary.
    Null and empty texts have zero bytes. Duplicate rows count as one document and are not deduplicated
    against each other. `shard_bytes` limits memory per task and never affects the result.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    keyed_docs = with_doc_key(docs)
    texts = keyed_docs.select("doc_id", "text", *DOC_KEY)
    canonical_keys = _deduplicate_texts(texts)
    segments = _find_shared_segments(texts, canonical_keys, min_bytes).orderBy(
        "signature", *_POSITION_COLUMNS
    )
    findings = segments.mapInArrow(
        partial(_search_shards, min_bytes, shard_bytes), _FINDINGS_SCHEMA
    )
    partition_key = F.when(F.col("window").isNull(), F.xxhash64(*DOC_KEY)).otherwise(
        F.xxhash64("window")
    )
    partitioned_findings = (
        findings.withColumn("route", partition_key)
        .repartition("route")
        .sortWithinPartitions("route")
    )
    duplicates = partitioned_findings.mapInArrow(
        partial(_merge_shards, min_bytes), _FINDINGS_SCHEMA
    )

    span = F.struct(
        "start", (F.col("start") + F.col("count") + (min_bytes - 1)).alias("end")
    )
    span_rows = duplicates.select(*DOC_KEY, span.alias("span")).unionByName(
        canonical_keys, allowMissingColumns=True
    )
    spans = span_rows.groupBy(*DOC_KEY).agg(F.collect_list("span").alias("spans"))
    return restore_input_columns(
        _remove_repeated_spans(join_on_doc_key(keyed_docs, spans), min_bytes),
        docs,
        "n_bytes",
        "removed_spans",
        "kept_bytes",
        "clean_text",
    )


def _deduplicate_texts(texts: DataFrame) -> DataFrame:
    """Return the earliest `DOC_KEY` per distinct text. Later copies cannot affect other documents' results."""
    digest = F.unhex(F.sha2(text_bytes(), 256))
    return (
        texts.groupBy(digest)
        .agg(F.min(F.struct(*DOC_KEY)).alias("first"))
        .select("first.*")
    )


def _find_shared_segments(
    texts: DataFrame, canonical_keys: DataFrame, min_bytes: int
) -> DataFrame:
    distinct_texts = join_on_doc_key(texts, canonical_keys, "inner").select(
        *DOC_KEY, text_bytes().alias("text")
    )
    segments = distinct_texts.mapInArrow(
        partial(_compute_anchors, min_bytes),
        f"{_SEGMENTS_SCHEMA}, length int, sighting byte",
    )
    candidates = F.collect_set(F.struct("start", "signature", "length")).alias("wanted")
    candidate_docs = join_on_doc_key(
        texts,
        filter_repeated_signatures(segments).groupBy(*DOC_KEY).agg(candidates),
        "inner",
    )
    return flat_map_rows(
        candidate_docs.select(*DOC_KEY, text_bytes(), "wanted"),
        _extract_segments,
        f"{_SEGMENTS_SCHEMA}, bytes binary",
    )


def _compute_anchors(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = flatten_binary_array(batch["text"])
        # Scan long texts in chunks that overlap by `min_bytes - 1` bytes.
        chunks = (
            (start, min(start + _SCAN_CHUNK_BYTES + min_bytes - 1, text_end))
            for text_start, text_end in zip(offsets[:-1].tolist(), offsets[1:].tolist())
            for start in range(text_start, text_end - min_bytes + 1, _SCAN_CHUNK_BYTES)
        )
        groups = chunk_by_weight(
            chunks, lambda chunk: chunk[1] - chunk[0], _SCAN_CHUNK_BYTES
        )
        if segments := [
            _find_anchored_segments(data, np.array(group), min_bytes)
            for group in groups
        ]:
            start, signature, length, has_repeated_anchor = map(
                np.concatenate, zip(*segments)
            )
            row_indices = np.searchsorted(offsets, start, "right") - 1
            yield pa.record_batch(
                {name: batch[name].take(row_indices) for name in DOC_KEY}
                | {
                    "start": (start - offsets[row_indices]).astype(np.int32),
                    "signature": signature,
                }
                | {
                    "length": length.astype(np.int32),
                    "sighting": np.maximum(
                        classify_occurrences(signature), has_repeated_anchor
                    ),
                }
            )


def _find_anchored_segments(
    data: np.ndarray, chunks: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's offset in `data`, its anchor, its length, and whether the anchor repeats within it."""
    words_per_anchor = max(1, min_bytes // 24)
    sizes = chunks[:, 1] - chunks[:, 0]
    ends = np.cumsum(sizes)
    words = read_uint64_words(
        np.concatenate([data[start:end] for start, end in chunks])
    )
    hashes = hash_ngrams(mix_hashes(words), words_per_anchor, stride=8)
    tail_bytes = 8 * words_per_anchor - 1
    runs = find_minimizer_runs(
        hashes, min_bytes - tail_bytes, ends - sizes, ends - tail_bytes
    )

    anchors = hashes[runs.centre].view(np.int64)
    first_runs = np.flatnonzero(
        np.append(
            True, (anchors[1:] != anchors[:-1]) | (runs.owner[1:] != runs.owner[:-1])
        )
    )
    last_runs = np.append(first_runs[1:], len(anchors)) - 1
    start = runs.first[first_runs] + (chunks[:, 1] - ends)[runs.owner[first_runs]]
    return (
        start,
        anchors[first_runs],
        runs.stop[last_runs] - runs.first[first_runs] + min_bytes - 1,
        last_runs > first_runs,
    )


def _extract_segments(
    doc: int, version: int, text: bytes, wanted: list[dict]
) -> Iterator[tuple]:
    for start, signature, length in map(dict.values, wanted):
        yield doc, version, start, signature, text[start : start + length]


def _search_shards(
    min_bytes: int, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard_index, segments in enumerate(
        split_batches_by_bytes(batches, "bytes", shard_bytes)
    ):
        shard, duplicates = _split_duplicate_segments(segments)
        yield _build_findings_batch(
            _stack_positions(duplicates),
            np.diff(flatten_binary_array(duplicates["bytes"])[1]) - min_bytes + 1,
        )

        data, offsets = flatten_binary_array(shard["bytes"])
        segment_ids = np.repeat(np.arange(len(shard)), np.diff(offsets))
        suffix_lengths = offsets[1:][segment_ids] - np.arange(len(data))
        suffix_order = suffix_array(data, suffix_lengths)
        is_full_window = suffix_lengths[suffix_order] >= min_bytes
        is_group_start = (
            compute_lcp_array(data, suffix_lengths, suffix_order, min_bytes) < min_bytes
        )[is_full_window]

        window_starts = suffix_order[is_full_window]
        doc, version, start, anchor = (
            np.asarray(shard[name])[segment_ids[window_starts]]
            for name in [*_POSITION_COLUMNS, "signature"]
        )
        positions = np.stack(
            [doc, version, start + window_starts - offsets[segment_ids[window_starts]]]
        )
        is_earliest = _flag_group_minima(positions, is_group_start)
        yield _repeats_to_findings(positions[:, ~is_earliest])

        is_boundary_anchor = np.isin(anchor, np.asarray(shard["signature"])[[0, -1]])
        needs_merge = is_earliest & is_boundary_anchor
        windows = sliding_window_view(data, min_bytes)[window_starts[needs_merge]]
        yield _build_sorted_run(
            positions[:, needs_merge],
            windows,
            TaskContext.get().partitionId() << 32 | shard_index,
        )


def _split_duplicate_segments(
    segments: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split sorted segments into the first occurrence of each byte string and its duplicates at later positions."""
    content_ids = np.asarray(segments["bytes"].dictionary_encode().indices)
    first_indices = np.unique(content_ids, return_index=True)[1]
    positions = _stack_positions(segments)
    return segments.take(np.sort(first_indices)), segments.filter(
        (positions != positions[:, first_indices[content_ids]]).any(axis=0)
    )


def _merge_shards(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _align_batches_to_routes(batches):
        yield batch.filter(batch["window"].is_null()).drop_columns("route")
        runs = batch.filter(batch["window"].is_valid()).sort_by(
            [("shard", "ascending"), ("place", "ascending")]
        )
        if len(runs):
            windows = flatten_binary_array(runs["window"])[0].reshape(-1, min_bytes)
            order = merge_sorted_runs(
                windows, np.unique(runs["shard"], return_inverse=True)[1]
            )
            is_group_start = np.append(
                True, (windows[order[1:]] != windows[order[:-1]]).any(axis=1)
            )
            positions = np.stack(
                [np.asarray(runs[name])[order] for name in _POSITION_COLUMNS]
            )
            yield _repeats_to_findings(
                positions[:, ~_flag_group_minima(positions, is_group_start)]
            )


def _align_batches_to_routes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that rows with the same `route` are never split across batches."""
    buffered = []
    for batch in batches:
        routes = np.asarray(batch["route"])
        if last_route_start := np.searchsorted(routes, routes[-1]):
            yield pa.concat_batches([*buffered, batch.slice(0, last_route_start)])
            buffered = []
        buffered.append(batch.slice(last_route_start))
    if buffered:
        yield pa.concat_batches(buffered)


def _flag_group_minima(positions: np.ndarray, is_group_start: np.ndarray) -> np.ndarray:
    """Return a mask of the columns of `positions` that are the lexicographic minimum of their group."""
    group_starts = np.flatnonzero(is_group_start)
    group_ids = np.cumsum(is_group_start) - 1
    is_earliest = np.ones(len(group_ids), bool)
    for values in positions:
        group_minima = np.minimum.reduceat(
            np.where(is_earliest, values, np.iinfo(np.int64).max), group_starts
        )
        is_earliest &= values == group_minima[group_ids]
    return is_earliest


def _repeats_to_findings(positions: np.ndarray) -> pa.RecordBatch:
    """Run-length encode duplicate window positions, with one finding per run of consecutive windows."""
    positions = positions[:, np.lexsort(positions[::-1])]
    is_consecutive = (
        np.diff(positions, prepend=positions[:, :1]) == [[0], [0], [1]]
    ).all(axis=0)
    run_starts = np.flatnonzero(~is_consecutive)
    return _build_findings_batch(
        positions[:, run_starts], np.diff(run_starts, append=len(is_consecutive))
    )


def _build_findings_batch(positions: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    null_fields = {"shard": pa.int64(), "place": pa.int64(), "window": pa.binary()}
    return pa.record_batch(
        dict(zip(_POSITION_COLUMNS, positions), count=counts)
        | {name: pa.nulls(len(counts), dtype) for name, dtype in null_fields.items()}
    )


def _stack_positions(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack([np.asarray(batch[name]) for name in _POSITION_COLUMNS])


def _build_sorted_run(
    positions: np.ndarray, windows: np.ndarray, shard: int
) -> pa.RecordBatch:
    n_windows, width = windows.shape
    return pa.record_batch(
        dict(
            zip(_POSITION_COLUMNS, positions),
            count=np.ones(n_windows, np.int64),
            shard=np.full(n_windows, shard),
            place=np.arange(n_windows),
        )
        | {
            "window": build_binary_array(
                windows.ravel(), width * np.arange(n_windows + 1)
            )
        }
    )


def _remove_repeated_spans(df: DataFrame, min_bytes: int) -> DataFrame:
    """Remove each row's `spans` from its text. Null `spans` marks a full duplicate of an earlier text."""
    n_bytes = F.length(text_bytes()).cast("long")
    full_span = F.array(
        F.struct(F.lit(0).cast("long").alias("start"), n_bytes.alias("end"))
    )
    spans = F.coalesce("spans", F.when(n_bytes >= min_bytes, full_span), F.array())
    remove_spans_udf = make_row_udf(
        lambda: _remove_byte_spans,
        "spans array<struct<start: int, end: int>>, rest binary, whole binary",
    )
    cleaned_df = df.withColumn(
        "cut", remove_spans_udf(F.when(F.size(spans) > 0, text_bytes()), spans)
    )
    return cleaned_df.withColumns(
        {
            "n_bytes": n_bytes,
            "removed_spans": F.col("cut.spans"),
            "kept_bytes": F.coalesce("cut.rest", text_bytes()),
            "clean_text": F.coalesce(
                F.coalesce("cut.whole", "cut.rest").cast("string"), "text"
            ),
        }
    )


def _remove_byte_spans(text: bytes | None, found: list[dict]) -> tuple:
    """Return the merged spans, the remaining bytes and, if different, those bytes without partial UTF-8 characters."""

    def align_to_char_boundary(offset: int, direction: int) -> int:
        while 0 < offset < len(text) and text[offset] & 0xC0 == 0x80:
            offset += direction
        return offset

    spans = merge_spans((span["start"], span["end"]) for span in found)
    aligned_spans = merge_spans(
        (align_to_char_boundary(start, -1), align_to_char_boundary(end, 1))
        for start, end in spans
    )
    return (
        spans,
        remove_byte_spans(text, spans) if spans else None,
        remove_byte_spans(text, aligned_spans) if aligned_spans != spans else None,
    )
