"""Remove passages that are near-duplicates of a passage in an earlier document.

A passage is `min_words` consecutive words; longer matches are detected as a series of passages. Two passages
match if the Jaccard similarity of their word shingle sets meets a threshold.

1. For each of several hash functions, compact windows group the passages that share a MinHash.
2. Windows with the same signature collide. Each is first aligned with the earliest one, so a passage shared
   by a million documents takes a linear rather than quadratic number of comparisons.
3. An interval join within each document finds the passages that collide under enough hash functions.
4. These candidates are verified by comparing shingles with every passage that one of their windows is aligned with.
5. The earliest occurrences may be only fragments or older versions of a passage. A candidate with any words
   remaining is therefore checked against all other earlier windows that share one of its signatures.
   Identical windows are deduplicated, and skewed signatures are salted into tiles that cover all pairs.

Exact duplicates are always found, and near-duplicates are found whenever enough MinHashes collide. A passage
repeated within a document is not checked again; it inherits the result of its first occurrence.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, batched, compress, pairwise
from operator import ne, not_, or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkline.llm.aligned_passages import (
    find_similar_passages,
    count_span_coverage,
    flags_to_spans,
)
from forkline.llm.batches import (
    split_batches_by_bytes,
    flat_map_groups,
    flat_map_rows,
    flatten_binary_array,
    make_row_udf,
)
from forkline.llm.compact_windows import build_compact_windows
from forkline.llm.corpus import (
    DOC_KEY,
    NULL_DOC_ID,
    join_on_doc_key,
    with_doc_key,
    restore_input_columns,
    text_bytes,
)
from forkline.llm.minima import (
    hash_ngrams,
    mix_hashes,
    filter_repeated_signatures,
    classify_occurrences,
)
from forkline.llm.shingle_index import ShingleIndex
from forkline.llm.word_hashes import word_hashes
from forkline.llm.words import Span, remove_word_spans, merge_spans
from forkline.operators.skew import lookup
from forkline.sources.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SCAN_CHUNK_BYTES = 2**18
_TILE_WINDOWS = 2**13
_VERIFY_CHUNK_BYTES = 2**17
_EXCERPT_COLUMNS = [*DOC_KEY, "begin", "end"]
_SOURCE_EXCERPT_COLUMNS = [f"source_{name}" for name in _EXCERPT_COLUMNS]
_WINDOWS_SCHEMA = "doc long, version long, centre int, signature long, lead short, count short, sighting byte"
_CANDIDATES_SCHEMA = f"{', '.join(f'{name} long' for name in _EXCERPT_COLUMNS + _SOURCE_EXCERPT_COLUMNS)}, votes binary"
_VERDICTS_SCHEMA = "doc long, version long, start int, end int, source long"
_UNRESOLVED_SCHEMA = "doc long, version long, signature long, centre int, lead short, count short, is_cut binary"
_SEGMENTS_SCHEMA = "doc long, version long, signature long, centre int, lead short, shingles binary, is_cut binary"
_ZERO_RUN_PATTERN = re.compile(rb"\x00+")
_REMOVALS_SCHEMA = (
    "spans array<struct<start: int, end: int>>, n_words long, rest binary"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Passage similarity settings and the MinHash collision threshold for candidate selection.

    With the defaults, over 99% of passages exactly at the similarity threshold become candidates.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 5
    min_collisions: int = 2

    @property
    def shingles(self) -> int:
        """Number of shingles per passage."""
        return self.min_words - self.shingle_words + 1


def remove_near_passages(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add `repeated_spans` (word offsets), `n_repeated_words`, `source_ids` and `clean_text` to each document.

    Matching ignores case and punctuation. A span runs from the first to the last shingle that a passage
    shares with its source, an earlier document that is listed in `source_ids` unless its ID is null.
    First occurrences and repeats within a single document are kept. Null, empty and short texts have
    no passages. Duplicate rows count as one document, so they are not matched against each other.
    """
    keyed_docs = with_doc_key(docs)
    texts = keyed_docs.select("doc_id", "text", *DOC_KEY)
    windows = texts.select(*DOC_KEY, text_bytes().alias("text")).mapInArrow(
        partial(_generate_window_batches, likeness), _WINDOWS_SCHEMA
    )
    later_windows = _find_later_windows(
        _materialize_and_clean_shuffle(filter_repeated_signatures(windows))
    )
    verdicts = _verify_candidates(
        texts, _generate_candidates(later_windows, likeness), likeness
    )
    fallback_matches = _search_unresolved_segments(
        _fetch_unresolved_segments(texts, later_windows, verdicts, likeness), likeness
    )
    matches = verdicts.dropna(subset="source").union(fallback_matches)
    matches_by_doc = matches.groupBy(*DOC_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("spans"),
        F.sort_array(F.collect_set(F.nullif("source", F.lit(NULL_DOC_ID)))).alias(
            "sources"
        ),
    )
    remove_words_udf = make_row_udf(
        lambda: partial(_remove_matched_words, likeness), _REMOVALS_SCHEMA
    )
    cleaned = join_on_doc_key(keyed_docs, matches_by_doc).withColumn(
        "cut",
        remove_words_udf(F.when(F.col("spans").isNotNull(), text_bytes()), "spans"),
    )
    output_columns = {
        "repeated_spans": F.col("cut.spans"),
        "n_repeated_words": F.col("cut.n_words"),
        "source_ids": F.coalesce("sources", F.array()),
        "clean_text": F.coalesce(F.col("cut.rest").cast("string"), "text"),
    }
    return restore_input_columns(
        cleaned.withColumns(output_columns), docs, *output_columns
    )


def _find_later_windows(colliding_windows: DataFrame) -> DataFrame:
    """Return all but the earliest window per signature, with the earliest attached as `source`.

    `has_rivals` flags signatures shared by more than two windows.
    """
    position = F.struct(*DOC_KEY, "centre")
    earliest = colliding_windows.groupBy("signature").agg(
        F.min(position).alias("source"), (F.count("*") > 2).alias("has_rivals")
    )
    return _materialize_and_clean_shuffle(
        lookup(colliding_windows, earliest, "signature").filter(
            position != F.col("source")
        )
    )


def _generate_candidates(
    later_windows: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Build candidate pairs of equal-length document and source excerpts."""
    start = F.col("centre") - F.col("lead")
    shift = F.col("source.centre") - F.col("centre")
    collision = F.array(
        "source.doc", "source.version", shift, start, start + F.col("count")
    )
    # Build the struct before aggregating so it uses codegen and stays compact; inside the aggregate it would be interpreted.
    collisions = later_windows.select(
        *DOC_KEY, F.struct("signature", collision.alias("values")).alias("collision")
    )
    collisions_by_doc = collisions.groupBy(*DOC_KEY).agg(
        F.collect_set("collision").alias("all")
    )
    candidate_docs = collisions_by_doc.filter(
        F.size("all") >= likeness.min_collisions
    ).withColumn("all", F.flatten("all.values"))
    return _materialize_and_clean_shuffle(
        flat_map_rows(
            candidate_docs, partial(_join_intervals, likeness), _CANDIDATES_SCHEMA
        )
    )


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    with_excerpts = candidates
    for join_keys, excerpt_column in (
        (_SOURCE_EXCERPT_COLUMNS, "other"),
        (_EXCERPT_COLUMNS, "own"),
    ):
        requests = candidates.select(*join_keys).toDF(*_EXCERPT_COLUMNS)
        requests_by_doc = requests.groupBy(*DOC_KEY).agg(
            F.collect_set(F.array("begin", "end")).alias("wanted")
        )
        requested_texts = join_on_doc_key(texts, requests_by_doc, "inner").select(
            *DOC_KEY, text_bytes().alias("text"), F.flatten("wanted")
        )
        schema = f"{', '.join(f'{column} long' for column in join_keys)}, {excerpt_column} binary"
        with_excerpts = lookup(
            with_excerpts,
            flat_map_rows(
                requested_texts,
                _extract_excerpts,
                schema,
                partial(_texts_to_shingles, likeness),
            ),
            join_keys,
        )
    pairs = with_excerpts.select(
        *DOC_KEY,
        "begin",
        "source_doc",
        "source_version",
        "source_begin",
        "votes",
        "own",
        "other",
    )
    return _materialize_and_clean_shuffle(
        pairs.mapInArrow(partial(_verify_batches, likeness), _VERDICTS_SCHEMA)
    )


def _fetch_unresolved_segments(
    texts: DataFrame,
    later_windows: DataFrame,
    verdicts: DataFrame,
    likeness: SimilarityConfig,
) -> DataFrame:
    """Fetch shingles for unresolved windows and for all earlier windows not yet compared with them.

    `is_cut` holds one removal flag per word and is set only for unresolved windows.
    """
    doc_key = F.struct(*DOC_KEY)
    window_columns = ["signature", "centre", "lead", "count"]
    fallback_windows = later_windows.filter("has_rivals").select(
        *DOC_KEY, *window_columns
    )

    def collect_ranges(condition: str) -> Column:
        return F.flatten(
            F.collect_set(F.when(F.expr(condition), F.array("start", "end")))
        )

    ranges_by_doc = verdicts.groupBy(*DOC_KEY).agg(
        collect_ranges("source IS NULL").alias("open"),
        collect_ranges("source IS NOT NULL"),
    )
    windows_by_doc = (
        fallback_windows.select(*DOC_KEY, F.array(*window_columns).alias("at"))
        .groupBy(*DOC_KEY)
        .agg(F.flatten(F.collect_list("at")))
    )
    unresolved_docs = (
        ranges_by_doc.filter(F.size("open") > 0)
        .join(windows_by_doc, list(DOC_KEY))
        .toDF(*DOC_KEY, "open", "spans", "windows")
    )
    unresolved_windows = _materialize_and_clean_shuffle(
        flat_map_rows(
            unresolved_docs,
            partial(_find_unresolved_windows, likeness),
            _UNRESOLVED_SCHEMA,
        )
    )

    latest = unresolved_windows.groupBy("signature").agg(F.max(doc_key).alias("latest"))
    earlier_windows = (
        lookup(fallback_windows, latest, "signature")
        .filter(doc_key < F.col("latest"))
        .drop("latest")
    )
    required_windows = unresolved_windows.unionByName(
        earlier_windows, allowMissingColumns=True
    )
    requests = required_windows.groupBy(*DOC_KEY, *window_columns).agg(
        F.max("is_cut").alias("is_cut")
    )
    requests = requests.select(
        *DOC_KEY,
        F.struct(F.array(*window_columns).alias("at"), "is_cut").alias("request"),
    )
    requests_by_doc = requests.groupBy(*DOC_KEY).agg(
        F.collect_list("request").alias("all")
    )
    requests_by_doc = _materialize_and_clean_shuffle(
        requests_by_doc.select(
            *DOC_KEY, F.flatten("all.at").alias("windows"), "all.is_cut"
        )
    )
    requested_texts = join_on_doc_key(texts, requests_by_doc, "inner").select(
        *DOC_KEY, text_bytes().alias("text"), "windows", "is_cut"
    )
    return _materialize_and_clean_shuffle(
        flat_map_rows(
            requested_texts,
            partial(_extract_segments, likeness),
            _SEGMENTS_SCHEMA,
            partial(_texts_to_shingles, likeness),
        )
    )


def _search_unresolved_segments(
    segments: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Match unresolved windows against all distinct segments with the same signature, each pair in exactly one tile."""
    content_columns = ["lead", "shingles"]
    salt_columns = ["seeker_salt", "holder_salt"]
    counts = (F.count("is_cut"), F.count_distinct(F.xxhash64(*content_columns)))
    bucket_counts = (
        F.greatest(F.ceil(count / _TILE_WINDOWS), F.lit(1)).alias(salt)
        for count, salt in zip(counts, salt_columns)
    )
    skewed_signatures = _materialize_and_clean_shuffle(
        segments.groupBy("signature")
        .agg(*bucket_counts)
        .filter("seeker_salt * holder_salt > 1")
    )

    def add_salts(df: DataFrame, hashed_salt: str, exploded_salt: str) -> DataFrame:
        with_bucket_counts = lookup(df, skewed_signatures, "signature", "left").fillna(
            1, salt_columns
        )
        salted = with_bucket_counts.withColumn(
            hashed_salt,
            F.pmod(F.xxhash64(*DOC_KEY, *content_columns), F.col(hashed_salt)),
        )
        return salted.withColumn(
            exploded_salt, F.explode(F.sequence(F.lit(0), F.col(exploded_salt) - 1))
        )

    distinct_segments = segments.groupBy("signature", *content_columns).agg(
        F.min(F.struct(*DOC_KEY)).alias("first")
    )
    build_side = add_salts(
        distinct_segments.select("first.*", "signature", *content_columns),
        *reversed(salt_columns),
    )
    probe_side = add_salts(segments.dropna(subset="is_cut"), *salt_columns)
    combined = probe_side.unionByName(build_side, allowMissingColumns=True).withColumn(
        "is_holder", F.isnull("is_cut")
    )
    search = partial(_search_tile, likeness)
    return _materialize_and_clean_shuffle(
        flat_map_groups(
            combined,
            ["signature", *salt_columns],
            [*DOC_KEY, "is_holder"],
            search,
            _VERDICTS_SCHEMA,
        )
    )


def _materialize_and_clean_shuffle(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and have Spark delete its shuffle files without waiting for garbage collection.

    The cleanup also applies to concurrent queries from other threads, but cannot affect their results.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _hash_shingles(text: bytes, likeness: SimilarityConfig) -> np.ndarray:
    return _hash_shingles_batch([text], likeness)[0]


def _hash_shingles_batch(
    texts: list[bytes], likeness: SimilarityConfig
) -> list[np.ndarray]:
    """Compute shingle hashes for a batch of texts."""
    hashes, offsets = word_hashes(texts)
    shingles = hash_ngrams(hashes, likeness.shingle_words)
    overlap = likeness.shingle_words - 1
    return [
        shingles[begin : max(begin, end - overlap)]
        for begin, end in pairwise(offsets.tolist())
    ]


def _texts_to_shingles(
    likeness: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each text with the upper 32 bits of its shingle hashes, which are enough to compare segments."""
    for batch in split_batches_by_bytes(batches, "text", _SCAN_CHUNK_BYTES):
        full_hashes = _hash_shingles_batch(batch["text"].to_pylist(), likeness)
        truncated_hashes = [
            (shingles >> 32).astype(np.uint32).tobytes() for shingles in full_hashes
        ]
        yield batch.set_column(
            batch.schema.get_field_index("text"),
            "shingles",
            pa.array(truncated_hashes, pa.binary()),
        )


def _first_occurrences(shingles: np.ndarray, likeness: SimilarityConfig) -> np.ndarray:
    """Return the offset of each passage's first occurrence within the text."""
    sorted_shingles = np.sort(shingles)
    if np.all(sorted_shingles[1:] != sorted_shingles[:-1]):
        return np.arange(len(shingles) - likeness.shingles + 1)
    _, first_indices, inverse = np.unique(
        hash_ngrams(mix_hashes(shingles), likeness.shingles),
        return_index=True,
        return_inverse=True,
    )
    return first_indices[inverse]


def _generate_window_batches(
    likeness: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield batches of windows. Each window covers `count` passages, the first starting at `centre - lead`."""
    for batch in batches:
        if window_chunks := [
            columns
            for chunk in _chunk_eligible_texts(batch, likeness)
            for columns in _generate_minhash_windows(*zip(*chunk), likeness)
        ]:
            row_indices, centre, signature, lead, count = map(
                np.concatenate, zip(*window_chunks)
            )
            yield pa.record_batch(
                {name: batch[name].take(row_indices) for name in DOC_KEY}
                | dict(
                    centre=centre,
                    signature=signature,
                    lead=lead,
                    count=count,
                    sighting=classify_occurrences(signature),
                )
            )


def _chunk_eligible_texts(
    batch: pa.RecordBatch, likeness: SimilarityConfig
) -> Iterator[list[tuple[int, np.ndarray]]]:
    """Yield size-bounded chunks of (row index, shingles) for texts long enough to contain a passage."""
    row_offset = 0
    for chunk in split_batches_by_bytes([batch], "text", _SCAN_CHUNK_BYTES):
        indexed_shingles = enumerate(
            _hash_shingles_batch(chunk["text"].to_pylist(), likeness), row_offset
        )
        if eligible := [
            (row_index, shingles)
            for row_index, shingles in indexed_shingles
            if len(shingles) >= likeness.shingles
        ]:
            yield eligible
        row_offset += len(chunk)


def _generate_minhash_windows(
    rows: tuple[int, ...],
    shingles_by_doc: tuple[np.ndarray, ...],
    likeness: SimilarityConfig,
) -> Iterator[tuple]:
    shingles = np.concatenate(shingles_by_doc)
    offsets = np.cumsum([0, *map(len, shingles_by_doc)])
    is_first_occurrence = np.zeros(len(shingles), bool)
    for doc_shingles, offset in zip(shingles_by_doc, offsets):
        is_first_occurrence[offset + _first_occurrences(doc_shingles, likeness)] = True
    first_occurrence_cumsum = _prefix_counts(is_first_occurrence)
    for seed in range(likeness.hashes):
        hashes = mix_hashes(shingles, seed)
        windows = build_compact_windows(hashes, offsets, likeness.shingles)
        first, last = windows.starts(likeness.shingles)
        columns = (
            np.take(rows, windows.owner),
            (windows.centre - offsets[windows.owner]).astype(np.int32),
            hashes[windows.centre].view(np.int64),
            (windows.centre - first).astype(np.int16),
            (last - first + 1).astype(np.int16),
        )
        has_new_passage = (
            first_occurrence_cumsum[last + 1] > first_occurrence_cumsum[first]
        )
        yield tuple(column[has_new_passage] for column in columns)


def _join_intervals(
    likeness: SimilarityConfig, doc: int, version: int, collisions: np.ndarray
) -> Iterator[tuple]:
    """Count collisions per passage and trim each alignment to the passages that reach `min_collisions`."""
    counts = np.zeros(collisions[4::5].max(), np.uint8)
    alignments = defaultdict(list)
    for *source, shift, start, stop in collisions.reshape(-1, 5).tolist():
        counts[start:stop] += 1
        # A document is never compared with itself, so self-alignments only matter for the content-based search.
        alignments[*source, 0 if source == [doc, version] else shift].append(
            (start, stop)
        )
    votes = counts.tobytes()
    is_candidate = (counts >= likeness.min_collisions).tobytes()
    for (*source, shift), intervals in alignments.items():
        for start, stop in merge_spans(intervals):
            begin = is_candidate.find(True, start, stop)
            last = is_candidate.rfind(True, start, stop)
            if begin >= 0:
                end = last + likeness.shingles
                yield doc, version, begin, end, *source, begin + shift, end + shift, votes[
                    begin : last + 1
                ]


def _extract_excerpts(
    doc: int, version: int, shingles: bytes, wanted: np.ndarray
) -> Iterator[tuple]:
    """Slice the requested ranges from a document's shingles, clipping them to its bounds."""
    for begin, end in batched(wanted.tolist(), 2):
        yield doc, version, begin, end, shingles[4 * max(begin, 0) : 4 * end]


def _verify_batches(
    likeness: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pairs in split_batches_by_bytes(batches, "own", _VERIFY_CHUNK_BYTES):
        yield _verify_pairs(likeness, pairs)


def _verify_pairs(likeness: SimilarityConfig, pairs: pa.RecordBatch) -> pa.RecordBatch:
    """Return matched spans with their source, and unresolved passage ranges with a null source."""
    doc, version, begin, source, source_version, source_begin = (
        np.asarray(pairs[name])
        for name in _EXCERPT_COLUMNS[:-1] + _SOURCE_EXCERPT_COLUMNS[:-1]
    )
    # Concatenate the pairs with enough padding that word spans from adjacent pairs never touch.
    offsets = flatten_binary_array(pairs["own"])[
        1
    ] // 4 + likeness.shingle_words * np.arange(len(pairs) + 1)
    size = offsets[-1]
    aligned_starts = offsets[:-1] + np.maximum(-source_begin, 0)

    def scatter_column(
        name: str, dtype: type, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        data, value_offsets = flatten_binary_array(pairs[name])
        values = np.zeros(size, dtype)
        value_offsets = value_offsets // values.itemsize
        values[
            np.repeat(starts - value_offsets[:-1], np.diff(value_offsets))
            + np.arange(value_offsets[-1])
        ] = data.view(dtype)
        return values, starts + np.diff(value_offsets)

    def build_start_mask(
        starts: np.ndarray, ends: np.ndarray, length: int
    ) -> np.ndarray:
        return (
            count_span_coverage(starts, np.maximum(starts, ends - length + 1), size) > 0
        )

    doc_shingles, _ = scatter_column("own", np.uint32, offsets[:-1])
    votes, _ = scatter_column("votes", np.uint8, offsets[:-1])
    source_shingles, aligned_ends = scatter_column("other", np.uint32, aligned_starts)
    is_cross_doc = (source != doc) | (source_version != version)
    passage_starts = np.flatnonzero(
        build_start_mask(
            aligned_starts[is_cross_doc], aligned_ends[is_cross_doc], likeness.shingles
        )
    )
    first, last = find_similar_passages(
        doc_shingles,
        source_shingles,
        passage_starts,
        likeness.shingles,
        likeness.similarity,
    )
    matched_spans = flags_to_spans(
        count_span_coverage(first, last + likeness.shingle_words, size) > 0
    )
    unresolved_ranges = flags_to_spans(
        (votes >= likeness.min_collisions)
        & ~build_start_mask(*matched_spans, likeness.min_words)
    )

    spans = np.hstack([matched_spans, unresolved_ranges])
    row_indices = np.searchsorted(offsets, spans[0], "right") - 1
    start, end = (spans - offsets[row_indices] + begin[row_indices]).astype(np.int32)
    sources = pa.array(
        source[row_indices], mask=np.arange(len(row_indices)) >= matched_spans.shape[1]
    )
    return pa.record_batch(
        dict(
            doc=doc[row_indices],
            version=version[row_indices],
            start=start,
            end=end,
            source=sources,
        )
    )


def _find_unresolved_windows(
    likeness: SimilarityConfig,
    doc: int,
    version: int,
    open_ranges: np.ndarray,
    spans: np.ndarray,
    windows: np.ndarray,
) -> Iterator[tuple]:
    """Yield windows containing an unresolved passage that is not yet fully marked for removal."""
    windows = windows.reshape(-1, 4)
    passage_words = likeness.min_words
    starts = windows[:, 1] - windows[:, 2]
    stops = starts + windows[:, 3]
    is_unresolved = np.zeros(stops.max(), bool)
    is_removed = np.zeros(stops.max() + passage_words - 1, bool)
    for flags, ranges in ((is_unresolved, open_ranges), (is_removed, spans)):
        for start, end in batched(ranges.tolist(), 2):
            flags[start:end] = True
    removed_cumsum = _prefix_counts(is_removed)
    unresolved_cumsum = _prefix_counts(
        is_unresolved
        & (
            removed_cumsum[passage_words:] - removed_cumsum[:-passage_words]
            < passage_words
        )
    )
    for signature, centre, lead, count in windows[
        unresolved_cumsum[stops] > unresolved_cumsum[starts]
    ].tolist():
        yield doc, version, signature, centre, lead, count, is_removed[centre - lead :][
            : count + passage_words - 1
        ].tobytes()


def _extract_segments(
    likeness: SimilarityConfig,
    doc: int,
    version: int,
    shingles: bytes,
    windows: np.ndarray,
    cuts: list[bytes | None],
) -> Iterator[tuple]:
    for (signature, centre, lead, count), is_removed in zip(
        batched(windows.tolist(), 4), cuts
    ):
        segment = shingles[
            4 * (centre - lead) : 4 * (centre - lead + count + likeness.shingles - 1)
        ]
        yield doc, version, signature, centre, lead, segment, is_removed


def _search_tile(likeness: SimilarityConfig, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Search a tile in document order. Each document probes the index before being added, so it only matches earlier ones."""
    index = ShingleIndex(likeness.shingles, likeness.similarity)
    source_segments = []
    n_indexed = 0
    for doc, version, centre, lead, segment, is_removed, is_build_side in rows:
        shingles = array("I", segment)
        if is_build_side:
            source_segments.append((doc, lead, shingles))
        elif source_segments:
            for *_, pending_shingles in source_segments[n_indexed:]:
                index.add(pending_shingles)
            n_indexed = len(source_segments)
            for start, end, source in _probe_index(
                likeness,
                index,
                source_segments,
                lead,
                shingles.tolist(),
                bytearray(is_removed),
            ):
                yield doc, version, centre - lead + start, centre - lead + end, source


def _probe_index(
    likeness: SimilarityConfig,
    index: ShingleIndex,
    source_segments: list[tuple],
    lead: int,
    doc_shingles: list[int],
    is_removed: bytearray,
) -> Iterator[tuple[int, int, int]]:
    """Compare a segment with each source that could match a remaining word. Yield new spans with their sources."""
    postings, width, visited = index.holders(doc_shingles), likeness.shingles, 0

    def find_covering_sources(start: int, stop: int) -> int:
        """Return a bitmask of the sources whose shared shingles in the range span a word not yet removed."""
        source_mask = 0
        for unmatched_run in _ZERO_RUN_PATTERN.finditer(
            is_removed, start, stop + likeness.shingle_words - 1
        ):
            before = postings[start : min(stop, unmatched_run.end())]
            after = postings[
                max(start, unmatched_run.start() - likeness.shingle_words + 1) : stop
            ]
            source_mask |= reduce(or_, before) & reduce(or_, after)
        return source_mask

    if not (eligible := find_covering_sources(0, len(doc_shingles))):
        return
    postings = list(map(eligible.__and__, postings))
    missing_cumsum = [0, *accumulate(map(not_, postings))]
    max_missing = index.max_lacking + len(doc_shingles) - len(set(doc_shingles))
    for position in range(len(doc_shingles) - width + 1):
        if missing_cumsum[position + width] - missing_cumsum[position] > max_missing:
            continue
        if not eligible & ~visited:
            break
        candidates = (
            find_covering_sources(position, position + width)
            if len(doc_shingles) > width
            else eligible
        ) & ~visited
        candidates = candidates and index.close_to(
            doc_shingles[position : position + width], candidates
        )
        while candidates := candidates & ~visited:
            earliest_bit = candidates & -candidates
            visited |= earliest_bit
            source, source_lead, source_shingles = source_segments[
                earliest_bit.bit_length() - 1
            ]
            offset = max(lead - source_lead, 0)
            source_shingles = source_shingles[max(source_lead - lead, 0) :].tolist()
            for start, end in merge_spans(
                _find_similar_spans(
                    doc_shingles[offset : offset + len(source_shingles)],
                    source_shingles,
                    likeness,
                )
            ):
                start, end = offset + start, offset + end
                if 0 in is_removed[start:end]:
                    is_removed[start:end] = b"\x01" * (end - start)
                    candidates &= find_covering_sources(position, position + width)
                    eligible = find_covering_sources(0, len(doc_shingles))
                    yield start, end, source


def _find_similar_spans(
    doc_shingles: list[int], source_shingles: list[int], likeness: SimilarityConfig
) -> Iterator[Span]:
    """Compare passages at the same offsets in two segments and yield the shared word span of each match."""
    width, start = likeness.shingles, 0
    mismatches = [
        *compress(range(len(doc_shingles)), map(ne, doc_shingles, source_shingles)),
        len(doc_shingles),
    ]
    while start + width <= len(doc_shingles):
        next_mismatch = mismatches[bisect_left(mismatches, start)]
        if next_mismatch >= start + width:
            yield start, next_mismatch + likeness.shingle_words - 1
            start = next_mismatch - width + 1
            continue
        doc_set = set(doc_shingles[start : start + width])
        source_set = set(source_shingles[start : start + width])
        intersection_size = len(doc_set & source_set)
        union_size = len(doc_set) + len(source_set) - intersection_size
        if intersection_size / union_size >= likeness.similarity:
            first, last = start, start + width - 1
            while doc_shingles[first] not in source_set:
                first += 1
            while doc_shingles[last] not in source_set:
                last -= 1
            yield first, last + likeness.shingle_words
        # Each step grows the intersection and shrinks the union by at most two, so some passages can be skipped.
        start += max(
            1,
            int(
                (likeness.similarity * union_size - intersection_size)
                / (2 + 2 * likeness.similarity)
            ),
        )


def _prefix_counts(flags: np.ndarray) -> np.ndarray:
    """Return the prefix sums of the flags, starting at zero and ending with the total."""
    return np.concatenate([[0], np.cumsum(flags)])


def _remove_matched_words(
    likeness: SimilarityConfig, text: bytes | None, found: list[dict] | None
) -> tuple:
    if text is None:
        return [], 0, None
    shingles = _hash_shingles(text, likeness)
    passage_words = likeness.min_words
    is_removed = np.zeros(len(shingles) + likeness.shingle_words - 1, bool)
    for span in found:
        is_removed[span["start"] : span["end"]] = True
    first_offsets = _first_occurrences(shingles, likeness)
    removed_cumsum = _prefix_counts(is_removed)
    is_first_removed = (
        removed_cumsum[first_offsets + passage_words] - removed_cumsum[first_offsets]
        >= likeness.similarity * passage_words
    )
    for start in np.flatnonzero(
        is_first_removed & (first_offsets < np.arange(len(first_offsets)))
    ):
        is_removed[start : start + passage_words] |= is_removed[
            first_offsets[start] : first_offsets[start] + passage_words
        ]
    spans = list(
        batched(
            np.flatnonzero(np.diff(is_removed, prepend=False, append=False)).tolist(), 2
        )
    )
    return spans, int(is_removed.sum()), remove_word_spans(text, spans)
