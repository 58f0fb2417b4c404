"""Pack tokenized documents into training sequences using best-fit decreasing (Ding et al., 2024).

Only documents longer than a sequence are split, into full-length pieces and one remainder. Pieces are
hash-partitioned evenly into groups, regardless of content. Each group is packed independently, longest
piece first, into the tightest-fitting open sequence. This step shuffles only lengths, not token IDs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkline.llm.batches import build_binary_array, split_batches_by_bytes
from forkline.llm.corpus import text_bytes
from forkline.llm.tokenizing import TEXT_BYTES_PER_BATCH, Encoder, broadcast_tokenizer
from forkline.sources.scratch import materialize

PIECES_PER_GROUP = 50_000


def pack_documents(
    docs: DataFrame,
    capacity: int = 1024,
    end_id: int = 0,
    tokenizer_file: str | None = None,
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Return one row per document piece, with its `sequence_id` and its `offset` in that sequence.

    A piece holds `length` of its document's `doc_tokens` tokens, beginning at `start`. `ids` stores them
    as little-endian unsigned 32-bit integers, and `ids_crc32` is their checksum. Every document ends with
    `end_id`, which is the only token for a null or empty text. Each input row is a separate document,
    even if it is a duplicate or has a null ID. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    tokenize = partial(
        _tokenize_and_split,
        broadcast_tokenizer(docs.sparkSession, tokenizer_file),
        capacity,
        end_id,
    )
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    tokenized = texts.mapInArrow(
        tokenize, "doc_id long, start long, length long, doc_tokens long, ids binary"
    )
    # Materialize so the generated piece IDs stay stable if tasks are rerun.
    pieces = materialize(
        tokenized.withColumns(
            {"ids_crc32": F.crc32("ids"), "piece": F.monotonically_increasing_id()}
        )
    )

    n_groups = max(1, math.ceil(pieces.count() / pieces_per_group))
    piece_lengths = pieces.select(
        "piece", "length", F.pmod(F.xxhash64("piece"), F.lit(n_groups)).alias("group")
    )

    def pack_group(group_key: tuple, lengths: pa.Table) -> pa.Table:
        sorted_pieces = lengths.sort_by(
            [("length", "descending"), ("piece", "ascending")]
        )
        sequence_indices, offsets = np.array(
            pack_best_fit(sorted_pieces["length"].to_pylist(), capacity), np.int64
        ).T
        sequence_ids = sequence_indices * n_groups + group_key[0].as_py()
        return pa.table(
            {
                "piece": sorted_pieces["piece"],
                "sequence_id": sequence_ids,
                "offset": offsets,
            }
        )

    assignments = piece_lengths.groupBy("group").applyInArrow(
        pack_group, "piece long, sequence_id long, offset long"
    )
    columns = (
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )
    return pieces.join(assignments, "piece").select(*columns)


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into one row per sequence, with `n_tokens`, piece `offsets` and `ids`.

    A sequence is padded to `capacity` unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "placed"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    padded_length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(capacity)
        .cast("int")
    )
    concatenated_ids = F.aggregate(
        "placed.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        concatenated_ids, 4 * padded_length, F.lit(pad_id.to_bytes(4, "little"))
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("placed.offset").alias("offsets"),
        padded_ids.alias("ids"),
    )


def pack_best_fit(lengths: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """Apply best-fit bin packing in input order and return a (sequence index, offset) pair per length."""
    open_sequences = _OpenSequences(capacity)
    n_sequences = 0
    assignments = []
    for length in lengths:
        if remaining := open_sequences.least_room(length):
            sequence = open_sequences.take(remaining)
        else:
            sequence = n_sequences
            remaining = capacity
            n_sequences = n_sequences + 1
        assignments.append((sequence, capacity - remaining))
        if remaining > length:
            open_sequences.put(sequence, remaining - length)
    return assignments


class _OpenSequences:
    """A segment tree with one leaf per remaining capacity. Each node stores the maximum available in its subtree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(capacity)]

    def least_room(self, length: int) -> int:
        """Return the smallest remaining capacity that fits `length`, or 0 if there is none."""
        if self._most[1] < length:
            return 0
        node = 1
        while node < self._leaves:
            node = 2 * node if self._most[2 * node] >= length else 2 * node + 1
        return node - self._leaves

    def put(self, sequence: int, remaining: int) -> None:
        self._with_room[remaining].append(sequence)
        self._refresh(remaining)

    def take(self, remaining: int) -> int:
        sequence = self._with_room[remaining].pop()
        self._refresh(remaining)
        return sequence

    def _refresh(self, remaining: int) -> None:
        node = self._leaves + remaining
        max_remaining = remaining if self._with_room[remaining] else 0
        while node and self._most[node] != max_remaining:
            self._most[node] = max_remaining
            node, max_remaining = node // 2, max(max_remaining, self._most[node ^ 1])


def _tokenize_and_split(
    tokenizer: Broadcast, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(tokenizer.value)
    for batch in split_batches_by_bytes(batches, "text", TEXT_BYTES_PER_BATCH):
        ids, offsets = encoder.encode(batch["text"], end_id)
        doc_tokens = np.diff(offsets)
        row_indices = np.repeat(np.arange(len(batch)), -(-doc_tokens // capacity))
        starts = (
            np.arange(len(row_indices)) - np.searchsorted(row_indices, row_indices)
        ) * capacity
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "start": starts,
                "length": np.minimum(doc_tokens[row_indices] - starts, capacity),
                "doc_tokens": doc_tokens[row_indices],
                "ids": build_binary_array(
                    ids, 4 * np.append(offsets[row_indices] + starts, len(ids))
                ),
            }
        )
