"""Simple-8b word-aligned encoding of token ids (Anh and Moffat, 2010).

Each 64-bit word has a 4-bit selector that specifies how many equal-width values are packed into the other
60 bits. Each block of `BLOCK_SIZE` values starts on a new word, whose offset is stored. This allows packing
to be vectorised across blocks, and any range to be decoded without reading the preceding blocks.

A rare large id would increase the bit width of its entire word. Ids at or above `ESCAPE` are therefore
stored as `ESCAPE`, and the excess (`id - ESCAPE`) is written to a second Simple-8b stream.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Values per word and bits per value, indexed by selector.
VALUES_PER_SELECTOR = np.array(
    [240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1]
)
BIT_WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

PAYLOAD_BITS = 60
BLOCK_SIZE = 1024
ESCAPE = 2**15 - 1


class EncodedIds(NamedTuple):
    """Encoded token ids. Each offset array has one entry per block plus a final end offset."""

    words: np.ndarray
    word_offsets: np.ndarray
    escapes_before: np.ndarray
    escape_words: np.ndarray
    escape_word_offsets: np.ndarray


def encode(ids: np.ndarray) -> EncodedIds:
    """Encode unsigned 32-bit ids."""
    escape_indices = np.flatnonzero(ids >= ESCAPE)
    escapes_before = np.searchsorted(
        escape_indices, np.arange(0, len(ids) + BLOCK_SIZE, BLOCK_SIZE)
    )
    return EncodedIds(
        *_pack(np.minimum(ids, ESCAPE)),
        escapes_before,
        *_pack(ids[escape_indices] - ESCAPE),
    )


def decode(encoded: EncodedIds, start: int, stop: int) -> np.ndarray:
    """Decode the ids at positions `[start, stop)`, reading only the blocks that contain them."""
    block = start // BLOCK_SIZE
    ids = _unpack(encoded.words, encoded.word_offsets, block * BLOCK_SIZE, stop)
    escape_indices = np.flatnonzero(ids == ESCAPE)
    escape_start = int(encoded.escapes_before[block])
    ids[escape_indices] += _unpack(
        encoded.escape_words,
        encoded.escape_word_offsets,
        escape_start,
        escape_start + len(escape_indices),
    )
    return ids[start - block * BLOCK_SIZE :]


def _pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    selectors = _densest_selectors(values)
    word_starts = _find_word_starts(selectors)
    word_selectors = selectors[word_starts]
    words = word_selectors.astype(np.int64) << PAYLOAD_BITS
    for selector in np.unique(word_selectors[BIT_WIDTHS[word_selectors] > 0]):
        word_indices = np.flatnonzero(word_selectors == selector)
        starts, slots = word_starts[word_indices], range(VALUES_PER_SELECTOR[selector])
        words[word_indices] |= sum(
            values[starts + slot].astype(np.int64) << (slot * BIT_WIDTHS[selector])
            for slot in slots
        )
    return words, np.searchsorted(
        word_starts, np.arange(0, len(values) + BLOCK_SIZE, BLOCK_SIZE)
    )


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return, for each start position, the selector that packs the most values without crossing a block boundary."""
    size, sentinel_width = len(values), 255
    max_widths = np.concatenate(
        [
            np.frexp(values)[1].astype(np.uint8),
            np.full(VALUES_PER_SELECTOR[0], sentinel_width, np.uint8),
        ]
    )
    remaining_in_block = np.resize(np.arange(BLOCK_SIZE, 0, -1, dtype=np.int16), size)
    selectors = np.full(size, len(VALUES_PER_SELECTOR), np.uint8)
    window_size = 1
    for count, width in zip(
        VALUES_PER_SELECTOR[::-1].tolist(), BIT_WIDTHS[::-1].tolist()
    ):
        step, window_size = count - window_size, count
        max_widths = np.maximum(max_widths[: len(max_widths) - step], max_widths[step:])
        # If a selector fits, so do all higher ones, so decrementing once per fit yields the lowest valid selector.
        selectors -= (max_widths[:size] <= width) & (remaining_in_block >= count)
    return selectors


def _find_word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return the index of each word's first value, scanning all blocks at once."""
    is_start = np.zeros(len(selectors), bool)
    cursors = np.arange(0, len(selectors), BLOCK_SIZE)
    while len(cursors):
        is_start[cursors] = True
        cursors = cursors + VALUES_PER_SELECTOR[selectors[cursors]]
        cursors = cursors[(cursors % BLOCK_SIZE > 0) & (cursors < len(selectors))]
    return np.flatnonzero(is_start)


def _unpack(
    words: np.ndarray, offsets: np.ndarray, start: int, stop: int
) -> np.ndarray:
    block = start // BLOCK_SIZE
    words = words[offsets[block] : offsets[-(-stop // BLOCK_SIZE)]]
    selectors = (words >> PAYLOAD_BITS) & 0xF
    counts = VALUES_PER_SELECTOR[selectors]
    word_starts = np.cumsum(counts) - counts
    values = np.zeros(counts.sum(), "<u4")
    for selector in np.unique(selectors[BIT_WIDTHS[selectors] > 0]):
        has_selector = selectors == selector
        width = BIT_WIDTHS[selector]
        starts = word_starts[has_selector]
        packed = words[has_selector]
        for slot in range(VALUES_PER_SELECTOR[selector]):
            values[starts + slot] = (packed >> (slot * width)) & ((1 << width) - 1)
    return values[start - block * BLOCK_SIZE : stop - block * BLOCK_SIZE]
