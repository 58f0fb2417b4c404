"""Vectorized 64-bit XXH3 hashing of the normalized words in a batch of texts.

The overhead of one library call per word far exceeds the cost of the hash. For inputs up to 16 bytes,
XXH3 is only a few multiplications, which NumPy vectorizes. Longer words fall back to `xxhash`.
"""

from __future__ import annotations

import numpy as np
import xxhash

from forkline.llm.words import find_normalized_word_spans


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes (see `split_normalized_words`) and the offsets that delimit each text."""
    normalized, starts, ends = find_normalized_word_spans(b" ".join(texts))
    uint64_windows = np.ndarray(
        len(normalized) + 1, "<u8", normalized + bytes(8), strides=1
    )
    lengths = ends - starts
    hashes = np.empty(len(starts), np.uint64)
    for min_length, max_length, tail_size, hash_func in (
        (1, 3, 1, _hash_1_to_3_bytes),
        (4, 8, 4, _hash_4_to_8_bytes),
        (9, 16, 8, _hash_9_to_16_bytes),
    ):
        indices = np.flatnonzero((lengths >= min_length) & (lengths <= max_length))
        hashes[indices] = hash_func(
            uint64_windows[starts[indices]],
            uint64_windows[ends[indices] - tail_size],
            lengths[indices].view(np.uint64),
        )
    indices = np.flatnonzero(lengths > 16)
    long_words = (
        normalized[start:end]
        for start, end in zip(starts[indices].tolist(), ends[indices].tolist())
    )
    hashes[indices] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, long_words), np.uint64, len(indices)
    )
    return hashes, np.searchsorted(
        starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
    )


def _hash_1_to_3_bytes(
    head: np.ndarray, tail: np.ndarray, length: np.ndarray
) -> np.ndarray:
    middle = head >> (length >> 1 << 3)
    mixed = (
        (middle & 0xFF) << 24 | (head & 0xFF) << 16 | length << 8 | tail & 0xFF
    ) ^ 0x87275A9B
    mixed = (mixed ^ mixed >> 33) * 0xC2B2AE3D27D4EB4F
    mixed = (mixed ^ mixed >> 29) * 0x165667B19E3779F9
    return mixed ^ mixed >> 32


def _hash_4_to_8_bytes(
    head: np.ndarray, tail: np.ndarray, length: np.ndarray
) -> np.ndarray:
    mixed = (head << 32 | tail & 0xFFFFFFFF) ^ 0xC73AB174C5ECD5A2
    mixed = (
        mixed ^ (mixed << 49 | mixed >> 15) ^ (mixed << 24 | mixed >> 40)
    ) * 0x9FB21C651E98DF25
    mixed = (mixed ^ ((mixed >> 35) + length)) * 0x9FB21C651E98DF25
    return mixed ^ mixed >> 28


def _hash_9_to_16_bytes(
    head: np.ndarray, tail: np.ndarray, length: np.ndarray
) -> np.ndarray:
    head = head ^ 0x6782737BEA4239B9
    tail = tail ^ 0xAF56BC3B0996523A
    mixed = (
        length + head.byteswap() + tail + (head * tail ^ _multiply_high_64(head, tail))
    )
    mixed = (mixed ^ mixed >> 37) * 0x165667919E3779F9
    return mixed ^ mixed >> 32


def _multiply_high_64(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the upper 64 bits of each 128-bit product."""
    a_low = a & 0xFFFFFFFF
    a_high = a >> 32
    b_low = b & 0xFFFFFFFF
    b_high = b >> 32
    cross_term = a_high * b_low + (a_low * b_low >> 32)
    return (
        a_high * b_high
        + (cross_term >> 32)
        + ((a_low * b_high + (cross_term & 0xFFFFFFFF)) >> 32)
    )
