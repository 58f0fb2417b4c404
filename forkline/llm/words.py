"""Word tokenization, normalization and span removal for UTF-8 text. Spans are zero-based and end-exclusive."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

import numpy as np

Span = tuple[int, int]

# Matches ASCII letters and digits, plus all non-ASCII characters.
_WORD_PATTERN = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(bytes([byte])) else ord(" ") for byte in range(256)
).lower()


def split_normalized_words(text: bytes) -> list[bytes]:
    """Split text into words, lowercasing ASCII letters only."""
    return text.translate(_NORMALIZATION_TABLE).split()


def find_normalized_word_spans(text: bytes) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Return the normalized text (non-word bytes become spaces) and each word's start and end byte offsets."""
    normalized = text.translate(_NORMALIZATION_TABLE)
    boundaries = np.flatnonzero(
        np.diff(
            np.frombuffer(normalized, np.uint8) != ord(" "), prepend=False, append=False
        )
    )
    return normalized, boundaries[::2], boundaries[1::2]


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in ascending order."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def remove_byte_spans(text: bytes, spans: Sequence[Span]) -> bytes:
    """Remove the given byte spans, which must already be merged."""
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )


def remove_word_spans(text: bytes, spans: Sequence[Span]) -> bytes:
    """Remove already merged word spans, keeping the surrounding delimiters so adjacent words stay separate."""
    if not spans:
        return text
    _, starts, ends = find_normalized_word_spans(text)
    return remove_byte_spans(
        text, [(starts[start], ends[end - 1]) for start, end in spans]
    )
