"""Encode Arrow batches of text using the `tokenizers` library."""

from __future__ import annotations

import os
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from forkline.llm.batches import build_binary_array, flatten_binary_array

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TEXT_BYTES_PER_BATCH = 2 * 2**20
MAX_CACHED_WORDS = 500_000
MAX_CACHED_WORD_BYTES = 64


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer file to the executors. Defaults to `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return spark.sparkContext.broadcast(file.read_text(encoding="utf-8"))


class Encoder:
    """Batch encoder that produces exactly the same ids as the tokenizer, without adding special tokens.

    Byte-level BPE never merges across words, so texts are split at guaranteed pre-tokenizer boundaries
    and each distinct word is encoded once. Other tokenizer types encode each text in full.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._by_word = _encodes_words_independently(self._tokenizer)
        self._word_ends = _word_ends(self._tokenizer)
        self._symbols = _letter_symbols(self._tokenizer) if self._by_word else {}
        self._remembered: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts, appending `end_id` to each, and return the concatenated ids and per-text offsets."""
        data, offsets = flatten_binary_array(texts)
        is_boundary = (
            _find_word_boundaries(data, self._word_ends)
            if self._by_word
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = build_binary_array(data, boundaries).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = [
            cached or self._learn(word)
            for word, cached in zip(
                distinct_words, map(self._remembered.get, distinct_words)
            )
        ]
        id_bytes, word_offsets = flatten_binary_array(
            pa.array(encoded, pa.large_binary()).take(words.indices)
        )
        token_offsets = word_offsets[np.searchsorted(boundaries, offsets)] // 4
        ids = np.insert(id_bytes.view(np.uint32), token_offsets[1:], end_id)
        return ids.astype("<u4", copy=False), token_offsets + np.arange(
            len(token_offsets)
        )

    def _learn(self, word: bytes) -> bytes:
        ids = array("I", self._ids(word.decode(errors="replace"))).tobytes()
        if (
            len(word) <= MAX_CACHED_WORD_BYTES
            and len(self._remembered) < MAX_CACHED_WORDS
        ):
            self._remembered[word] = ids
        return ids

    def _ids(self, text: str) -> list[int]:
        # Fast path: alphabetic text needs no pre-tokenisation, so call the model directly at a third of the cost.
        if text.removeprefix(" ").isalpha() and ord(max(text)) in self._symbols:
            return [
                token.id
                for token in self._model.tokenize(text.translate(self._symbols))
            ]
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _encodes_words_independently(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    is_byte_level = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    has_boundary_sensitive_token = any(
        token.lstrip or token.rstrip or token.single_word or " " in token.content
        for token in added_tokens
    )
    has_alphabetic_token = any(token.content.isalpha() for token in added_tokens)
    return (
        is_byte_level
        and tokenizer.normalizer is None
        and not has_boundary_sensitive_token
        and not has_alphabetic_token
    )


def _word_ends(tokenizer: Tokenizer) -> bytes:
    """Build a byte lookup table of word delimiters: non-letter ASCII characters not used in any added token."""
    added_token_chars = "".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    return bytes(
        byte < 0x80 and not chr(byte).isalpha() and chr(byte) not in added_token_chars
        for byte in range(256)
    )


def _letter_symbols(tokenizer: Tokenizer) -> dict[int, str]:
    """Map the space character and letters of up to two UTF-8 bytes to the model's byte-level symbols."""
    characters = [" ", *filter(str.isalpha, map(chr, range(0x800)))]
    return {
        ord(character): tokenizer.pre_tokenizer.pre_tokenize_str(character)[0][0]
        for character in characters
    }


def _find_word_boundaries(data: np.ndarray, delimiter_table: bytes) -> np.ndarray:
    """Return a mask of guaranteed boundaries: spaces before known non-whitespace, and delimiters after ASCII letters."""
    left, right = data[:-1], data[1:]
    # In UTF-8, non-ASCII whitespace starts with byte C2, E1, E2 or E3.
    is_non_whitespace = (
        (right > ord(" ")) & (right != 0xC2) & ((right < 0xE1) | (right > 0xE3))
    )
    follows_letter = ((left | 0x20) >= ord("a")) & ((left | 0x20) <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (left == ord(" ")) & is_non_whitespace
    is_boundary[1:-1] |= follows_letter & np.frombuffer(
        right.tobytes().translate(delimiter_table), bool
    )
    return is_boundary
