from __future__ import annotations

import hashlib
import os
import re
import string
from functools import cache

import numpy as np
import xxhash
from tokenizers import Tokenizer

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(items, window_size: int) -> list[tuple]:
    return [
        tuple(items[start : start + window_size])
        for start in range(len(items) - window_size + 1)
    ]


def document_order(row: tuple) -> tuple:
    """Return a sort key that orders by id with nulls last, then by the signed hash of the text."""
    doc_id, text = row
    return (
        doc_id is None,
        doc_id,
        int.from_bytes(xxhash.xxh64_digest((text or "").encode(), 42), signed=True),
    )


@cache
def tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def token_bytes(text: str | None, eos_token_id: int) -> bytes:
    return np.array(
        [*tokenizer().encode(text or "", add_special_tokens=False).ids, eos_token_id],
        "<u4",
    ).tobytes()
