"""Detect and remove test set contamination in training text.

Every document is streamed word by word through a suffix automaton of the normalized test items, which
tracks the longest match ending at each word. A match counts if it is at least `min_words` long, or if
it covers an entire shorter item.

Items that fit into one size-limited block are broadcast, and the documents are never shuffled.
Larger item sets stay on the executors. A join on word n-gram hashes then routes each document to
its candidate blocks, whose automata are built inside the tasks. The number of scans does not depend
on the number of blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkline.llm.batches import (
    chunk_by_weight,
    flat_map_groups,
    flat_map_rows,
    make_row_udf,
)
from forkline.llm.corpus import (
    DOC_KEY,
    join_on_doc_key,
    with_doc_key,
    restore_input_columns,
    text_bytes,
    replace_text,
)
from forkline.llm.minima import hash_ngrams
from forkline.llm.suffix_automaton import ItemAutomaton
from forkline.llm.words import remove_word_spans, merge_spans, split_normalized_words
from forkline.operators.skew import lookup, salted_join
from forkline.sources.scratch import materialize

_SHARE_BYTES = 32 * 2**20
_HITS_SCHEMA = "doc long, version long, item_ids array<string>, hit_spans array<struct<start: int, end: int>>"
_FINDINGS_SCHEMA = """n_words long, n_hit long, item_ids array<string>,
    hit_spans array<struct<start: int, end: int>>, rest binary, rest_matches boolean"""


@dataclass(frozen=True)
class OverlapLimits:
    """Thresholds for the overlap between a document and the test items.

    `max_coverage` is the fraction of matched words above which a document is dropped instead of cleaned.
    `block_bytes` limits the item text per automaton, which uses about 100 times that much memory.
    """

    min_words: int = 10
    max_coverage: float = 0.5
    block_bytes: int = 2 * 2**20


def find_contamination(
    docs: DataFrame, items: DataFrame, limits: OverlapLimits = OverlapLimits()
) -> DataFrame:
    """Annotate each document with its matches in `items`, which has `item_id` and `text` columns.

    Adds `n_words`, `n_hit`, `hit_spans` (word offsets), `item_ids` (distinct, sorted as strings)
    and `clean_text` (the text with the spans removed). Null and empty texts have no words and never match.
    Items with a null ID are matched but omitted from `item_ids`. Each row is evaluated independently.
    """
    scanned_docs = _scan_for_contamination(
        with_doc_key(docs), *_prepare_items(items, limits), limits
    )
    return restore_input_columns(
        scanned_docs, docs, "n_words", "n_hit", "hit_spans", "item_ids", "clean_text"
    )


def decontaminate(
    docs: DataFrame, items: DataFrame, limits: OverlapLimits = OverlapLimits()
) -> DataFrame:
    """Remove matched spans from the documents, preserving the columns. Unmatched documents are unchanged.

    A document is dropped if it exceeds the coverage limit, or if the words around a removed span form a new match.
    """
    item_texts, n_blocks = _prepare_items(items, limits)
    is_cleanable = (F.col("n_hit") <= limits.max_coverage * F.col("n_words")) & ~F.col(
        "rest_matches"
    )
    cleaned_docs = (
        _scan_for_contamination(with_doc_key(docs), item_texts, n_blocks, limits)
        .filter(is_cleanable)
        .drop("clean_text")
    )
    if n_blocks > 1:
        cleaned_docs = materialize(cleaned_docs)
        remaining_texts = cleaned_docs.dropna(subset="rest").select(
            *DOC_KEY, F.col("rest").alias("text")
        )
        cleaned_docs = join_on_doc_key(
            cleaned_docs,
            _match_routed_blocks(remaining_texts, item_texts, n_blocks, limits),
            "anti",
        )
    return replace_text(cleaned_docs, docs, F.col("rest").cast("string"))


def _prepare_items(items: DataFrame, limits: OverlapLimits) -> tuple[DataFrame, int]:
    """Return the items with non-empty text and the number of blocks needed to hold them."""
    item_texts = items.select(
        F.col("item_id").cast("string"), text_bytes().alias("text")
    ).filter(F.length("text") > 0)
    total_bytes = item_texts.agg(F.sum(F.length("text"))).first()[0] or 0
    return item_texts, math.ceil(total_bytes / limits.block_bytes)


def _scan_for_contamination(
    docs: DataFrame, items: DataFrame, n_blocks: int, limits: OverlapLimits
) -> DataFrame:
    block, udf_args = [], [text_bytes()]
    if n_blocks > 1:
        docs = join_on_doc_key(
            docs,
            _match_routed_blocks(
                docs.select(*DOC_KEY, text_bytes().alias("text")),
                items,
                n_blocks,
                limits,
            ),
        )
        udf_args.append(F.col("routed_hits"))
    else:
        block = list(map(tuple, items.collect()))
    broadcast_block = docs.sparkSession.sparkContext.broadcast(block)
    match_udf = make_row_udf(
        partial(_build_matcher, broadcast_block, limits.min_words), _FINDINGS_SCHEMA
    )
    scanned_docs = (
        docs.withColumn("found", match_udf(*udf_args))
        .select("*", "found.*")
        .drop("found")
    )
    return scanned_docs.withColumn(
        "clean_text", F.coalesce(F.col("rest").cast("string"), "text")
    )


def _match_routed_blocks(
    texts: DataFrame, items: DataFrame, n_blocks: int, limits: OverlapLimits
) -> DataFrame:
    """Match each text against the blocks it shares an n-gram with. Hot blocks are salted to reduce skew."""
    blocks = materialize(
        items.distinct().withColumn(
            "block", F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
        )
    )
    routes = _route_texts_to_blocks(texts, blocks, limits.min_words)
    salt_counts = materialize(
        routes.groupBy("block").agg(
            F.ceil(F.sum("size") / _SHARE_BYTES).alias("n_salts")
        )
    )
    salted_routes = lookup(routes, salt_counts, "block").withColumn(
        "salt", F.pmod(F.xxhash64(*DOC_KEY), F.col("n_salts"))
    )
    targets = salted_routes.groupBy(*DOC_KEY).agg(
        F.collect_list(F.struct("block", "salt")).alias("targets")
    )
    routed_texts = (
        texts.join(targets, list(DOC_KEY))
        .dropDuplicates(list(DOC_KEY))
        .select(F.inline("targets"), *DOC_KEY, "text")
    )
    replicated_items = lookup(blocks, salt_counts, "block").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.col("n_salts") - 1))
    )
    texts_and_items = routed_texts.unionByName(
        replicated_items.drop("n_salts"), allowMissingColumns=True
    )
    hits = flat_map_groups(
        texts_and_items,
        ["block", "salt"],
        [],
        partial(_match_block_group, limits),
        _HITS_SCHEMA,
    )
    return materialize(
        hits.groupBy(*DOC_KEY).agg(
            F.collect_set(F.struct("item_ids", "hit_spans")).alias("routed_hits")
        )
    )


def _route_texts_to_blocks(
    texts: DataFrame, blocks: DataFrame, min_words: int
) -> DataFrame:
    """Join texts to candidate blocks on hashes of n-grams and entire short items. Hash collisions only cost time."""
    schema = "block long, width int, hash long"
    item_hashes = materialize(
        flat_map_rows(blocks, partial(_hash_item_windows, min_words), schema).distinct()
    )
    widths = item_hashes.agg(F.collect_set("width")).first()[0]
    hash_udf = make_row_udf(lambda: partial(_hash_text_windows, widths), "array<long>")
    text_hashes = texts.select(
        *DOC_KEY, F.length("text").alias("size"), hash_udf("text").alias("hashes")
    )
    text_hashes = text_hashes.select(
        *DOC_KEY, "size", F.explode("hashes").alias("hash")
    )
    matched_hashes = lookup(
        text_hashes, item_hashes.select("hash").distinct(), "hash", "semi"
    )
    candidate_pairs = salted_join(
        materialize(matched_hashes), item_hashes.drop("width"), ["hash"]
    )
    return materialize(candidate_pairs.select(*DOC_KEY, "size", "block").distinct())


def _hash_words(text: bytes) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, split_normalized_words(text)), np.uint64
    )


def _hash_item_windows(
    min_words: int, _: str | None, text: bytes, block: int
) -> Iterator[tuple]:
    word_hashes = _hash_words(text)
    if width := min(len(word_hashes), min_words):
        yield from (
            (block, width, ngram_hash)
            for ngram_hash in hash_ngrams(word_hashes, width).view(np.int64).tolist()
        )


def _hash_text_windows(widths: list[int], text: bytes) -> np.ndarray:
    word_hashes = _hash_words(text)
    return np.unique(
        np.concatenate(
            [word_hashes[:0], *(hash_ngrams(word_hashes, width) for width in widths)]
        )
    ).view(np.int64)


def _match_block_group(limits: OverlapLimits, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Match texts against one block's items. Hash partitioning is uneven, so a block may need several automata."""
    items, texts = [], []
    for doc, version, text, item_id in rows:
        if doc is None:
            items.append((item_id, text))
        else:
            texts.append((doc, version, text))
    for chunk in chunk_by_weight(items, lambda item: len(item[1]), limits.block_bytes):
        automaton = ItemAutomaton(
            ((item_id, split_normalized_words(text)) for item_id, text in chunk),
            limits.min_words,
        )
        for doc, version, text in texts:
            spans, item_ids = automaton.matches(split_normalized_words(text))
            if spans:
                yield doc, version, sorted(item_ids - {None}), merge_spans(spans)
        del automaton


def _build_matcher(block: Broadcast, min_words: int) -> Callable[..., tuple]:
    automaton = ItemAutomaton(
        (
            (item_id, split_normalized_words(bytes(text)))
            for item_id, text in block.value
        ),
        min_words,
    )

    def match_text(text: bytes | None, routed_hits: list[dict] | None = None) -> tuple:
        words = split_normalized_words(text or b"")
        spans, item_ids = automaton.matches(words)
        for hit in routed_hits or ():
            spans += [(span["start"], span["end"]) for span in hit["hit_spans"]]
            item_ids.update(hit["item_ids"])
        spans = merge_spans(spans)
        n_hit = sum(end - start for start, end in spans)
        remaining_text = remove_word_spans(text, spans) if spans else None
        new_spans, _ = automaton.matches(split_normalized_words(remaining_text or b""))
        return (
            len(words),
            n_hit,
            sorted(item_ids - {None}),
            spans,
            remaining_text,
            bool(new_spans),
        )

    return match_text
