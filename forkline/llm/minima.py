"""Compute sliding-window minimum hashes (minimizers) and find those that repeat across a corpus."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ALONE, FIRST_OF_SEVERAL, LATER = range(3)

# The multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


class MinimizerRuns(NamedTuple):
    """Runs of windows in sequence `owner` that start in `[first, stop)` and share the minimizer at `centre`."""

    owner: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    centre: np.ndarray


def mix_hashes(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Map unsigned 64-bit values through a pseudorandom bijection determined by `seed`."""
    mixed = values + np.uint64([seed + 1]) * _GOLDEN
    for shift, multiplier in ((30, _MIX_1), (27, _MIX_2)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed


def hash_ngrams(hashes: np.ndarray, n: int, stride: int = 1) -> np.ndarray:
    """Hash each n-gram of `hashes`, taking its `n` elements `stride` positions apart."""
    ngram_count = max(0, len(hashes) - (n - 1) * stride)
    ngram_hashes = hashes[:ngram_count].copy()
    for offset in range(stride, n * stride, stride):
        ngram_hashes *= _GOLDEN
        ngram_hashes += hashes[offset : offset + ngram_count]
    return ngram_hashes


def compute_priorities(hashes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Build sort keys from the upper 32 bits of each hash, breaking ties by leftmost position."""
    return (hashes & ~_LOW_32_BITS_MASK) | positions.view(np.uint64)


def find_minimizer_runs(
    hashes: np.ndarray, width: int, seq_starts: np.ndarray, seq_ends: np.ndarray
) -> MinimizerRuns:
    """Group consecutive windows by minimizer. Each sequence in `hashes` must be at least `width` long."""
    minima = compute_priorities(hashes, np.arange(len(hashes)))
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    start_limits = seq_ends - width + 1
    is_boundary = np.concatenate([[True], minima[1:] != minima[:-1], [True]])
    is_boundary[seq_starts] = is_boundary[start_limits] = True
    boundaries = np.flatnonzero(is_boundary)
    run_starts = boundaries[:-1]
    run_stops = boundaries[1:]
    sequence_ids = np.searchsorted(seq_starts, run_starts, "right") - 1
    in_bounds = run_starts < start_limits[sequence_ids]
    return MinimizerRuns(
        sequence_ids[in_bounds],
        run_starts[in_bounds],
        run_stops[in_bounds],
        (minima[run_starts[in_bounds]] & _LOW_32_BITS_MASK).view(np.int64),
    )


def classify_occurrences(signatures: np.ndarray) -> np.ndarray:
    """Label each signature in a batch as `ALONE`, `FIRST_OF_SEVERAL` or `LATER`."""
    _, first_indices, counts = np.unique(
        signatures, return_index=True, return_counts=True
    )
    labels = np.full(len(signatures), LATER, np.int8)
    labels[first_indices] = np.where(counts > 1, FIRST_OF_SEVERAL, ALONE)
    return labels


def filter_repeated_signatures(df: DataFrame) -> DataFrame:
    """Keep rows whose `signature` occurs more than once, using the per-batch occurrence label in `sighting`.

    Requires a single shuffle. Only one row per signature per batch goes to that signature's partition.
    Later occurrences are known duplicates and are salted, so a hot signature does not cause skew.
    """
    salt = F.when(F.col("sighting") == LATER, F.hash(*df.columns)).otherwise(0)
    signature_count = F.count("*").over(Window.partitionBy("signature", salt))
    is_repeated = (F.col("sighting") != ALONE) | (signature_count > 1)
    return (
        df.withColumn("repeated", is_repeated)
        .filter("repeated")
        .drop("repeated", "sighting")
    )
