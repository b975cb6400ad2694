"""Shingle (word n-gram) sets stored as sorted 64-bit hashes, with their signatures and overlaps.

Hashing defines a global order over all n-grams in a corpus. A fragment is a range of that order, so it selects a
contiguous segment of every set. The overlap of two sets is the sum of their per-segment overlaps.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from starlex.kernels.arrays import Sequences
from starlex.llm.batches import splitmix64, run_start_mask, split_words, to_list

# Similar sets share at least this many signatures. A single match is too easily caused by a common phrase.
MIN_SHARED_SIGNATURES = 4
_FRAGMENT_COLUMNS = 2048
# Number of shingles hashed per batch, small enough to keep the arrays in the CPU cache.
_HASH_BATCH_SIZE = 1 << 13


def _hash_windows(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` word hashes."""
    shingles = word_hashes
    for step in range(1, width):
        shingles = splitmix64(shingles[:-1]) + word_hashes[step:]
    return shingles


def shingle_sets(texts: pa.Array, width: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each text's distinct ``width``-word shingles and its word count. Only ASCII letters are lowercased.

    A text with fewer than ``width`` words gives a single shingle of all its words. A text with no words gives none.
    """
    words, indexes, offsets = split_words(pc.ascii_lower(texts))
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_list(words.cast(pa.binary()))),
        np.uint64,
        len(words),
    )
    window_hashes = np.empty(len(indexes), np.uint64)
    for start in range(0, len(indexes), _HASH_BATCH_SIZE):
        batch_hashes = _hash_windows(
            word_hashes[indexes[start : start + _HASH_BATCH_SIZE + width - 1]], width
        )
        window_hashes[start : start + len(batch_hashes)] = batch_hashes
    sets = []
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if end - start < width:
            sets.append(_hash_windows(word_hashes[indexes[start:end]], end - start))
        else:
            shingles = np.sort(window_hashes[start : end - width + 1])
            sets.append(shingles[run_start_mask(shingles)])
    return sets, np.diff(offsets)


def segment_sizes(shingles: np.ndarray, bits: int) -> np.ndarray:
    """Count a set's shingles in each of ``2 ** bits`` equal-width fragments."""
    return np.bincount((shingles >> (64 - bits)).astype(np.int64), minlength=1 << bits)


def compute_signatures(shingles: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Hash whole segments into signatures, such that similar sets share at least ``MIN_SHARED_SIGNATURES``.

    The size of the smaller set bounds how many shingles two similar sets can differ in. By the pigeonhole principle,
    using more fragments than that bound leaves the surplus segments identical. A set is partitioned at every
    granularity that a smaller similar set could need, and hashing its largest segments is enough to cover the shared
    ones.
    """

    def required_segments(size: int) -> int:
        return (
            size * (threshold.denominator - threshold.numerator) // threshold.numerator
            + MIN_SHARED_SIGNATURES
        )

    if not len(shingles):
        return shingles
    n_segments = required_segments(len(shingles))
    prefix_sums = np.cumulative_sum(shingles, include_initial=True)
    signatures = []
    for bits in range(
        (required_segments(math.ceil(threshold * len(shingles))) - 1).bit_length(),
        (n_segments - 1).bit_length() + 1,
    ):
        sizes = segment_sizes(shingles, bits)
        largest = np.argsort(-sizes, kind="stable")[:n_segments]
        ends = np.cumsum(sizes)[largest]
        fragment_ids = (largest + (1 << bits)).astype(np.uint64)
        signatures.append(
            prefix_sums[ends] - prefix_sums[ends - sizes[largest]] + fragment_ids
        )
    return np.concatenate(signatures)


def pairwise_overlaps(left: Sequences, right: Sequences) -> np.ndarray:
    """Return the intersection size of each left set with each right set, summed over fragments of common shingles."""
    common = np.intersect1d(left.values, right.values)
    sides = []
    for sets in (left, right):
        order = np.argsort(sets.values)
        order = order[np.isin(sets.values[order], common)]
        sides.append(
            (
                len(sets.lengths),
                sets.owners[order],
                np.searchsorted(common, sets.values[order]),
            )
        )

    overlaps = np.zeros((len(left.lengths), len(right.lengths)), np.int64)
    for start in range(0, len(common), _FRAGMENT_COLUMNS):
        indicators = []
        for n_sets, rows, columns in sides:
            in_fragment = slice(
                *np.searchsorted(columns, [start, start + _FRAGMENT_COLUMNS])
            )
            indicators.append(
                np.zeros(
                    (n_sets, min(_FRAGMENT_COLUMNS, len(common) - start)), np.float32
                )
            )
            indicators[-1][rows[in_fragment], columns[in_fragment] - start] = 1
        overlaps += (indicators[0] @ indicators[1].T).astype(np.int64)
    return overlaps
