"""Weighted MinHash signatures of word shingles using DartMinHash (Christiani, 2020).

For each shingle, hashing generates pseudorandom points ("darts") with unit density in a weight-rank
plane. A dart is a "hit" for a text if its weight is below the shingle's count in that text. Each
dart maps to one signature coordinate, which keeps the hit with the minimum rank. The probability
that two texts match in a coordinate equals their weighted Jaccard similarity. For k coordinates,
only about the first k log k hits need to be generated, regardless of text length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playlake.llm.words import (
    HASH_BASES,
    Words,
    expand_counts,
    splitmix64_finalize,
    span_hashes,
)

# Shingle keys pack the text index into the high bits and the hash into the low bits, so one sort groups a batch.
_HASH_BITS = 56
MAX_TEXTS = 2 ** (64 - _HASH_BITS)

# Poisson(1) CDF scaled to 64 bits. A cell has more than n darts if its hash is at least the threshold at index n.
_POISSON_CDF_THRESHOLDS = [
    int(2**64 * sum(1 / math.factorial(i) for i in range(n + 1)) / math.e)
    for n in range(15)
]


class Shingles(NamedTuple):
    """Distinct shingles and their counts for up to ``MAX_TEXTS`` texts, sorted by text index."""

    keys: np.ndarray
    counts: np.ndarray
    totals: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, ngram_size: int) -> Shingles:
        """Build shingles of ``ngram_size`` lowercased words. A shorter or empty text yields a single shingle."""
        words = Words(pc.utf8_lower(texts))
        totals = (words.counts - ngram_size + 1).clip(min=1)
        text_idx, offsets = expand_counts(totals)
        hashes = span_hashes(
            words.hashes(),
            words.bounds[text_idx] + offsets,
            words.counts.clip(max=ngram_size)[text_idx],
        )
        keys = text_idx.view(np.uint64) << _HASH_BITS | hashes >> 64 - _HASH_BITS
        return cls(*np.unique(keys, return_counts=True), totals)

    @property
    def texts(self) -> np.ndarray:
        return (self.keys >> _HASH_BITS).view(np.int64)

    @property
    def hashes(self) -> np.ndarray:
        return self.keys & 2**_HASH_BITS - 1

    def parities(self, num_buckets: int) -> np.ndarray:
        """Return, for each text and hash bucket, whether the bucket holds an odd number of the text's shingles."""
        bucket_idx = self.texts * num_buckets + self.hashes.view(np.int64) % num_buckets
        return (
            np.bincount(
                bucket_idx[self.counts & 1 == 1],
                minlength=len(self.totals) * num_buckets,
            ).reshape(-1, num_buckets)
            & 1
            == 1
        )


def weighted_jaccard(left: Shingles, right: Shingles) -> np.ndarray:
    """Compute the weighted Jaccard similarity of each aligned pair of texts: sum(min counts) / sum(max counts)."""
    right_idx = np.searchsorted(right.keys, left.keys).clip(max=len(right.keys) - 1)
    min_counts = np.minimum(left.counts, right.counts[right_idx]) * (
        right.keys[right_idx] == left.keys
    )
    intersection = np.bincount(left.texts, min_counts, len(left.totals))
    return intersection / (left.totals + right.totals - intersection)


def compute_signatures(shingles: Shingles, coordinates: int) -> np.ndarray:
    """Compute a signature of ``coordinates`` 64-bit values for each text.

    Darts are generated in consecutive, non-overlapping integer rank ranges until every coordinate has a hit.
    """
    min_ranks = np.full((len(shingles.totals), coordinates), np.inf)
    texts = shingles.texts
    hashes = shingles.hashes
    counts = shingles.counts
    num_darts = coordinates * max(math.log(coordinates) - 1, 1)
    reached = np.zeros_like(shingles.totals)
    while len(texts):
        ranks = np.ceil(num_darts / shingles.totals).astype(np.int64)
        for text_idx, coordinate_idx, hit_ranks in _hits(
            texts, hashes, counts, reached, ranks, coordinates
        ):
            np.minimum.at(
                min_ranks.ravel(), text_idx * coordinates + coordinate_idx, hit_ranks
            )
        is_incomplete = np.isinf(min_ranks).any(axis=1)[texts]
        texts = texts[is_incomplete]
        hashes = hashes[is_incomplete]
        counts = counts[is_incomplete]
        num_darts = 2 * coordinates
        reached = reached + ranks
    return splitmix64_finalize(min_ranks.view(np.uint64))


def _hits(
    texts: np.ndarray,
    hashes: np.ndarray,
    weights: np.ndarray,
    reached: np.ndarray,
    ranks: np.ndarray,
    coordinates: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (text index, coordinate, rank) for all darts below their shingle's weight.

    For each text, ``reached`` is the starting rank and ``ranks`` is the length of the rank range.

    The weight axis is split into regions of height 1, 2, 4 and so on, and each region is split along
    the rank axis into unit-area cells. Counts are at least 1, so no finer regions are needed and
    every dart in the lowest region is a hit.
    """
    for level in range(int(weights.max()).bit_length()):
        height = 2**level
        if level:
            in_region_idx = np.flatnonzero(weights >= height)
            texts = texts[in_region_idx]
            hashes = hashes[in_region_idx]
            weights = weights[in_region_idx]
        shingle_idx, cell_idx = expand_counts((ranks * height)[texts])
        cell_idx += (reached * height)[texts][shingle_idx]
        cell_hashes = splitmix64_finalize(
            splitmix64_finalize(hashes | level << _HASH_BITS)[shingle_idx]
            + cell_idx.view(np.uint64) * HASH_BASES[0]
        )
        for dart_number, threshold in enumerate(_POISSON_CDF_THRESHOLDS, 1):
            active_idx = np.flatnonzero(cell_hashes >= threshold)
            if not len(active_idx):
                break
            shingle_idx = shingle_idx[active_idx]
            cell_idx = cell_idx[active_idx]
            cell_hashes = cell_hashes[active_idx]
            # Bit layout, low to high: 32 for the rank offset in the cell, 16 for the weight offset, 16 for the coordinate.
            dart_hashes = splitmix64_finalize(
                cell_hashes + dart_number * HASH_BASES[1] % 2**64
            ).view(np.int64)
            is_hit = (
                (dart_hashes >> 32 & 0xFFFF) / 2**16
                < (weights[shingle_idx] + 1) / height - 1
                if level
                else slice(None)
            )
            scaled_ranks = cell_idx[is_hit] + (dart_hashes[is_hit] & 0xFFFFFFFF) / 2**32
            yield texts[shingle_idx[is_hit]], (
                dart_hashes[is_hit] >> 48 & 0xFFFF
            ) * coordinates >> 16, scaled_ranks / height
