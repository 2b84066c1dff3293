"""Executor-side helpers for shingle sets and one-permutation MinHash signatures.

Each shingle is hashed once. The hash range is split into bins, and each bin keeps its minimum
value. An empty bin copies the first non-empty bin in its own pseudo-random probe sequence, which
is the same for all texts (Shrivastava, "Optimal densification for fast and accurate minwise
hashing", ICML 2017). The probability that two sets collide in a bin equals their Jaccard
similarity.
"""

from __future__ import annotations

from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from logcellar.llm.arrays import (
    hash_combine,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    split_words,
)

_EMPTY_BIN = np.iinfo(np.uint64).max
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class ShingleSets(NamedTuple):
    """The sorted, distinct shingle hashes of each text, concatenated, and the size of each set."""

    hashes: np.ndarray
    sizes: np.ndarray

    def digests(self) -> list[bytes]:
        bounds = pairwise(lengths_to_offsets(self.sizes).tolist())
        return [xxhash.xxh3_128_digest(self.hashes[start:end]) for start, end in bounds]


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Build each text's set of `width`-word shingle hashes, lowercasing ASCII letters only.

    A non-blank text with fewer than `width` words forms a single shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    word_offsets = lengths_to_offsets(words.lengths + width)
    padded_hashes = np.zeros(word_offsets[-1] + width, np.uint64)
    padded_hashes[concat_ranges(word_offsets[:-1], words.lengths)] = words.hashes()[
        words.codes
    ]
    window_hashes = np.zeros(word_offsets[-1], np.uint64)
    for i in range(width):
        window_hashes = (
            window_hashes * _ODD_MULTIPLIER + padded_hashes[i : i + len(window_hashes)]
        )

    n_shingles = np.maximum(words.lengths - width + 1, words.lengths > 0)
    hashes = splitmix64(window_hashes[concat_ranges(word_offsets[:-1], n_shingles)])
    shingle_offsets = lengths_to_offsets(n_shingles)
    for start, end in pairwise(shingle_offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = hashes[1:] != hashes[:-1]
    is_first[shingle_offsets[:-1][n_shingles > 0]] = True
    return ShingleSets(
        hashes[is_first], np.diff(lengths_to_offsets(is_first)[shingle_offsets])
    )


def compute_signatures(sets: ShingleSets, n_bins: int) -> np.ndarray:
    """Return one signature of `n_bins` values per set. Signatures of empty sets are meaningless."""
    min_hashes = np.full(len(sets.sizes) * n_bins, _EMPTY_BIN)
    row_offsets = np.repeat(np.arange(len(sets.sizes)) * n_bins, sets.sizes)
    np.minimum.at(
        min_hashes, row_offsets + _bin_index(sets.hashes, n_bins), sets.hashes
    )

    densified = min_hashes.copy()
    empty_indices = np.flatnonzero(
        (min_hashes == _EMPTY_BIN) & np.repeat(sets.sizes > 0, n_bins)
    )
    bins = empty_indices % n_bins
    for seed_offset in count(step=n_bins):
        if not len(empty_indices):
            return densified.reshape(-1, n_bins)
        source_bins = _bin_index(splitmix64(seed_offset + np.arange(n_bins)), n_bins)
        densified[empty_indices] = min_hashes[empty_indices - bins + source_bins[bins]]
        still_empty = densified[empty_indices] == _EMPTY_BIN
        empty_indices = empty_indices[still_empty]
        bins = bins[still_empty]


def _bin_index(hashes: np.ndarray, n_bins: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)).astype(np.int64) * n_bins) >> 32


def band_buckets(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each signature band, together with its band index, to a 64-bit LSH bucket."""
    bands = signatures.reshape(len(signatures), n_bands, -1)
    return hash_combine(np.arange(n_bands), *np.moveaxis(bands, 2, 0)).view(np.int64)
