"""Content-defined chunking of UTF-8 texts with a gear rolling hash.

The hash is updated per byte as `hash = (hash << 1) + GEAR_TABLE[byte]`, so its 16 bits depend only
on the last 16 bytes. Chunk boundaries are local minima of the hash within a radius. They do not
depend on earlier boundaries, so an insertion only moves nearby ones, and chunk sizes vary less than
with a bitmask test. Word boundaries are preferred, and multi-byte characters are never split.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import xxhash

from logcellar.llm.arrays import lengths_to_offsets, splitmix64

GEAR_TABLE = splitmix64(np.arange(256)).astype(np.uint16)
HASH_BITS = 16

MAX_CHUNK_IN_RADII = 8
"""Force a split at this size when the hash has no local minimum, e.g. in a run of one letter."""

_MID_WORD_PENALTY = np.uint16(0x8000)
_INVALID_CUT_RANK = np.uint16(0xFFFF)


class Chunks(NamedTuple):
    """Per-chunk text index, byte range within that text, and digest as two 64-bit halves."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    digest: np.ndarray


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Return the rolling hash after every byte, doubling the window size on each pass."""
    hashes = GEAR_TABLE[data]
    window_size = 1
    while window_size < HASH_BITS:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


def chunk_texts(texts: list[bytes], radius: int) -> Chunks:
    """Split texts into chunks of about `2 * radius` bytes. Empty texts produce no chunks."""
    # Continuation bytes are never boundaries, so this padding isolates adjacent texts.
    padding = b"\x80" * (radius + HASH_BITS)
    joined = padding.join([b"", *texts, b""])
    data = np.frombuffer(joined, np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    text_ends = lengths_to_offsets(sizes + len(padding))[1:]
    text_starts = text_ends - sizes

    is_chunk_start = _find_local_minima(_cut_ranks(data), radius)
    is_chunk_start[text_starts[sizes > 0]] = True
    starts, ends, _ = _chunk_bounds(is_chunk_start, text_ends)
    _split_oversized_chunks(
        is_chunk_start, data, starts, ends, MAX_CHUNK_IN_RADII * radius
    )
    starts, ends, text_idx = _chunk_bounds(is_chunk_start, text_ends)

    contents = map(joined.__getitem__, map(slice, starts.tolist(), ends.tolist()))
    digests = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, contents)), "<i8"
    ).reshape(-1, 2)
    return Chunks(
        text_idx, starts - text_starts[text_idx], ends - text_starts[text_idx], digests
    )


def _is_utf8_continuation(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) == 0x80


def _cut_ranks(data: np.ndarray) -> np.ndarray:
    """Rank the position before each byte as a candidate boundary; lower is better."""
    ranks = np.full(len(data), _INVALID_CUT_RANK)
    ranks[1:] = (gear_hashes(data[:-1]) >> 1) | (
        (data[:-1] > ord(" ")) * _MID_WORD_PENALTY
    )
    ranks |= _is_utf8_continuation(data) * _INVALID_CUT_RANK
    return ranks


def _find_local_minima(ranks: np.ndarray, radius: int) -> np.ndarray:
    """Return a mask of the local minima within `radius` positions. Ties go to the leftmost."""
    window_min, window_size = ranks, 1
    while window_size < radius:
        step = min(window_size, radius - window_size)
        window_min = np.minimum(window_min[:-step], window_min[step:])
        window_size += step
    inner = ranks[radius:-radius]
    return np.pad(
        (inner < window_min[: -radius - 1]) & (inner <= window_min[radius + 1 :]),
        radius,
    )


def _chunk_bounds(
    is_chunk_start: np.ndarray, text_ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    starts = np.flatnonzero(is_chunk_start)
    text_idx = np.searchsorted(text_ends, starts, side="right")
    next_starts = np.append(starts, len(is_chunk_start))[1:]
    return starts, np.minimum(next_starts, text_ends[text_idx]), text_idx


def _split_oversized_chunks(
    is_chunk_start: np.ndarray,
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    max_size: int,
) -> None:
    is_oversized = ends - starts > max_size
    for start, end in zip(starts[is_oversized], ends[is_oversized]):
        boundaries = np.arange(start + max_size, end, max_size)
        while (is_mid_char := _is_utf8_continuation(data[boundaries])).any():
            boundaries -= is_mid_char
        is_chunk_start[boundaries] = True
