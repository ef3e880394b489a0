"""Batched SimHash fingerprinting of texts using word shingles."""

import numpy as np
import xxhash

from curbsight.llm.batches import lengths_to_offsets, concat_ranges
from curbsight.llm.words import WHITESPACE_TO_SPACE, SplitTexts, sliding_uint64

_SEED = 42
# The five primes from the XXH64 specification, and the minimum input length processed in stripes.
_P1, _P2, _P3, _P4, _P5 = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)
_STRIPE_BYTES = 32
_BYTE_LSB_MASK = np.uint64(0x0101010101010101)


def simhash_fingerprints(texts: list[bytes], shingle_words: int = 3) -> np.ndarray:
    """Return each text's SimHash as a signed long: the bits set in over half its shingle hashes.

    Texts are split on ASCII whitespace, with A to Z lowercased. Each sequence of ``shingle_words``
    consecutive words is joined by spaces and hashed with XXH64. A shorter text forms a single
    shingle, and a text with no words has a fingerprint of zero.
    """
    tokenized = SplitTexts.of(
        [text.lower().translate(WHITESPACE_TO_SPACE) for text in texts]
    )
    n_words = np.diff(tokenized.text_bounds)
    shingle_sizes = np.clip(n_words, 1, shingle_words)
    n_shingles = n_words - shingle_sizes + 1
    first_word = concat_ranges(tokenized.text_bounds[:-1], n_shingles)
    starts = tokenized.word_bounds[first_word] + 1
    ends = tokenized.word_bounds[first_word + np.repeat(shingle_sizes, n_shingles)]
    bit_counts = _bit_counts(
        xxh64(tokenized.data, starts, ends), lengths_to_offsets(n_shingles)
    )
    return np.packbits(2 * bit_counts > n_shingles[:, None], bitorder="little").view(
        "<i8"
    )


def xxh64(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the XXH64 hash of each byte range of ``data``.

    The library's call overhead is several times the cost of hashing a short shingle, so short
    ranges are grouped by length and hashed with vectorized operations.
    """
    hashes = np.empty(len(starts), np.uint64)
    uint64_windows = sliding_uint64(data)
    lengths = np.minimum(ends - starts, _STRIPE_BYTES).astype(np.uint8)
    for length in range(_STRIPE_BYTES):
        rows = np.flatnonzero(lengths == length)
        row_starts = starts[rows]
        state = np.full(len(rows), _P5 + np.uint64(_SEED + length))
        for offset in range(0, length - 7, 8):
            lane = _rotate_left(uint64_windows[row_starts + offset] * _P2, 31) * _P1
            state = _rotate_left(state ^ lane, 27) * _P1 + _P4
        if length & 4:
            lane = (uint64_windows[row_starts + (length & ~7)] & 0xFFFFFFFF) * _P1
            state = _rotate_left(state ^ lane, 23) * _P2 + _P3
        for offset in range(length & ~3, length):
            state = _rotate_left(state ^ data[row_starts + offset] * _P5, 11) * _P1
        state = (state ^ state >> 33) * _P2
        state = (state ^ state >> 29) * _P3
        hashes[rows] = state ^ state >> 32
    rows = np.flatnonzero(lengths == _STRIPE_BYTES)
    raw_bytes = data.tobytes()
    long_ranges = zip(starts[rows].tolist(), ends[rows].tolist())
    hashes[rows] = np.array(
        [xxhash.xxh64_intdigest(raw_bytes[a:b], _SEED) for a, b in long_ranges], "u8"
    )
    return hashes


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> (64 - bits)


def _bit_counts(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count how often each of the 64 bits is set in the hashes between consecutive offsets."""
    # Use each byte as a counter to count eight bits at once. This limits a chunk to 255 hashes.
    chunk_offsets = np.union1d(offsets, np.arange(0, len(hashes), 255))
    packed_counts = [
        np.add.reduceat(hashes >> bit & _BYTE_LSB_MASK, chunk_offsets[:-1])
        for bit in range(8)
    ]
    cumulative_counts = np.zeros((len(chunk_offsets), 64), np.int64)
    chunk_counts = np.stack(
        [counters.astype("<u8").view(np.uint8) for counters in packed_counts], axis=1
    )
    np.cumsum(
        chunk_counts.reshape(-1, 64), axis=0, dtype=np.int64, out=cumulative_counts[1:]
    )
    return np.diff(cumulative_counts[np.searchsorted(chunk_offsets, offsets)], axis=0)
