"""Convert texts to sets of word shingles, each represented by a 64-bit hash."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ledgermill.llm.workers import split_words

DIGEST_TYPE = pa.struct({"head": pa.int64(), "tail": pa.int64()})

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words))


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct hashes of ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words becomes a single shingle. A text with no words has no shingles.
    """
    distinct_words, word_indices, offsets = split_words(pc.ascii_lower(texts))
    word_hashes = hash_words(distinct_words)[word_indices]
    window_hashes = _hash_windows(word_hashes, width)
    sets = []
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        if end - start >= width:
            sorted_hashes = np.sort(window_hashes[start : end - width + 1])
            sets.append(sorted_hashes[find_run_starts(sorted_hashes)])
        else:
            sets.append(_hash_windows(word_hashes[start:end], max(end - start, 1)))
    return sets


def compute_set_digests(sets: list[np.ndarray]) -> pa.StructArray:
    """Return a 128-bit digest of each set."""
    halves = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, sets)), np.int64
    ).reshape(-1, 2)
    return pa.StructArray.from_arrays(list(halves.T.copy()), fields=list(DIGEST_TYPE))


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_start[1:])
    return is_start.nonzero()[0]


def _hash_windows(word_hashes: np.ndarray, width: int) -> np.ndarray:
    n_windows = max(len(word_hashes) - width + 1, 0)
    window_hashes = np.zeros(n_windows, np.uint64)
    for offset in range(width):
        window_hashes += word_hashes[offset : offset + n_windows]
        window_hashes *= _ODD_MULTIPLIER
        window_hashes ^= window_hashes >> np.uint64(32)
    return window_hashes.view(np.int64)
