"""64-bit hashing of words and word shingles (n-grams)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from roamrank.llm.words import WordIndex, as_list

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values to decorrelate related inputs."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding window of ``width`` hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    window_hashes = np.full(num_windows, width, np.uint64)
    for offset in range(width):
        window_hashes = mix(window_hashes + hashes[offset : offset + num_windows])
    return window_hashes


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Faster than ``np.unique`` on short arrays."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct ``width``-word shingle hashes of each ASCII-lowercased text.

    A text shorter than ``width`` yields a single shingle of all its words. A text with no words
    yields an empty set.
    """
    words = WordIndex.of(pc.ascii_lower(texts))
    vocabulary = as_list(words.distinct.cast(pa.large_binary()))
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.codes
    ]
    window_hashes = hash_windows(word_hashes, width)
    shingle_sets, start = [], 0
    for num_words in words.counts.tolist():
        if num_words >= width:
            shingle_sets.append(
                sorted_unique(window_hashes[start : start + num_words - width + 1])
            )
        else:
            shingle_sets.append(
                hash_windows(word_hashes[start : start + num_words], max(num_words, 1))
            )
        start += num_words
    return shingle_sets
