"""Search the texts of a single task for a block of benchmark items."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from roamrank.llm.shingles import mix, hash_windows
from roamrank.llm.simhash import HammingIndex, compute_window_fingerprints
from roamrank.llm.terms import TermTokenizer, is_content_term

SHINGLE_TERMS = 3

LEAKS_ARROW_TYPE = pa.list_(
    pa.struct(
        [
            ("item_id", pa.int64()),
            ("similarity", pa.float64()),
            ("position", pa.int64()),
        ]
    )
)

# Window sizes grow by this factor, so a window covers more than 80% of its item.
_WINDOW_GROWTH_FACTOR = 1.25

# Number of windows fingerprinted at a time, chosen to keep the counters in the CPU cache.
_CHUNK_SIZE = 8_192


class LeakSearch:
    """Search texts for the items in an ``item_id, terms, shingles, weights`` table.

    Shingles that occur in a window but not in the item are assigned ``unmatched_weight``.
    """

    def __init__(
        self,
        items: pa.Table,
        unmatched_weight: float,
        radius: int,
        min_similarity: float,
    ) -> None:
        self._read_terms = TermTokenizer()
        self._stray_weight = unmatched_weight
        self._min_similarity = min_similarity
        self._items = []
        by_size = defaultdict(list)
        for item_idx, item in enumerate(items.to_pylist()):
            terms = np.array(item["terms"], np.int64).view(np.uint64)
            weights = dict(zip(item["shingles"], item["weights"]))
            self._items.append((item["item_id"], len(terms), weights))
            for size, hashes in _fingerprints(terms, [window_size(len(terms))]):
                by_size[size].append(
                    (hashes, np.full(len(hashes), item_idx), np.arange(len(hashes)))
                )
        self._indexes = {}
        for size, windows in by_size.items():
            hashes, item_indices, offsets = map(np.concatenate, zip(*windows))
            self._indexes[size] = HammingIndex(hashes, radius), item_indices, offsets

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the best-matching window for each item found in each text."""
        terms, counts = self._read_terms(texts)
        ends = np.cumsum(counts)
        best_matches = [{} for _ in counts]
        for row, item_idx, start in sorted(set(self._candidates(terms, ends))):
            item_id, length, weights = self._items[item_idx]
            best_similarity = best_matches[row].get(item_idx, (item_id, 0.0))[1]
            if best_similarity == 1:
                continue
            text_start = ends[row] - counts[row]
            window = terms[max(start, text_start) : min(start + length, ends[row])]
            similarity = self._similarity(window, weights)
            if similarity >= self._min_similarity and similarity > best_similarity:
                best_matches[row][item_idx] = (
                    item_id,
                    similarity,
                    max(start - text_start, 0),
                )
        return pa.array(
            [list(matches.values()) for matches in best_matches], LEAKS_ARROW_TYPE
        )

    def _candidates(
        self, terms: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, implied item start) for hits within the Hamming radius."""
        max_window_size = max(self._indexes, default=0)
        chunk_size = max(_CHUNK_SIZE, max_window_size)
        for chunk_start in range(0, len(terms), chunk_size):
            chunk = terms[chunk_start : chunk_start + chunk_size + max_window_size - 1]
            for size, hashes in _fingerprints(chunk, self._indexes):
                index, item_indices, offsets = self._indexes[size]
                probes, entries = index.search(hashes[:chunk_size])
                if len(probes):
                    starts = chunk_start + probes
                    rows = ends.searchsorted(starts, side="right")
                    hits = np.column_stack(
                        [rows, item_indices[entries], starts - offsets[entries]]
                    )
                    yield from map(tuple, hits[starts + size <= ends[rows]].tolist())

    def _similarity(self, window: np.ndarray, weights: dict[int, float]) -> float:
        """Compute the weighted Jaccard similarity between the shingles of a window and an item."""
        shingles = set(hash_term_shingles(window).tolist())
        shared_weight = math.fsum(
            weights[shingle] for shingle in shingles & weights.keys()
        )
        num_unmatched = len(shingles - weights.keys())
        return shared_weight / (
            math.fsum(weights.values()) + num_unmatched * self._stray_weight
        )


def hash_term_shingles(terms: np.ndarray) -> np.ndarray:
    """Return the signed hash of each three-term shingle."""
    return hash_windows(terms, SHINGLE_TERMS).view(np.int64)


def window_size(num_terms: int) -> int:
    """Return the search window size for an item. Items of similar length share a size."""
    size = SHINGLE_TERMS
    while (next_size := max(size + 1, int(size * _WINDOW_GROWTH_FACTOR))) <= num_terms:
        size = next_size
    return size


def _fingerprints(
    terms: np.ndarray, sizes: Iterable[int]
) -> Iterator[tuple[int, np.ndarray]]:
    return compute_window_fingerprints(mix(terms), is_content_term(terms), sizes)
