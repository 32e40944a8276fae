"""Sliding-window SimHash fingerprints and an index for Hamming radius search."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from roamrank.functions import batches

# A content term adds this many votes for a set bit and none for an unset bit. Other terms add two
# or one, a third of the weight. A fingerprint bit is set if it gets over half the possible votes.
_VOTES = 3

_NUM_BLOCKS = 4
_BLOCK_VALUES = 1 << 16


def compute_window_fingerprints(
    hashes: np.ndarray, is_content: np.ndarray, window_sizes: Iterable[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each window size that fits the input, with the 64-bit fingerprints of its windows.

    Prefix sums of the per-bit votes are computed once, so a window's total is a difference of two
    sums. Several counters are packed into one machine word. They overflow into each other in the
    prefix sums, but the overflow cancels out in any difference that fits in a counter.
    """
    window_sizes = [size for size in window_sizes if size <= len(hashes)]
    if not window_sizes:
        return
    counter_dtype = np.min_scalar_type(_VOTES * max(window_sizes))
    bits = np.unpackbits(hashes.view(np.uint8)).astype(counter_dtype, copy=False)
    votes = bits.view(np.uint64).reshape(len(hashes), -1)
    packed_ones = np.ones(8 // counter_dtype.itemsize, counter_dtype).view(np.uint64)
    prefix_sums = np.zeros((len(hashes) + 1, votes.shape[1]), np.uint64)
    np.cumsum(
        np.where(is_content[:, None], votes * _VOTES, votes + packed_ones),
        axis=0,
        out=prefix_sums[1:],
    )
    for size in window_sizes:
        window_votes = (prefix_sums[size:] - prefix_sums[:-size]).view(counter_dtype)
        yield size, np.packbits(window_votes > _VOTES * size // 2).view(np.uint64)


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012).

    Two fingerprints within ``radius`` bits differ by at most ``radius // 4`` bits in at least one
    of their four blocks. Each entry is indexed under all block values within that distance, so
    there are no false negatives.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        block_values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        flip_masks = block_values[
            np.bitwise_count(block_values) <= radius // _NUM_BLOCKS
        ]
        self._tables = []
        for block in _split_into_blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            counts = np.bincount(keys, minlength=_BLOCK_VALUES).astype(np.int32)
            entries = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            offsets = counts.cumsum(dtype=np.int32) - counts
            self._tables.append((counts > 0, offsets, counts, entries))

    def search(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe and entry indices of all pairs within the radius. Pairs may repeat."""
        matched_probes, matched_entries = [], []
        for block, (is_occupied, offsets, counts, entries) in zip(
            _split_into_blocks(probes), self._tables
        ):
            hits = np.flatnonzero(is_occupied.take(block))
            keys = block.take(hits)
            bucket_sizes = counts.take(keys)
            probe_idx = np.repeat(hits, bucket_sizes)
            entry_idx = entries.take(
                batches.concat_ranges(offsets.take(keys), bucket_sizes)
            )
            in_radius = (
                np.bitwise_count(probes[probe_idx] ^ self._fingerprints.take(entry_idx))
                <= self._radius
            )
            matched_probes.append(probe_idx[in_radius])
            matched_entries.append(entry_idx[in_radius])
        return np.concatenate(matched_probes), np.concatenate(matched_entries)


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _NUM_BLOCKS).T
