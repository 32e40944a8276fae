"""Similarity settings and executor-side computations for near-duplicate detection."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from roamrank.functions import batches
from roamrank.llm import set_sketch
from roamrank.llm.shingles import build_shingle_sets
from roamrank.llm.tasks import map_texts


@dataclass(frozen=True)
class SimilaritySettings:
    """Near-duplicate criteria, where ``percent`` is the minimum Jaccard similarity of shingle sets.

    ``miss_chance`` is the false negative rate for a pair exactly at that threshold. It applies
    separately to LSH banding and to the sketch estimate, and falls steeply for more similar pairs.
    """

    percent: int = 75
    shingle_words: int = 5
    band_size: int = 4
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if not (0 < self.percent < 100 and 0 < self.miss_chance < 1):
            raise ValueError(
                "percent must lie between 0 and 100, and miss_chance between 0 and 1"
            )

    @property
    def num_registers(self) -> int:
        """The sketch size, with enough LSH bands to meet the target false negative rate."""
        band_miss_prob = 1 - (self.percent / 100) ** self.band_size
        return self.band_size * math.ceil(math.log(self.miss_chance, band_miss_prob))

    def signature(self, text: Column | str) -> Column:
        """Return the ``size``, 128-bit digest and LSH ``buckets`` of a text's shingle set."""

        def compute_signatures(texts: pa.Array) -> pa.Array:
            shingle_sets = build_shingle_sets(texts, self.shingle_words)
            digests = np.frombuffer(
                b"".join(map(xxhash.xxh3_128_digest, shingle_sets)), np.int64
            )
            band_keys = set_sketch.compute_band_keys(
                set_sketch.compute_sketches(shingle_sets, self.num_registers),
                self.band_size,
            )
            columns = (
                _get_set_sizes(shingle_sets),
                digests[0::2],
                digests[1::2],
                batches.from_matrix(band_keys),
            )
            return pa.StructArray.from_arrays(
                columns, ["size", "high", "low", "buckets"]
            )

        schema = "size bigint, high bigint, low bigint, buckets array<bigint>"
        return map_texts(compute_signatures, schema, text)

    def full_set(self, text: Column | str) -> Column:
        """Return a struct of a text's sketch ``registers`` and its full set of ``shingles``."""

        def sketch_batch(texts: pa.Array) -> pa.Array:
            shingle_sets = build_shingle_sets(texts, self.shingle_words)
            registers = set_sketch.compute_sketches(
                shingle_sets, self.num_registers
            ).view(np.int16)
            shingles = batches.to_lists(
                np.concatenate(shingle_sets).view(np.int64),
                _get_set_sizes(shingle_sets),
            )
            columns = batches.from_matrix(registers), shingles
            return pa.StructArray.from_arrays(columns, ["registers", "shingles"])

        return map_texts(
            sketch_batch, "registers array<smallint>, shingles array<bigint>", text
        )

    def could_reach(self, intersection_size: Column, union_size: Column) -> Column:
        """Return whether the given intersection and union sizes meet the Jaccard threshold."""
        return 100 * intersection_size >= self.percent * union_size

    def holds(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check the exact Jaccard similarity of two sorted, non-empty sets against the threshold."""
        intersection_size = np.count_nonzero(
            right.take(right.searchsorted(left), mode="clip") == left
        )
        return 100 * intersection_size >= self.percent * (
            len(left) + len(right) - intersection_size
        )

    def spanning_links(self, tile: pa.Table) -> pa.Table:
        """Return spanning forest edges ``a, b`` between labels of ``probe`` rows and their matches.

        Each probe's sketch is compared with the tile's rows in other components, and the remaining
        candidates are verified exactly, highest estimate first. Rows that are already connected
        are skipped, so there are fewer edges than rows.
        """
        registers = (
            batches.flatten_values(tile["registers"])
            .view(np.uint16)
            .reshape(len(tile), -1)
        )
        sizes = batches.list_lengths(tile["shingles"])
        shingle_sets = np.split(
            batches.flatten_values(tile["shingles"]).view(np.uint64), np.cumsum(sizes)
        )
        components = tile["label"].to_numpy().copy()
        unvisited, edges = np.ones(len(tile), bool), []
        for probe in np.flatnonzero(tile["probe"].to_numpy()):
            unvisited[probe] = False
            candidates = np.flatnonzero(unvisited & (components != components[probe]))
            estimates, log_likelihood_ratios = set_sketch.estimate_similarity(
                registers[probe],
                sizes[probe],
                registers[candidates],
                sizes[candidates],
                self.percent / 100,
            )
            is_plausible = log_likelihood_ratios <= -math.log(self.miss_chance)
            for candidate in candidates[is_plausible][
                np.argsort(-estimates[is_plausible])
            ]:
                if components[candidate] != components[probe] and self.holds(
                    shingle_sets[probe], shingle_sets[candidate]
                ):
                    edges.append((components[probe], components[candidate]))
                    components[components == components[candidate]] = components[probe]
        endpoints = np.array(edges, np.int64).reshape(-1, 2)
        return pa.table({"a": endpoints[:, 0], "b": endpoints[:, 1]})


def _get_set_sizes(shingle_sets: list[np.ndarray]) -> np.ndarray:
    return np.array([len(shingles) for shingles in shingle_sets], np.int64)
