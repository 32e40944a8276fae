"""Executor-side vector search over a single bounded block of candidates.

Query rows contain ``features``, ``_wanted`` (number of results) and ``_banned`` (ids to exclude).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roamrank.functions import batches, selection


class CandidateBlock(NamedTuple):
    """Candidate ids in ascending order and their vectors, with an optional group key."""

    group: str | None
    ids: np.ndarray
    vectors: np.ndarray


def build_blocks(
    candidates: pa.Table, candidate_id_col: str, group_col: str | None = None
) -> list[CandidateBlock]:
    """Build one block per distinct value of ``group_col``, or a single block if it is omitted."""
    if not candidates.num_rows:
        return (
            []
            if group_col
            else [CandidateBlock(None, np.empty(0, np.int64), np.empty((0, 0)))]
        )
    table = candidates.sort_by(
        [(name, "ascending") for name in (group_col, candidate_id_col) if name]
    )
    ids = table[candidate_id_col].to_numpy()
    vectors = batches.to_matrix(table["features"])
    if group_col is None:
        return [CandidateBlock(None, ids, vectors)]
    groups, sizes = pc.value_counts(table[group_col]).flatten()
    bounds = np.cumsum(sizes.to_numpy())[:-1]
    return list(
        map(
            CandidateBlock,
            groups.to_pylist(),
            np.split(ids, bounds),
            np.split(vectors, bounds),
        )
    )


def split_queries(
    queries: pa.RecordBatch, block: CandidateBlock, max_results: int
) -> list[pa.RecordBatch]:
    """Split ``queries`` into slices whose results fit in memory for any requested result count."""
    max_per_query = min(pc.max(queries["_wanted"]).as_py() or 0, len(block.ids))
    step = max(max_results // max(max_per_query, 1), 1)
    return [queries.slice(start, step) for start in range(0, len(queries), step)]


def find_top_candidates(
    queries: pa.RecordBatch | pa.Table,
    block: CandidateBlock,
    candidate_id_col: str,
    decimals: int | None,
) -> pa.ListArray:
    """Return each query's top candidate ids in the block with their ``score``, highest first."""
    if len(block.ids) and len(queries):
        features = batches.to_matrix(queries["features"])
        top_n = queries["_wanted"].to_numpy()
        excluded = _get_excluded_pairs(queries, block)
        pairs = selection.select_top_candidates(
            features, block.vectors, top_n, excluded, decimals
        )
    else:
        pairs = selection.ScoredPairs(
            np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        )
    fields = [block.ids[pairs.candidates], pairs.scores]
    entries = pa.StructArray.from_arrays(fields, [candidate_id_col, "score"])
    return batches.to_lists(entries, np.bincount(pairs.queries, minlength=len(queries)))


def find_top_queries(
    chunks: Iterable[pa.Table],
    block: CandidateBlock,
    n: int,
    query_id_col: str,
    candidate_id_col: str,
) -> Iterator[pa.RecordBatch]:
    """Yield a superset of each candidate's top ``n`` queries, as id pairs with their ``score``."""
    thresholds = np.full(len(block.ids), -np.inf)
    for chunk in chunks:
        if not len(block.ids):
            continue
        queries = chunk.sort_by(query_id_col)
        features = batches.to_matrix(queries["features"])
        excluded = _get_excluded_pairs(queries, block)
        candidate_idx, query_idx, scores = selection.select_top_candidates(
            block.vectors, features, n, excluded[::-1]
        )
        # Pairs scoring below an earlier chunk's n-th best can be pruned before the shuffle.
        is_nth = batches.positions_within_runs(candidate_idx) == n - 1
        np.maximum.at(thresholds, candidate_idx[is_nth], scores[is_nth])
        columns = [
            block.ids[candidate_idx],
            queries[query_id_col].to_numpy()[query_idx],
            scores,
        ]
        pairs = pa.record_batch(columns, [candidate_id_col, query_id_col, "score"])
        yield pairs.filter(scores >= thresholds[candidate_idx])


def _get_excluded_pairs(
    queries: pa.RecordBatch | pa.Table, block: CandidateBlock
) -> tuple[np.ndarray, np.ndarray]:
    in_block, positions = selection.find_id_positions(
        block.ids, batches.flatten_values(queries["_banned"])
    )
    return batches.list_parent_indices(queries["_banned"])[in_block], positions
