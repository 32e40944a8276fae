"""Top-N dot product search between two blocks of vectors within a single task.

A fast float32 pass prunes candidates that cannot reach the top N even with worst-case rounding
error. Only the few remaining candidates are rescored in float64 and sorted.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from roamrank.functions.batches import positions_within_runs

# Large enough to amortize call overhead, small enough to fit in the CPU cache.
_SCORES_PER_BATCH = 1 << 19
_MIN_BATCH_QUERIES = 64

# Maximum number of candidates per stripe when estimating a query's score threshold.
_MAX_STRIPE_SIZE = 16


class ScoredPairs(NamedTuple):
    """Parallel arrays of query row indices, candidate row indices and scores."""

    queries: np.ndarray
    candidates: np.ndarray
    scores: np.ndarray


def select_top_candidates(
    queries: np.ndarray,
    candidates: np.ndarray,
    top_n: np.ndarray | int,
    excluded: tuple[np.ndarray, np.ndarray],
    decimals: int | None = None,
) -> ScoredPairs:
    """Return each query's ``top_n`` candidates, ordered as in :func:`keep_top_n`.

    ``excluded`` holds the query and candidate row indices of the pairs to skip.
    """
    top_n = np.minimum(np.broadcast_to(top_n, len(queries)), len(candidates))
    by_query = np.argsort(excluded[0], kind="stable")
    excluded_queries = excluded[0][by_query]
    excluded_candidates = excluded[1][by_query]
    queries_f32, candidates_f32, margins = _scale_to_float32(
        queries, candidates, decimals
    )
    # Only the first few duplicates of a vector can reach the top N, so avoid sorting the rest.
    duplicate_ranks = _count_prior_duplicates(candidates)
    max_duplicates = top_n + np.bincount(excluded_queries, minlength=len(queries))

    def search_batch(batch: slice) -> ScoredPairs:
        approx_scores = candidates_f32 @ queries_f32[batch].T
        # All candidates tie for an all-zero query, so break the tie by candidate order.
        for column in np.flatnonzero(~queries[batch].any(axis=1)):
            approx_scores[:, column] = np.linspace(1, -1, len(approx_scores))
        exclusions = slice(
            *np.searchsorted(excluded_queries, [batch.start, batch.stop])
        )
        approx_scores[
            excluded_candidates[exclusions], excluded_queries[exclusions] - batch.start
        ] = -np.inf
        candidate_idx, query_idx = prefilter_top_n(
            approx_scores, top_n[batch], margins[batch]
        )
        query_idx += batch.start
        keep_mask = duplicate_ranks[candidate_idx] < max_duplicates[query_idx]
        candidate_idx = candidate_idx[keep_mask]
        query_idx = query_idx[keep_mask]
        # Sum in a fixed order so scores are deterministic across tasks and machines.
        scores = sum(
            (queries.take(query_idx, axis=0) * candidates.take(candidate_idx, axis=0)).T
        )
        return keep_top_n(
            ScoredPairs(query_idx, candidate_idx, scores), top_n[query_idx], decimals
        )

    return concatenate(
        map(search_batch, get_query_slices(len(queries), len(candidates)))
    )


def get_query_slices(num_queries: int, num_candidates: int) -> list[slice]:
    """Return the slices that split the queries into scoring batches."""
    step = max(_SCORES_PER_BATCH // num_candidates, _MIN_BATCH_QUERIES)
    return [
        slice(start, min(start + step, num_queries))
        for start in range(0, num_queries, step)
    ]


def prefilter_top_n(
    scores: np.ndarray, n: np.ndarray, margin: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (rows, columns) of scores that may be within ``margin`` of their column's top ``n``.

    Each column is split into disjoint stripes. The ``n``-th highest stripe maximum is a cheap lower
    bound on the column's ``n``-th highest score. ``margin`` must be positive.
    """
    num_cols = scores.shape[1]
    n = np.minimum(n, len(scores))
    stripe_size = np.clip(len(scores) // (4 * np.max(n)), 1, _MAX_STRIPE_SIZE)
    num_stripes = len(scores) // stripe_size
    maxima = (
        scores[: num_stripes * stripe_size]
        .reshape(stripe_size, num_stripes, num_cols)
        .max(axis=0)
    )
    thresholds = np.sort(maxima, axis=0)[-n, np.arange(num_cols)] - margin
    return np.divmod(np.flatnonzero(scores > thresholds.astype(scores.dtype)), num_cols)


def keep_top_n(
    pairs: ScoredPairs, top_n: np.ndarray | int, decimals: int | None = None
) -> ScoredPairs:
    """Keep the ``top_n`` pairs per query, sorted by query, descending score, then candidate.

    If ``decimals`` is set, scores are compared after rounding but returned unrounded.
    """
    sort_keys = (
        pairs.scores if decimals is None else np.rint(pairs.scores * 10.0**decimals)
    )
    order = np.lexsort((pairs.candidates, -sort_keys, pairs.queries))
    top_idx = order[
        positions_within_runs(pairs.queries[order])
        < np.broadcast_to(top_n, len(order))[order]
    ]
    return ScoredPairs(*(field[top_idx] for field in pairs))


def concatenate(parts: Iterable[ScoredPairs]) -> ScoredPairs:
    """Concatenate the scored pairs from one or more batches."""
    return ScoredPairs(*map(np.concatenate, zip(*parts)))


def find_id_positions(
    sorted_ids: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``ids`` present in ``sorted_ids`` and the positions of the matches."""
    positions = np.searchsorted(sorted_ids, ids).clip(max=len(sorted_ids) - 1)
    found = sorted_ids[positions] == ids
    return found, positions[found]


def _scale_to_float32(
    queries: np.ndarray, candidates: np.ndarray, decimals: int | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return both inputs as float32, scaled to a norm of at most 1, and each query's tie margin."""
    query_norms = np.linalg.norm(queries, axis=1)
    query_norms[query_norms == 0] = 1
    max_candidate_norm = np.linalg.norm(candidates, axis=1).max() or 1
    rounding_error = (queries.shape[1] + 3) * np.finfo(np.float32).eps
    tie_tolerance = 0.0 if decimals is None else 10.0**-decimals
    return (
        (queries / query_norms[:, None]).astype(np.float32),
        (candidates / max_candidate_norm).astype(np.float32),
        2
        * (
            rounding_error
            + np.minimum(tie_tolerance / (query_norms * max_candidate_norm), 1)
        ),
    )


def _count_prior_duplicates(vectors: np.ndarray) -> np.ndarray:
    """Count the identical vectors that precede each vector."""
    as_bytes = (
        np.ascontiguousarray(vectors)
        .view(f"V{vectors.shape[1] * vectors.itemsize}")
        .ravel()
    )
    order = np.argsort(as_bytes, kind="stable")
    counts = np.empty(len(vectors), np.int64)
    counts[order] = positions_within_runs(as_bytes[order])
    return counts
