"""Brute-force reference implementations for results that cannot be expressed in SQL."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np

Ratings = list[tuple[int, int, float]]
Vectors = dict[int, np.ndarray]


def bucket(*ids: int) -> int:
    text = ":".join(map(str, (42, *ids)))
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16) % 10_000


def as_vectors(rows: list[tuple]) -> Vectors:
    return {key: np.array(features, dtype=float) for key, features in rows}


def swap_sides(ratings: Ratings) -> Ratings:
    return [(dest_id, user_id, rating) for user_id, dest_id, rating in ratings]


def fit_side(
    ratings: Ratings, fixed_factors: Vectors, reg_param: float = 0.1
) -> Vectors:
    """Fit a ridge regression per first-column id, skipping ratings with no fixed factor vector."""
    samples_by_id = defaultdict(list)
    for entity_id, fixed_id, rating in ratings:
        if fixed_id in fixed_factors:
            samples_by_id[entity_id].append((*fixed_factors[fixed_id], rating))
    factors = {}
    for entity_id, samples in samples_by_id.items():
        design = np.array(samples)[:, :-1]
        target = np.array(samples)[:, -1]
        gram = design.T @ design + reg_param * len(samples) * np.eye(design.shape[1])
        factors[entity_id] = np.linalg.solve(gram, design.T @ target)
    return factors


def fit_side_implicit(
    visits: Ratings, fixed_factors: Vectors, reg_param: float, alpha: float
) -> Vectors:
    """Fit a weighted regression per first-column id over all fixed factors, visited or not."""
    design = np.array(list(fixed_factors.values()))
    pair_counts = {
        (entity_id, fixed_id): count for entity_id, fixed_id, count in visits
    }
    factors = {}
    for entity_id in {row[0] for row in visits}:
        counts = np.array(
            [pair_counts.get((entity_id, fixed_id), 0) for fixed_id in fixed_factors]
        )
        weighted = design.T * (1 + alpha * counts)
        gram = weighted @ design + reg_param * np.count_nonzero(counts) * np.eye(
            design.shape[1]
        )
        factors[entity_id] = np.linalg.solve(gram, weighted @ (counts > 0))
    return factors


def top_lists(
    queries: Vectors,
    candidates: Vectors,
    n: int = 5,
    seen: set | frozenset = frozenset(),
) -> list[tuple[int, int, int, float]]:
    """Return each query's top ``n`` unseen candidates as ``query, rank, candidate, score``."""
    rows = []
    for query, vector in queries.items():
        scores = {
            key: float(vector @ candidate) for key, candidate in candidates.items()
        }
        unseen_ids = [key for key in candidates if (query, key) not in seen]
        top_ids = sorted(unseen_ids, key=lambda key: (-round(scores[key], 9), key))[:n]
        rows += [
            (query, rank, key, scores[key]) for rank, key in enumerate(top_ids, start=1)
        ]
    return rows


def allocate(
    user_factors: Vectors, dest_factors: Vectors, seen: set, room: int
) -> list[tuple]:
    """Greedily assign users to destinations by descending score, up to a capacity of ``room``.

    Returns ``user_id, dest_id, score, rank`` rows.
    """
    candidates = top_lists(user_factors, dest_factors, len(dest_factors), seen)
    assignments, dest_counts = {}, Counter()
    for user_id, rank, dest_id, score in sorted(
        candidates, key=lambda row: (-row[3], row[0], row[2])
    ):
        if user_id not in assignments and dest_counts[dest_id] < room:
            assignments[user_id] = user_id, dest_id, score, rank
            dest_counts[dest_id] += 1
    return list(assignments.values())


def rmse(ratings: Ratings, user_factors: Vectors, dest_factors: Vectors) -> float:
    errors = [
        r - user_factors[u] @ dest_factors[d]
        for u, d, r in ratings
        if u in user_factors and d in dest_factors
    ]
    return float(np.sqrt(np.mean(np.square(errors))))


def refresh(
    ratings: Ratings, dest_factors: Vectors, iterations: int
) -> tuple[list, Vectors, Vectors]:
    train = [row for row in ratings if row[1] in dest_factors]
    history = []
    for iteration in range(1, iterations + 1):
        user_factors = fit_side(train, dest_factors)
        dest_factors = fit_side(swap_sides(train), user_factors)
        error = rmse(train, user_factors, dest_factors)
        penalty = sum(
            0.1
            * (user_factors[u] @ user_factors[u] + dest_factors[d] @ dest_factors[d])
            for u, d, _ in train
        )
        history.append((iteration, len(train), len(train) * error**2 + penalty, error))
    return history, user_factors, dest_factors


def adjusted_ratings(ratings: Ratings) -> list[tuple]:
    mean = np.mean([rating for _, _, rating in ratings])

    def fit_biases(rows: Ratings, fixed_biases: dict[int, float]) -> dict[int, float]:
        residuals = defaultdict(list)
        for entity_id, fixed_id, rating in rows:
            residuals[entity_id].append(rating - mean - fixed_biases.get(fixed_id, 0.0))
        return {
            key: sum(values) / (len(values) + 5) for key, values in residuals.items()
        }

    user_biases: dict[int, float] = {}
    for _ in range(10):
        dest_biases = fit_biases(swap_sides(ratings), user_biases)
        user_biases = fit_biases(ratings, dest_biases)
    return [
        (side, key, sum(row[column] == key for row in ratings), mean + bias)
        for column, (side, biases) in enumerate(
            [("user", user_biases), ("destination", dest_biases)]
        )
        for key, bias in biases.items()
    ]


def dense_core(ratings: Ratings, min_degree: int = 5) -> list[tuple]:
    edges = {row[:2] for row in ratings}
    while True:
        user_degrees, dest_degrees = Counter(u for u, _ in edges), Counter(
            d for _, d in edges
        )
        remaining = {
            (u, d)
            for u, d in edges
            if min(user_degrees[u], dest_degrees[d]) >= min_degree
        }
        if remaining == edges:
            return [(u, d, user_degrees[u], dest_degrees[d]) for u, d in edges]
        edges = remaining


def components(ratings: Ratings) -> list[tuple]:
    adjacency = defaultdict(set)
    for user_id, dest_id, _ in ratings:
        adjacency["user", user_id].add(("destination", dest_id))
        adjacency["destination", dest_id].add(("user", user_id))
    rows, unvisited = [], set(adjacency)
    while unvisited:
        members, frontier = set(), {unvisited.pop()}
        while frontier:
            members |= frontier
            frontier = set().union(*(adjacency[node] for node in frontier)) - members
        unvisited -= members
        dest_ids = [key for side, key in members if side == "destination"]
        rows += [
            (*node, min(dest_ids), len(members) - len(dest_ids), len(dest_ids))
            for node in members
        ]
    return rows
