"""Build and solve the ALS normal equations within a task, for all settings in a grid at once.

An id's ``features`` concatenate its vectors for all settings in the grid. Its ``sums`` hold its row
count, followed by the packed upper triangle of the Gram matrix and the moment vector for each
setting. Partial sums for an id are additive, which allows a hot id to be split across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from roamrank.functions import batches, ridge
from roamrank.model import ALSSettings

SOLUTION_SCHEMA = "features array<double>, explained double, penalty double"

Grid = Sequence[ALSSettings]


class MatrixEntries(NamedTuple):
    """Rating matrix entries in coordinate format.

    ``owners`` holds row indices into the side being fitted, and ``partners`` into the fixed side.
    """

    owners: np.ndarray
    partners: np.ndarray
    weights: np.ndarray
    targets: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(
        cls,
        indices: Sequence[np.ndarray],
        row_counts: np.ndarray,
        totals: np.ndarray,
        settings: ALSSettings,
    ) -> MatrixEntries:
        """Build entries from each pair's row count and rating total."""
        if settings.implicit:
            extra_confidence = settings.alpha * totals
            return cls(
                *indices,
                weights=extra_confidence,
                targets=1 + extra_confidence,
                rows=np.ones_like(row_counts),
            )
        return cls(*indices, weights=row_counts, targets=totals, rows=row_counts)

    def swapped(self) -> MatrixEntries:
        """Return the transposed entries, for fitting the other side."""
        return self._replace(owners=self.partners, partners=self.owners)

    def stacks(self) -> list[ridge.EquationBatch]:
        """Group the entries for batched matrix multiplication."""
        return ridge.build_equation_batches(
            self.owners, self.partners, self.weights, self.targets
        )


def split_by_setting(features: np.ndarray, grid: Grid) -> list[np.ndarray]:
    """Split concatenated features into one factor matrix per setting."""
    split_indices = np.cumsum([settings.rank for settings in grid])[:-1]
    return [np.ascontiguousarray(part) for part in np.hsplit(features, split_indices)]


def fit(
    entries: MatrixEntries, fixed_factors: list[np.ndarray], grid: Grid
) -> list[np.ndarray]:
    """Solve for one factor matrix per setting.

    Requires all entries of the ids being fitted and all vectors of the fixed side.
    """
    equation_batches = entries.stacks()
    row_counts = np.bincount(entries.owners, entries.rows)
    fitted_factors = [np.empty((len(row_counts), settings.rank)) for settings in grid]
    for fitted, fixed, settings in zip(fitted_factors, fixed_factors, grid):
        global_gram = fixed.T @ fixed
        for batch in equation_batches:
            grams, moments = ridge.build_normal_equations(batch, fixed)
            if settings.implicit:
                grams += global_gram
            fitted[batch.owners] = ridge.solve(
                grams, moments, settings.reg_param * row_counts[batch.owners]
            )
    return fitted_factors


def accumulate_normal_equations(
    entries: MatrixEntries, fixed_factors: list[np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(owners, sums)`` batches, covering each owner that has entries exactly once."""
    row_counts = np.bincount(entries.owners, entries.rows)
    for batch in entries.stacks():
        sums = [row_counts[batch.owners]]
        for fixed in fixed_factors:
            grams, moments = ridge.build_normal_equations(batch, fixed)
            sums += [ridge.pack_upper_triangles(grams), moments]
        yield batch.owners, np.column_stack(sums)


def compute_implicit_term(fixed_factors: list[np.ndarray], grid: Grid) -> np.ndarray:
    """Compute the term added to every id's sums so that implicit models count unobserved pairs."""
    sums = [[0.0]]
    for fixed, settings in zip(fixed_factors, grid):
        implicit_factors = fixed if settings.implicit else fixed[:0]
        sums += [
            ridge.pack_upper_triangles(implicit_factors.T @ implicit_factors),
            np.zeros(settings.rank),
        ]
    return np.concatenate(sums)


def solve(sums: np.ndarray, grid: Grid) -> dict[str, pa.Array | np.ndarray]:
    """Solve fully aggregated normal equations and return the :data:`SOLUTION_SCHEMA` columns.

    ``explained`` and ``penalty`` are summed over the grid.
    """
    row_counts, remaining = sums[:, 0], sums[:, 1:]
    fitted_factors, explained, penalty = [], 0.0, 0.0
    for settings in grid:
        rank = settings.rank
        reg_weights = settings.reg_param * row_counts
        triangles, moments, remaining = np.hsplit(
            remaining, np.cumsum([rank * (rank + 1) // 2, rank])
        )
        grams = ridge.unpack_upper_triangles(triangles, rank)
        # The trace of a Gram matrix is the sum of the squared norms of the fixed-side vectors.
        fixed_penalty = settings.reg_param * np.einsum("nii->n", grams)
        vectors = ridge.solve(grams, moments, reg_weights)
        fitted_penalty = reg_weights * (vectors * vectors).sum(axis=1)
        fitted_factors.append(vectors)
        explained += (vectors * moments).sum(axis=1) + fitted_penalty
        penalty += fitted_penalty + fixed_penalty
    features = batches.from_matrix(np.hstack(fitted_factors))
    return {"features": features, "explained": explained, "penalty": penalty}
