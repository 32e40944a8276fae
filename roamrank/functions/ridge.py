"""Batched solver for many small ridge regressions within a single task.

There is one regression per owner (the entity being solved for, such as a traveler). Each of its
matrix entries adds the fixed factor vector of a partner (the entity on the other side) to the
normal equations: the weighted outer product is added to the Gram matrix, and the vector times the
entry's target to the right-hand side.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from roamrank.functions import batches

# Entries per batch, unless a single owner has more. Sized so their vectors fit in the CPU cache.
_MAX_BATCH_ENTRIES = 8_192


class EquationBatch(NamedTuple):
    """Owners with the same entry count, whose normal equations take one batched matrix product."""

    owners: np.ndarray
    partners: np.ndarray
    root_weights: np.ndarray
    scaled_targets: np.ndarray


def build_equation_batches(
    owners: np.ndarray, partners: np.ndarray, weights: np.ndarray, targets: np.ndarray
) -> list[EquationBatch]:
    """Group entries (owner index, partner index, positive weight, target) into batches."""
    counts = np.bincount(owners)
    owners_by_count = np.argsort(counts)[np.count_nonzero(counts == 0) :]
    entries_by_owner = np.argsort(
        owners.astype(np.min_scalar_type(len(counts))), kind="stable"
    )
    starts = np.cumsum(counts) - counts
    order = entries_by_owner.take(
        batches.concat_ranges(starts[owners_by_count], counts[owners_by_count])
    )
    sqrt_weights = np.sqrt(weights.take(order))
    columns = partners.take(order), sqrt_weights, targets.take(order) / sqrt_weights

    equation_batches, start = [], 0
    for group in np.split(
        owners_by_count, np.flatnonzero(np.diff(counts[owners_by_count])) + 1
    ):
        count = counts[group[0]]
        for batch_owners in np.array_split(
            group, min(len(group), len(group) * count // _MAX_BATCH_ENTRIES + 1)
        ):
            end = start + len(batch_owners) * count
            equation_batches.append(
                EquationBatch(
                    batch_owners,
                    *(col[start:end].reshape(-1, count) for col in columns),
                )
            )
            start = end
    return equation_batches


def build_normal_equations(
    batch: EquationBatch, fixed_factors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each owner's Gram matrix and right-hand side from the partners' fixed factors."""
    design = fixed_factors.take(batch.partners, axis=0)
    design *= batch.root_weights[:, :, None]
    transposed = design.swapaxes(1, 2)
    return transposed @ design, (transposed @ batch.scaled_targets[:, :, None])[:, :, 0]


def solve(grams: np.ndarray, rhs: np.ndarray, penalties: np.ndarray) -> np.ndarray:
    """Solve ``(gram + penalty * I) x = rhs`` for each owner. Modifies ``grams`` in place."""
    np.einsum("nii->ni", grams)[:] += penalties[:, None]
    return np.linalg.solve(grams, rhs[:, :, None])[:, :, 0]


def pack_upper_triangles(grams: np.ndarray) -> np.ndarray:
    """Pack the upper triangles of symmetric matrices in row-major order for the shuffle."""
    rows, columns = np.triu_indices(grams.shape[-1])
    return grams[..., rows, columns]


def unpack_upper_triangles(triangles: np.ndarray, rank: int) -> np.ndarray:
    """Rebuild symmetric matrices from the output of :func:`pack_upper_triangles`."""
    rows, columns = np.triu_indices(rank)
    packed_idx = np.empty((rank, rank), np.int64)
    packed_idx[rows, columns] = packed_idx[columns, rows] = np.arange(len(rows))
    return triangles.take(packed_idx, axis=1)
