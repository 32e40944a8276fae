"""SetSketch: a mergeable, locality-sensitive summary of a set (Ertl, 2021).

Each element generates an exponentially distributed value per register. A register stores the
minimum, quantized on a logarithmic scale. The probability that two sketches match in a register
approximates the sets' Jaccard similarity, and the sketch of a union is the register-wise maximum.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from roamrank.llm.shingles import GOLDEN_GAMMA, mix

# The paper's parameters for 16-bit registers: logarithm base, rate and maximum register value.
_BASE = 1.001
_RATE = 20.0
_MAX_REGISTER_VALUE = 65_535

_SEARCH_GRID = np.linspace(0.0, 1.0, 21)


def compute_sketches(sets: Sequence[np.ndarray], num_registers: int) -> np.ndarray:
    """Compute one row of registers per set of 64-bit hashes. An empty set yields all zeros.

    An element's values are generated in ascending order, as a Poisson process whose arrivals are
    assigned to random registers. Generation stops once they exceed all of the set's register
    minima, so a large set costs about one draw per element rather than per element and register.
    """
    elements = np.concatenate(sets)
    set_ids = np.repeat(np.arange(len(sets)), [len(hashes) for hashes in sets])
    minima = np.full((len(sets), num_registers), np.inf)
    last_arrivals = np.zeros(len(elements))
    num_draws = 0
    while len(elements):
        steps = np.arange(
            num_draws, num_draws + 1 + num_draws // 4, dtype=np.uint64
        ) + np.uint64(1)
        random_bits = mix(elements + (steps * GOLDEN_GAMMA)[:, None])
        arrivals = -np.log(((random_bits >> np.uint64(24)) + 0.5) / 2**40)
        arrivals[0] += last_arrivals
        for step in range(1, len(steps)):
            arrivals[step] += arrivals[step - 1]
        register_ids = (random_bits.view(np.int64) & 0xFFFFFF) * num_registers >> 24
        np.minimum.at(
            minima.ravel(),
            (set_ids * num_registers + register_ids).ravel(),
            arrivals.ravel(),
        )
        is_active = arrivals[-1] < minima.max(axis=1)[set_ids]
        elements = elements[is_active]
        set_ids = set_ids[is_active]
        last_arrivals = arrivals[-1][is_active]
        num_draws += len(steps)
    levels = np.floor(1 - np.log(minima / (_RATE * num_registers)) / np.log(_BASE))
    return np.clip(levels, 0, _MAX_REGISTER_VALUE).astype(np.uint16)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(left, right)


def compute_band_keys(registers: np.ndarray, band_size: int) -> np.ndarray:
    """Compute each sketch's LSH keys by hashing each ``band_size``-register band with its index."""
    bands = registers.reshape(len(registers), -1, band_size)
    keys = (np.arange(bands.shape[1], dtype=np.uint64) + np.uint64(1)) * GOLDEN_GAMMA
    for offset in range(band_size):
        keys = mix(keys + bands[:, :, offset])
    return keys.view(np.int64)


def estimate_similarity(
    sketch: np.ndarray,
    size: int,
    other_sketches: np.ndarray,
    other_sizes: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the Jaccard similarity of one set to each of the others by maximum likelihood.

    The likelihood uses the counts of higher, lower and equal registers and both set sizes.

    Returns the estimates and, per pair, the log-likelihood ratio for being below ``threshold``.
    For a pair at or above ``threshold``, the ratio exceeds ``x`` with probability at most about
    ``exp(-x)``. It is infinite if the set sizes alone rule the pair out.
    """
    num_higher = np.count_nonzero(sketch > other_sketches, axis=1)[:, None]
    num_lower = np.count_nonzero(sketch < other_sketches, axis=1)[:, None]
    size_fraction = (size / (size + other_sizes))[:, None]
    max_similarity = (np.minimum(size, other_sizes) / np.maximum(size, other_sizes))[
        :, None
    ]
    grid = np.minimum(np.append(_SEARCH_GRID, threshold), max_similarity)
    p_higher = _higher_register_probability(size_fraction - (1 - size_fraction) * grid)
    p_lower = _higher_register_probability(1 - size_fraction - size_fraction * grid)
    num_equal = len(sketch) - num_higher - num_lower
    log_likelihood = (
        num_higher * np.log(p_higher)
        + num_lower * np.log(p_lower)
        + num_equal * np.log(1 - p_higher - p_lower)
    )
    estimates = np.take_along_axis(
        grid, log_likelihood.argmax(axis=1)[:, None], axis=1
    )[:, 0]
    similar_log_likelihood = np.where(grid >= threshold, log_likelihood, -np.inf).max(
        axis=1
    )
    return estimates, log_likelihood.max(axis=1) - similar_log_likelihood


def _higher_register_probability(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return P(a set's register is higher), given the fraction of the union exclusive to it."""
    return -np.log1p(
        -np.maximum(exclusive_fraction, 1e-12) * (_BASE - 1) / _BASE
    ) / np.log(_BASE)
