"""A k-d tree for spatially partitioning vectors across tasks."""

from __future__ import annotations

from collections import deque

import numpy as np

# Per-node arrays: split axis (-1 for a leaf), split threshold and left child index. Node 0 is the
# root. The right child holds the values above the threshold and directly follows the left child.
KDTree = tuple[np.ndarray, np.ndarray, np.ndarray]


def build_tree(sample: np.ndarray, min_leaf: int) -> KDTree:
    """Build a k-d tree by splitting distinct sample points on their highest-variance axis.

    A node is split at the median, and only if both children keep at least ``min_leaf`` points.
    """
    queue = deque([np.unique(sample, axis=0)])
    nodes = []
    while queue:
        points = queue.popleft()
        axis, threshold = _choose_split(points, min_leaf)
        nodes.append((axis, threshold, len(nodes) + len(queue) + 1))
        if axis >= 0:
            above = points[:, axis] > threshold
            queue.extend([points[~above], points[above]])
    axes, thresholds, children = map(np.array, zip(*nodes))
    return axes, thresholds, children


def find_leaves_within_radius(
    tree: KDTree, points: np.ndarray, radii: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find the leaf containing each point and every leaf closer than the point's radius.

    Returns parallel arrays of row indices and leaf indices, sorted by row.
    """
    axes, thresholds, children = tree
    rows = np.arange(len(points))
    nodes = np.zeros(len(points), np.int64)
    sq_dists = np.zeros_like(points)
    matches = []
    while len(rows):
        is_internal = axes[nodes] >= 0
        matches.append((rows[~is_internal], nodes[~is_internal]))
        rows = rows[is_internal]
        nodes = nodes[is_internal]
        sq_dists = sq_dists[is_internal]
        offsets = points[rows, axes[nodes]] - thresholds[nodes]
        near = children[nodes] + (offsets > 0)
        far = children[nodes] + (offsets <= 0)
        far_sq_dists = sq_dists.copy()
        far_sq_dists[np.arange(len(rows)), axes[nodes]] = offsets**2
        in_radius = far_sq_dists.sum(axis=1) < radii[rows] ** 2
        rows = np.concatenate([rows, rows[in_radius]])
        nodes = np.concatenate([near, far[in_radius]])
        sq_dists = np.concatenate([sq_dists, far_sq_dists[in_radius]])
    rows, leaves = (np.concatenate(part) for part in zip(*matches))
    order = np.argsort(rows, kind="stable")
    return rows[order], leaves[order]


def _choose_split(points: np.ndarray, min_leaf: int) -> tuple[int, float]:
    if len(points) >= 2 * min_leaf:
        for axis in np.argsort(-points.var(axis=0)):
            median = np.median(points[:, axis])
            # If many points equal the median, a threshold just below it may still be valid.
            for threshold in (median, np.nextafter(median, -np.inf)):
                if (
                    min_leaf
                    <= np.count_nonzero(points[:, axis] > threshold)
                    <= len(points) - min_leaf
                ):
                    return int(axis), float(threshold)
    return -1, 0.0
