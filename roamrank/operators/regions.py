"""Spatially partition any number of vectors into compact regions of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamrank import limits
from roamrank.functions import batches, space_tree
from roamrank.functions.hashing import uniform
from roamrank.operators import joins, tiles
from roamrank.sources import scratch

# Split a region again if its distinct vector count exceeds this multiple of the target size.
OVERSIZE_FACTOR = 4

_TREE_COLUMNS = ("axes", "cuts", "children")
_TREE_SCHEMA = (
    "tile bigint, axes array<bigint>, cuts array<double>, children array<bigint>"
)


class Regions:
    """A multi-level k-d tree over ``points``, a DataFrame with a unique id and ``features``.

    The top-level tree is built from a sample within the broadcast limit, then broadcast. Oversized
    regions are split recursively, with each subtree built by one task from a sample of its region.
    Every region contains at least ``min_points`` points, unless the input has fewer in total.

    ``placed`` is ``points`` with each point's region id added as ``tile``.
    """

    def __init__(self, points: DataFrame, size: int, min_points: int) -> None:
        spark = points.sparkSession
        self._min_points = min_points
        self._share = 1.5 * min_points / size
        max_rows = min(limits.BROADCAST_ROWS.of(spark), limits.TASK_ROWS.of(spark))
        self._sample_size = max(max_rows, OVERSIZE_FACTOR * min_points)
        fraction = min(self._share, self._sample_size / max(points.count(), 1))
        sampled_points = points.filter(uniform("regions", points.columns[0]) < fraction)
        sample = sampled_points.select("features").limit(self._sample_size).toArrow()
        self._top = spark.sparkContext.broadcast(draw_tree(sample, min_points))
        self._levels: list[DataFrame] = []

        assigned = scratch.stage(
            self.within_reach(points.withColumn("reach", F.lit(0.0)))
        )
        while not (
            trees := self._divide(assigned, OVERSIZE_FACTOR * max(size, min_points))
        ).isEmpty():
            self._levels.append(trees)
            assigned = scratch.stage(_assign_to_subtrees(assigned, trees))
        self.placed = assigned.drop("reach")

    def within_reach(self, points: DataFrame) -> DataFrame:
        """Return one row per point and ``tile`` that contains it or is within radius ``reach``."""
        assigned = assign_tiles(points, self._top)
        for trees in self._levels:
            assigned = _assign_to_subtrees(scratch.stage(assigned), trees)
        return assigned

    def _divide(self, assigned: DataFrame, max_size: int) -> DataFrame:
        """Build one subtree row for each region with more than ``max_size`` distinct vectors."""
        min_points = self._min_points

        def build_subtree(sample: pa.Table) -> pa.Table:
            tree = [pa.array([values]) for values in draw_tree(sample, min_points)]
            return pa.table([sample["tile"][:1], *tree], ["tile", *_TREE_COLUMNS])

        distinct = assigned.select("tile", "features").distinct()
        oversized = scratch.stage(
            distinct.groupBy("tile").count().filter(F.col("count") > max_size)
        )
        fraction = F.least(F.lit(self._share), self._sample_size / F.col("count"))
        members = joins.lookup_join(distinct, oversized, "tile", like=assigned)
        samples = members.filter(
            uniform("regions", "tile", "features") < fraction
        ).groupBy("tile")
        return scratch.stage(
            samples.applyInArrow(build_subtree, _TREE_SCHEMA).filter(F.size("axes") > 1)
        )


def draw_tree(sample: pa.Table, min_points: int) -> space_tree.KDTree:
    """Build a k-d tree over the sample's ``features`` with at least ``min_points`` per leaf."""
    points = batches.to_matrix(sample["features"]) if sample else np.zeros((1, 1))
    return space_tree.build_tree(points, min_points)


def assign_tiles(points: DataFrame, tree: Broadcast) -> DataFrame:
    """Return one row per point and tree leaf within its ``reach``, with the leaf id as ``tile``."""

    def assign_leaves(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_with_leaves(batch, tree.value, "tile") for batch in record_batches)

    return points.mapInArrow(assign_leaves, f"{points.schema.toDDL()}, tile bigint")


def _assign_to_subtrees(points: DataFrame, trees: DataFrame) -> DataFrame:
    """Reassign points in subdivided regions to the subtree leaves within their ``reach``."""
    point_cols = points.columns
    split_tiles = trees.select("tile")

    def assign_leaves(batch: pa.Table, tree: pa.Table) -> pa.Table:
        nodes = tuple(batches.flatten_values(tree[name]) for name in _TREE_COLUMNS)
        return _with_leaves(batch.select(point_cols), nodes, "leaf")

    matched, unmatched = (
        joins.lookup_join(points, split_tiles, "tile", how) for how in ("semi", "anti")
    )
    schema = f"{points.schema.toDDL()}, leaf bigint"
    assigned = tiles.visit_tiles(matched, trees, point_cols[0], assign_leaves, schema)
    return (
        assigned.withColumn("tile", F.xxhash64("tile", "leaf"))
        .drop("leaf")
        .unionByName(unmatched)
    )


def _with_leaves(
    points: pa.RecordBatch | pa.Table, tree: space_tree.KDTree, output_col: str
) -> pa.RecordBatch | pa.Table:
    features = batches.to_matrix(points["features"])
    radii = points["reach"].to_numpy()
    row_indices, leaves = space_tree.find_leaves_within_radius(tree, features, radii)
    return points.take(row_indices).append_column(output_col, pa.array(leaves))
