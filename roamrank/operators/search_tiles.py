"""Partition search candidates into tiles and prune the tiles that each query can skip."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamrank import limits
from roamrank.functions import vectors
from roamrank.operators import ranking, regions
from roamrank.sources import scratch

# Floating-point tolerance for comparing a tile's score upper bound with an actual score.
_TOLERANCE = 1e-8


def tile_by_norm(
    candidates: DataFrame, rank: int, group: Sequence[str] = ()
) -> DataFrame:
    """Add ``tile``. Tile 0 has each group's largest-norm vectors; other tiles hold one group each.

    The first column of ``candidates`` must be an id that is unique within its group.
    """
    tile_size = limits.BROADCAST_ROWS.of(candidates.sparkSession)
    id_col = candidates.columns[0]
    by_norm_desc = [vectors.norm("features", rank).desc(), id_col]
    ranked = ranking.numbered(candidates, by_norm_desc, "_at", group)
    tile = F.floor((F.col("_at") - 1) / tile_size)
    if group:
        ranked = ranking.numbered(ranked, ["_at", *group], "_turn")
        tile = F.when(F.col("_turn") <= tile_size, 0).otherwise(
            _tail_tile_id(*group, tile)
        )
    return scratch.stage(ranked.select(*candidates.columns, tile.alias("tile")))


def tile_by_direction(candidates: DataFrame) -> DataFrame:
    """Add ``tile`` for vectors of equal norm. Tile 0 is a sample; the rest are compact regions."""
    spark = candidates.sparkSession
    id_col = candidates.columns[0]
    tile_size = limits.BROADCAST_ROWS.of(spark)
    sample = scratch.stage(
        candidates.orderBy(F.xxhash64(id_col), id_col).limit(tile_size)
    )
    tree = regions.draw_tree(
        sample.toArrow(), max(tile_size * tile_size // (2 * candidates.count()), 1)
    )
    remaining = candidates.join(sample.select(id_col), id_col, "anti").withColumn(
        "reach", F.lit(0.0)
    )
    assigned = scratch.stage(
        regions.assign_tiles(remaining, spark.sparkContext.broadcast(tree))
    )
    numbered = ranking.add_row_number_per_id(assigned, [id_col], "_at", "tile")
    tile = _tail_tile_id("tile", F.floor((F.col("_at") - 1) / tile_size)).alias("tile")
    return scratch.stage(
        numbered.select(*sample.columns, tile).union(sample.select("*", F.lit(0)))
    )


def prune_tiles(
    queries: DataFrame, tail: DataFrame, rank: int, group: Sequence[str] = ()
) -> DataFrame:
    """Return one row per query and ``tile`` of ``tail`` whose score upper bound reaches ``_floor``.

    ``_floor`` is the query's score threshold, or a map of thresholds by group if ``group`` is set.
    A missing threshold disables pruning. Two upper bounds apply: a dot product is at most the
    product of the norms (Cauchy-Schwarz), and it equals ``(|q|^2 + |v|^2 - |q - v|^2) / 2``, where
    ``|q - v|`` is at least the query's distance to the tile's bounding box.
    """
    elements = [F.expr(element) for element in vectors.element_exprs("features", rank)]
    tile_bounds = tail.groupBy("tile", *group).agg(
        F.max(vectors.norm("features", rank)).alias("length"),
        F.array(*map(F.min, elements)).alias("low"),
        F.array(*map(F.max, elements)).alias("high"),
    )
    query_norm = F.col("_length")

    def can_reach_threshold(tile: Column) -> Column:
        axis_distances = [
            F.greatest(
                tile["low"][axis] - element, element - tile["high"][axis], F.lit(0.0)
            )
            for axis, element in enumerate(elements)
        ]
        squared_norms = (query_norm * query_norm + tile["length"] * tile["length"]) * (
            1 + _TOLERANCE
        )
        box_bound = (
            squared_norms - sum(distance * distance for distance in axis_distances)
        ) / 2
        upper_bound = F.least(query_norm * tile["length"] * (1 + _TOLERANCE), box_bound)
        threshold = (
            F.try_element_at("_floor", tile[group[0]]) if group else F.col("_floor")
        )
        return F.coalesce(upper_bound >= threshold - _TOLERANCE, F.lit(True))

    # The array stays small: one entry per tile, or per 100,000 candidates by default.
    bounds_array = tile_bounds.agg(
        F.collect_list(F.struct(*tile_bounds.columns))
    ).scalar()
    with_bounds = queries.withColumns(
        {"_tiles": bounds_array, "_length": vectors.norm("features", rank)}
    )
    return with_bounds.withColumn(
        "tile", F.explode(F.filter("_tiles", can_reach_threshold)["tile"])
    )


def _tail_tile_id(*key_cols: Column | str) -> Column:
    """Hash the key columns into a nonzero tile id."""
    return F.xxhash64(*key_cols).bitwiseOR(1)
