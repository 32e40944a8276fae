"""Approximate vector search for datasets where exact search is too expensive."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamrank import limits
from roamrank.functions import batches, selection
from roamrank.functions.hashing import uniform
from roamrank.model import FactorModel
from roamrank.operators import ranking, recommend, tiles
from roamrank.operators.regions import Regions
from roamrank.sources import scratch

# Minimum number of travelers sampled per region to compute the region boundaries.
_SAMPLE_PER_REGION = 16

_NEIGHBOR_LIST_SCHEMA = "near array<struct<similar_user_id:bigint,distance:double>>"


def prune_destinations(
    model: FactorModel,
    n: int = recommend.DEFAULT_NUM_RECS,
    panel_size: int = 1_000,
    max_miss_rate: float = 0.03,
) -> FactorModel:
    """Restrict the model to the destinations that are likely to appear in top-``n`` lists.

    Few destinations ever rank highly by dot product. They are identified from the exact lists of a
    random sample of ``panel_size`` travelers. The fraction of list entries whose destination occurs
    only once estimates the miss rate for other travelers (Good, 1953). The sample grows until that
    estimate is at most ``max_miss_rate``; if it never is, the full model is returned.
    """
    sample_order = uniform("panel", "user_id")
    while panel_size <= limits.TASK_ROWS.of(model.users.sparkSession):
        sampled_users = model.users.orderBy(sample_order, "user_id").limit(panel_size)
        recs = recommend.top_scores(replace(model, users=sampled_users), n)
        dest_counts = scratch.stage(
            recs.groupBy("dest_id").agg(F.count("*").alias("wins"))
        )
        num_singletons, num_recs = dest_counts.agg(
            F.count_if(F.col("wins") == 1), F.sum("wins")
        ).first()
        # Fewer results than requested means the sample covered every traveler or every destination.
        if (
            num_recs or 0
        ) < panel_size * n or num_singletons <= max_miss_rate * num_recs:
            return replace(
                model,
                destinations=model.destinations.join(dest_counts, "dest_id", "semi"),
            )
        panel_size *= 4
    return model


def find_nearest_travelers(
    users: DataFrame, n: int = 5, region_size: int = 1_500, reach: float = 0.5
) -> DataFrame:
    """Find each traveler's ``n`` approximate nearest neighbors.

    Returns ``user_id, rank, similar_user_id, distance``.

    A k-d tree partitions the travelers into regions of about ``region_size``. Each query searches
    its own region, then any region within ``reach`` times the distance to its ``n``-th neighbor.
    No returned distance exceeds the true one divided by ``reach`` (Arya and Mount, 1993), so
    ``reach=1`` is exact. At the default, nearly all results are exact.
    """
    users = users.select("user_id", "features")
    regions = Regions(users, region_size, max(_SAMPLE_PER_REGION, n + 1))
    queries = regions.placed
    # Among identical vectors only the lowest ids can be neighbors, so drop the rest to keep
    # duplicates from inflating a region. The hash only speeds up the sort.
    hashed = queries.withColumn("hash", F.xxhash64("features"))
    candidates = ranking.top_per_group(hashed, ["hash", "features"], ["user_id"], n + 1)
    candidates = scratch.stage(candidates.select(*queries.columns))

    home_results = scratch.stage(_search_home_region(queries, candidates, n))
    range_queries = home_results.drop("near").withColumn(
        "reach", reach * F.col("radius")
    )
    adjacent_queries = regions.within_reach(range_queries).filter(
        F.col("tile") != F.col("home")
    )
    adjacent_results = _search_adjacent_regions(
        scratch.stage(adjacent_queries), candidates, n
    )
    neighbors = (
        home_results.select("user_id", "near")
        .union(adjacent_results)
        .select("user_id", F.inline("near"))
    )
    nearest = ranking.top_per_group(
        neighbors, ["user_id"], ["distance", "similar_user_id"], n
    )
    return nearest.select("user_id", "rank", "similar_user_id", "distance")


def _search_home_region(queries: DataFrame, candidates: DataFrame, n: int) -> DataFrame:
    """Find each traveler's neighbors in their ``home`` region and the enclosing ``radius``."""

    def search(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        neighbors, radius = _find_nearest_neighbors(
            tile_queries, tile_candidates, n, np.full(len(tile_queries), np.inf)
        )
        columns = {name: tile_queries[name] for name in ("user_id", "features")}
        return pa.table(
            {
                **columns,
                "near": neighbors,
                "radius": radius,
                "home": tile_queries["tile"],
            }
        )

    passthrough_ddl = queries.select("user_id", "features").schema.toDDL()
    schema = f"{passthrough_ddl}, {_NEIGHBOR_LIST_SCHEMA}, radius double, home bigint"
    return tiles.visit_tiles(queries, candidates, "user_id", search, schema)


def _search_adjacent_regions(
    queries: DataFrame, candidates: DataFrame, n: int
) -> DataFrame:
    """Return ``user_id, near`` for each adjacent region, limited to the traveler's radius."""

    def search(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        neighbors, _ = _find_nearest_neighbors(
            tile_queries, tile_candidates, n, tile_queries["radius"].to_numpy()
        )
        return pa.table({"user_id": tile_queries["user_id"], "near": neighbors})

    schema = f"user_id bigint, {_NEIGHBOR_LIST_SCHEMA}"
    return tiles.visit_tiles(queries, candidates, "user_id", search, schema)


def _find_nearest_neighbors(
    queries: pa.Table, candidates: pa.Table, n: int, max_distances: np.ndarray
) -> tuple[pa.ListArray, np.ndarray]:
    """Return each query's nearest neighbors and the distance to the farthest of them.

    Self-matches and candidates beyond ``max_distances`` are excluded.
    """
    candidates = candidates.sort_by("user_id")
    ids = candidates["user_id"].to_numpy()
    query_vectors, candidate_vectors = (
        batches.to_matrix(table["features"]) for table in (queries, candidates)
    )
    is_candidate, self_columns = selection.find_id_positions(
        ids, queries["user_id"].to_numpy()
    )
    # The nearest x to p maximizes 2 p.x - |x|^2, which is a dot product with one extra dimension.
    center = np.median(candidate_vectors, axis=0)
    rows, columns, _ = selection.select_top_candidates(
        np.column_stack(
            [2 * (query_vectors - center), np.full(len(query_vectors), -1.0)]
        ),
        np.column_stack(
            [
                candidate_vectors - center,
                ((candidate_vectors - center) ** 2).sum(axis=1),
            ]
        ),
        n,
        (np.flatnonzero(is_candidate), self_columns),
    )
    distances = np.sqrt(
        ((query_vectors[rows] - candidate_vectors[columns]) ** 2).sum(axis=1)
    )
    in_range = distances <= max_distances[rows]
    rows = rows[in_range]
    columns = columns[in_range]
    distances = distances[in_range]
    radius = np.zeros(len(query_vectors))
    np.maximum.at(radius, rows, distances)
    neighbors = pa.StructArray.from_arrays(
        [ids[columns], distances], ["similar_user_id", "distance"]
    )
    return (
        batches.to_lists(neighbors, np.bincount(rows, minlength=len(query_vectors))),
        radius,
    )
