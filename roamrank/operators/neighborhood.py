"""Item-based collaborative filtering from destination similarities, without a trained model."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamrank.functions import batches, selection, vectors
from roamrank.functions.ratings import has_ids, in_range
from roamrank.operators import joins, ranking, sizing
from roamrank.operators.matrix import RatingMatrix
from roamrank.operators.recommend import DEFAULT_NUM_RECS
from roamrank.sources import scratch

_CELLS_PER_CHUNK = 1 << 13


def recommend(
    ratings: DataFrame,
    neighbors: DataFrame,
    n: int = DEFAULT_NUM_RECS,
    matrix: RatingMatrix | None = None,
) -> DataFrame:
    """Return each user's top ``n`` unseen destinations as ``user_id, rank, dest_id, score``.

    ``neighbors`` holds a short list of ``similar_dest_id`` with a positive ``similarity`` per
    ``dest_id``. A candidate's score is the sum of similarity times mean valid rating over the
    user's rated destinations. Any row of ``ratings``, valid or not, marks its destination as seen.

    Pass ``matrix``, an open matrix of the valid ``ratings``, to avoid recomputing the means.
    The result remains usable after the matrix is closed.
    """
    # Give every neighbor its own list, even if empty, so that its ratings still mark it as seen.
    entry = F.when(F.isnotnull("similarity"), F.struct("similar_dest_id", "similarity"))
    endpoints = F.stack(F.lit(2), "dest_id", entry, "similar_dest_id", F.lit(None))
    adjacency = scratch.stage(
        neighbors.select(endpoints.alias("dest_id", "entry"))
        .groupBy("dest_id")
        .agg(F.collect_list("entry").alias("near"))
    )
    local_adjacency = sizing.collect_if_small(
        adjacency.select("dest_id", "near.similar_dest_id", "near.similarity")
    )

    cells = (
        _cells_from_matrix(matrix, ratings, adjacency)
        if matrix
        else _cells(ratings, adjacency)
    )
    if local_adjacency is None:
        top_n = _score_with_join(cells, adjacency, n, ratings)
        return scratch.stage(top_n) if matrix else top_n
    histories = _group_histories(
        cells if matrix and matrix.is_narrow else cells.repartition("user_id")
    )
    return _score_with_broadcast(
        scratch.stage(histories) if matrix else histories, local_adjacency, n
    )


def _cells(ratings: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Return the ``mean`` valid rating, or 0, per seen pair with a destination in ``adjacency``."""
    matched = joins.lookup_join(
        ratings.where(has_ids()), adjacency.select("dest_id"), "dest_id", "semi"
    )
    mean = F.zeroifnull(F.avg(F.when(in_range(), F.col("rating")))).alias("mean")
    return matched.groupBy("user_id", "dest_id").agg(mean)


def _cells_from_matrix(
    matrix: RatingMatrix, ratings: DataFrame, adjacency: DataFrame
) -> DataFrame:
    """Like :func:`_cells`, but aggregate only invalid rows, whose zero means don't affect scores."""
    # A plain negation would be pushed down to Parquet statistics, which may omit NaN.
    invalid_ratings = ratings.where(~in_range().eqNullSafe(True))
    valid_cells = matrix.join_destinations(matrix.means(), adjacency.select("dest_id"))
    return valid_cells.unionByName(
        matrix.beside_cells(_cells(invalid_ratings, adjacency))
    )


def _group_histories(cells: DataFrame) -> DataFrame:
    """Collect cells into parallel ``dest_id`` and ``mean`` arrays, with one row per user."""
    history = F.collect_list(F.struct("dest_id", "mean")).alias("cell")
    return (
        cells.groupBy("user_id")
        .agg(history)
        .select("user_id", "cell.dest_id", "cell.mean")
    )


def _score_with_join(
    cells: DataFrame, adjacency: DataFrame, n: int, sample_source: DataFrame
) -> DataFrame:
    scores = (
        joins.lookup_join(
            cells.where(F.col("mean") > 0), adjacency, "dest_id", like=sample_source
        )
        .select("user_id", "mean", F.inline("near"))
        .groupBy("user_id", F.col("similar_dest_id").alias("dest_id"))
        .agg(F.sum(F.col("mean") * F.col("similarity")).alias("score"))
        .join(cells, ["user_id", "dest_id"], "anti")
    )
    order = [vectors.rounded_sort_key("score").desc(), "dest_id"]
    top_n = ranking.top_per_group(scores, ["user_id"], order, n)
    return top_n.select("user_id", "rank", "dest_id", "score")


def _score_with_broadcast(
    histories: DataFrame, adjacency: pa.Table, n: int
) -> DataFrame:
    """Score full histories against broadcast adjacency lists, whose count bounds history length."""
    adjacency_bc = histories.sparkSession.sparkContext.broadcast(
        adjacency.sort_by("dest_id")
    )

    def score(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dest_ids = pd.Index(adjacency_bc.value["dest_id"].to_numpy())
        for batch in rows:
            for chunk in batches.slice_by_weight(
                batches.list_lengths(batch["dest_id"]), _CELLS_PER_CHUNK
            ):
                yield _score_top_n(batch[chunk], adjacency_bc.value, dest_ids, n)

    return histories.mapInArrow(
        score, "user_id bigint, rank int, dest_id bigint, score double"
    )


def _score_top_n(
    histories: pa.RecordBatch, adjacency: pa.Table, dest_ids: pd.Index, n: int
) -> pa.RecordBatch:
    """Sum scores for candidate pairs only, and return each user's top ``n`` unseen destinations."""
    user_indices = batches.list_parent_indices(histories["dest_id"])
    dest_indices = dest_ids.get_indexer(batches.flatten_values(histories["dest_id"]))
    means = batches.flatten_values(histories["mean"])

    neighbors = adjacency.take(dest_indices)
    cell_indices = batches.list_parent_indices(neighbors["similarity"])
    neighbor_indices = dest_ids.get_indexer(
        batches.flatten_values(neighbors["similar_dest_id"])
    )
    contributions = means[cell_indices] * batches.flatten_values(
        neighbors["similarity"]
    )
    pair_indices, pair_keys = pd.factorize(
        user_indices[cell_indices] * len(dest_ids) + neighbor_indices
    )
    scores = np.bincount(pair_indices, contributions)
    eligible = (scores > 0) & ~pd.Index(pair_keys).isin(
        user_indices * len(dest_ids) + dest_indices
    )

    candidates = selection.ScoredPairs(
        *np.divmod(pair_keys[eligible], len(dest_ids)),
        scores[eligible].astype(np.float64),
    )
    top_n = selection.keep_top_n(candidates, n, vectors.TIE_DECIMALS)
    return pa.record_batch(
        {
            "user_id": histories["user_id"].take(top_n.queries),
            "rank": batches.positions_within_runs(top_n.queries).astype(np.int32) + 1,
            "dest_id": dest_ids[top_n.candidates],
            "score": top_n.scores,
        }
    )
