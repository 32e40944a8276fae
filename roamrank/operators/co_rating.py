"""Item-item similarity between destinations, based on the travelers who rated both.

Overlaps are the product of the transposed rating matrix with itself. Each task multiplies bounded
chunks of traveler histories and emits only partial sums, so Spark never materializes a row per
traveler and destination pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamrank import limits
from roamrank.functions import batches, vectors
from roamrank.functions.ratings import MIN_SUPPORT
from roamrank.operators import ranking, sizing
from roamrank.operators.matrix import RatingMatrix
from roamrank.sources import scratch

# Maximum number of hot users (longest histories) handled by lookup instead of pair generation.
_MAX_HOT_USERS = 8

_PRODUCTS_PER_BATCH = 1 << 18


class _SparseEntries(NamedTuple):
    """Entries of a sparse matrix with one history per row, in row-major order."""

    positions: np.ndarray
    columns: np.ndarray
    means: np.ndarray


def compute_overlaps(
    valid_ratings: DataFrame | RatingMatrix, min_shared: int = MIN_SUPPORT
) -> DataFrame:
    """Return one row per destination pair with at least ``min_shared`` travelers in common.

    Each row has ``dest_a < dest_b``, along with ``num_both``, ``num_a``, ``num_b``, ``lift`` and
    ``cosine``, the similarity of the two destinations' vectors of mean ratings per traveler.

    A qualifying pair still has a shared traveler after any ``min_shared - 1`` are excluded. The
    longest histories, whose quadratic cost can exceed that of all the others, are therefore skipped
    during pair generation, and their contributions are added to the resulting pairs afterwards.

    ``valid_ratings`` may be a matrix that the caller keeps open for reuse. In that case the result
    is not staged and must be consumed before the matrix is closed.
    """
    if isinstance(valid_ratings, RatingMatrix):
        return _compute_matrix_overlaps(valid_ratings, min_shared)
    with RatingMatrix(valid_ratings) as matrix:
        return scratch.stage(_compute_matrix_overlaps(matrix, min_shared))


def find_cosine_neighbors(pairs: DataFrame, n: int = 10) -> DataFrame:
    """Return each destination's top ``n`` cosine neighbors from :func:`compute_overlaps` output."""
    edges = _symmetrize_pairs(pairs.withColumnRenamed("cosine", "similarity"))
    order = [vectors.rounded_sort_key("similarity").desc(), "similar_dest_id"]
    neighbors = ranking.top_per_group(edges, ["dest_id"], order, n)
    return neighbors.select(
        "dest_id", "rank", "similar_dest_id", "num_both", "similarity"
    )


def find_jaccard_neighbors(pairs: DataFrame, n: int = 20) -> DataFrame:
    """Return each destination's top ``n`` neighbors by Jaccard similarity of their travelers."""
    union_size = F.col("num_a") + F.col("num_b") - F.col("num_both")
    edges = _symmetrize_pairs(
        pairs.withColumn("similarity", F.col("num_both") / union_size)
    )
    order = [F.desc("similarity"), "similar_dest_id"]
    neighbors = ranking.top_per_group(edges, ["dest_id"], order, n)
    return neighbors.select(
        "dest_id", "rank", "similar_dest_id", "num_both", "similarity"
    )


def _compute_matrix_overlaps(matrix: RatingMatrix, min_shared: int) -> DataFrame:
    cells = matrix.means()
    lengths = cells.groupBy("user_id").agg(F.count("*").alias("length"))
    num_hot_users = min(max(min_shared - 1, 0), _MAX_HOT_USERS)
    longest = lengths.orderBy(F.desc("length"), "user_id").take(num_hot_users + 1)
    hot_user_ids = [row.user_id for row in longest[:num_hot_users]]
    totals = scratch.stage(
        _compute_destination_totals(cells, hot_user_ids).where(
            F.col("num") >= min_shared
        )
    )

    regular_cells = cells.where(~F.col("user_id").isin(hot_user_ids))
    regular_cells = matrix.join_destinations(regular_cells, totals.select("dest_id"))
    chunk_size = limits.HISTORY_CHUNK_SIZE.of(cells.sparkSession)
    if any(row.length > chunk_size for row in longest[num_hot_users:]):
        histories = _build_chunked_histories(
            matrix.join_travelers(regular_cells, lengths), chunk_size
        )
    else:
        histories = _build_full_histories(regular_cells)
    pairs = _compute_pair_metrics(
        _sum_outer_products(histories), totals, len(hot_user_ids), lengths.count()
    )
    return pairs.where(F.col("num_both") >= min_shared)


def _compute_destination_totals(cells: DataFrame, hot_user_ids: list[int]) -> DataFrame:
    """Compute each destination's traveler count, L2 norm and mean rating from each hot user."""
    hot_user_means = [
        F.sum(F.when(F.col("user_id") == user_id, F.col("mean")))
        for user_id in hot_user_ids
    ]
    return cells.groupBy("dest_id").agg(
        F.count("*").alias("num"),
        F.sqrt(F.sum(F.col("mean") * F.col("mean"))).alias("norm"),
        F.array(*hot_user_means).cast("array<double>").alias("aside"),
    )


def _compute_pair_metrics(
    sums: DataFrame, totals: DataFrame, num_hot_users: int, num_users: int
) -> DataFrame:
    for side in "ab":
        side_totals = totals.toDF(
            f"dest_{side}", f"num_{side}", f"norm_{side}", f"aside_{side}"
        )
        sums = sums.join(side_totals, f"dest_{side}")
    products = [F.col("aside_a")[i] * F.col("aside_b")[i] for i in range(num_hot_users)]
    num_shared = sum(
        (product.isNotNull().cast("int") for product in products), F.col("shared")
    )
    dot = sum(map(F.zeroifnull, products), F.col("dot"))
    lift = (
        num_shared * float(num_users) / (F.col("num_a").cast("double") * F.col("num_b"))
    )
    return sums.select(
        "dest_a",
        "dest_b",
        num_shared.alias("num_both"),
        "num_a",
        "num_b",
        lift.alias("lift"),
        (dot / (F.col("norm_a") * F.col("norm_b"))).alias("cosine"),
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    endpoints = F.stack(F.lit(2), "dest_a", "dest_b", "dest_b", "dest_a")
    return pairs.select(
        endpoints.alias("dest_id", "similar_dest_id"), "num_both", "similarity"
    )


def _build_full_histories(cells: DataFrame) -> DataFrame:
    """Return one row per traveler, with their history as both the ``left`` and ``right`` factor."""
    history = F.collect_list(F.struct("dest_id", "mean")).alias("left")
    return (
        cells.groupBy("user_id")
        .agg(history)
        .select("left", F.col("left").alias("right"))
    )


def _build_chunked_histories(cells: DataFrame, chunk_size: int) -> DataFrame:
    """Like :func:`_build_full_histories`, but split long histories' outer products into blocks."""
    is_long = F.col("length") > chunk_size
    chunk_index = F.pmod(F.xxhash64("dest_id"), F.col("pieces")).alias("row")
    chunks = (
        cells.where(is_long)
        .withColumn("pieces", F.ceil(F.col("length") / chunk_size))
        .groupBy("user_id", "pieces", chunk_index)
        .agg(F.collect_list(F.struct("dest_id", "mean")).alias("history"))
    )
    block_column = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    left = chunks.select(
        "user_id", "row", block_column.alias("column"), F.col("history").alias("left")
    )
    right = left.toDF("user_id", "column", "row", "right")
    blocks = left.join(right.hint("merge"), ["user_id", "row", "column"])
    return _build_full_histories(cells.where(~is_long)).unionByName(
        blocks.select("left", "right")
    )


def _sum_outer_products(histories: DataFrame) -> DataFrame:
    """Sum the outer products of ``left`` and ``right`` into ``dest_a, dest_b, shared, dot``."""
    chunk_cells = sizing.chunk_cells(histories.sparkSession)

    def multiply_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batches.iter_chunks(record_batches, chunk_cells, counting="right"):
            yield from _product_rows(chunk)

    # Spark partially aggregates each task's chunks, then shuffles on both destination ids.
    return (
        histories.mapInArrow(
            multiply_partition,
            "dest_a bigint, dest_b bigint, shared bigint, dot double",
        )
        .groupBy("dest_a", "dest_b")
        .agg(F.sum("shared").alias("shared"), F.sum("dot").alias("dot"))
    )


def _product_rows(chunk: pa.Table) -> Iterator[pa.RecordBatch]:
    """Yield the upper triangle of a chunk's matrix product in batches of rows (Gustavson, 1978)."""
    rated_ids = [
        batches.flatten_field(chunk[side], "dest_id") for side in ("left", "right")
    ]
    ids = pd.Index(np.concatenate(rated_ids)).unique().sort_values()
    left = _read_sparse_entries(chunk["left"], ids)
    right = _read_sparse_entries(chunk["right"], ids)
    # Pair each left entry with the right entries in the same row that have a higher destination id.
    starts = np.searchsorted(right.positions, left.positions, "right")
    sizes = (
        np.searchsorted(right.positions, left.positions - left.columns + len(ids))
        - starts
    )

    dest_order = np.argsort(left.columns)
    dest_order = dest_order[sizes[dest_order] > 0]
    batch_ids = np.cumsum(sizes[dest_order]) // _PRODUCTS_PER_BATCH
    for left_idx in filter(
        len, np.split(dest_order, np.flatnonzero(np.diff(batch_ids)) + 1)
    ):
        right_idx = batches.concat_ranges(starts[left_idx], sizes[left_idx])
        pair_keys = (
            np.repeat(left.columns[left_idx], sizes[left_idx]) * len(ids)
            + right.columns[right_idx]
        )
        products = (
            np.repeat(left.means[left_idx], sizes[left_idx]) * right.means[right_idx]
        )
        yield _sum_entries(pair_keys, products, ids.to_numpy())


def _read_sparse_entries(histories: pa.ChunkedArray, ids: pd.Index) -> _SparseEntries:
    columns = ids.get_indexer(batches.flatten_field(histories, "dest_id"))
    positions = batches.list_parent_indices(histories) * len(ids) + columns
    order = np.argsort(positions, kind="stable")
    return _SparseEntries(
        positions[order],
        columns[order],
        batches.flatten_field(histories, "mean")[order],
    )


def _sum_entries(
    pair_keys: np.ndarray, products: np.ndarray, ids: np.ndarray
) -> pa.RecordBatch:
    """Count and sum the products for each destination pair."""
    codes, unique_keys = pd.factorize(pair_keys)
    rows, columns = np.divmod(unique_keys, len(ids))
    sums = [ids[rows], ids[columns], np.bincount(codes), np.bincount(codes, products)]
    return pa.record_batch(sums, ["dest_a", "dest_b", "shared", "dot"])
