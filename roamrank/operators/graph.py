"""K-core and connected components of the bipartite user-destination rating graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamrank import limits
from roamrank.functions import batches
from roamrank.functions.ratings import MIN_SUPPORT
from roamrank.operators import joins, sizing
from roamrank.operators.matrix import RatingMatrix, union_sides
from roamrank.sources import scratch

# Destinations with a degree below this multiple of the minimum are checked for cascading removals.
_LOW_DEGREE_FACTOR = 4


def find_k_core(valid_ratings: DataFrame, min_degree: int = MIN_SUPPORT) -> DataFrame:
    """Return the edges of the k-core, with the degrees of both endpoints.

    The k-core is the largest subgraph in which every node has at least ``min_degree`` neighbors.
    Each pass computes degrees over the whole matrix and drops destinations below the minimum.
    One removal can trigger a long cascade, so the edges of low-degree destinations are also
    peeled to convergence within each task. A cascade then costs one pass rather than one per step.
    """
    with RatingMatrix(valid_ratings) as matrix:
        cells = remaining = matrix.cells.select("user_id", "dest_id")
        while True:
            users = remaining.groupBy("user_id").agg(F.count("*").alias("user_degree"))
            users = users.where(F.col("user_degree") >= min_degree)
            edges = matrix.join_travelers(remaining, users)
            degrees = scratch.stage(
                edges.groupBy("dest_id").agg(F.count("*").alias("dest_degree"))
            )
            low_degree = degrees.where(
                F.col("dest_degree") < _LOW_DEGREE_FACTOR * min_degree
            )
            lowest_degree, num_edges = low_degree.agg(
                F.min("dest_degree"), F.sum("dest_degree")
            ).first()
            if lowest_degree is None or lowest_degree >= min_degree:
                core = scratch.stage(matrix.join_destinations(edges, degrees))
                return core.select("user_id", "dest_id", "user_degree", "dest_degree")
            candidates = matrix.join_destinations(edges, low_degree)
            pruned = _peel(
                _repartition_by_task_limit(candidates, num_edges, "dest_id"), min_degree
            )
            retained = scratch.stage(
                degrees.join(pruned, "dest_id", "anti").select("dest_id")
            )
            remaining = matrix.join_destinations(cells, retained)


def find_connected_components(valid_ratings: DataFrame) -> DataFrame:
    """Return ``side, id, component_id, num_users, num_destinations`` for every node in the graph.

    Each user is first contracted into their lowest destination id, which leaves a much smaller
    destination-only graph.
    """
    pairs = valid_ratings.select("user_id", "dest_id")
    user_nodes = scratch.stage(
        pairs.groupBy("user_id").agg(F.min("dest_id").alias("node"))
    )
    edges = (
        joins.lookup_join(pairs, user_nodes, "user_id")
        .select("dest_id", "node")
        .toDF("a", "b")
    )
    labels = label_components(edges)
    user_counts = user_nodes.groupBy("node").agg(F.count("*").alias("users"))
    component_stats = (
        labels.join(user_counts, "node", "left")
        .groupBy("label")
        .agg(
            F.min("node").alias("component_id"),
            F.sum("users").alias("num_users"),
            F.count("*").alias("num_destinations"),
        )
    )
    nodes = scratch.stage(
        joins.lookup_join(labels, component_stats, "label").drop("label")
    )
    users = joins.lookup_join(user_nodes, nodes, "node").drop("node")
    return union_sides(users, nodes.withColumnRenamed("node", "dest_id"))


def label_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Return ``node, label`` for undirected edges ``a, b``, with one label per component.

    Each task contracts its own edges to star graphs. Each node is then assigned to the star center
    that comes first in a new random order, and the remaining edges between groups go into the next
    pass. Each pass removes a constant fraction of nodes, so even long chains take only
    logarithmically many passes (Bögeholz, Brand and Todor, 2020). The last pass merges the stars
    in a single task once they fit. A component's label is the id of one of its nodes.
    """
    stars = scratch.stage(_contract_to_stars(edges, seed))
    if stars.count() <= limits.TASK_ROWS.of(edges.sparkSession):
        merged = _contract_to_stars(
            stars.select("node", "center").toDF("a", "b").coalesce(1), seed
        )
        return scratch.stage(merged.select("node", F.col("center").alias("label")))
    labels, cross_edges = _contract(stars)
    merged = label_components(
        _repartition_by_task_limit(cross_edges, cross_edges.count(), "a", "b"), seed + 1
    )
    return scratch.stage(_relabel(labels, "label", merged))


def _contract(stars: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each node's group as ``node, label``, and the distinct edges between groups."""
    labels = stars.groupBy("node").agg(F.min_by("center", "priority").alias("label"))
    labels = sizing.stage_unless_small(labels)
    cross_edges = _relabel(_relabel(stars, "center", labels), "node", labels)
    cross_edges = cross_edges.where(F.col("node") != F.col("center")).select(
        "center", "node"
    )
    return labels, scratch.stage(cross_edges.toDF("a", "b").distinct())


def _relabel(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = joins.lookup_join(rows, labels.toDF(column, "_new"), column, "left")
    return joined.withColumn(column, F.coalesce("_new", column)).select(*rows.columns)


def _repartition_by_task_limit(
    edges: DataFrame, num_edges: int, *range_cols: str
) -> DataFrame:
    """Use as few range partitions as the task limit allows, to maximize progress per task."""
    num_partitions = num_edges // limits.TASK_ROWS.of(edges.sparkSession) + 1
    return edges.repartitionByRange(num_partitions, *range_cols)


def _peel(edges: DataFrame, min_degree: int) -> DataFrame:
    """Return destinations that cannot be in the k-core, even if all edges in other tasks remain."""
    chunk_rows = limits.TASK_ROWS.of(edges.sparkSession)

    def peel_partition(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _peel_chunk(chunk, min_degree)
            for chunk in batches.iter_chunks(rows, chunk_rows)
        )

    return edges.mapInArrow(peel_partition, "dest_id bigint")


def _peel_chunk(edges: pa.Table, min_degree: int) -> pa.RecordBatch:
    """Iteratively remove nodes below ``min_degree`` and return the removed destination ids."""
    user_indices, user_ids = pd.factorize(edges["user_id"].to_numpy())
    dest_indices, dest_ids = pd.factorize(edges["dest_id"].to_numpy())
    # Both sides share one index space: destinations first, then users.
    endpoints = np.stack([dest_indices, user_indices + len(dest_ids)])
    degrees = np.empty(len(dest_ids) + len(user_ids), np.int64)
    degrees[endpoints] = (
        edges["dest_degree"].to_numpy(),
        edges["user_degree"].to_numpy(),
    )
    neighbors = endpoints[::-1].ravel()[np.argsort(endpoints.ravel())]
    offsets = np.concatenate([[0], np.cumsum(np.bincount(endpoints.ravel()))])
    to_drop = np.flatnonzero(degrees < min_degree).tolist()
    while to_drop:
        node = to_drop.pop()
        for neighbor in neighbors[offsets[node] : offsets[node + 1]].tolist():
            degrees[neighbor] -= 1
            if degrees[neighbor] == min_degree - 1:
                to_drop.append(neighbor)
    return pa.record_batch({"dest_id": dest_ids[degrees[: len(dest_ids)] < min_degree]})


def _contract_to_stars(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the smallest priority value in its chunk-local component."""
    chunk_rows = limits.TASK_ROWS.of(edges.sparkSession)

    def to_stars(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batches.iter_chunks(rows, chunk_rows):
            endpoints, nodes = pd.factorize(np.concatenate([chunk["a"], chunk["b"]]))
            priority = pd.util.hash_array(nodes + seed).view(np.int64)
            order = np.argsort(priority)
            endpoint_ranks = np.argsort(order)[endpoints].reshape(2, -1)
            centers = order[_find_component_roots(endpoint_ranks, len(nodes))]
            yield pa.record_batch(
                {
                    "node": nodes[order],
                    "center": nodes[centers],
                    "priority": priority[centers],
                }
            )

    return edges.mapInArrow(to_stars, "node bigint, center bigint, priority bigint")


def _find_component_roots(endpoints: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the lowest index in each node's component. ``endpoints`` has one column per edge."""
    parents = np.arange(num_nodes)
    while endpoints.size:
        # Union-find: attach each edge's higher endpoint to its lower one, then compress paths.
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return parents
