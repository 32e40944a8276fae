"""Alternating least squares with one pass over a narrow matrix per iteration.

The destination factors are broadcast. Each task fits its users' factors and immediately accumulates
partial normal equations for the destinations they rated. Only these partial sums are shuffled, so
shuffle volume depends on the number of tasks rather than the number of ratings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamrank.functions import batches
from roamrank.operators import equations, sizing
from roamrank.operators.equations import MatrixEntries, Grid
from roamrank.operators.matrix import RatingMatrix


class NarrowLayout:
    """Fits a parameter grid to a matrix whose destination count is within the broadcast limit."""

    def __init__(self, matrix: RatingMatrix, grid: Grid) -> None:
        self._matrix, self._grid = matrix, grid

    def fit_travelers(self, destinations: DataFrame) -> DataFrame:
        """Fit ``user_id, features`` with the given ``dest_id, features`` held fixed."""
        factors_bc = self._share(destinations)
        grid = self._grid
        chunk_cells = sizing.chunk_cells(destinations.sparkSession)

        def fit(histories: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in batches.iter_chunks(
                histories, chunk_cells, counting="dest_id"
            ):
                _, user_factors = _fit_chunk(chunk, factors_bc, grid)
                features = batches.from_matrix(
                    np.hstack(user_factors, dtype=np.float32)
                )
                user_ids = chunk["user_id"].combine_chunks()
                yield pa.record_batch({"user_id": user_ids, "features": features})

        return self._matrix.histories.mapInArrow(
            fit, "user_id bigint, features array<float>"
        )

    def iterate(self, destinations: DataFrame, num_iterations: int) -> DataFrame:
        """Run the iterations (at least one) and return ``dest_id, features, explained, penalty``."""
        factors_bc = self._share(destinations)
        for _ in range(num_iterations - 1):
            previous_bc = factors_bc
            factors_bc = self._share(self._next_destinations(factors_bc))
            previous_bc.destroy()
        dest_factors = self._next_destinations(factors_bc).toArrow()
        factors_bc.destroy()
        return destinations.sparkSession.createDataFrame(dest_factors)

    def _share(self, destinations: DataFrame) -> Broadcast:
        """Broadcast the sorted destination ids and each setting's factors in the same order."""
        table = destinations.select("dest_id", "features").toArrow().sort_by("dest_id")
        features = batches.to_matrix(table["features"]) if table else np.empty((0, 0))
        ids = table["dest_id"].to_numpy()
        factors = equations.split_by_setting(features, self._grid)
        return destinations.sparkSession.sparkContext.broadcast((ids, factors))

    def _next_destinations(self, factors_bc: Broadcast) -> DataFrame:
        histories = self._matrix.histories
        grid = self._grid
        chunk_cells = sizing.chunk_cells(histories.sparkSession)
        num_tasks = sizing.full_parallelism(histories.sparkSession)
        num_ids = len(factors_bc.value[0])
        block_size = num_ids // num_tasks + 1

        def compute_partial_sums(
            rows: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            """Yield partial sums for this partition's destinations, one row per block."""
            implicit_term = equations.compute_implicit_term(
                [x[:0] for x in factors_bc.value[1]], grid
            )
            sums = np.zeros((num_ids, len(implicit_term)))
            for chunk in batches.iter_chunks(rows, chunk_cells, counting="dest_id"):
                cells, user_factors = _fit_chunk(chunk, factors_bc, grid)
                implicit_term += equations.compute_implicit_term(user_factors, grid)
                for dest_indices, dest_sums in equations.accumulate_normal_equations(
                    cells.swapped(), user_factors
                ):
                    sums[dest_indices] += dest_sums
            for start in range(0, num_ids, block_size):
                block = sums[start : start + block_size]
                indices = np.flatnonzero(block[:, 0])
                arrays = [
                    batches.from_matrix(x.reshape(1, -1))
                    for x in (block[indices], implicit_term)
                ]
                columns = [[start], batches.to_lists(indices, [len(indices)]), *arrays]
                yield pa.record_batch(columns, ["first", "seen", "sums", "common"])

        def solve_block(
            partial_sums: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            """Merge one block's partial sums batch by batch, then solve its normal equations."""
            implicit_term = equations.compute_implicit_term(
                [x[:0] for x in factors_bc.value[1]], grid
            )
            sums = np.zeros((block_size, len(implicit_term)))
            start = None
            for batch in partial_sums:
                start = batch["first"][0].as_py()
                implicit_term += batches.to_matrix(batch["common"]).sum(axis=0)
                for indices, partial in zip(batch["seen"], batch["sums"]):
                    sums[indices.values.to_numpy()] += np.reshape(
                        partial.values, (-1, len(implicit_term))
                    )
            if start is not None:
                ids = factors_bc.value[0][start : start + block_size]
                solution = equations.solve(sums[: len(ids)] + implicit_term, grid)
                yield pa.record_batch({"dest_id": ids, **solution})

        schema = (
            "first bigint, seen array<bigint>, sums array<double>, common array<double>"
        )
        # Use one task per block. Hash partitioning would give some tasks several and require a sort.
        return (
            histories.coalesce(num_tasks)
            .mapInArrow(compute_partial_sums, schema)
            .repartitionById(num_tasks, (F.col("first") / block_size).cast("int"))
            .mapInArrow(solve_block, f"dest_id bigint, {equations.SOLUTION_SCHEMA}")
        )


def _fit_chunk(
    chunk: pa.Table, factors_bc: Broadcast, grid: Grid
) -> tuple[MatrixEntries, list[np.ndarray]]:
    """Return the matrix entries and per-setting user factors for a chunk of histories."""
    dest_ids, dest_factors = factors_bc.value
    dest_indices = pd.Index(dest_ids).get_indexer(
        batches.flatten_values(chunk["dest_id"])
    )
    counts = batches.flatten_values(chunk["rows"])
    totals = batches.flatten_values(chunk["total"])
    cells = MatrixEntries.of(
        (batches.list_parent_indices(chunk["dest_id"]), dest_indices),
        counts,
        totals,
        grid[0],
    )
    return cells, equations.fit(cells, dest_factors, grid)
