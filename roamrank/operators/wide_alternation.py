"""Alternating least squares for cases where neither factor matrix is small enough to broadcast.

Matrix entries are partitioned into blocks once per side and stay in place. In each half-iteration,
a block receives only the factor vectors its entries reference, once each for the whole parameter
grid, and solves for its ids. Only hot keys span multiple blocks; their partial sums are aggregated
before solving.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roamrank.functions import batches
from roamrank.operators import equations
from roamrank.operators.equations import MatrixEntries, Grid
from roamrank.operators.matrix import Blocks, RatingMatrix
from roamrank.sources import scratch

_SOLVED_SCHEMA = f"owner bigint, {equations.SOLUTION_SCHEMA}"


class WideLayout:
    """Fits a parameter grid to a rating matrix with any number of destinations."""

    def __init__(self, matrix: RatingMatrix, grid: Grid) -> None:
        self._matrix, self._grid = matrix, grid

    def fit_travelers(self, dest_factors: DataFrame) -> DataFrame:
        """Solve for ``user_id, features`` with the given ``dest_id, features`` held fixed."""
        fitted = self._fit_side(
            self._matrix.traveler_blocks, dest_factors["dest_id", "features"]
        )
        return fitted.selectExpr(
            "owner AS user_id", "features::array<float> AS features"
        )

    def iterate(self, dest_factors: DataFrame, num_iterations: int) -> DataFrame:
        """Run one or more ALS iterations and return ``dest_id, features, explained, penalty``."""

        def run_iteration(fixed_factors: DataFrame) -> DataFrame:
            user_factors = self._fit_side(
                self._matrix.traveler_blocks, fixed_factors["dest_id", "features"]
            )
            fitted = self._fit_side(
                self._matrix.destination_blocks, user_factors["owner", "features"]
            )
            return fitted.withColumnRenamed("owner", "dest_id")

        return scratch.stage_chain(dest_factors, [run_iteration] * num_iterations)

    def _fit_side(self, blocks: Blocks, fixed_factors: DataFrame) -> DataFrame:
        """Solve for the factors of each ``owner``, given the other side's ids and ``features``."""
        grid = self._grid
        hot_keys = blocks.hot_owners
        implicit_term = self._background(fixed_factors)
        schema = StructType.fromDDL(f"{_SOLVED_SCHEMA}, sums array<double>")
        empty_table = to_arrow_schema(schema).empty_table()

        def fit_block(block: pa.Table, block_factors: pa.Table) -> pa.Table:
            tables = map(
                pa.table,
                _fit_block(block, block_factors, grid, hot_keys, implicit_term),
            )
            return pa.concat_tables(
                [empty_table, *tables], promote_options="default"
            ).combine_chunks()

        def solve_hot_key(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = implicit_term
            for batch in record_batches:
                owner = batch["owner"][:1]
                sums = sums + batches.to_matrix(batch["sums"]).sum(
                    axis=0, keepdims=True
                )
            yield pa.record_batch({"owner": owner, **equations.solve(sums, grid)})

        routed = blocks.routes.join(fixed_factors.toDF("id", "features"), "id")
        factors_by_block = routed.select(
            F.explode("blocks").alias("block"), "id", "features"
        )
        cogrouped = blocks.cells.groupBy("block").cogroup(
            factors_by_block.groupBy("block")
        )
        fitted = scratch.stage(cogrouped.applyInArrow(fit_block, schema))
        solved = fitted.where(F.isnull("sums")).drop("sums")
        if not hot_keys:
            return solved
        partial_sums = fitted.where(F.isnotnull("sums")).select("owner", "sums")
        return solved.union(
            partial_sums.groupBy("owner").applyInArrow(solve_hot_key, _SOLVED_SCHEMA)
        )

    def _background(self, fixed_factors: DataFrame) -> np.ndarray | float:
        """Compute the implicit-feedback term shared by all owners, or 0 for an explicit model."""
        grid = self._grid
        if not grid[0].implicit:
            return 0.0

        def sum_batches(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in record_batches:
                vectors = equations.split_by_setting(
                    batches.to_matrix(batch["features"]), grid
                )
                sums = equations.compute_implicit_term(vectors, grid)
                yield pa.record_batch({"place": np.arange(len(sums)), "amount": sums})

        partial_sums = fixed_factors.select("features").mapInArrow(
            sum_batches, "place bigint, amount double"
        )
        return (
            partial_sums.groupBy("place")
            .sum("amount")
            .toArrow()
            .sort_by("place")[1]
            .to_numpy()
        )


def _fit_block(
    block: pa.Table,
    block_factors: pa.Table,
    grid: Grid,
    hot_keys: list[int],
    implicit_term: np.ndarray | float,
) -> Iterator[dict]:
    """Yield column dicts with solutions for a block's regular keys and partial sums for hot keys."""
    owner_indices, owner_ids = pd.factorize(block["owner"].to_numpy())
    coords = owner_indices, pd.Index(block_factors["id"].to_numpy()).get_indexer(
        block["partner"].to_numpy()
    )
    entries = MatrixEntries.of(
        coords, block["rows"].to_numpy(), block["total"].to_numpy(), grid[0]
    )
    fixed_factors = equations.split_by_setting(
        batches.to_matrix(block_factors["features"]), grid
    )
    is_hot = np.isin(owner_ids, hot_keys)
    for indices, sums in equations.accumulate_normal_equations(entries, fixed_factors):
        hot_mask = is_hot[indices]
        yield {
            "owner": owner_ids[indices[~hot_mask]],
            **equations.solve(sums[~hot_mask] + implicit_term, grid),
        }
        if hot_mask.any():
            yield {
                "owner": owner_ids[indices[hot_mask]],
                "sums": batches.from_matrix(sums[hot_mask]),
            }
