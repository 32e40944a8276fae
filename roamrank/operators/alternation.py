"""Alternating least squares as Spark aggregations (Zhou, Wilkinson, Schreiber and Pan, 2008).

Each id's normal equations are partially aggregated in the partitions that hold its ratings, so a
hot destination costs no more than any other, and training can resume from stored vectors.
Initialization depends only on the ids and the seed, and both layouts do the same arithmetic. The
model is therefore deterministic for a given seed, regardless of data or cluster size, up to
floating-point rounding in sums.

Settings that differ only in rank, regularization and seed are trained together as a ``grid``.
``features`` then holds the concatenation of an id's vectors for all of those settings.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamrank import parallel
from roamrank.functions.hashing import uniform
from roamrank.model import FactorModel, ALSSettings
from roamrank.operators.equations import Grid
from roamrank.operators.matrix import RatingMatrix
from roamrank.operators.narrow_alternation import NarrowLayout
from roamrank.operators.wide_alternation import WideLayout
from roamrank.sources import scratch


def train(matrix: RatingMatrix, grid: Grid) -> dict[ALSSettings, FactorModel]:
    """Train one model per entry in ``grid``, batching compatible settings together."""
    settings_groups = defaultdict(list)
    for settings in grid:
        settings_groups[settings.max_iter, settings.implicit, settings.alpha].append(
            settings
        )
    models = {}
    for group in settings_groups.values():
        models.update(zip(group, _train_grid(matrix, group)))
    return models


def fit_travelers(
    matrix: RatingMatrix, destinations: DataFrame, grid: Grid
) -> DataFrame:
    """Solve for the traveler vectors with the destination vectors held fixed.

    ``destinations`` must contain exactly the destinations in ``matrix``.
    """
    return _choose_layout(matrix, grid).fit_travelers(destinations)


def iterate(
    matrix: RatingMatrix, destinations: DataFrame, grid: Grid, times: int = 1
) -> DataFrame:
    """Run ``times`` ALS iterations from ``destinations`` and return the new destination vectors.

    Each iteration fits the travelers first, then the destinations. The result does not depend on
    the lineage of ``destinations``. For explicit ratings, the loss can be derived from the result
    without another pass: it is the sum of the squared ratings, minus all destinations'
    ``explained``, plus their ``penalty``.
    """
    return (
        _choose_layout(matrix, grid).iterate(destinations, times)
        if times
        else destinations
    )


def _choose_layout(matrix: RatingMatrix, grid: Grid) -> NarrowLayout | WideLayout:
    return (NarrowLayout if matrix.is_narrow else WideLayout)(matrix, grid)


def _train_grid(matrix: RatingMatrix, grid: Grid) -> list[FactorModel]:
    initial = matrix.destination_ids().withColumn(
        "features", F.concat(*map(_initialize_vector, grid))
    )
    previous = iterate(
        matrix, initial, grid, grid[0].max_iter - 1 if matrix.summary.num_rows else 0
    )
    users, destinations = parallel.run(
        initial.sparkSession,
        lambda: _stage_per_setting(
            fit_travelers(matrix, previous, grid), "user_id", grid
        ),
        lambda: _stage_per_setting(iterate(matrix, previous, grid), "dest_id", grid),
    )
    return list(
        map(FactorModel, users, destinations, [settings.rank for settings in grid])
    )


def _stage_per_setting(side: DataFrame, key: str, grid: Grid) -> list[DataFrame]:
    """Split the concatenated vectors into one DataFrame per setting.

    The vectors are staged as separate columns of one table, so each read can prune the others.
    """
    ranks = [settings.rank for settings in grid]
    vector_columns = {
        f"from_{start}": F.slice("features", start, rank).cast("array<float>")
        for start, rank in zip(accumulate(ranks, initial=1), ranks)
    }
    staged = scratch.stage(
        side.withColumns(vector_columns).select(key, *vector_columns)
    )
    return [
        staged.select(key, F.col(name).alias("features")) for name in vector_columns
    ]


def _initialize_vector(settings: ALSSettings) -> Column:
    def initial_value(position: Column) -> Column:
        return (
            uniform("start", "dest_id", position, seed=settings.seed)
            / settings.rank**0.5
        )

    return F.transform(F.sequence(F.lit(1), F.lit(settings.rank)), initial_value)
