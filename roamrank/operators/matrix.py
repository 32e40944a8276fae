"""The user-destination rating matrix, partitioned and cached for iterative algorithms."""

from __future__ import annotations

import math
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamrank import limits
from roamrank.operators import joins, sizing

# Block size as a fraction of the task row limit, since each cell may need its own factor vector.
_BLOCK_FRACTION = 1 / 8


@dataclass(frozen=True)
class Summary:
    """Rating statistics used to choose the matrix layout and compute error metrics."""

    num_rows: int
    num_destinations: int
    mean_rating: float | None
    sum_of_squares: float


@dataclass(frozen=True)
class Blocks:
    """Matrix cells grouped by owner into bounded-size blocks. Only hot owners span several blocks.

    ``cells`` has ``block, owner, partner, rows, total`` and is partitioned by block. ``routes``
    maps each partner's ``id`` to the ``blocks`` that reference it.
    """

    cells: DataFrame
    routes: DataFrame
    hot_owners: list[int]


def summarize(valid_ratings: DataFrame) -> Summary:
    """Compute rating statistics in one scan that shuffles only per-destination sums."""
    per_destination = valid_ratings.groupBy("dest_id").agg(
        F.count("*").alias("rows"),
        F.sum("rating").alias("total"),
        F.sum(F.col("rating") * F.col("rating")).alias("squares"),
    )
    totals = per_destination.agg(
        F.zeroifnull(F.sum("rows")).alias("num_rows"),
        F.count("*").alias("num_destinations"),
        (F.sum("total") / F.sum("rows")).alias("mean_rating"),
        F.zeroifnull(F.sum("squares")).alias("sum_of_squares"),
    )
    return Summary(**totals.first().asDict())


class RatingMatrix:
    """Caches one cell per rated pair, and joins per-user and per-destination values to cells.

    The matrix ``is_narrow`` if its destination count is within the broadcast limit, which also
    bounds the number of cells per user. Its cells are then partitioned by user once and never
    reshuffled. In a wide matrix, both joins shuffle and salt their hot keys.

    Use it as a context manager, and stage any result that must outlive the ``with`` block.
    """

    def __init__(self, valid_ratings: DataFrame) -> None:
        spark = valid_ratings.sparkSession
        self.summary = summarize(valid_ratings)
        self.is_narrow = self.summary.num_destinations <= limits.BROADCAST_ROWS.of(
            spark
        )
        self._cells = valid_ratings.groupBy("user_id", "dest_id").agg(
            F.count("*").alias("rows"), F.sum("rating").alias("total")
        )
        if self.is_narrow:
            num_partitions = sizing.task_count(spark, self.summary.num_rows)
            self._cells = self._cells.repartition(num_partitions, "user_id")
        self._caches = ExitStack()

    def __enter__(self) -> RatingMatrix:
        return self

    def __exit__(self, *_: object) -> None:
        self.close()

    def close(self) -> None:
        """Release all caches."""
        self._caches.close()

    @cached_property
    def cells(self) -> DataFrame:
        """The rating count (``rows``) and rating sum (``total``) per ``user_id, dest_id`` pair."""
        cells = self._cells
        return self._cache(
            cells.sortWithinPartitions("user_id") if self.is_narrow else cells
        )

    @cached_property
    def histories(self) -> DataFrame:
        """The cells of a narrow matrix, collected into parallel arrays with one row per user."""
        if not self.is_narrow:
            raise ValueError("A history in a wide matrix may be too long for one row")
        fields = ("dest_id", "rows", "total")
        grouped = self._cells.groupBy("user_id").agg(
            F.collect_list(F.struct(*fields)).alias("cell")
        )
        return self._cache(
            grouped.select("user_id", *[f"cell.{name}" for name in fields])
        )

    @cached_property
    def traveler_blocks(self) -> Blocks:
        """The cells grouped into blocks by user."""
        return self._in_blocks("user_id", "dest_id")

    @cached_property
    def destination_blocks(self) -> Blocks:
        """The cells grouped into blocks by destination."""
        return self._in_blocks("dest_id", "user_id")

    def means(self) -> DataFrame:
        """Return the ``mean`` rating for each ``user_id, dest_id`` pair."""
        mean = (F.col("total") / F.col("rows")).alias("mean")
        return self.cells.select("user_id", "dest_id", mean)

    def beside_cells(self, df: DataFrame) -> DataFrame:
        """Co-partition ``df`` with a narrow matrix so that their union needs no shuffle."""
        if not self.is_narrow:
            return df
        num_partitions = sizing.task_count(df.sparkSession, self.summary.num_rows)
        return df.repartition(num_partitions, "user_id")

    def destination_ids(self) -> DataFrame:
        """Return the distinct ``dest_id`` values in the matrix."""
        if self.is_narrow:
            dest_ids = self.histories.select(F.explode("dest_id").alias("dest_id"))
        else:
            dest_ids = self.cells.select("dest_id")
        return dest_ids.distinct()

    def join_destinations(self, cells: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Inner-join cells to ``lookup_df``, which has at most one row per rated destination."""
        if self.is_narrow:
            return cells.join(F.broadcast(lookup_df), "dest_id")
        return joins.salted_join(
            cells, lookup_df, ["dest_id"], "inner", self._hot_destinations
        )

    def join_travelers(self, cells: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Inner-join cells to ``lookup_df``, which has at most one row per user."""
        if self.is_narrow:
            return cells.join(lookup_df.hint("merge"), "user_id")
        return joins.salted_join(
            cells, lookup_df, ["user_id"], "inner", self._hot_travelers
        )

    def _in_blocks(self, owner_col: str, partner_col: str) -> Blocks:
        cells = self.cells.withColumnsRenamed(
            {owner_col: "owner", partner_col: "partner"}
        )
        spark = cells.sparkSession
        min_blocks = math.ceil(
            self.summary.num_rows / (_BLOCK_FRACTION * limits.TASK_ROWS.of(spark))
        )
        num_tasks = sizing.full_parallelism(spark)
        # Blocks are hash-partitioned, so use several per partition to balance the load.
        num_blocks = max(min_blocks, 4 * num_tasks)
        hot_keys = joins.find_hot_keys(cells, "owner", parts=num_blocks)
        salt = F.pmod(F.xxhash64("partner"), joins.salt_bucket_count("owner", hot_keys))
        block_id = F.pmod(F.xxhash64("owner", salt), F.lit(num_blocks))
        partitioned = cells.withColumn("block", block_id).repartition(
            num_tasks, "block"
        )
        partitioned = self._cache(partitioned.sortWithinPartitions("block"))
        routes = partitioned.groupBy(F.col("partner").alias("id")).agg(
            F.collect_set("block")
        )
        return Blocks(
            partitioned, self._cache(routes.toDF("id", "blocks")), list(hot_keys)
        )

    def _cache(self, df: DataFrame) -> DataFrame:
        return self._caches.enter_context(sizing.cached(df))

    @cached_property
    def _hot_destinations(self) -> dict[int | None, int]:
        return joins.find_hot_keys(self.cells, "dest_id")

    @cached_property
    def _hot_travelers(self) -> dict[int | None, int]:
        return joins.find_hot_keys(self.cells, "user_id")


def union_sides(users: DataFrame, destinations: DataFrame) -> DataFrame:
    """Union per-user and per-destination rows into one table keyed by ``side`` and ``id``."""
    return _label_side(users, "user", "user_id").unionByName(
        _label_side(destinations, "destination", "dest_id")
    )


def _label_side(df: DataFrame, side: str, key: str) -> DataFrame:
    value_cols = [name for name in df.columns if name != key]
    return df.select(F.lit(side).alias("side"), F.col(key).alias("id"), *value_cols)
