"""Train/test split strategies for ratings."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamrank.functions.hashing import NUM_BUCKETS, SEED, bucket
from roamrank.functions.ratings import is_valid
from roamrank.operators import joins, sizing
from roamrank.sources import scratch

TRAIN_TEST_WEIGHTS = (0.8, 0.2)
TRAIN_FRACTION = TRAIN_TEST_WEIGHTS[0]

# A function that splits valid ratings into training and test sets.
Split = Callable[[DataFrame], Sequence[DataFrame]]


def by_hash(
    rows: DataFrame, weights: Sequence[float] = TRAIN_TEST_WEIGHTS, seed: int = SEED
) -> list[DataFrame]:
    """Split ``rows`` by hash into disjoint sets in proportion to ``weights``.

    Assignment depends only on ``user_id`` and ``dest_id``, so it is stable across clusters and as
    data grows, and duplicate pairs cannot leak between splits. The splits are staged, so each row
    is hashed only once.
    """
    if min(weights) < 0 or sum(weights) <= 0:
        raise ValueError(f"Weights must not be negative or all zero: {weights}")
    upper_bounds = [
        round(NUM_BUCKETS * total / sum(weights)) for total in accumulate(weights)
    ]
    split_index = sum((F.col("_bucket") >= bound).cast("int") for bound in upper_bounds)
    labeled = rows.withColumn("_bucket", _pair_bucket(seed)).withColumn(
        "_part", split_index
    )
    return _stage_parts(labeled.drop("_bucket"), len(weights))


def at_random(
    rows: DataFrame, weights: Sequence[float] = TRAIN_TEST_WEIGHTS, seed: int = SEED
) -> list[DataFrame]:
    """Randomly split ``rows`` into disjoint sets. Reproducible only with the same file layout.

    The splits are staged, so later reads see the same assignment regardless of any changes to
    the cluster.
    """
    splits = rows.randomSplit([float(weight) for weight in weights], seed)
    labeled = [
        split.withColumn("_part", F.lit(index)) for index, split in enumerate(splits)
    ]
    return _stage_parts(reduce(DataFrame.union, labeled), len(splits))


def by_latest(valid: DataFrame) -> list[DataFrame]:
    """Return the training and test sets assigned by :func:`label_latest`."""
    labeled = scratch.stage(label_latest(valid), partition_by=["split"])
    return [
        labeled.filter(F.col("split") == label).drop("split")
        for label in ("train", "test")
    ]


METHODS: dict[str, Split] = {"hash": by_hash, "random": at_random, "latest": by_latest}


def fold_number(num_folds: int, seed: int = SEED) -> Column:
    """Return each row's 0-based fold index among ``num_folds`` equal hash ranges."""
    return F.floor(_pair_bucket(seed) * num_folds / NUM_BUCKETS).cast("int")


def label_by_hash(
    rows: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add the ``bucket`` and ``split`` that :func:`by_hash` would assign to each row."""
    bucketed = rows.withColumn("bucket", _pair_bucket(seed))
    return bucketed.withColumn(
        "split", _split_label(F.col("bucket") < round(train_fraction * NUM_BUCKETS))
    )


def label_at_random(
    rows: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a random ``split`` label to each row. Reproducible only with the same file layout."""
    return rows.withColumn("split", _split_label(F.rand(seed) < train_fraction))


def label_latest(valid: DataFrame) -> DataFrame:
    """Add a ``split`` that holds out each traveler's latest destination, if they rated several."""
    # Bitwise NOT reverses the id order without overflow, so ties resolve to the lowest id.
    latest = F.max_by("dest_id", F.struct("rated_at", F.bitwise_not("dest_id")))
    has_multiple = F.min("dest_id") < F.max("dest_id")
    held_out = valid.groupBy("user_id").agg(
        F.when(has_multiple, latest).alias("held_out")
    )
    joined = joins.lookup_join(valid, held_out, "user_id")
    is_training = ~F.col("dest_id").eqNullSafe(F.col("held_out"))
    return joined.select(*valid.columns, _split_label(is_training).alias("split"))


def sizes(
    ratings: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> DataFrame:
    """Return one row with the hash split sizes and the counts of cold-start test rows."""
    valid = label_by_hash(ratings.filter(is_valid()), train_fraction, seed)
    is_test = F.col("split") == "test"
    cold_destinations = (
        valid.groupBy("dest_id").agg(F.every(is_test).alias("cold")).filter("cold")
    )
    per_user = (
        joins.lookup_join(
            valid, sizing.stage_unless_small(cold_destinations), "dest_id", "left"
        )
        .groupBy("user_id")
        .agg(
            F.count_if(~is_test).alias("train"),
            F.count_if(is_test).alias("test"),
            F.count("cold").alias("cold"),
        )
    )
    train = F.col("train")
    test = F.col("test")
    cold = F.col("cold")

    def sum_or_zero(column: Column) -> Column:
        return F.zeroifnull(F.sum(column))

    totals = per_user.agg(
        sum_or_zero(train).alias("num_train"),
        sum_or_zero(test).alias("num_test"),
        (100 * F.sum(train) / F.sum(train + test)).alias("train_pct"),
        sum_or_zero(F.when(train == 0, test)).alias("num_cold_user"),
        sum_or_zero(cold).alias("num_cold_destination"),
        sum_or_zero(F.when(train > 0, test - cold)).alias("num_scorable"),
    )
    return totals.select(
        ratings.agg(F.count_if(~is_valid())).scalar().alias("num_invalid"), "*"
    )


def _stage_parts(labeled: DataFrame, num_splits: int) -> list[DataFrame]:
    staged = scratch.stage(labeled, partition_by=["_part"])
    return [
        staged.filter(F.col("_part") == index).drop("_part")
        for index in range(num_splits)
    ]


def _pair_bucket(seed: int) -> Column:
    return bucket("user_id", "dest_id", seed=seed)


def _split_label(is_training: Column) -> Column:
    return F.when(is_training, "train").otherwise("test")
