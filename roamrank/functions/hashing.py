"""Seeded, hash-based random values that depend only on row values, not order or partitioning."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 42
NUM_BUCKETS = 10_000


def bucket(*ids: Column | str, seed: int = SEED) -> Column:
    """Return a hash bucket from 0 to 9999 that any system with MD5 can reproduce.

    The bucket is the first eight hex digits of the MD5 of ``<seed>:<id>:<id>...``, modulo 10000.
    """
    digest = F.md5(F.concat_ws(":", F.lit(seed), *ids))
    return (
        F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % NUM_BUCKETS
    ).cast("int")


def draw(
    salt: str, *ids: Column | str, below: Column | int, seed: int = SEED
) -> Column:
    """Return a uniform integer in ``[0, below)``. Different salts give independent values."""
    return F.pmod(F.xxhash64(F.lit(f"{seed}:{salt}"), *ids), F.lit(below))


def uniform(salt: str, *ids: Column | str, seed: int = SEED) -> Column:
    """Return a uniform double in ``[0, 1)``."""
    steps = 2**53
    return draw(salt, *ids, below=steps, seed=seed) / steps


def checksum(*dfs: DataFrame, seed: float = SEED) -> str:
    """Compute a checksum of all rows that is independent of row order and partitioning."""
    hashes = [df.select(F.xxhash64(F.lit(seed), "*").alias("hash")) for df in dfs]
    (total,) = (
        reduce(DataFrame.union, hashes)
        .agg(F.sum(F.expr("hash::decimal(28,0)")))
        .first()
    )
    return f"{int(total or 0) % 2**64:016x}"
