"""Hash-partitioned lookup tables for repeated stream-static joins on ``user_id``."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamrank import limits
from roamrank.operators import sizing
from roamrank.sources import scratch


class TravelerLookup:
    """Prunes a static table to the ``user_id`` hash buckets that a micro-batch needs.

    The table is partitioned lazily on the second lookup, since a full scan is cheaper for a
    single-batch run. A table that fits in one bucket is never partitioned.
    """

    def __init__(self, df: DataFrame) -> None:
        spark = df.sparkSession
        self._table = df
        self._num_buckets = math.ceil(
            sizing.estimated_bytes(df) / limits.BUCKET_BYTES.of(spark)
        )
        self._folder = scratch.new_folder(spark)
        self._laid_out: DataFrame | None = None
        self._lookups = 0

    def around(self, batch_df: DataFrame) -> DataFrame:
        """Return a superset of the table's rows for the users in ``batch_df``."""
        self._lookups += 1
        if self._lookups == 1 or self._num_buckets <= 1:
            return self._table
        if self._laid_out is None:
            bucketed_df = self._table.withColumn("_bucket", self._bucket()).hint(
                "rebalance", "_bucket"
            )
            self._laid_out = scratch.stage_in(self._folder, bucketed_df, ["_bucket"])
        batch_buckets = [
            bucket for bucket, in batch_df.select(self._bucket()).distinct().collect()
        ]
        return self._laid_out.filter(F.col("_bucket").isin(batch_buckets)).drop(
            "_bucket"
        )

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("user_id"), F.lit(self._num_buckets))
