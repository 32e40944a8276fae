"""Cogroup query rows with the bounded-size tiles of vectors they are compared against."""

from __future__ import annotations

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roamrank import limits
from roamrank.operators import joins, sizing

# Queries per salt bucket, as a fraction of the maximum tile size. At this size, comparison still
# costs far more than replicating the tile.
_LANE_FRACTION = 1 / 8

_TILE_LANE_KEYS = ("tile", "_lane")


def visit_tiles(
    visitors: DataFrame,
    residents: DataFrame,
    visitor_id: str,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Cogroup both inputs by ``tile`` and call ``compare(visitors, residents)`` on each group.

    ``visitors`` holds the query rows and ``residents`` the tile contents. Every queried tile must
    be non-empty and fit in one task. To handle skew, the queries for a hot tile are split into
    salt buckets (``_lane``), and the tile's rows are replicated to each bucket.
    """
    rows_per_bucket = math.ceil(
        _LANE_FRACTION * limits.BROADCAST_ROWS.of(visitors.sparkSession)
    )
    bucket_counts = visitors.groupBy("tile").agg(
        F.ceil(F.count("*") / rows_per_bucket).alias("_lanes")
    )
    bucket_counts = sizing.stage_unless_small(bucket_counts)
    salt = F.pmod(F.xxhash64(visitor_id), F.col("_lanes"))
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_lanes") - 1))
    # Cost scales with pair count rather than bytes, so AQE must not coalesce these partitions.
    num_partitions = sizing.full_parallelism(visitors.sparkSession)
    left, right = (
        # Re-alias the columns to avoid ambiguity when both sides derive from the same table.
        side.toDF(*side.columns)
        .repartition(num_partitions, *_TILE_LANE_KEYS)
        .groupBy(*_TILE_LANE_KEYS)
        for side in (
            joins.lookup_join(visitors, bucket_counts, "tile").withColumn(
                "_lane", salt
            ),
            residents.join(bucket_counts, "tile").withColumn("_lane", all_salts),
        )
    )
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def compare_group(queries: pa.Table, tile: pa.Table) -> pa.Table:
        return (
            compare(queries, tile).cast(arrow_schema)
            if queries.num_rows
            else arrow_schema.empty_table()
        )

    return left.cogroup(right).applyInArrow(compare_group, schema)
