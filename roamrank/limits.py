"""Configurable size limits used to select an execution strategy.

Data that exceeds a limit falls back to a partitioned strategy and is never dropped. Results are
identical up to rounding in sums; only approximate searches may miss different entries, within their
documented error. Set limits like any other Spark option, with ``--conf`` or ``spark.conf.set``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """A positive integer setting read from the Spark session configuration."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured for this session, or the default if unset."""
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be at least 1, got {value}")
        return value


# Maximum number of vectors, or rows of a per-destination table, to broadcast.
BROADCAST_ROWS = Limit("spark.roamrank.broadcastRows", 100_000)

# Maximum number of narrow rows (ratings, links) that a task holds in memory at once.
TASK_ROWS = Limit("spark.roamrank.taskRows", 2_000_000)

# Destinations per chunk of a traveler's history when histories are expanded into pairs.
HISTORY_CHUNK_SIZE = Limit("spark.roamrank.historyPiece", 4_096)

# Bytes per bucket of a static table used for stream-static traveler lookups.
BUCKET_BYTES = Limit("spark.roamrank.bucketBytes", 32 << 20)

# Maximum number of input files per streaming micro-batch.
BATCH_FILES = Limit("spark.roamrank.batchFiles", 1_000)
