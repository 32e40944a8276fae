"""Shared ``foreachBatch`` runner for all streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roamrank.sources import files, scratch
from roamrank.sources.outputs import OutputTable


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its micro-batch handler and ``result`` table.

    On restart, Spark uses the checkpoint in ``out_dir`` to replay the unfinished batch with the
    same rows and batch ID. Output tables skip IDs they have already committed, which gives
    exactly-once results. The checkpoint and the tables must therefore be kept or deleted together.
    """

    rows: DataFrame
    on_batch: Callable[[DataFrame, int], None]
    result: OutputTable
    out_dir: str
    output_mode: str = "append"

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval like ``"1 minute"``, or else ``availableNow``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch.scope():
                self.on_batch(batch_df, batch_id)

        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.rows.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", files.join(self.out_dir, "checkpoint"))
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )

    def run(self, every: str | None = None) -> DataFrame:
        """Start the query, await termination and return the result table."""
        query = self.start(every)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result.read()


def sum_by_key(keys: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that groups by ``keys`` and sums all other columns."""

    def merge(df: DataFrame) -> DataFrame:
        value_cols = [name for name in df.columns if name not in keys]
        return df.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in value_cols])

    return merge
