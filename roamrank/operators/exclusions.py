"""Pairs to exclude from a vector search, such as destinations a traveler has already seen."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamrank.operators import joins


@dataclass(frozen=True)
class Exclusions:
    """Query-candidate pairs to exclude from search results.

    ``pairs`` holds the candidate id and the query column named by ``key``; duplicates are allowed.
    If ``as_of`` names a query column, a pair is excluded only if its ``since`` is at or before that
    column's time.

    ``listed_in`` names a query column with precomputed excluded ids, covering at least the search's
    broadcast candidates. When it is set, ``pairs`` is read only for additional tiles.
    """

    pairs: DataFrame
    key: str = "user_id"
    as_of: str | None = None
    listed_in: str | None = None

    def attach(
        self, queries: DataFrame, candidate_id: str, also_by: Sequence[str] = ()
    ) -> DataFrame:
        """Add ``_banned``, an array of distinct excluded candidate ids, to ``queries``.

        The first column of ``queries`` must be a unique id. Callers bound the array size by
        limiting the candidates in ``pairs`` for each value of ``also_by``.
        """
        if self.listed_in and not also_by:
            return queries.withColumnRenamed(self.listed_in, "_banned")
        join_keys = [self.key, *also_by]
        if self.as_of is None:
            exclusion_lists = self.pairs.groupBy(*join_keys).agg(
                F.collect_set(candidate_id).alias("_banned")
            )
            return self._join(queries, exclusion_lists, join_keys)
        earliest = self.pairs.groupBy(*join_keys, candidate_id).agg(
            F.min("since").alias("since")
        )
        exclusions_agg = F.collect_list(F.struct(candidate_id, "since")).alias(
            "_banned"
        )
        joined = self._join(
            queries, earliest.groupBy(*join_keys).agg(exclusions_agg), join_keys
        )
        active_exclusions = F.filter("_banned", lambda x: x.since <= F.col(self.as_of))
        return joined.withColumn("_banned", active_exclusions[candidate_id])

    def _join(
        self, queries: DataFrame, exclusion_lists: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        # Always salt: even a small set of queries is expensive when they share one long list.
        query_id = queries.columns[0]
        hot_keys = (
            {} if self.key == query_id else joins.find_hot_keys(queries, self.key)
        )
        return joins.salted_join(
            queries, exclusion_lists, join_keys, "left", hot_keys, by=query_id
        )
