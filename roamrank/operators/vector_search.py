"""Exact top-N search by dot product, with per-query exclusions.

Scores are computed as matrix products inside tasks, so Spark never materializes a row per scored
pair. The number of candidates determines the strategy:

* Candidates within the broadcast limit are broadcast, and the queries are scored in batches.
* Larger candidate sets are partitioned into tiles of that size, by norm or by direction. The first
  tile (the head) is searched as above. The remaining tiles are pruned per query to those that could
  still beat its N-th best score (Teflioudi, Gemulla and Mykytiuk, 2015).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roamrank import limits
from roamrank.functions import batches, blocks, vectors
from roamrank.operators import joins, ranking, search_tiles, sizing, tiles
from roamrank.operators.exclusions import Exclusions
from roamrank.sources import scratch

_ArrowRows = pa.RecordBatch | pa.Table


class VectorSearch:
    """Searches ``candidates``, a DataFrame with a 64-bit id and ``features``.

    If ``group`` names a string column, each query gets separate results for every group. An
    instance can be reused across query DataFrames, such as streaming micro-batches. Set
    ``equally_long`` when the candidate vectors have equal norms, to tile them by direction.
    """

    def __init__(
        self,
        candidates: DataFrame,
        rank: int,
        candidate_id: str = "dest_id",
        group: str | None = None,
        equally_long: bool = False,
    ) -> None:
        self._rank = rank
        self._id = candidate_id
        self._group = [group] if group else []
        self._candidates = candidates.select(candidate_id, *self._group, "features")
        self._tiled: DataFrame | None = None
        head = sizing.collect_if_small(self._candidates)
        if head is None:
            if equally_long and not group:
                self._tiled = search_tiles.tile_by_direction(self._candidates)
            else:
                self._tiled = search_tiles.tile_by_norm(
                    self._candidates, rank, self._group
                )
            head = self._tiled.filter("tile = 0").toArrow()
        self._head = candidates.sparkSession.sparkContext.broadcast(head)

    @property
    def is_broadcast(self) -> bool:
        """Whether all candidates fit within the broadcast limit."""
        return self._tiled is None

    def with_excluded(
        self, queries: DataFrame, exclusions: Exclusions, output_col: str
    ) -> DataFrame:
        """Add excluded ids as ``output_col`` for searches to reuse via ``Exclusions.listed_in``."""
        return self._for_head(queries, exclusions).withColumnRenamed(
            "_banned", output_col
        )

    def top(
        self,
        queries: DataFrame,
        n: int | Column,
        exclusions: Exclusions | None = None,
        rounded_ties: bool = False,
    ) -> DataFrame:
        """Return the top ``n`` candidates for each query, one row per match.

        ``queries`` must have a unique id as its first column and include ``features``; its other
        columns are passed through. The result adds ``rank``, the candidate id and ``score``. Ties
        are broken by ascending id; with ``rounded_ties``, scores are compared to nine decimals.
        """
        passthrough_cols = _passthrough_columns(queries, exclusions)
        active_queries = _with_result_limit(queries, n)
        if self.is_broadcast:
            matches = flatten(
                self._search_head(
                    active_queries, passthrough_cols, exclusions, rounded_ties
                )
            )
        else:
            matches = self._search_tiles(
                active_queries, [*passthrough_cols, "_wanted"], exclusions, rounded_ties
            )
            score = (
                vectors.rounded_sort_key("score") if rounded_ties else F.col("score")
            )
            window = Window.partitionBy(passthrough_cols[0], *self._group).orderBy(
                score.desc(), self._id
            )
            matches = matches.withColumn("rank", F.row_number().over(window))
            matches = matches.filter(
                F.col("rank") <= (n if isinstance(n, int) else F.col("_wanted"))
            )
        return matches.select(
            *passthrough_cols, *self._group, "rank", self._id, "score"
        )

    def top_lists(
        self,
        queries: DataFrame,
        n: int,
        exclusions: Exclusions | None = None,
        rounded_ties: bool = False,
    ) -> DataFrame:
        """Like :meth:`top`, but return one row per query with a possibly empty ``matches`` list."""
        if self._group:
            raise ValueError("Lists are not available for a grouped search")
        passthrough_cols = _passthrough_columns(queries, exclusions)
        if self.is_broadcast:
            return self._search_head(
                _with_result_limit(queries, n),
                passthrough_cols,
                exclusions,
                rounded_ties,
            )
        entries = F.sort_array(F.collect_list(F.struct("rank", self._id, "score")))
        matches = F.transform(entries, lambda entry: entry.dropFields("rank"))
        ranked = self.top(queries, n, exclusions, rounded_ties)
        match_lists = ranked.groupBy(passthrough_cols[0]).agg(matches.alias("matches"))
        joined = _with_result_limit(queries, n).join(
            match_lists, passthrough_cols[0], "left"
        )
        return joined.select(
            *passthrough_cols, F.coalesce("matches", F.array()).alias("matches")
        )

    def top_queries(
        self, queries: DataFrame, n: int, exclusions: Exclusions | None = None
    ) -> DataFrame:
        """Run the reverse search: return the top ``n`` queries per candidate, one row per match.

        Queries are scored in batches against one candidate tile at a time, so there is no limit
        on their number.
        """
        if self._group:
            raise ValueError(
                "The reverse question is not available for a grouped search"
            )
        query_id = queries.columns[0]
        candidate_id = self._id
        queries = queries.select(query_id, "features")
        if not self.is_broadcast:
            matches = []
            for (tile,) in self._tiled.select("tile").distinct().collect():
                tile_candidates = self._tiled.filter(F.col("tile") == tile)
                search = VectorSearch(tile_candidates, self._rank, candidate_id)
                matches.append(
                    scratch.stage(search.top_queries(queries, n, exclusions))
                )
                search._head.destroy()
            return reduce(DataFrame.union, matches)

        head = self._head
        chunk_rows = limits.BROADCAST_ROWS.of(queries.sparkSession)

        def search_partition(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = batches.iter_chunks(record_batches, chunk_rows)
            (block,) = blocks.build_blocks(head.value, candidate_id)
            return blocks.find_top_queries(chunks, block, n, query_id, candidate_id)

        active_queries = self._for_head(_with_result_limit(queries, n), exclusions)
        schema = f"{candidate_id} bigint, {query_id} bigint, score double"
        matches = active_queries.mapInArrow(search_partition, schema)
        ranked = ranking.top_per_group(
            matches, [candidate_id], [F.desc("score"), query_id], n
        )
        return ranked.select(candidate_id, "rank", query_id, "score")

    def _search_head(
        self,
        queries: DataFrame,
        passthrough_cols: list[str],
        exclusions: Exclusions | None,
        rounded_ties: bool,
    ) -> DataFrame:
        """Return ``passthrough_cols`` and per-group ``matches`` among the broadcast candidates."""
        head = self._head
        candidate_id = self._id
        group = self._group
        max_results = limits.TASK_ROWS.of(queries.sparkSession)
        search_block, schema = self._block_search(
            queries, passthrough_cols, rounded_ties
        )

        def search_partition(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            head_blocks = blocks.build_blocks(head.value, candidate_id, *group)
            for batch in record_batches:
                for block in head_blocks:
                    chunks = blocks.split_queries(batch, block, max_results)
                    yield from (search_block(chunk, block) for chunk in chunks)

        return self._for_head(
            sizing.repartition_for_compute(queries, passthrough_cols[0]), exclusions
        ).mapInArrow(search_partition, schema)

    def _search_tiles(
        self,
        queries: DataFrame,
        passthrough_cols: list[str],
        exclusions: Exclusions | None,
        rounded_ties: bool,
    ) -> DataFrame:
        """Return each query's top matches from every unpruned tile, one row per match."""
        candidate_id = self._id
        group = self._group
        tail = self._tiled.filter("tile != 0")
        head_matches = scratch.stage(
            self._search_head(
                queries, [*passthrough_cols, "features"], exclusions, rounded_ties
            )
        )
        with_threshold = head_matches.withColumn(
            "_floor", F.get("matches", F.col("_wanted") - 1).score
        )
        if group:
            thresholds = F.map_from_entries(
                F.collect_list(F.struct(*group, "_floor"))
            ).alias("_floor")
            with_threshold = with_threshold.groupBy(*passthrough_cols).agg(
                F.first("features").alias("features"), thresholds
            )
        tile_queries = search_tiles.prune_tiles(with_threshold, tail, self._rank, group)
        tile_queries = tile_queries.select(*passthrough_cols, "features", "tile")
        search_block, schema = self._block_search(
            queries, passthrough_cols, rounded_ties
        )

        def search_tile(query_batch: pa.Table, tile: pa.Table) -> pa.Table:
            tile_blocks = blocks.build_blocks(tile, candidate_id, *group)
            return pa.concat_tables(
                search_block(query_batch, block) for block in tile_blocks
            )

        tile_queries = self._for_tiles(tile_queries, tail, exclusions)
        tail_matches = tiles.visit_tiles(
            tile_queries, tail, passthrough_cols[0], search_tile, schema
        )
        return (
            head_matches.drop("features")
            .unionByName(tail_matches)
            .select(*passthrough_cols, *group, F.inline("matches"))
        )

    def _for_head(self, queries: DataFrame, exclusions: Exclusions | None) -> DataFrame:
        """Add each query's excluded ids among the broadcast candidates."""
        if exclusions is None:
            return _with_null_exclusions(queries)
        head = self._candidates if self.is_broadcast else self._tiled.filter("tile = 0")
        # The head fits within the broadcast limit, which also bounds each exclusion list.
        pairs = exclusions.pairs.join(
            F.broadcast(head.select(self._id)), self._id, "semi"
        )
        return replace(exclusions, pairs=pairs).attach(queries, self._id)

    def _for_tiles(
        self, tile_queries: DataFrame, tail: DataFrame, exclusions: Exclusions | None
    ) -> DataFrame:
        """Add each query's excluded ids within its assigned tile."""
        if exclusions is None:
            return _with_null_exclusions(tile_queries)
        pairs = joins.lookup_join(
            exclusions.pairs, tail.select(self._id, "tile"), self._id
        )
        return replace(exclusions, pairs=pairs).attach(
            tile_queries, self._id, also_by=["tile"]
        )

    def _block_search(
        self, queries: DataFrame, passthrough_cols: list[str], rounded_ties: bool
    ) -> tuple[Callable[[_ArrowRows, blocks.CandidateBlock], _ArrowRows], StructType]:
        """Return the executor-side function that searches one block, and its output schema."""
        candidate_id, group = self._id, self._group
        decimals = vectors.TIE_DECIMALS if rounded_ties else None

        def search_block(
            query_batch: _ArrowRows, block: blocks.CandidateBlock
        ) -> _ArrowRows:
            result = query_batch.select(passthrough_cols)
            for name in group:
                result = result.append_column(
                    name, pa.repeat(block.group, len(query_batch))
                )
            matches = blocks.find_top_candidates(
                query_batch, block, candidate_id, decimals
            )
            return result.append_column("matches", matches)

        added_fields = [f"{name} string" for name in group]
        added_fields.append(
            f"matches array<struct<{candidate_id}:bigint,score:double>>"
        )
        fields = [
            *queries.select(*passthrough_cols).schema,
            *StructType.fromDDL(", ".join(added_fields)),
        ]
        return search_block, StructType(fields)


def flatten(df: DataFrame, column: str = "matches") -> DataFrame:
    """Explode ``column`` into one row per entry, with the entry's fields and a 1-based ``rank``."""
    other_cols = [name for name in df.columns if name != column]
    exploded = df.select(*other_cols, F.posexplode(column).alias("_place", "_entry"))
    return exploded.select(*other_cols, (F.col("_place") + 1).alias("rank"), "_entry.*")


def _passthrough_columns(
    queries: DataFrame, exclusions: Exclusions | None
) -> list[str]:
    """Return all query columns except the feature vector and the list of excluded ids."""
    dropped_cols = ["features", exclusions.listed_in] if exclusions else ["features"]
    return [name for name in queries.columns if name not in dropped_cols]


def _with_result_limit(queries: DataFrame, n: int | Column) -> DataFrame:
    return queries.withColumn("_wanted", F.lit(n)).filter(F.col("_wanted") > 0)


def _with_null_exclusions(queries: DataFrame) -> DataFrame:
    return queries.withColumn("_banned", F.lit(None).cast("array<bigint>"))
