"""Mix sources to target weights using systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamrank.functions import hashing
from roamrank.llm import rows
from roamrank.llm.words import word_count
from roamrank.operators import joins, ranking
from roamrank.sources import scratch

MAX_EPOCHS = 3

# Sum expected copy counts in fixed point so that results do not depend on partitioning.
_FIXED_POINT = "decimal(18, 12)"


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Compute the mixing inputs ``document, source, size`` for every row in a single pass."""
    size = word_count("text").alias("size")
    return scratch.stage(
        docs.select(rows.document_key().alias("document"), "source", size)
    )


def assign_cyclic_weights(docs: DataFrame, period: int = 3) -> DataFrame:
    """Return ``source, weight``, cycling from 1 to ``period`` in code point order, nulls last."""
    sources = scratch.stage(docs.select("source").distinct())
    ranked = ranking.numbered(sources, [F.asc_nulls_last("source")], "place")
    return ranked.select("source", ((F.col("place") - 1) % period + 1).alias("weight"))


def compute_source_targets(
    doc_sizes: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """Return ``source, source_size, target`` with the target word count for each source.

    A budget of ``share`` times the corpus word count is allocated by weight. Each target is capped
    at ``max_epochs`` times the source size, and the excess is redistributed by weight. Null is
    treated as a regular source. Sources without a positive weight get a target of zero, and
    multiple weights for the same source are summed.
    """
    size_rows = doc_sizes.select("source", "size", F.lit(0.0).alias("weight"))
    weight_rows = weights.select(
        "source", F.lit(None).cast("bigint").alias("size"), "weight"
    )
    weight = F.greatest(F.sum("weight"), F.lit(0.0)).alias("weight")
    totals = (
        size_rows.union(weight_rows)
        .groupBy("source")
        .agg(F.sum("size").alias("source_size"), weight)
    )
    sources = scratch.stage(totals.dropna(subset="source_size"))

    # Water-filling: the level (words per unit of weight) rises as more sources reach their cap.
    cap = F.col("source_size") * max_epochs
    level = 0.0
    while True:
        is_capped = cap <= F.col("weight") * level
        remaining = F.sum("source_size") * share - F.zeroifnull(
            F.sum(F.when(is_capped, cap))
        )
        (next_level,) = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()
        if next_level is None or next_level <= level:
            target = F.least(cap.cast("double"), F.col("weight") * level)
            return sources.select("source", "source_size", target.alias("target"))
        level = next_level


def sample_copy_counts(
    doc_sizes: DataFrame, targets: DataFrame, seed: int = hashing.SEED
) -> DataFrame:
    """Add ``source_size, target, copies`` to the output of :func:`compute_document_sizes`.

    A document's expected copy count is ``target / source_size``. The running total of these counts
    is shifted by one random offset per source, and each document gets one copy per integer in its
    interval. The result is therefore the expected count rounded up or down. Sorting documents by
    size bounds each source's deviation from its target by the size of its longest document.
    """
    expected = F.zeroifnull(F.try_divide("target", "source_size")).cast(_FIXED_POINT)
    rates = _add_source_join_keys(targets.withColumn("expected", expected)).drop(
        "source"
    )
    with_rates = joins.lookup_join(
        _add_source_join_keys(doc_sizes), rates, ["source_hash", "source_key"]
    )
    hashed = with_rates.drop("source_hash", "source_key").withColumn(
        "draw", F.xxhash64(F.lit(seed), "document")
    )
    order = ["size", "draw", "document"]
    cumulative = ranking.running_totals(
        hashed, order, {"reach": F.col("expected")}, ["source"]
    )

    end = F.col("reach") + hashing.uniform("mix", "source", seed=seed).cast(
        _FIXED_POINT
    )
    copies = (F.floor(end) - F.floor(end - F.col("expected"))).cast("bigint")
    return cumulative.select(
        *doc_sizes.columns, "source_size", "target", copies.alias("copies")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = hashing.SEED,
) -> DataFrame:
    """Resample ``docs`` to match the source weights, preserving all columns.

    ``weights`` has the columns ``source, weight``; see :func:`compute_source_targets`. Each row is
    sampled individually, even if its ID is null or duplicated. Rows with no words are sampled at
    their source's rate, and a source with no words yields no rows. Results are deterministic for
    a given seed.
    """

    def count_copies() -> DataFrame:
        doc_sizes = compute_document_sizes(docs)
        sampled = sample_copy_counts(
            doc_sizes,
            compute_source_targets(doc_sizes, weights, share, max_epochs),
            seed,
        )
        counts = F.count("*").alias("alike"), F.sum("copies").alias("copies")
        counts_by_key = sampled.groupBy(_row_key(F.col("document")).alias("key")).agg(
            *counts
        )
        return counts_by_key.filter(F.col("copies") > 0)

    copy_counts = scratch.stage_result(docs.sparkSession, count_copies)
    return rows.replicate_rows(docs, _row_key(rows.document_key()), copy_counts)


def _row_key(document: Column) -> Column:
    return F.struct(document.alias("document"), "source")


def _add_source_join_keys(df: DataFrame) -> DataFrame:
    """Add null-safe join keys that allow skewed sources to be salted."""
    keys = {"source_hash": F.xxhash64("source"), "source_key": F.struct("source")}
    return df.withColumns(keys)
