"""Corpus pipeline from raw documents to token files: filter, dedup, decontaminate, mix, tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last preserves its input
columns. Null or empty texts, null or duplicate ids and empty tables are handled as documented by
the operators in :mod:`roamrank.llm`.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from roamrank.llm import (
    decontamination,
    mixing,
    near_duplicates,
    quality_classifier,
    queries,
)
from roamrank.llm.tables import read_table
from roamrank.sources import scratch


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents and drop low-quality documents."""
    labels = queries.read_training_labels(spark, sf_dir)
    return quality_classifier.fit_classifier(docs, labels).keep_good(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest document id in each cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to source weights that cycle 1, 2, 3 in name order."""
    return mixing.mix_sources(docs, mixing.assign_cyclic_weights(docs))


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the token files and return ``doc_id, start, n_tokens, ids_crc32`` per document copy."""
    return queries.export_and_audit(docs, out_dir)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each intermediate result as Parquet.

    Token files are written to ``tokens`` under ``out_dir``. If ``out_dir`` is omitted, they are
    kept only for the lifetime of the application.
    """
    *filters, (_, export) = STAGES
    steps = [partial(stage, spark, sf_dir=sf_dir) for _, stage in filters]
    mixed_docs = scratch.stage_chain(read_table(spark, sf_dir, "documents"), steps)
    return export(spark, mixed_docs, sf_dir, out_dir)
