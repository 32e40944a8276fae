"""Quality label preparation and bounded sampling of labelled rows for model training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamrank.functions.hashing import SEED

_NUM_FOLDS = 5


def is_held_out(doc_id: Column | str = "doc_id") -> Column:
    """Return whether a document is in the 20% test split. False for a null ID."""
    id_string = (F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string")
    return F.coalesce(F.crc32(id_string.cast("binary")) % _NUM_FOLDS == 0, F.lit(False))


def clean_quality_labels(labels: DataFrame) -> DataFrame:
    """Return one ``doc_id, quality`` row per ID. Only 0 and 1 are valid; conflicts resolve to 0."""
    valid_labels = labels.filter(F.isnotnull("doc_id") & F.col("quality").isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))


def sample_by_hash(df: DataFrame, max_rows: int, *keys: Column | str) -> DataFrame:
    """Sample up to ``max_rows`` rows ordered by a hash of ``keys``, reproducibly on any cluster."""
    return df.orderBy(F.xxhash64(F.lit(SEED), *keys), *keys).limit(max_rows)
