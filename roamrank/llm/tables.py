"""Corpus tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roamrank.sources import files

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        files.join(data_dir, f"{name}.parquet")
    )
