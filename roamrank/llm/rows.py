"""Helpers for joining results computed on a narrow projection back to the full rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamrank.operators import ranking


def document_key() -> Column:
    """Return a non-null composite key that identifies documents despite null or duplicate ids."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def pack_row(df: DataFrame, **derived_cols: Column) -> DataFrame:
    """Add derived columns, nesting the input columns in a ``row`` struct to avoid name clashes."""
    aliased_cols = [column.alias(name) for name, column in derived_cols.items()]
    return df.select(F.struct("*").alias("row"), *aliased_cols)


def replicate_rows(df: DataFrame, key: Column, copy_counts_df: DataFrame) -> DataFrame:
    """Emit ``copies`` rows per ``key`` in ``copy_counts_df``, split evenly across matching rows.

    ``copy_counts_df`` is a staged table with one row per key, where ``alike`` is the number of
    input rows with that key. All input columns are preserved. Row numbers are assigned only where
    the copies do not divide evenly, and in slices, so no single task gets all rows of a key.
    """
    keyed_df = pack_row(df, key=key)
    divides_evenly = F.col("copies") % F.col("alike") == 0
    numbered_df = keyed_df.join(
        copy_counts_df.filter(divides_evenly), "key"
    ).withColumn("place", F.lit(1))
    uneven_counts_df = copy_counts_df.filter(~divides_evenly)
    if not uneven_counts_df.isEmpty():
        uneven_rows_df = keyed_df.join(uneven_counts_df, "key").withColumn(
            "draw", F.xxhash64(F.col("row").cast("string"))
        )
        numbered_df = numbered_df.unionByName(
            ranking.numbered(uneven_rows_df, ["draw"], "place", ["key"]).drop("draw")
        )
    copies_per_row = F.expr("(copies + alike - place) div alike").cast("int")
    return numbered_df.select(
        "row", F.explode(F.array_repeat(F.lit(0), copies_per_row))
    ).select("row.*")
