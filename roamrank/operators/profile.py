"""Data profiling for a ratings table: size, value distribution and data quality checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamrank.functions.ratings import has_ids, in_range, exceeds_int32
from roamrank.operators import ranking

AUDIT_CHECKS = (
    "null_user",
    "null_destination",
    "null_rating",
    "out_of_range",
    "unknown_user",
    "unknown_destination",
    "wide_id",
    "repeated_row",
    "repeated_pair",
)


def inferred_types(ratings: DataFrame) -> DataFrame:
    """Return each rating column's 1-based ``position``, name, narrowest type and nullability.

    An all-null column is reported as a string, matching schema inference for text files.
    """
    types = {
        "user_id": F.when(F.bool_or(exceeds_int32("user_id")), "bigint").otherwise(
            "int"
        ),
        "dest_id": F.when(F.bool_or(exceeds_int32("dest_id")), "bigint").otherwise(
            "int"
        ),
        "rating": F.lit("double"),
    }
    schema_fields = [
        F.struct(
            F.lit(position).alias("position"),
            F.lit(name).alias("column_name"),
            F.when(F.count(name) > 0, data_type).otherwise("string").alias("data_type"),
            F.lit(True).alias("nullable"),
        )
        for position, (name, data_type) in enumerate(types.items(), start=1)
    ]
    return ratings.agg(F.array(*schema_fields).alias("columns")).select(
        F.inline("columns")
    )


def overview(ratings: DataFrame) -> DataFrame:
    """Return the row count, distinct users and destinations (null is one value) and sparsity."""
    counts = ratings.agg(
        F.count("*").alias("num_ratings"),
        _count_distinct_with_null("user_id").alias("num_users"),
        _count_distinct_with_null("dest_id").alias("num_destinations"),
    )
    num_cells = F.col("num_users").cast("double") * F.col("num_destinations")
    return counts.withColumn(
        "sparsity_pct", (1 - F.try_divide("num_ratings", num_cells)) * 100
    )


def distribution(ratings: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Count ratings per value, without binning. Each row counts as ``weight`` ratings."""
    return ratings.groupBy("rating").agg(F.sum(F.lit(weight)).alias("num_ratings"))


def preview(ratings: DataFrame, n: int = 10) -> DataFrame:
    """Return the first ``n`` rows sorted by ids and rating, independent of storage order."""
    columns = ("user_id", "dest_id", "rating")
    order = [F.asc_nulls_last(name) for name in columns]
    return ranking.top_overall(ratings.select(*columns), order, n, "row_no")


def quality_audit(
    ratings: DataFrame, users: DataFrame, destinations: DataFrame
) -> DataFrame:
    """Return the number of failing rows for each check in ``AUDIT_CHECKS``.

    Rows are pre-aggregated by key before every shuffle and join, so hot keys cost one row each.
    """
    is_missing = F.col("rating").isNull() | F.isnan("rating")
    row_counts = ratings.groupBy(*ratings.columns).agg(F.count("*").alias("rows"))
    row_checks = row_counts.select(
        F.col("rows").alias("num_rows"),
        _row_count_if(F.col("user_id").isNull()).alias("null_user"),
        _row_count_if(F.col("dest_id").isNull()).alias("null_destination"),
        _row_count_if(is_missing).alias("null_rating"),
        _row_count_if(~is_missing & ~in_range()).alias("out_of_range"),
        _row_count_if(exceeds_int32("user_id") | exceeds_int32("dest_id")).alias(
            "wide_id"
        ),
        (F.col("rows") - 1).alias("repeated_row"),
    )
    pair_checks = (
        ratings.filter(has_ids())
        .groupBy("user_id", "dest_id")
        .agg((F.count("*") - 1).alias("repeated_pair"))
        .select("repeated_pair")
    )
    check_results = (
        row_checks,
        pair_checks,
        _unknown_id_counts(ratings, users, "user_id", "unknown_user"),
        _unknown_id_counts(ratings, destinations, "dest_id", "unknown_destination"),
    )
    combined = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), check_results
    )
    totals = combined.agg(
        *[F.zeroifnull(F.sum(name)).alias(name) for name in combined.columns]
    )
    checks = totals.unpivot("num_rows", list(AUDIT_CHECKS), "check_name", "num_failed")
    return checks.select("check_name", "num_failed", "num_rows")


def _count_distinct_with_null(column: str) -> Column:
    return F.count_distinct(column) + F.least(
        F.count_if(F.col(column).isNull()), F.lit(1)
    )


def _row_count_if(condition: Column) -> Column:
    return F.when(condition, F.col("rows"))


def _unknown_id_counts(
    ratings: DataFrame, lookup_df: DataFrame, key: str, alias: str
) -> DataFrame:
    counts = (
        ratings.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias(alias))
    )
    return counts.join(lookup_df, key, "anti").select(alias)
