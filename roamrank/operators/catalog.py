"""Destination name and category lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamrank.functions.text import clean_category
from roamrank.operators import joins


def attach_names(df: DataFrame, destinations: DataFrame) -> DataFrame:
    """Add ``name`` right after ``dest_id``, dropping rows with no match in the catalog."""
    columns = df.columns
    insert_index = columns.index("dest_id") + 1
    joined = joins.lookup_join(df, destinations.select("dest_id", "name"), "dest_id")
    return joined.select(*columns[:insert_index], "name", *columns[insert_index:])


def clean_tags(destination_categories: DataFrame) -> DataFrame:
    """Normalize categories and return the distinct, non-empty ``dest_id, category`` pairs."""
    tags = destination_categories.select(
        "dest_id", clean_category("category").alias("category")
    )
    return tags.dropna().distinct()


def clean_interests(travelers: DataFrame) -> DataFrame:
    """Normalize travelers' primary and secondary categories the same way as destination tags."""
    category_columns = ("primary_category", "secondary_category")
    return travelers.withColumns(
        {name: clean_category(name) for name in category_columns}
    )


def collect_categories(tags: DataFrame) -> DataFrame:
    """Return one row per tagged destination with its sorted ``categories``."""
    return tags.groupBy("dest_id").agg(
        F.sort_array(F.collect_set("category")).alias("categories")
    )


def with_categories(destinations: DataFrame, tags: DataFrame) -> DataFrame:
    """Add a sorted ``categories`` array to each destination, empty if it has no tags."""
    tagged = destinations.join(collect_categories(tags), "dest_id", "left")
    return tagged.withColumn("categories", F.coalesce("categories", F.array()))
