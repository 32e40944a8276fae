"""Jobs that generate seeded samples and synthetic ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roamrank.functions.hashing import SEED
from roamrank.operators import catalog, synthetic
from roamrank.sources import csv_files
from roamrank.sources.outputs import output_root
from roamrank.sources.tables import Tables


def sample_destinations_per_traveler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 10 to 22 distinct destinations for every traveler.

    Both the sample size and the destinations are chosen uniformly, so preferences do not bias the
    sample. It depends only on the seed and the ids. A catalog smaller than the sample size is
    returned in full.

    Returns one row per sampled pair: ``user_id, dest_id, draw_no``.
    """
    tables = Tables(spark, data_dir)
    travelers = tables["travelers"].select("user_id")
    return synthetic.sample_destinations(travelers, tables["destinations"])


def assign_traveler_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each traveler the two preferred categories used to generate synthetic ratings.

    The categories are distinct and sampled uniformly from the tags. Stated interests are ignored.

    Returns one row per traveler: ``user_id, primary_category, secondary_category``.
    """
    tables = Tables(spark, data_dir)
    tags = catalog.clean_tags(tables["destination_categories"])
    return synthetic.assign_preferences(tables["travelers"], tags)


def generate_synthetic_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Generate ratings from synthetic traveler preferences, as input files for the batch run.

    Each traveler rates 10 to 22 random destinations, with higher ratings for their two preferred
    categories. Writes ``ratings_csv`` and ``catalog_csv``, then reads the ratings back.

    Returns one row per sampled pair: ``user_id, dest_id, rating``.
    """
    tables = Tables(spark, data_dir)
    root = output_root(spark, out_dir)
    tags = catalog.clean_tags(tables["destination_categories"])
    ratings = synthetic.generate_ratings(
        tables["travelers"], tables["destinations"], tags
    )
    ratings_path, _ = csv_files.write_inputs(ratings, tables["destinations"], root)
    return csv_files.read_ratings(spark, ratings_path)


def generate_inputs(
    spark: SparkSession,
    num_travelers: int,
    num_destinations: int,
    out_dir: str,
    seed: int = SEED,
) -> list[str]:
    """Write ``ratings_csv`` and ``catalog_csv`` of any size for a trial run or a load test."""
    travelers = spark.range(1, num_travelers + 1).toDF("user_id")
    destinations, tags = synthetic.generate_catalog(spark, num_destinations, seed=seed)
    ratings = synthetic.generate_ratings(travelers, destinations, tags, seed=seed)
    return csv_files.write_inputs(ratings, destinations, out_dir)
