"""Read the input tables, each stored as a Parquet file or folder named ``<table>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from roamrank import limits
from roamrank.functions.ratings import is_valid
from roamrank.model import FactorModel
from roamrank.sources import files, model_store

SCHEMAS = {
    "ratings": (
        "user_id bigint, dest_id bigint, rating double, rated_at timestamp, received_at timestamp"
    ),
    "rating_lines": "file_name string, line_no bigint, line string",
    "travelers": "user_id bigint, primary_category string, secondary_category string",
    "plan_requests": "request_id bigint, user_id bigint, num_recs int, requested_at timestamp",
    "destinations": "dest_id bigint, name string",
    "destination_categories": "dest_id bigint, category string",
    "user_factors": "user_id bigint, features array<float>",
    "dest_factors": "dest_id bigint, features array<float>",
}

# Number of latent factors per vector in user_factors and dest_factors.
STORED_RANK = 8


@dataclass(frozen=True)
class Tables:
    """Reader for the input tables in a folder, e.g. ``Tables(spark, folder)["ratings"]``."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def as_written(self, name: str) -> DataFrame:
        """Read a table using the schema stored in its files instead of the expected schema."""
        return self.spark.read.parquet(self.path(name))

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream that processes each file once, regardless of its age."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        reader = reader.option("maxFilesPerTrigger", limits.BATCH_FILES.of(self.spark))
        # By default Spark ignores files over a week older than the newest, which can skip backfills.
        reader = reader.option("maxFileAge", "365000d")
        # The streaming file source only accepts a single file if its path is a glob pattern.
        return reader.parquet(self.path("{" + name + "}"))

    def valid_ratings(self) -> DataFrame:
        """Return ratings with non-null IDs and an in-range value, without deduplicating."""
        return self["ratings"].filter(is_valid())

    def stored_model(self, model_dir: str | None = None) -> FactorModel:
        """Load the scoring model from ``model_dir`` if given, otherwise from the factor tables."""
        if model_dir is None:
            return FactorModel(self["user_factors"], self["dest_factors"], STORED_RANK)
        model, _ = model_store.load_model(self.spark, model_dir)
        user_factors = model.users.select("user_id", "features")
        return FactorModel(
            user_factors, model.destinations.select("dest_id", "features"), model.rank
        )

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return files.join(self.folder, f"{name}.parquet")
