"""Save and load factor models."""

from __future__ import annotations

from dataclasses import asdict, fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamrank import parallel
from roamrank.model import FactorModel, ALSSettings
from roamrank.sources import files
from roamrank.sources.outputs import Output

_PARTS = ("user_factors", "dest_factors", "settings")


def save_model(
    model: FactorModel, settings: ALSSettings, folder: str, **extra_tables: DataFrame
) -> None:
    """Overwrite the model in ``folder``. Factors, settings and extra tables commit atomically."""
    spark = model.users.sparkSession
    settings_cols = [
        F.lit(value).alias(name) for name, value in asdict(settings).items()
    ]
    model_dfs = (
        _to_single_precision(model.users),
        _to_single_precision(model.destinations),
        spark.range(1, numPartitions=1).select(*settings_cols),
    )
    tables = extra_tables | dict(zip(_PARTS, model_dfs))

    def write_tables(target: str) -> None:
        paths = [files.join(target, f"{name}.parquet") for name in tables]
        write_fns = [
            partial(df.write.parquet, path) for df, path in zip(tables.values(), paths)
        ]
        parallel.run(spark, *write_fns)

    Output(spark, folder).publish(write_tables)


def load_attached(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load an extra table saved with the latest model in ``folder``."""
    return _read_parts(spark, folder, name)[0]


def load_model(spark: SparkSession, folder: str) -> tuple[FactorModel, ALSSettings]:
    """Load the latest model in ``folder`` and its training settings."""
    user_factors, dest_factors, settings_df = _read_parts(spark, folder, *_PARTS)
    known_fields = [
        field.name for field in fields(ALSSettings) if field.name in settings_df.columns
    ]
    settings = ALSSettings(**settings_df.select(*known_fields).first().asDict())
    return FactorModel(user_factors, dest_factors, settings.rank), settings


def _read_parts(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    paths = Output(spark, folder).paths()
    if not paths:
        raise FileNotFoundError(f"No saved model in {folder}")
    return [
        spark.read.parquet(files.join(paths[0], f"{name}.parquet")) for name in names
    ]


def _to_single_precision(vectors: DataFrame) -> DataFrame:
    return vectors.withColumn("features", F.col("features").cast("array<float>"))
