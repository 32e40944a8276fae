"""Read and write ratings and the destination catalog as CSV files with headers."""

from __future__ import annotations

import csv
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamrank import parallel
from roamrank.sources import exports, files

# Column specs for each dataset: (CSV header name, DataFrame column name, data type).
RATING_COLUMNS = (
    ("userId", "user_id", "bigint"),
    ("destId", "dest_id", "bigint"),
    ("rating", "rating", "double"),
)
CATALOG_COLUMNS = (
    ("destId", "dest_id", "bigint"),
    ("name", "name", "string"),
)

# RFC 4180: embedded quotes are doubled, backslashes are literal and whitespace is preserved.
_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_FILE_PATH_COLUMN = "_metadata.file_path"

_Columns = tuple[tuple[str, str, str], ...]


def write_files(dfs: Sequence[DataFrame], folder: str) -> str:
    """Export DataFrames as CSV, each with its own header, overwriting any export in ``folder``."""
    exports.export(dfs, folder, "csv", **_DIALECT, lineSep="\n")
    return folder


def write_ratings(ratings: DataFrame, folder: str) -> str:
    """Export ratings, overwriting any previous export, and return the output folder."""
    return write_files([_with_headers(ratings, RATING_COLUMNS)], folder)


def write_catalog(catalog: DataFrame, folder: str) -> str:
    """Export the catalog sorted by ``dest_id``. File name order preserves the sort order."""
    return write_files(
        [_with_headers(catalog.orderBy("dest_id"), CATALOG_COLUMNS)], folder
    )


def write_inputs(ratings: DataFrame, catalog: DataFrame, folder: str) -> list[str]:
    """Export both batch job inputs to the ``ratings_csv`` and ``catalog_csv`` subfolders."""
    return parallel.run(
        ratings.sparkSession,
        lambda: write_ratings(ratings, files.join(folder, "ratings_csv")),
        lambda: write_catalog(catalog, files.join(folder, "catalog_csv")),
    )


def read_ratings(
    spark: SparkSession, path: str, infer_types: bool = False, with_header: bool = False
) -> DataFrame:
    """Read ratings from a CSV file or folder. Malformed fields become null.

    Columns are resolved from each file's header, ignoring order and case. Extra columns are
    dropped, and a missing column raises ``ValueError``. ``with_header`` adds the raw header line
    as a ``header`` column. ``infer_types`` enables schema inference, which costs an extra pass.
    """
    df = _read(spark, path, RATING_COLUMNS, infer_types)
    return df if with_header else df.drop("header")


def read_catalog(
    spark: SparkSession, path: str, infer_types: bool = False, keep_empty: bool = False
) -> DataFrame:
    """Read the catalog like :func:`read_ratings`. Names may contain commas, quotes and newlines.

    An empty name is read as null, unless it is quoted and ``keep_empty`` is set.
    """
    # Spark only distinguishes quoted from unquoted empty fields if nullValue is non-empty.
    null_value = uuid.uuid4().hex if keep_empty else ""
    df = _read(
        spark, path, CATALOG_COLUMNS, infer_types, multiLine=True, nullValue=null_value
    )
    return df.drop("header")


def _with_headers(df: DataFrame, columns: _Columns) -> DataFrame:
    return df.select(*[F.col(name).alias(header) for header, name, _ in columns])


def _read(
    spark: SparkSession,
    path: str,
    columns: _Columns,
    infer_types: bool,
    **options: str | bool,
) -> DataFrame:
    exports.require_complete(spark, path)
    required_fields = [header for header, _, _ in columns]
    file_groups = _files_by_header(spark, path, required_fields[0]) or {
        ",".join(required_fields): []
    }
    dfs = []
    for header, file_uris in file_groups.items():
        fields = [field.strip().casefold() for field in next(csv.reader([header]))]
        schema = [f"unused_{position} string" for position in range(len(fields))]
        for csv_name, name, dtype in columns:
            if fields.count(csv_name.casefold()) != 1:
                raise ValueError(
                    f"{file_uris[0]} needs one column named {csv_name} in its header"
                )
            schema[fields.index(csv_name.casefold())] = f"{name} {dtype}"
        reader = spark.read.options(**_DIALECT, **options, inferSchema=infer_types)
        paths = (
            [path] if len(file_groups) == 1 else list(map(files.as_pattern, file_uris))
        )
        raw_df = reader.csv(paths, None if infer_types else ", ".join(schema))
        renamed_df = raw_df.toDF(*[column.split()[0] for column in schema])
        dfs.append(
            renamed_df.select(
                *[name for _, name, _ in columns], F.lit(header).alias("header")
            )
        )
    return reduce(DataFrame.union, dfs)


def _files_by_header(
    spark: SparkSession, path: str, required_field: str
) -> dict[str, list[str]]:
    """Group non-blank files by header line, or under "" if the header lacks ``required_field``.

    Tasks extract the headers in parallel. Collapsing all other lines into one group avoids a sort.
    """
    is_first_block = F.col("_metadata.file_block_start") == 0
    lines = spark.read.text(path).filter(is_first_block & (F.trim("value") != ""))
    header = F.when(
        F.col("value").rlike(f"(?i){required_field}"), F.col("value")
    ).otherwise("")
    indexed_df = lines.select(
        _FILE_PATH_COLUMN, header.alias("header"), F.monotonically_increasing_id()
    )
    candidates_df = (
        indexed_df.groupBy("file_path", "header").min().toDF("file", "header", "number")
    )
    file_groups = {}
    for file, line in sorted(
        candidates_df.groupBy("file").agg(F.min_by("header", "number")).collect()
    ):
        file_groups.setdefault(line, []).append(file)
    return file_groups
