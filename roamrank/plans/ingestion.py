"""Jobs that import and export the ratings and the catalog as CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamrank.functions import hashing
from roamrank.operators import joins, profile, uploads
from roamrank.plans import sql_parts as sql
from roamrank.sources import csv_files, files, scratch
from roamrank.sources.exports import export_table
from roamrank.sources.outputs import output_path, output_root, output_table
from roamrank.sources.tables import Tables


def ratings_csv_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all ratings to ``ratings_csv`` and read them back.

    No validation or rounding is applied, so the round trip is lossless. Each export overwrites the
    previous one.

    Returns one row per rating: ``user_id, dest_id, rating``.
    """
    ratings_path = output_path(spark, out_dir, "ratings_csv")
    csv_files.write_ratings(Tables(spark, data_dir)["ratings"], ratings_path)
    return csv_files.read_ratings(spark, ratings_path)


RATINGS_CSV_ROUND_TRIP_SQL = "SELECT user_id, dest_id, rating FROM ratings"


def infer_ratings_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the column types that a CSV reader would infer from an export of the ratings.

    This shows whether ids exceed 32 bits, which changes the inferred schema. The types are derived
    from each column's minimum and maximum, so nothing is exported.

    Returns one row per column: ``position, column_name, data_type, nullable``.
    """
    return profile.inferred_types(Tables(spark, data_dir)["ratings"])


INFER_RATINGS_CSV_SCHEMA_SQL = """
WITH spans AS (
    SELECT 1 AS position, 'user_id' AS column_name, min(user_id) AS low, max(user_id) AS high
    FROM ratings
    UNION ALL SELECT 2, 'dest_id', min(dest_id), max(dest_id) FROM ratings
    UNION ALL SELECT 3, 'rating', min(rating), max(rating) FROM ratings
)
SELECT position, column_name,
       CASE WHEN low IS NULL THEN 'string'
            WHEN column_name = 'rating' THEN 'double'
            WHEN low >= -2147483648 AND high <= 2147483647 THEN 'int'
            ELSE 'bigint' END AS data_type,
       true AS nullable
FROM spans
"""


def catalog_csv_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the catalog to ``catalog_csv``, sorted by id, and read it back.

    Names are preserved exactly, except that empty strings are read back as null.

    Returns one row per destination: ``dest_id, name``.
    """
    catalog_path = output_path(spark, out_dir, "catalog_csv")
    csv_files.write_catalog(Tables(spark, data_dir)["destinations"], catalog_path)
    return csv_files.read_catalog(spark, catalog_path)


CATALOG_CSV_ROUND_TRIP_SQL = (
    "SELECT dest_id, nullif(name, '') AS name FROM destinations"
)


def load_named_ratings(
    spark: SparkSession, ratings_path: str, catalog_path: str
) -> DataFrame:
    """Read rating CSV files in any layout as ``user_id, dest_id, rating, name, header``.

    ``header`` is the first line of the row's source file. ``name`` is null if not in the catalog.
    """
    ratings = scratch.stage(
        csv_files.read_ratings(spark, ratings_path, with_header=True)
    )
    joined = joins.lookup_join(
        ratings, csv_files.read_catalog(spark, catalog_path), "dest_id", "left"
    )
    return joined.select("user_id", "dest_id", "rating", "name", "header")


def load_rating_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate uploaded lines, load the valid ones and quarantine the invalid ones with a reason.

    Overwrites the ``uploaded_ratings`` and ``quarantine`` exports.

    A line is ``ok`` if it has two ids of up to 18 digits and a plain decimal from 1 to 5, after
    trimming spaces, quotes, carriage returns and byte order marks from its fields. ``blank`` and
    ``header`` lines are skipped; ``field_count``, ``bad_id`` and ``bad_rating`` are quarantined.

    Returns one row per line: ``file_name, line_no, status, user_id, dest_id, rating``.
    """
    root = output_root(spark, out_dir)
    parsed = scratch.stage(uploads.parse(Tables(spark, data_dir)["rating_lines"]))
    export_table(uploads.select_accepted(parsed), files.join(root, "uploaded_ratings"))
    export_table(uploads.select_rejected(parsed), files.join(root, "quarantine"))
    return parsed.drop("line")


LOAD_RATING_FILES_SQL = f"WITH {sql.PARSED} SELECT * FROM parsed"


def infer_rating_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each uploaded file's column types from all its values to detect schema drift.

    Only non-header lines with three fields are used. A column gets the narrowest of ``int``,
    ``bigint``, ``double`` and ``string`` that fits all its values, or ``string`` if it is empty.

    Returns one row per file and column: ``file_name, column_name, inferred_type, num_values,
    num_empty``.
    """
    return uploads.infer_schemas(Tables(spark, data_dir)["rating_lines"])


INFER_RATING_FILE_SCHEMAS_SQL = rf"""
WITH {sql.FIELDS},
cells AS (
    SELECT file_name, unnest(['userId', 'destId', 'rating']) AS column_name,
           unnest(if(len(f) = 3 AND f <> ['userId', 'destId', 'rating'], f, [])) AS value
    FROM fields
),
typed AS (
    SELECT *, regexp_full_match(nullif(value, ''), '-?[0-9]+') AS whole,
           regexp_full_match(nullif(value, ''), '-?[0-9]+(\.[0-9]+)?') AS number
    FROM cells
)
SELECT file_name, column_name,
       CASE WHEN bool_and(whole) AND count(try_cast(value AS INT)) = count(whole) THEN 'int'
            WHEN bool_and(whole) AND count(try_cast(value AS BIGINT)) = count(whole) THEN 'bigint'
            WHEN bool_and(number) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(*) FILTER (value <> '') AS num_values,
       count(*) FILTER (value = '') AS num_empty
FROM typed
GROUP BY file_name, column_name
"""


def merge_rating_uploads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the uploads into ``current_ratings``, one rating per traveler and destination.

    The table is initialized from the source ratings on the first run and whenever their checksum
    changes. Other runs merge into the existing table. ``change`` records this run's effect on each
    row. An interrupted run always leaves a complete table to resume from.

    Each pair is initialized with its latest valid rating. Its last valid uploaded line, ordered by
    file name and line number, overrides that value.

    Returns one row per pair: ``user_id, dest_id, rating, change``.
    """
    tables = Tables(spark, data_dir)
    root = output_root(spark, out_dir)
    target_table = output_table(spark, root, "current_ratings")
    state_table = output_table(spark, root, "started_from")
    valid_ratings = tables.valid_ratings().drop("received_at")
    checksum = hashing.checksum(valid_ratings)
    if not (state_table.paths() and state_table.read().first().checksum == checksum):
        target_table.replace(uploads.current_ratings(valid_ratings).drop("rated_at"))
        state_table.replace(
            spark.range(1, numPartitions=1).select(F.lit(checksum).alias("checksum"))
        )
    uploaded = uploads.select_accepted(uploads.parse(tables["rating_lines"]))
    return target_table.replace(uploads.merge(target_table.read(), uploaded))


MERGE_RATING_UPLOADS_SQL = f"""
WITH {sql.VALID}, {sql.PARSED},
stored AS (
    SELECT user_id, dest_id, first(rating ORDER BY rated_at DESC NULLS LAST, rating DESC) AS old
    FROM valid
    GROUP BY ALL
),
uploaded AS (
    SELECT user_id, dest_id, last(rating ORDER BY file_name, line_no) AS new
    FROM parsed
    WHERE status = 'ok'
    GROUP BY ALL
)
SELECT user_id, dest_id, coalesce(new, old) AS rating,
       CASE WHEN old IS NULL THEN 'inserted' WHEN new <> old THEN 'updated' ELSE 'unchanged' END
           AS change
FROM stored FULL JOIN uploaded USING (user_id, dest_id)
"""
