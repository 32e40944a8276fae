"""Jobs that split the ratings into training and test sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roamrank.operators import splits
from roamrank.plans import sql_parts as sql
from roamrank.sources.exports import export_table
from roamrank.sources.outputs import output_path
from roamrank.sources.tables import Tables

_RATING_COLUMNS = ("user_id", "dest_id", "rating")


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each row ``train`` or ``test`` independently, using a seeded 80/20 random split.

    No rows are filtered, and duplicate pairs may appear in both splits. The result is reproducible
    for the same input files; use ``hash_split`` for a split that is stable when they change.

    Returns one row per rating: ``user_id, dest_id, rating, split``.
    """
    return splits.label_at_random(
        Tables(spark, data_dir)["ratings"].select(*_RATING_COLUMNS)
    )


def hash_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write an 80/20 hash split of the valid ratings, stable across cluster sizes and new data.

    Overwrites the ``split_ratings`` export, which is partitioned by ``split``.

    Returns one row per valid rating: ``user_id, dest_id, rating, bucket, split``.
    """
    labeled = splits.label_by_hash(
        Tables(spark, data_dir).valid_ratings().select(*_RATING_COLUMNS)
    )
    return export_table(
        labeled, output_path(spark, out_dir, "split_ratings"), partition_by="split"
    )


HASH_SPLIT_SQL = f"""
WITH {sql.VALID}
SELECT user_id, dest_id, rating, bucket::INT AS bucket, if(bucket < 8000, 'train', 'test') AS split
FROM valid
"""


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hash split's training and test rows, and the test rows a model cannot score.

    A test row is cold-start if its traveler, its destination or both have no training rows.
    Error metrics exclude those rows, so these counts show the evaluation coverage.

    Returns one row: ``num_invalid, num_train, num_test, train_pct, num_cold_user,
    num_cold_destination, num_scorable``.
    """
    return splits.sizes(Tables(spark, data_dir)["ratings"])


SPLIT_SIZES_SQL = f"""
WITH {sql.VALID},
marked AS (
    SELECT bucket >= 8000 AS test,
           user_id NOT IN (SELECT user_id FROM valid WHERE bucket < 8000) AS cold_user,
           dest_id NOT IN (SELECT dest_id FROM valid WHERE bucket < 8000) AS cold_destination
    FROM valid
)
SELECT (SELECT count(*) FROM ratings) - count(*) AS num_invalid,
       count(*) FILTER (NOT test) AS num_train,
       count(*) FILTER (test) AS num_test,
       100 * num_train / nullif(count(*), 0) AS train_pct,
       count(*) FILTER (cold_user) AS num_cold_user,
       count(*) FILTER (cold_destination) AS num_cold_destination,
       count(*) FILTER (test AND NOT cold_user AND NOT cold_destination) AS num_scorable
FROM marked
"""


def latest_rating_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out each traveler's most recently rated destination as the test set.

    All rows for that pair are held out, including earlier ones. Travelers with a single destination
    stay in the training set, so every traveler in the test set also has training rows.

    Returns one row per valid rating: ``user_id, dest_id, rating, split``.
    """
    return splits.label_latest(Tables(spark, data_dir).valid_ratings()).select(
        *_RATING_COLUMNS, "split"
    )


LATEST_RATING_HOLDOUT_SQL = f"""
WITH {sql.VALID},
held AS (
    SELECT user_id, first(dest_id ORDER BY rated_at DESC NULLS LAST, dest_id) AS held_out
    FROM valid
    GROUP BY user_id
    HAVING count(DISTINCT dest_id) >= 2
)
SELECT user_id, dest_id, rating, if(dest_id = held_out, 'test', 'train') AS split
FROM valid LEFT JOIN held USING (user_id)
"""
