"""Exploratory jobs that profile the ratings: size, data quality, popularity and travelers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamrank import report
from roamrank.operators import catalog, popularity, profile, sketches, travelers
from roamrank.plans import sql_parts as sql
from roamrank.sources.exports import export_table
from roamrank.sources.outputs import output_path
from roamrank.sources.tables import Tables


def ratings_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the ratings schema and return the first ten rows, ordered by ids and rating.

    A quick sanity check of the column contents. Nulls sort last and no rows are filtered out.

    Returns one row per previewed rating: ``row_no, user_id, dest_id, rating``.
    """
    tables = Tables(spark, data_dir)
    report.schema("Schema of ratings", tables.as_written("ratings"))
    return profile.preview(tables["ratings"])


RATINGS_PREVIEW_SQL = """
SELECT row_number() OVER (
           ORDER BY user_id NULLS LAST, dest_id NULLS LAST, rating NULLS LAST
       )::INT AS row_no,
       user_id, dest_id, rating
FROM ratings
QUALIFY row_no <= 10
"""


def named_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all ratings, including invalid ones, to the catalog to add destination names.

    Ratings whose destination is null or missing from the catalog are dropped.

    Returns one row per rating: ``user_id, dest_id, name, rating``.
    """
    tables = Tables(spark, data_dir)
    ratings = tables["ratings"].select("user_id", "dest_id", "rating")
    return catalog.attach_names(ratings, tables["destinations"])


NAMED_RATINGS_SQL = """
SELECT user_id, dest_id, name, rating FROM ratings JOIN destinations USING (dest_id)
"""


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and sparsity of the traveler-destination matrix.

    All rows are counted, and null counts as a distinct id. Sparsity compares the row count with the
    cell count, so duplicates can make it negative. It is null for an empty table.

    Returns one row: ``num_ratings, num_users, num_destinations, sparsity_pct``.
    """
    return profile.overview(Tables(spark, data_dir)["ratings"])


DATASET_OVERVIEW_SQL = """
SELECT count(*) AS num_ratings,
       count(DISTINCT [user_id]) AS num_users,
       count(DISTINCT [dest_id]) AS num_destinations,
       (1 - num_ratings / nullif(num_users * num_destinations, 0)) * 100 AS sparsity_pct
FROM ratings
"""


def approx_dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rating matrix's size and density in a single pass, without shuffling ids.

    The row count is exact. Distinct counts of non-null ids and pairs are typically within 1%, which
    is accurate enough to monitor daily table growth.

    Returns one row: ``num_ratings, num_users, num_destinations, num_pairs, density_pct``.
    """
    return sketches.overview(Tables(spark, data_dir)["ratings"])


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each rating value, including null and out-of-range values.

    Values are not binned, so outliers such as 0 or 10 stand out.

    Returns one row per value: ``rating, num_ratings``.
    """
    return profile.distribution(Tables(spark, data_dir)["ratings"])


RATING_DISTRIBUTION_SQL = (
    "SELECT rating, count(*) AS num_ratings FROM ratings GROUP BY rating"
)


def ratings_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate ratings and those with invalid values or null, unknown or oversized ids.

    Run it before training to see what will be excluded or double-counted. A rating can fail several
    checks, and checks with no failures are still listed. ``wide_id`` counts ids that exceed 32 bits.

    Returns one row per check: ``check_name, num_failed, num_rows``.
    """
    tables = Tables(spark, data_dir)
    return profile.quality_audit(
        tables["ratings"], tables["travelers"], tables["destinations"]
    )


RATINGS_QUALITY_AUDIT_SQL = """
WITH counts AS (
    SELECT count(*) AS num_rows,
           count(*) FILTER (user_id IS NULL) AS null_user,
           count(*) FILTER (dest_id IS NULL) AS null_destination,
           count(*) FILTER (rating IS NULL OR isnan(rating)) AS null_rating,
           count(*) FILTER (NOT isnan(rating) AND rating NOT BETWEEN 1 AND 5) AS out_of_range,
           count(user_id) FILTER (user_id NOT IN (SELECT user_id FROM travelers)) AS unknown_user,
           count(dest_id) FILTER (dest_id NOT IN (SELECT dest_id FROM destinations))
               AS unknown_destination,
           count(*) FILTER (greatest(user_id, dest_id) > 2147483647
                            OR least(user_id, dest_id) < -2147483648) AS wide_id,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) AS repeated_row,
           count(user_id || ':' || dest_id) - count(DISTINCT user_id || ':' || dest_id)
               AS repeated_pair
    FROM ratings
)
SELECT check_name, num_failed, num_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE num_rows) INTO NAME check_name VALUE num_failed)
"""


def most_rated_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top ten catalog destinations by rating count.

    Invalid ratings are counted too. Ids missing from the catalog are excluded before ranking.

    Returns one row per destination: ``rank, dest_id, name, num_ratings``.
    """
    tables = Tables(spark, data_dir)
    return popularity.most_rated(tables["ratings"], tables["destinations"])


MOST_RATED_DESTINATIONS_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, dest_id)::INT AS rank,
       dest_id, name, count(*) AS num_ratings
FROM ratings JOIN destinations USING (dest_id)
GROUP BY dest_id, name
QUALIFY rank <= 10
"""


def highest_rated_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top ten catalog destinations by mean rating, among those with at least five ratings.

    Every row counts toward the minimum, and the mean includes every finite value, even if out of
    range. Ranking uses the mean rounded to two decimals.

    Returns one row per destination: ``rank, dest_id, name, avg_rating, num_ratings``.
    """
    tables = Tables(spark, data_dir)
    return popularity.highest_rated(tables["ratings"], tables["destinations"])


HIGHEST_RATED_DESTINATIONS_SQL = f"""
WITH means AS (
    SELECT dest_id, name,
           {sql.rounded_mean("if(isfinite(rating), rating, NULL)")} AS avg_rating,
           count(*) AS num_ratings
    FROM ratings JOIN destinations USING (dest_id)
    GROUP BY dest_id, name
    HAVING num_ratings >= 5
)
SELECT row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, dest_id)::INT AS rank, *
FROM means
QUALIFY rank <= 10
"""


def destination_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of the valid ratings for every catalog destination.

    The population standard deviation distinguishes polarizing destinations from average ones.
    Unrated destinations have zero counts and null statistics.

    Returns one row per destination: ``dest_id, name, num_ratings, num_users, avg_rating,
    median_rating, stddev_rating``.
    """
    tables = Tables(spark, data_dir)
    return popularity.scorecard(tables.valid_ratings(), tables["destinations"])


DESTINATION_SCORECARD_SQL = f"""
WITH {sql.VALID}
SELECT dest_id, name, count(rating) AS num_ratings, count(DISTINCT user_id) AS num_users,
       {sql.rounded_mean()} AS avg_rating, median(rating) AS median_rating,
       round(stddev_pop(rating), 6) AS stddev_rating
FROM destinations LEFT JOIN valid USING (dest_id)
GROUP BY dest_id, name
"""


def popularity_long_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative coverage of rated pairs and travelers by destination popularity.

    Destinations are ranked by the number of distinct travelers with a valid rating. The last two
    columns are cumulative, showing what truncating the catalog at that rank would retain.

    Returns one row per rated destination: ``dest_id, rank, num_users, cumulative_share,
    users_covered``.
    """
    return popularity.long_tail(Tables(spark, data_dir).valid_ratings())


POPULARITY_LONG_TAIL_SQL = f"""
WITH {sql.VALID}, {sql.PAIRS},
ranked AS (
    SELECT dest_id, row_number() OVER (ORDER BY count(*) DESC, dest_id)::INT AS rank,
           count(*) AS num_users
    FROM pairs
    GROUP BY dest_id
),
reached AS (SELECT min(rank) AS at_rank FROM pairs JOIN ranked USING (dest_id) GROUP BY user_id)
SELECT *,
       sum(num_users) OVER (ORDER BY rank) / sum(num_users) OVER () AS cumulative_share,
       (SELECT count(*) FROM reached WHERE at_rank <= rank) AS users_covered
FROM ranked
"""


def approx_destination_reach(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct traveler count per destination and category from stored sketches.

    The sketches are written to ``reach_summaries``. They can be merged later to estimate the reach
    of any other grouping without rescanning the ratings.

    Returns one row per destination and per category with a valid rating: ``level, member,
    num_ratings, num_users``.
    """
    tables = Tables(spark, data_dir)
    summaries_path = output_path(spark, out_dir, "reach_summaries")
    summaries = export_table(
        sketches.reach_summaries(tables.valid_ratings()), summaries_path
    )
    tagged = summaries.join(
        catalog.clean_tags(tables["destination_categories"]), "dest_id"
    )

    def add_level(df: DataFrame, level: str, member_col: str) -> DataFrame:
        group_cols = F.lit(level).alias("level"), F.col(member_col).cast(
            "string"
        ).alias("member")
        return df.select(*group_cols, "num_ratings", "num_users")

    destinations = add_level(
        sketches.estimate_reach(summaries), "destination", "dest_id"
    )
    return destinations.union(
        add_level(sketches.reach(tagged, "category"), "category", "category")
    )


def known_travelers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the travelers who requested a plan and have at least one rating.

    Invalid ratings count too. Travelers without ratings have no history to base a plan on.

    Returns one row per traveler: ``user_id``.
    """
    tables = Tables(spark, data_dir)
    return travelers.filter_known(tables["plan_requests"], tables["ratings"])


KNOWN_TRAVELERS_SQL = (
    "SELECT DISTINCT user_id FROM plan_requests SEMI JOIN ratings USING (user_id)"
)


def traveler_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rating history of each traveler who requested a plan, highest rating first.

    Histories are not truncated or deduplicated. Missing ratings sort last.

    Returns one row per rating of a catalog destination: ``user_id, rank, dest_id, name, rating``.
    """
    tables = Tables(spark, data_dir)
    requested_ratings = travelers.get_requested_ratings(
        tables["plan_requests"], tables["ratings"]
    )
    return travelers.histories(requested_ratings, tables["destinations"])


TRAVELER_HISTORIES_SQL = """
SELECT user_id,
       row_number() OVER (
           PARTITION BY user_id ORDER BY rating DESC NULLS LAST, dest_id
       )::INT AS rank,
       dest_id, name, rating
FROM (SELECT user_id, dest_id, if(isnan(rating), NULL, rating) AS rating FROM ratings)
JOIN destinations USING (dest_id)
SEMI JOIN plan_requests USING (user_id)
"""


def traveler_rating_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each traveler's rating count, mean rating and favorite destination.

    ``expected_rating`` averages the overall means of the destinations they rated, so a mean above
    it indicates rater bias rather than better destinations. The favorite is the destination with
    their highest single rating.

    Returns one row per traveler with a valid rating: ``user_id, num_ratings, num_destinations,
    mean_rating, expected_rating, favorite_dest_id``.
    """
    return travelers.rating_profiles(Tables(spark, data_dir).valid_ratings())


TRAVELER_RATING_PROFILES_SQL = f"""
WITH {sql.VALID}
SELECT user_id, count(*) AS num_ratings, count(DISTINCT dest_id) AS num_destinations,
       avg(rating) AS mean_rating, avg(expected) AS expected_rating,
       first(dest_id ORDER BY rating DESC, dest_id) AS favorite_dest_id
FROM (SELECT *, avg(rating) OVER (PARTITION BY dest_id) AS expected FROM valid)
GROUP BY user_id
"""
