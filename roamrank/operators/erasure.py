"""Remove the rows of travelers who have no open account."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from roamrank import limits
from roamrank.operators import joins

# Number of ids that count as one vector toward the broadcast limit.
_IDS_PER_VECTOR = 8


def find_closed_accounts(
    df: DataFrame, user_id_col: Column, accounts: DataFrame
) -> DataFrame:
    """Return ``closed_id, num_rows`` for each traveler in ``df`` but not in ``accounts``."""
    counts = df.groupBy(user_id_col.alias("user_id")).count().dropna()
    # Force a sort-merge join: ids compress so well that Spark would broadcast millions of accounts.
    return counts.join(accounts.hint("merge"), "user_id", "anti").toDF(
        "closed_id", "num_rows"
    )


def without(
    df: DataFrame, user_id_col: Column, closed_accounts: DataFrame
) -> DataFrame:
    """Drop the rows that belong to the accounts returned by :func:`find_closed_accounts`.

    All other rows, including those with a null traveler id, are returned unchanged. The closed ids
    are counted first and broadcast only if they fit within the broadcast limit.
    """
    join_key = "closed_id"
    keyed = df.withColumn(join_key, user_id_col)
    closed_ids = closed_accounts.select(join_key)
    if closed_ids.count() <= _IDS_PER_VECTOR * limits.BROADCAST_ROWS.of(
        df.sparkSession
    ):
        return joins.lookup_join(keyed, closed_ids, join_key, "anti").drop(join_key)
    hot_keys = joins.find_hot_keys(keyed, join_key)
    return joins.salted_join(
        keyed, closed_ids.hint("merge"), [join_key], "anti", hot_keys
    ).drop(join_key)
