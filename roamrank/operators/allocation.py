"""Allocate one offer per user, subject to destination capacity limits."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamrank.model import FactorModel
from roamrank.operators import joins, ranking
from roamrank.operators.exclusions import Exclusions
from roamrank.operators.vector_search import VectorSearch
from roamrank.sources import scratch


def allocate(model: FactorModel, seen: DataFrame, room: int) -> DataFrame:
    """Return ``user_id, rank, dest_id, score`` for a greedy matching in descending score order.

    Greedy matching accepts each unseen pair whose user has no offer and whose destination is below
    its capacity, ``room``, breaking ties by lower id. The result is the unique stable matching, so
    it can be computed in parallel by deferred acceptance (Gale and Shapley, 1962): all users
    propose at once, each oversubscribed destination keeps its highest-scoring users, and only
    rejected users propose again. They skip any destination whose lowest-priority accepted user
    already outranks them. ``rank`` is the offer's position among the user's unseen destinations.

    If the catalog can be broadcast, ``seen`` is read only once, regardless of the number of rounds.
    """
    search = VectorSearch(model.destinations, model.rank)
    seen_pairs = seen.select("user_id", "dest_id")
    users = scratch.stage(
        search.with_excluded(model.users, Exclusions(seen_pairs), "seen")
    )
    offers = scratch.stage(
        search.top(users, 1, Exclusions(seen_pairs, listed_in="seen"))
    )

    def get_candidates(user_ids: DataFrame, n: int) -> DataFrame:
        # A broadcast search never reads the pairs, so skip the join and its hot-key sampling.
        user_pairs = (
            seen_pairs
            if search.is_broadcast
            else joins.lookup_join(seen_pairs, user_ids, "user_id", "semi")
        )
        exclusions = Exclusions(user_pairs, listed_in="seen")
        return search.top(users.join(user_ids, "user_id"), n, exclusions)

    def reassign_rejected(full_dests: DataFrame, num_full: int) -> DataFrame:
        oversubscribed = full_dests.filter(F.col("demand") > room).select("dest_id")
        contested = joins.lookup_join(offers, oversubscribed, "dest_id", "semi")
        ranked = ranking.numbered(
            contested, [F.desc("score"), "user_id"], "place", ["dest_id"]
        )
        # Stage for accurate size statistics, so looking up a few users does not shuffle the rest.
        tail = scratch.stage(ranked.filter(F.col("place") >= room).drop("rank"))
        last_accepted = tail.filter(F.col("place") == room).select(
            "dest_id", _priority().alias("bar")
        )
        rejected = tail.filter(F.col("place") > room).select("user_id")
        at_capacity = full_dests.filter(F.col("demand") == room).select(
            "dest_id", "last"
        )
        cutoffs = scratch.stage(last_accepted.union(at_capacity))
        # Only full destinations can be unavailable, so num_full + 1 candidates per user suffice.
        candidates = get_candidates(rejected, num_full + 1)
        with_cutoffs = joins.lookup_join(
            candidates, cutoffs, "dest_id", "left", like=offers
        )
        proposals = _select_top_choices(
            with_cutoffs.filter(F.isnull("bar") | (_priority() < F.col("bar")))
        )
        accepted = ranked.filter(F.col("place") <= room)[offers.columns]
        uncontested = joins.lookup_join(offers, oversubscribed, "dest_id", "anti")
        return accepted.unionByName(uncontested).unionByName(proposals)

    while True:
        with scratch.staged(_find_full_destinations(offers, room)) as full_dests:
            counts = full_dests.agg(F.count("*"), F.count_if(F.col("demand") > room))
            num_full, num_oversubscribed = counts.first()
            if not num_oversubscribed:
                return offers
            offers = scratch.stage_result(
                seen.sparkSession, partial(reassign_rejected, full_dests, num_full)
            )


def _find_full_destinations(offers: DataFrame, room: int) -> DataFrame:
    """Return destinations at or over capacity, with ``demand`` and worst priority (``last``)."""
    aggregates = F.count("*").alias("demand"), F.max(_priority()).alias("last")
    return offers.groupBy("dest_id").agg(*aggregates).filter(F.col("demand") >= room)


def _select_top_choices(candidates: DataFrame) -> DataFrame:
    """Return each user's lowest-``rank`` row. Aggregating avoids the full sort a window needs."""
    aggregates = [
        F.min_by(name, "rank").alias(name) for name in ("rank", "dest_id", "score")
    ]
    return candidates.groupBy("user_id").agg(*aggregates)


def _priority() -> Column:
    """Return a user's priority sort key at a destination. Lower values take precedence."""
    return F.struct((-F.col("score")).alias("loss"), "user_id")
