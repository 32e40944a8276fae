"""Generate recommendations from a factor model."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamrank.functions import vectors
from roamrank.functions.ratings import is_liked
from roamrank.model import FactorModel
from roamrank.operators import catalog, joins, sizing, travelers
from roamrank.operators.exclusions import Exclusions
from roamrank.operators.vector_search import VectorSearch
from roamrank.sources import scratch

DEFAULT_NUM_RECS = 5


def top_scores(
    model: FactorModel, n: int = DEFAULT_NUM_RECS, seen: DataFrame | None = None
) -> DataFrame:
    """Return ``user_id, rank, dest_id, score`` for each traveler's top ``n`` destinations.

    Pairs in ``seen`` are excluded and replaced by the next highest-scoring destinations.
    """
    return _build_search(model).top(_queries(model), n, _exclusions(seen))


def top_lists(model: FactorModel, n: int = DEFAULT_NUM_RECS) -> DataFrame:
    """Return one ``recommendations`` array of ``dest_id, rating`` per traveler, best first."""
    match_lists = _build_search(model).top_lists(_queries(model), n)
    recs = F.col("matches").cast("array<struct<dest_id:bigint,rating:double>>")
    return match_lists.filter(F.size("matches") > 0).select(
        "user_id", recs.alias("recommendations")
    )


def format_scores(scored: DataFrame) -> DataFrame:
    """Replace ``score`` with ``predicted_rating``, rounded to two decimals. Ranks are unchanged."""
    return scored.withColumn("predicted_rating", F.round("score", 2)).drop("score")


def with_names(scored: DataFrame, destinations: DataFrame) -> DataFrame:
    """Format scores and add names. Destinations not in the catalog are dropped, leaving rank gaps."""
    # Joining a large catalog samples the input first, so stage it to avoid rerunning the search.
    scores = scored if sizing.is_small(destinations) else scratch.stage(scored)
    return catalog.attach_names(format_scores(scores), destinations)


def recommend_with_names(
    model: FactorModel,
    destinations: DataFrame,
    n: int = DEFAULT_NUM_RECS,
    seen: DataFrame | None = None,
) -> DataFrame:
    """Return ``user_id, rank, dest_id, name, predicted_rating`` for each traveler's top ``n``."""
    return with_names(top_scores(model, n, seen), destinations)


def filter_model_users(model: FactorModel, requested: DataFrame) -> FactorModel:
    """Filter the model to the requested travelers so that only they are scored."""
    users = model.users.join(requested.select("user_id").distinct(), "user_id")
    return replace(model, users=users)


def requested_num_recs() -> Column:
    """Return the requested number of recommendations, or the default if it is null."""
    return F.coalesce("num_recs", F.lit(DEFAULT_NUM_RECS))


def recommend_for_requests(model: FactorModel, requests: DataFrame) -> DataFrame:
    """Recommend destinations for each requesting traveler, using their largest requested count."""
    requested_counts = requests.groupBy("user_id").agg(
        F.max(requested_num_recs()).alias("wanted")
    )
    queries = _queries(model).join(requested_counts, "user_id")
    return _build_search(model).top(queries, F.col("wanted")).drop("wanted")


def build_plans(
    model: FactorModel,
    ratings: DataFrame,
    destinations: DataFrame,
    n: int = DEFAULT_NUM_RECS,
    exclude_seen: bool = False,
) -> DataFrame:
    """Build the ``history`` and ``suggestion`` sections for each traveler in ``ratings``."""
    history = travelers.histories(ratings, destinations)
    filtered_model = filter_model_users(model, ratings)
    recs = recommend_with_names(
        filtered_model, destinations, n, ratings if exclude_seen else None
    )
    return _format_section(history, "history", "rating").unionByName(
        _format_section(recs, "suggestion", "predicted_rating")
    )


def best_per_category(
    model: FactorModel, tags: DataFrame, n: int = 1, seen: DataFrame | None = None
) -> DataFrame:
    """Return each traveler's top ``n`` destinations per category."""
    search = VectorSearch(
        model.destinations.join(tags, "dest_id"), model.rank, group="category"
    )
    return search.top(_queries(model), n, _exclusions(seen))


def top_travelers_per_destination(
    model: FactorModel, n: int = 100, seen: DataFrame | None = None
) -> DataFrame:
    """Return ``dest_id, rank, user_id, score`` for each destination's top ``n`` travelers."""
    return _build_search(model).top_queries(_queries(model), n, _exclusions(seen))


def similar_destinations(model: FactorModel, n: int = DEFAULT_NUM_RECS) -> DataFrame:
    """Return each destination's ``n`` nearest neighbors by cosine similarity, excluding itself."""
    unit_vectors = _normalize_vectors(model, "features")
    candidates = unit_vectors.withColumnRenamed("dest_id", "similar_dest_id")
    self_pairs = unit_vectors.select(
        "dest_id", F.col("dest_id").alias("similar_dest_id")
    )
    neighbors = VectorSearch(
        candidates, model.rank, "similar_dest_id", equally_long=True
    ).top(unit_vectors, n, Exclusions(self_pairs, "dest_id"), rounded_ties=True)
    return neighbors.withColumnRenamed("score", "similarity")


def explained(
    model: FactorModel, ratings: DataFrame, n: int = DEFAULT_NUM_RECS
) -> DataFrame:
    """Recommend unseen destinations, each explained by the most similar one the traveler liked.

    Each liked pair joins only to that traveler's ``n`` recommendations, so the cost is linear.
    """
    recs = scratch.stage(top_scores(model, n, ratings).drop("score"))
    renamed_recs = recs.withColumnRenamed("dest_id", "suggested_id")
    liked = ratings.filter(is_liked()).select("user_id", "dest_id")
    pairs = joins.lookup_join(liked.distinct(), renamed_recs, "user_id", like=liked)
    pairs = joins.lookup_join(
        pairs, _normalize_vectors(model, "liked"), "dest_id", like=liked
    )
    rec_vectors = _normalize_vectors(model, "suggested").withColumnRenamed(
        "dest_id", "suggested_id"
    )
    pairs = joins.lookup_join(pairs, rec_vectors, "suggested_id", like=renamed_recs)
    reason = F.struct(
        -vectors.rounded_sort_key("similarity"),
        F.col("dest_id").alias("because_dest_id"),
        "similarity",
    )
    best_reasons = (
        pairs.withColumn("similarity", vectors.dot("liked", "suggested", model.rank))
        .groupBy("user_id", "rank")
        .agg(F.min(reason).alias("reason"))
    )
    return recs.join(best_reasons, ["user_id", "rank"], "left").select(
        "user_id", "rank", "dest_id", "reason.because_dest_id", "reason.similarity"
    )


def _build_search(model: FactorModel) -> VectorSearch:
    return VectorSearch(model.destinations, model.rank)


def _queries(model: FactorModel) -> DataFrame:
    return model.users.select("user_id", "features")


def _exclusions(seen: DataFrame | None) -> Exclusions | None:
    return None if seen is None else Exclusions(seen.select("user_id", "dest_id"))


def _normalize_vectors(model: FactorModel, output_col: str) -> DataFrame:
    """L2-normalize destination vectors for cosine similarity, dropping zero vectors."""
    with_norms = model.destinations.withColumn(
        "length", vectors.norm("features", model.rank)
    )
    unit_vector = vectors.divide_elements("features", model.rank, by="length")
    return with_norms.filter(F.col("length") > 0).select(
        "dest_id", unit_vector.alias(output_col)
    )


def _format_section(df: DataFrame, section: str, value_col: str) -> DataFrame:
    label = F.lit(section).alias("section")
    value = F.col(value_col).alias("value")
    return df.select("user_id", label, "rank", "dest_id", "name", value)
