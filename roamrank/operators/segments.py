"""Cluster travelers into preference segments."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamrank.functions import vectors
from roamrank.functions.hashing import SEED
from roamrank.operators import ranking, sizing

# k-means stops once no centroid moves more than this fraction of the vectors' standard deviation.
_CONVERGENCE_TOLERANCE = 0.005
_MAX_ITERATIONS = 100


def segment_travelers(
    users: DataFrame, rank: int, k: int = 5, seed: int = SEED
) -> DataFrame:
    """Run k-means on the traveler vectors and return ``user_id, segment, distance``.

    Segments are numbered from 0 in order of their lowest ``user_id``. ``distance`` is measured to
    the centroid of the final segment.
    """
    points = users.select(
        "user_id", "features", array_to_vector("features").alias("point")
    )
    variance = sum(
        F.var_pop(F.expr(element))
        for element in vectors.element_exprs("features", rank)
    )
    (stddev,) = users.agg(F.sqrt(variance)).first()
    if stddev is None:
        return points.select(
            "user_id", F.lit(0).alias("segment"), F.lit(0.0).alias("distance")
        )
    # MLlib's block solver can fail when initialized with fewer than k centroids.
    kmeans = KMeans(
        k=k, seed=seed, solver="row", featuresCol="point", predictionCol="cluster"
    )
    kmeans = kmeans.setTol(_CONVERGENCE_TOLERANCE * stddev).setMaxIter(_MAX_ITERATIONS)
    clustered = kmeans.fit(sizing.repartition_for_compute(points, "user_id")).transform(
        points
    )
    segmented, num_segments = _add_segment_and_distance(clustered, rank, k)

    # Duplicate vectors can leave a segment empty. Reseed it with the farthest vector.
    for empty_segment in range(num_segments, k):
        farthest = segmented.orderBy(F.desc("distance"), "user_id").first()
        if farthest.distance == 0:
            break
        is_farthest = F.col("features") == F.lit(farthest.features)
        cluster = (
            F.when(is_farthest, empty_segment)
            .otherwise(F.col("segment"))
            .alias("cluster")
        )
        clustered = segmented.select("user_id", "features", cluster)
        segmented, _ = _add_segment_and_distance(clustered, rank, k)
    return segmented.select("user_id", "segment", "distance")


def _add_segment_and_distance(
    clustered: DataFrame, rank: int, k: int
) -> tuple[DataFrame, int]:
    """Add ``segment`` and ``distance``; also return the number of clusters (at most ``k``)."""
    centroid = F.array(
        *[F.avg(F.expr(element)) for element in vectors.element_exprs("features", rank)]
    )
    clusters = clustered.groupBy("cluster").agg(
        F.min("user_id").alias("first"), centroid.alias("mean")
    )
    ranked_clusters = ranking.top_overall(clusters, ["first"], k).toArrow()
    centroids = F.broadcast(clustered.sparkSession.createDataFrame(ranked_clusters))
    segmented = clustered.join(centroids, "cluster").withColumns(
        {
            "segment": F.col("rank") - 1,
            "distance": vectors.distance("features", "mean", rank),
        }
    )
    return segmented, ranked_clusters.num_rows
