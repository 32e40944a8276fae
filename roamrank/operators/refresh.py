"""Resumable retraining, warm-started from stored destination vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamrank.functions import hashing
from roamrank.model import FactorModel, ALSSettings
from roamrank.operators import alternation, joins
from roamrank.operators.matrix import RatingMatrix
from roamrank.sources import files, model_store
from roamrank.sources.outputs import OutputTable

_STATE_SCHEMA = "dest_id bigint, features array<double>, explained double, penalty double, iteration int"


def refresh(
    valid: DataFrame,
    initial_vectors: DataFrame,
    settings: ALSSettings,
    state_dir: str,
    model_dir: str,
) -> DataFrame:
    """Retrain a model from initial destination vectors and save it to ``model_dir``.

    Returns ``iteration, num_rows, loss, rmse``. Destination vectors are checkpointed to
    ``state_dir`` after each iteration. They fully determine later iterations, so an interrupted
    run resumes from the latest checkpoint. Checkpoints are keyed by a checksum of the inputs, so
    training restarts if the ratings change.
    """
    matched_ratings = joins.lookup_join(
        valid, initial_vectors.select("dest_id"), "dest_id", "semi"
    )
    inputs = (
        matched_ratings["user_id", "dest_id", "rating"],
        initial_vectors["dest_id", "features"],
    )
    checkpoint_dir = files.join(
        state_dir, hashing.checksum(*inputs, seed=settings.reg_param)
    )
    state = OutputTable(valid.sparkSession, checkpoint_dir, _STATE_SCHEMA)
    max_iter = settings.max_iter
    with RatingMatrix(matched_ratings) as matrix:

        def load_dest_vectors(iteration: int) -> DataFrame:
            if iteration == 0:
                vectors = initial_vectors.join(matrix.destination_ids(), "dest_id")
            else:
                vectors = state.read().filter(F.col("iteration") == iteration)
            return vectors.select("dest_id", "features")

        for iteration in range(max(state.last_number(), 0) + 1, max_iter + 1):
            fitted = alternation.iterate(
                matrix, load_dest_vectors(iteration - 1), [settings]
            )
            state.append(fitted.withColumn("iteration", F.lit(iteration)), iteration)

        users = alternation.fit_travelers(
            matrix, load_dest_vectors(max_iter - 1), [settings]
        )
        model = FactorModel(users, load_dest_vectors(max_iter), settings.rank)
        model_store.save_model(model, settings, model_dir)

    squared_error = F.greatest(
        matrix.summary.sum_of_squares - F.sum("explained"), F.lit(0.0)
    )
    checkpoints = state.read().filter(F.col("iteration") <= max_iter)
    return checkpoints.groupBy("iteration").agg(
        F.lit(matrix.summary.num_rows).cast("bigint").alias("num_rows"),
        (squared_error + F.sum("penalty")).alias("loss"),
        F.sqrt(squared_error / matrix.summary.num_rows).alias("rmse"),
    )
