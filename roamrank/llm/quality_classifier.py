"""Score text quality with gradient-boosted trees trained on text statistics."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamrank.functions import batches
from roamrank.llm import text_statistics
from roamrank.llm.labels import sample_by_hash, clean_quality_labels
from roamrank.llm.tasks import map_texts
from roamrank.llm.trees import BoostingSettings, Forest

MAX_TRAINING_ROWS = 50_000
MIN_SCORE = 0.3


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted quality model. Scoring needs no shuffle and also works on streaming DataFrames."""

    forest: Forest

    def score(self, text: Column | str = "text") -> Column:
        """Predict the probability of quality 1 from the text alone. Null is treated as empty."""

        def predict(texts: pa.Array) -> pa.Array:
            _, features = text_statistics.compute_statistics(texts)
            return pa.array(1 / (1 + np.exp(-self.forest.total(features))))

        return map_texts(predict, "double", text)

    def keep_good(self, docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Return rows scoring at least ``min_score``, preserving duplicates and all columns."""
        return docs.filter(self.score() >= min_score)


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    settings: BoostingSettings = BoostingSettings(),
) -> QualityClassifier:
    """Fit a ``labels.quality`` classifier on up to ``max_training_rows`` sampled documents.

    Labels with no matching document and documents with a null ID are ignored. Duplicate IDs yield
    a single training example. If there are no examples, every text scores 0.5.
    """
    matched_labels = clean_quality_labels(labels).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    sampled_labels = F.broadcast(
        sample_by_hash(matched_labels, max_training_rows, "doc_id")
    )
    features = text_statistics.statistics_column("text")["features"].alias("features")
    examples = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .select("doc_id", "quality", features)
        .groupBy("doc_id", "quality")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    feature_matrix = (
        batches.to_matrix(examples["features"]) if examples else np.empty((0, 0))
    )
    return QualityClassifier(
        settings.fit(feature_matrix, examples["quality"].to_numpy())
    )
