"""Document quality filtering with two heuristic rules and an isolation forest on text features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamrank.functions import batches
from roamrank.llm import rows
from roamrank.llm.labels import sample_by_hash, clean_quality_labels
from roamrank.llm.text_statistics import COUNT_FIELDS, statistics_column
from roamrank.llm.trees import Forest, IsolationForestSettings
from roamrank.sources import scratch

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MAX_TRAINING_ROWS = 50_000

# Candidate thresholds are spaced 1 / _NUM_SCORE_BINS apart.
_NUM_SCORE_BINS = 1_000


@dataclass(frozen=True)
class QualityRules:
    """A fitted isolation forest and the anomaly score above which a document is rejected."""

    forest: Forest
    threshold: float

    def judge(self, features_df: DataFrame) -> DataFrame:
        """Evaluate the quality rules on the output of :func:`extract_features`.

        Returns ``doc_id``, the count columns and ``base_failed, kept, anomaly``. ``anomaly`` ranges
        from 0 to 1 and is higher for texts that are isolated in fewer random splits.
        """
        scored_df = features_df.withColumn("anomaly", _anomaly_score(self.forest))
        flag_cols = fails_base_rules().alias("base_failed"), self._passes().alias(
            "kept"
        )
        return scored_df.select("doc_id", *COUNT_FIELDS, *flag_cols, "anomaly")

    def keep_good(self, docs: DataFrame) -> DataFrame:
        """Filter to the rows that pass :meth:`judge`, preserving all columns, without a shuffle."""
        features_df = rows.pack_row(docs, found=statistics_column("text")).select(
            "row", "found.*"
        )
        scored_df = features_df.withColumn("anomaly", _anomaly_score(self.forest))
        return scored_df.filter(self._passes()).select("row.*")

    def _passes(self) -> Column:
        return ~fails_base_rules() & (F.col("anomaly") <= self.threshold)


def extract_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the text count columns and ``features`` for every row."""
    return docs.select("doc_id", statistics_column("text").alias("found")).select(
        "doc_id", "found.*"
    )


def fails_base_rules() -> Column:
    """Return a predicate on the count columns that flags overly short or repetitive texts."""
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return (F.col("n_words") < MIN_WORDS) | is_repetitive


def fit_rules(
    features_df: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    settings: IsolationForestSettings = IsolationForestSettings(),
) -> QualityRules:
    """Fit the isolation forest and calibrate its threshold on the labelled documents.

    Training uses at most ``max_training_rows`` documents of quality 1, so low-quality text scores
    as anomalous however common it is. The threshold minimizes misclassifications over all labelled
    documents that pass the base rules. If either class is missing, the forest rejects nothing.
    """
    passing_df = features_df.filter(~fails_base_rules()).select("doc_id", "features")
    with scratch.staged(
        passing_df.join(clean_quality_labels(labels), "doc_id")
    ) as labelled_df:
        positive_df = labelled_df.filter(F.col("quality") == 1)
        sample = sample_by_hash(
            positive_df, max_training_rows, "doc_id", "features"
        ).toArrow()
        forest = settings.fit(
            batches.to_matrix(sample["features"]) if sample else np.empty((0, 0))
        )
        score_bin = F.ceil(_anomaly_score(forest) * _NUM_SCORE_BINS).alias("step")
        histogram = (
            labelled_df.select("quality", score_bin)
            .groupBy("quality", "step")
            .count()
            .collect()
        )
    return QualityRules(forest, _select_threshold(histogram))


def apply_quality_rules(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Extract features once, fit the rules to ``labels`` and evaluate them on every row.

    Each row is evaluated on its text alone, even if its id is null or duplicated. A null or empty
    text has counts of 0 and fails the base rules. Other columns are ignored.
    """
    features_df = scratch.stage(extract_features(docs))
    return fit_rules(features_df, labels, max_training_rows).judge(features_df)


def _anomaly_score(forest: Forest) -> Column:
    @F.arrow_udf("double")
    def anomaly_score_udf(features: pa.Array) -> pa.Array:
        return pa.array(0.5 ** forest.total(batches.to_matrix(features)))

    return anomaly_score_udf("features")


def _select_threshold(histogram: list[tuple[int, int, int]]) -> float:
    """Return the median minimum-error threshold for a ``quality, step, count`` histogram."""
    counts = np.zeros((2, _NUM_SCORE_BINS + 1), np.int64)
    for quality, score_bin, count in histogram:
        counts[quality, score_bin] = count
    false_positives, true_positives = counts.cumsum(axis=1)
    errors = false_positives + true_positives[-1] - true_positives
    best_bins = np.flatnonzero(errors == errors.min())
    if not true_positives[-1] or best_bins[-1] == _NUM_SCORE_BINS:
        return 1.0
    return float(best_bins[len(best_bins) // 2] / _NUM_SCORE_BINS)
