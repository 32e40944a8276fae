"""Tests that text statistics are exact and both quality models generalize to held-out documents."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roamrank.llm import labels, text_statistics
from roamrank.llm.quality_classifier import fit_classifier
from roamrank.llm.quality_rules import apply_quality_rules, fit_rules, extract_features
from roamrank.llm.trees import BoostingSettings, IsolationForestSettings
from tests.comparison import assert_same_rows, physical_plan, rows_of
from tests.llm import brute_force, made_up

LABELS_SCHEMA = "doc_id bigint, quality int"
CORPUS = made_up.make_labelled_corpus(700)
TRAIN_SIZE = 400


@pytest.fixture
def docs(spark, odd_rows):
    return made_up.add_conflicting_columns(
        made_up.create_df(spark, [*CORPUS, *odd_rows])
    )


@pytest.fixture
def known_labels(spark):
    invalid_labels = [(None, 1), (5, None), (6, 7), (99_999, 0)]
    rows = [(doc_id, quality) for doc_id, _, quality in CORPUS[:TRAIN_SIZE]]
    return made_up.create_df(spark, [*rows, *rows[:50], *invalid_labels], LABELS_SCHEMA)


def held_out_accuracy(predictions):
    return np.mean(
        [predictions[doc_id] == quality for doc_id, _, quality in CORPUS[TRAIN_SIZE:]]
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "a b ", "é#\n", "\r\n", "a " * 9])), min_size=1
    )
)
def test_text_statistics_match_brute_force(fragment_lists):
    texts = ["".join(fragments) for fragments in fragment_lists]
    counts, features = text_statistics.compute_statistics(pa.array(texts))
    actual = list(
        zip(*[counts[name].tolist() for name in text_statistics.COUNT_FIELDS])
    )
    assert actual == [brute_force.rule_counts(text) for text in texts]
    assert np.array_equal(
        features[-1], text_statistics.compute_statistics(pa.array(texts[-1:]))[1][0]
    )


def test_vectorized_traversal_matches_per_tree_traversal():
    rows = np.random.default_rng(0).normal(size=(1_500, 3))
    forest = IsolationForestSettings(num_trees=5, rows_per_tree=32).fit(rows)

    def traverse_tree(row, feature, threshold, leaf):
        node = 0
        while node < len(feature):
            node = 2 * node + 1 + int(row[feature[node]] > threshold[node])
        return leaf[node - len(feature)]

    expected = [sum(traverse_tree(row, *tree) for tree in zip(*forest)) for row in rows]
    assert np.allclose(forest.total(rows), expected)


def test_isolation_path_length_decreases_with_distance_from_training_data():
    forest = IsolationForestSettings().fit(
        np.random.default_rng(0).normal(size=(2_000, 4))
    )
    lengths = forest.total(
        np.array([[0, 0, 0, 0], [3, 0, 0, 0], [30, 0, 0, 0], [30, 30, 0, 0]])
    )
    assert np.all(np.diff(lengths) < 0)


def fit_and_score_with_label_noise(logical_op):
    """Fit a two-feature rule with 10% label noise and return held-out log-odds and true labels."""
    rng = np.random.default_rng(0)
    features = rng.random((6_000, 5))
    y_true = logical_op(features[:, 0] > 0.3, features[:, 1] > 0.6)
    y_noisy = y_true ^ (rng.random(6_000) < 0.1)
    return (
        BoostingSettings()
        .fit(features[:4_000], 1 * y_noisy[:4_000])
        .total(features[4_000:]),
        y_true[4_000:],
    )


def test_boosting_learns_feature_interaction_despite_label_noise():
    log_odds, y_true = fit_and_score_with_label_noise(np.logical_xor)
    assert np.mean((log_odds > 0) == y_true) > 0.97


def test_boosting_log_odds_are_calibrated_to_label_noise():
    log_odds, _ = fit_and_score_with_label_noise(np.logical_and)
    assert np.median(np.abs(log_odds)) == pytest.approx(math.log(9), abs=0.3)


def test_rules_classify_every_row_and_generalize(docs, known_labels, odd_rows):
    result = apply_quality_rules(docs, known_labels).collect()

    expected = [
        (row[0], *brute_force.rule_counts(row[1])) for row in [*CORPUS, *odd_rows]
    ]
    assert_same_rows([row[:6] for row in result], expected)
    for row in result:
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert not (row.base_failed and row.kept) and 0 < row.anomaly < 1
    assert held_out_accuracy({row.doc_id: row.kept for row in result}) >= 0.98
    assert held_out_accuracy({row.doc_id: not row.base_failed for row in result}) < 0.9


def test_fitted_rules_filter_without_shuffle(docs, known_labels):
    rules = fit_rules(extract_features(docs), known_labels)
    filtered_df = rules.keep_good(docs)
    assert filtered_df.columns == docs.columns and "Exchange" not in physical_plan(
        filtered_df
    )
    assert_same_rows(
        filtered_df[["doc_id"]],
        rules.judge(extract_features(docs)).filter("kept")[["doc_id"]],
    )


@pytest.mark.parametrize("quality", [None, 0, 1])
def test_single_class_labels_fall_back_to_base_rules(spark, docs, quality):
    labels_df = made_up.create_df(
        spark, [(doc_id, quality) for doc_id in range(50)], LABELS_SCHEMA
    )
    assert apply_quality_rules(docs, labels_df).filter("kept = base_failed").isEmpty()


def test_classifier_generalizes_and_preserves_columns(docs, known_labels):
    classifier = fit_classifier(docs, known_labels)

    scored = docs.select("doc_id", "text", classifier.score()).collect()
    assert all(0 < score < 1 for *_, score in scored)
    assert (
        held_out_accuracy({doc_id: score >= 0.3 for doc_id, _, score in scored}) >= 0.99
    )
    assert len({score for _, text, score in scored if not text}) == 1
    filtered_df = classifier.keep_good(docs)
    assert_same_rows(
        filtered_df,
        [
            (*row[:2], *made_up.CONFLICTING_COLUMN_NAMES)
            for row in scored
            if row[2] >= 0.3
        ],
    )
    assert "Exchange" not in physical_plan(filtered_df)


def test_training_sample_is_bounded_and_independent_of_partitioning(docs, known_labels):
    first = fit_classifier(docs, known_labels, max_training_rows=98)
    second = fit_classifier(
        docs.repartition(7), known_labels.repartition(3), max_training_rows=98
    )
    assert all(map(np.array_equal, first.forest, second.forest))
    smoothed_prior_pct = 100 / (1 + math.exp(-first.forest.leaf[0, 0]))
    assert smoothed_prior_pct == pytest.approx(round(smoothed_prior_pct))


def test_empty_tables(spark, odd_docs, no_docs, known_labels):
    assert apply_quality_rules(no_docs, known_labels).isEmpty()
    assert fit_classifier(no_docs, known_labels).keep_good(no_docs).isEmpty()
    untrained_classifier = fit_classifier(
        odd_docs, made_up.create_df(spark, [], LABELS_SCHEMA)
    )
    assert set(rows_of(odd_docs.select(untrained_classifier.score()))) == {(0.5,)}


def test_holdout_split_uses_crc32_of_doc_id(odd_docs):
    for doc_id, held_out in odd_docs.select("doc_id", labels.is_held_out()).collect():
        assert held_out == (
            doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0
        )
