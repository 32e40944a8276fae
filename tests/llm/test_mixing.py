"""Test that source mixing meets targets, respects the epoch cap and is partition-independent."""

import math
import random
from collections import Counter

import pytest

from roamrank.llm import mixing
from tests.comparison import assert_same_rows, rows_of
from tests.llm import brute_force, made_up

DOCS_SCHEMA = "doc_id bigint, text string, source string"


def create_weights_df(spark, *pairs):
    return made_up.create_df(spark, pairs, "source string, weight int")


def targets_of(spark, sizes, weights, **options):
    sizes_df = made_up.create_df(spark, sizes.items(), "source string, size bigint")
    targets = mixing.compute_source_targets(
        sizes_df, create_weights_df(spark, *weights), **options
    )
    return {row.source: row.target for row in targets.collect()}


@pytest.fixture(scope="module")
def rows(odd_rows):
    rng = random.Random(0)
    sources = rng.choices(["hot", "B", "a", "é", "", None], [30, 8, 8, 4, 1, 4], k=900)
    skewed_rows = [
        (doc_id, "w " * int(rng.paretovariate(1.5) * 20), source)
        for doc_id, source in enumerate(sources)
    ]
    return [*skewed_rows, *[(*row, "B") for row in odd_rows], (1_000, None, "wordless")]


def test_weights_cycle_by_code_point_with_null_last(spark, rows):
    expected = zip(["", "B", "a", "hot", "wordless", "é", None], [1, 2, 3, 1, 2, 3, 1])
    assert_same_rows(
        mixing.assign_cyclic_weights(made_up.create_df(spark, rows, DOCS_SCHEMA)),
        expected,
    )


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    sizes = {"large": 880, "tiny": 10, None: 110}
    targets = targets_of(spark, sizes, [("large", 1), ("tiny", 8), (None, 1)])
    assert targets == pytest.approx({"large": 640, "tiny": 30, None: 330})


def test_sources_without_positive_weight_get_zero_target_even_if_budget_is_unmet(spark):
    sizes = {"a": 10, "unlisted": 500, "negative": 5, "null": 5}
    weights = [("a", 1), ("a", 1), ("negative", -1), ("null", None), ("absent", 9)]
    targets = targets_of(spark, sizes, weights, max_epochs=2)
    assert targets == {"a": 20, "unlisted": 0, "negative": 0, "null": 0}


def test_sampled_size_is_within_one_document_of_source_target(
    spark, rows, either_route
):
    sizes_df = mixing.compute_document_sizes(
        made_up.create_df(spark, rows, DOCS_SCHEMA)
    )
    targets = mixing.compute_source_targets(
        sizes_df, mixing.assign_cyclic_weights(sizes_df)
    )

    sampled_rows = mixing.sample_copy_counts(sizes_df, targets).collect()

    sizes = [(doc_id, len(brute_force.words(text))) for doc_id, text, _ in rows]
    assert_same_rows([(row.document.doc_id, row.size) for row in sampled_rows], sizes)
    assert sum(row.target for row in targets.collect()) == pytest.approx(
        sum(n for _, n in sizes)
    )
    for source, source_size, target in targets.collect():
        source_rows = [row for row in sampled_rows if row.source == source]
        rate = target / source_size if source_size else 0
        assert (
            {row.copies for row in source_rows}
            <= {math.floor(rate), math.ceil(rate)}
            <= {0, 1, 2, 3}
        )
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 1
        sampled_size = sum(row.copies * row.size for row in source_rows)
        assert abs(sampled_size - target) <= max(row.size for row in source_rows)


def test_mix_matches_sampled_copy_counts_regardless_of_partitioning(spark, rows):
    docs = made_up.add_conflicting_columns(made_up.create_df(spark, rows, DOCS_SCHEMA))
    sizes_df = mixing.compute_document_sizes(docs)
    weights = mixing.assign_cyclic_weights(docs)
    targets = mixing.compute_source_targets(sizes_df, weights)

    def get_copy_counts(seed):
        sampled_rows = mixing.sample_copy_counts(sizes_df, targets, seed).collect()
        return Counter(
            row.document.doc_id for row in sampled_rows for _ in range(row.copies)
        )

    mixed_df = mixing.mix_sources(docs.repartition(7), weights, seed=1)

    assert mixed_df.columns == docs.columns
    assert set(rows_of(mixed_df)) <= {
        (*row, *made_up.CONFLICTING_COLUMN_NAMES) for row in rows
    }
    assert (
        Counter(row[0] for row in rows_of(mixed_df))
        == get_copy_counts(1)
        != get_copy_counts(2)
    )


def test_duplicate_rows_are_sampled_separately(spark):
    docs = made_up.create_df(spark, [(None, "same words", None)] * 40, DOCS_SCHEMA)
    assert (
        mixing.mix_sources(docs, create_weights_df(spark, (None, 1)), share=2.5).count()
        == 100
    )


def test_handles_empty_input(spark):
    docs = made_up.create_df(spark, [], DOCS_SCHEMA)
    assert mixing.mix_sources(docs, mixing.assign_cyclic_weights(docs)).isEmpty()
