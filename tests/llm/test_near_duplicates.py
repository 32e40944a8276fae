"""Test near-duplicate components against an all-pairs reference on adversarial inputs."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from roamrank.llm import near_duplicates, set_sketch
from roamrank.llm.similarity import SimilaritySettings
from tests.comparison import assert_same_rows, rows_of
from tests.llm import brute_force, made_up

NUM_REGISTERS = SimilaritySettings().num_registers


def make_overlapping_sets(rng, num_shared, exclusive_counts):
    elements = rng.integers(0, 2**64, num_shared + sum(exclusive_counts), np.uint64)
    return elements[: num_shared + exclusive_counts[0]], elements[exclusive_counts[0] :]


def make_adversarial_texts(rng):
    """Generate hard cases for near-duplicate detection.

    Covers transitive chains, large clusters, outliers, shared boilerplate and pairs on either
    side of the similarity threshold.
    """
    base = made_up.prose(rng, 150)
    footer = made_up.prose(rng, 60)
    texts = [
        made_up.replace_random_words(rng, base, rng.randint(1, 6)) for _ in range(120)
    ]
    texts += [f"{made_up.prose(rng, rng.randint(3, 40))} {footer}" for _ in range(100)]
    chain_tokens = made_up.words(rng, 500)
    texts += [
        " ".join(chain_tokens[start : start + 100]) for start in range(0, 400, 12)
    ]
    for length in (34, 33):
        tokens = made_up.words(rng, 44)
        texts += [" ".join(tokens), " ".join(tokens[:length])]
    texts += ["Few Words", " few\twords\n", "few words more", "É a b c d", "é a b c d"]
    return texts + [made_up.prose(rng, 30)] * 130


@pytest.fixture(scope="module")
def rows(odd_rows):
    rng = random.Random(5)
    texts = make_adversarial_texts(rng)
    return [
        *zip(rng.sample(range(1_000), len(texts)), texts),
        *odd_rows,
        (None, texts[0]),
    ]


@pytest.fixture
def compared_tiles(monkeypatch):
    """Capture the row count per tile for each comparison pass."""
    tile_sizes = []
    original_compare = near_duplicates._compare

    def compare_spy(tiles, *args):
        tile_sizes.append(
            [row["count"] for row in tiles.groupBy("tile").count().collect()]
        )
        return original_compare(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_compare", compare_spy)
    return tile_sizes


@pytest.mark.parametrize("own", [(0, 1), (3, 40), (5_000, 700)])
def test_merged_sketches_equal_sketch_of_union(own):
    first, second = make_overlapping_sets(np.random.default_rng(0), 0, own)
    sketches = set_sketch.compute_sketches([first, second], NUM_REGISTERS)
    (union_sketch,) = set_sketch.compute_sketches(
        [np.union1d(first, second)], NUM_REGISTERS
    )
    assert np.array_equal(set_sketch.merge(*sketches), union_sketch)


@pytest.mark.parametrize(
    ("shared", "own"), [(3, (1, 0)), (300, (50, 50)), (90, (110, 100))]
)
def test_register_match_rate_and_estimates_approximate_jaccard(shared, own):
    rng = np.random.default_rng(1)
    jaccard = shared / (shared + sum(own))
    match_rates = []
    estimates = []
    rejected = []
    band_matches = []
    for _ in range(150):
        first, second = make_overlapping_sets(rng, shared, own)
        sketches = set_sketch.compute_sketches([first, second], NUM_REGISTERS)
        estimate, evidence = set_sketch.estimate_similarity(
            sketches[0], len(first), sketches[1:], np.array([len(second)]), 0.75
        )
        match_rates.append(np.mean(sketches[0] == sketches[1]))
        estimates.append(estimate[0])
        rejected.append(evidence[0] > math.log(1e6))
        band_matches.append(np.equal(*set_sketch.compute_band_keys(sketches, 4)).any())
    assert np.mean(match_rates) == pytest.approx(jaccard, abs=0.015)
    assert np.mean(estimates) == pytest.approx(jaccard, abs=0.015)
    assert (all(band_matches), any(rejected), all(rejected)) == (
        jaccard >= 0.75,
        *[jaccard < 0.75] * 2,
    )


def test_components_match_brute_force(spark, rows, compared_tiles):
    result = near_duplicates.find_components(
        made_up.add_conflicting_columns(made_up.create_df(spark, rows))
    )
    assert_same_rows(result, brute_force.near_duplicate_components(rows))
    assert all(compared_tiles)


def test_small_block_size_preserves_results(
    spark, rows, as_if_large, configure, compared_tiles
):
    configure({near_duplicates.BLOCK_SIZE.key: "2000"})
    result = near_duplicates.find_components(
        made_up.create_df(spark, rows).repartition(5)
    )
    assert_same_rows(result, brute_force.near_duplicate_components(rows))
    assert max(map(max, compared_tiles)) <= 30


def test_comparisons_are_linear_for_boilerplate_and_large_clusters(
    spark, compared_tiles
):
    rng = random.Random(6)
    base = made_up.prose(rng, 200)
    footer = made_up.prose(rng, 80)
    texts = [made_up.replace_random_words(rng, base, 1) for _ in range(1_000)]
    texts += [f"{made_up.prose(rng, 30)} {footer}" for _ in range(1_000)]

    result = near_duplicates.find_components(made_up.create_df(spark, enumerate(texts)))

    assert rows_of(result.filter("kept").select(F.count("*"))) == [(1_001,)]
    leader_tile_sizes, bucket_tile_sizes = compared_tiles
    assert sum(leader_tile_sizes) <= 3 * len(texts) and not bucket_tile_sizes


def test_deduplication_keeps_one_row_per_component(spark, rows):
    docs = made_up.add_conflicting_columns(made_up.create_df(spark, rows))
    expected = {
        row
        for row, (*_, is_kept) in zip(rows, brute_force.near_duplicate_components(rows))
        if is_kept
    }
    result = near_duplicates.drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert_same_rows(
        result, [(*row, *made_up.CONFLICTING_COLUMN_NAMES) for row in expected]
    )


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="percent"):
        SimilaritySettings(percent=0)
