"""Test that injected benchmark items are detected and clean texts kept. All items are synthetic."""

import random
import unicodedata

import numpy as np
import pyarrow as pa
import pytest

from roamrank.llm.decontamination import (
    BLOCK_TERMS,
    drop_contaminated,
    find_leaks,
    mark_leaks,
)
from roamrank.llm.simhash import HammingIndex, compute_window_fingerprints
from roamrank.llm.terms import TermTokenizer
from tests.comparison import assert_same_rows, physical_plan, rows_of
from tests.llm import made_up

ITEMS_SCHEMA = "item_id bigint, text string"


def random_hashes(rng, count):
    return rng.integers(0, 2**64, count, np.uint64)


@pytest.mark.parametrize("sizes", [[3, 85], [4, 86, 400]])
def test_window_fingerprints_match_weighted_majority_vote(sizes):
    rng = np.random.default_rng(0)
    hashes = random_hashes(rng, 600)
    is_content_term = rng.random(600) < 0.7
    hashes[200:400], is_content_term[200:400] = hashes[0], True
    signs = 2 * np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).astype(int) - 1
    votes = signs * np.where(is_content_term, 3, 1)[:, None]

    fingerprints = dict(
        compute_window_fingerprints(hashes, is_content_term, [*sizes, 601])
    )

    assert list(fingerprints) == sizes
    for size in sizes:
        majority_bits = [
            votes[start : start + size].sum(axis=0) > 0 for start in range(601 - size)
        ]
        assert np.array_equal(
            fingerprints[size], np.packbits(majority_bits).view(np.uint64)
        )


@pytest.mark.parametrize("radius", [0, 3, 7, 11])
def test_hamming_index_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    entries = np.tile(random_hashes(rng, 150), 2)
    bit_flips = np.packbits(rng.random((3_000, 64)) < rng.random((3_000, 1)) / 4).view(
        np.uint64
    )
    probes = rng.choice(entries, 3_000) ^ bit_flips
    expected = np.nonzero(np.bitwise_count(probes[:, None] ^ entries) <= radius)
    assert set(zip(*HammingIndex(entries, radius).search(probes))) == set(
        zip(*expected)
    )


def test_tokenizer_ignores_case_accents_punctuation_and_whitespace():
    base_text = "Straße café it's 42"
    variants = [
        base_text,
        "  STRASSE,\n“CAFE”—it’s\N{NO-BREAK SPACE}４２!",
        unicodedata.normalize("NFD", base_text).replace("tra", "t\N{SOFT HYPHEN}ra"),
    ]
    terms, counts = TermTokenizer()(pa.array([*variants, "", "?!", "漢字ab", "ab ba"]))
    assert counts.tolist() == [5, 5, 5, 0, 0, 3, 2]
    assert terms[:5].tolist() == terms[5:10].tolist() == terms[10:15].tolist()
    assert terms[-3] == terms[-2] != terms[-1]


@pytest.mark.parametrize("block_terms", [200_000, 400])
def test_detects_items_of_any_length_at_any_offset(
    spark, odd_rows, configure, block_terms
):
    configure({BLOCK_TERMS.key: str(block_terms)})
    rng = random.Random(1)
    items = list(
        enumerate(made_up.prose(rng, size) for size in [5, 9, 14, 21, 37, 59, 150, 700])
    )
    rows, expected = [], []
    for item_id, item in items:
        for prefix_len, suffix_len in [(0, 0), (0, 30), (77, 0), (8_180, 20)]:
            reformatted = item.upper().replace(".", " ;").replace(" ", "\n ")
            text = f"{made_up.prose(rng, prefix_len)} {reformatted} {made_up.prose(rng, suffix_len)}"
            expected.append((len(rows), item_id, 1.0, prefix_len))
            rows.append((len(rows), text))
    rows += [(None, f"{items[2][1]} {items[3][1]} {items[2][1]}")] * 2
    expected += [(None, 2, 1.0, 0), (None, 3, 1.0, 14)] * 2
    clean_rows = [*odd_rows, (0, made_up.prose(rng, 100))]
    docs = made_up.add_conflicting_columns(made_up.create_df(spark, rows + clean_rows))
    invalid_items = [(90, None), (91, ""), (92, "of the"), (None, "?!")]
    benchmark = made_up.create_df(
        spark, [*items, items[4], *invalid_items], ITEMS_SCHEMA
    )

    assert_same_rows(find_leaks(docs, benchmark), expected)
    clean_df = drop_contaminated(docs, benchmark)
    assert_same_rows(
        clean_df, [(*row, *made_up.CONFLICTING_COLUMN_NAMES) for row in clean_rows]
    )
    assert ("Exchange" in physical_plan(clean_df)) == (block_terms == 400)


@pytest.mark.parametrize(("block_terms", "num_blocks"), [(200_000, 1), (20, 2)])
def test_marks_leaks_per_row_with_null_or_duplicate_ids(
    spark, configure, block_terms, num_blocks
):
    configure({BLOCK_TERMS.key: str(block_terms)})
    rng = random.Random(4)
    first, second, clean = (made_up.prose(rng, 20) for _ in range(3))
    cases = [
        (None, first, [1]),
        (None, clean, []),
        (7, second, [2]),
        (7, clean, []),
        (8, None, []),
    ]
    cases += [(9, f"{second} {first}", [1, 2])] * 2
    docs = made_up.add_conflicting_columns(
        made_up.create_df(spark, [case[:2] for case in cases])
    )
    docs = docs.withColumns(
        {name: docs["doc_id"] for name in ("leaks", "last", "earlier")}
    )

    marked_df = mark_leaks(
        docs, made_up.create_df(spark, [(1, first), (2, second)], ITEMS_SCHEMA)
    )

    assert marked_df.columns == docs.columns
    assert physical_plan(marked_df).count(") ArrowEvalPython") == num_blocks
    assert_same_rows(marked_df.select("doc_id", "text", "leaks.item_id"), cases)


def test_detects_edited_items_but_not_shuffled_or_partial_items(spark):
    rng = random.Random(2)
    items = [made_up.words(rng, 15 * rng.randint(2, 4)) for _ in range(150)]
    texts = [
        made_up.replace_random_words(rng, " ".join(item), len(item) // 15)
        for item in items
    ]
    texts += [" ".join(rng.sample(item, len(item))) for item in items]
    texts += [" ".join(item[: len(item) // 3]) for item in items]
    texts = [
        f"{made_up.prose(rng, 40)} {text} {made_up.prose(rng, 40)}" for text in texts
    ]
    texts += [
        " ".join(items[0][:15]),
        " ".join(items[0][15:30]),
        " ".join(items[0][30:]),
    ]
    benchmark = made_up.create_df(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)

    leaks = rows_of(find_leaks(made_up.create_df(spark, enumerate(texts)), benchmark))

    assert all(
        doc_id == item_id and 0.5 <= overlap < 1
        for doc_id, item_id, overlap, _ in leaks
    )
    assert len(leaks) >= 0.95 * len(items)


def test_shared_template_is_not_flagged_as_leak(spark):
    rng = random.Random(3)
    template = made_up.prose(rng, 34)
    items = [(item_id, f"{template} {made_up.prose(rng, 6)}") for item_id in range(100)]
    docs = made_up.create_df(
        spark, [(1, f"{template} {made_up.prose(rng, 50)}"), (2, items[7][1])]
    )
    assert rows_of(find_leaks(docs, made_up.create_df(spark, items, ITEMS_SCHEMA))) == [
        (2, 7, 1.0, 0)
    ]


def test_handles_empty_tables(spark, odd_docs, no_docs):
    assert_same_rows(
        drop_contaminated(odd_docs, made_up.create_df(spark, [], ITEMS_SCHEMA)),
        odd_docs,
    )
    items = made_up.create_df(spark, [(1, "one two three four five six")], ITEMS_SCHEMA)
    assert find_leaks(no_docs, items).isEmpty() and mark_leaks(no_docs, items).isEmpty()
