"""Tests that line deduplication preserves all other text byte for byte and uses no Python UDFs."""

import random
import re

import pytest

from roamrank.llm import repeated_lines
from tests.comparison import assert_same_rows, physical_plan
from tests.llm import brute_force, made_up


@pytest.fixture(scope="module")
def rows(odd_rows):
    rng = random.Random(0)
    common_lines = [
        "Home",
        " HOME\r",
        "\thome",
        "home ",
        "ÉTÉ",
        "été",
        "",
        " ",
        "a\xa0",
        "a",
    ]

    def make_line():
        return (
            rng.choice(common_lines)
            if rng.random() < 0.6
            else f"line {rng.randrange(400)}"
        )

    texts = [
        "\n".join(make_line() for _ in range(rng.choice([1, 5, 64, 150])))
        for _ in range(150)
    ]
    texts += ["ninth\ntenth\nninth"] * 9 + ["Tenth", "often\n" * 50]
    texts.append(
        "\n".join("Home" if i % 9_999 == 63 else f"own {i}" for i in range(40_000))
    )
    return [
        *enumerate(texts),
        *[(500, "twelve equal rows")] * 12,
        *odd_rows,
        (None, "x\nhome"),
    ]


@pytest.mark.parametrize(
    ("min_documents", "keep_first"), [(10, False), (2, True), (1, True)]
)
def test_matches_brute_force(spark, rows, as_if_large, min_documents, keep_first):
    docs = made_up.add_conflicting_columns(made_up.create_df(spark, rows))
    result = repeated_lines.drop_repeated_lines(docs, min_documents, keep_first)
    expected = brute_force.remove_repeated_lines(rows, min_documents, keep_first)
    assert_same_rows(
        result,
        [(*row[:2], *made_up.CONFLICTING_COLUMN_NAMES, *row[2:]) for row in expected],
    )


def test_bitmaps_store_only_64_bit_words_with_dropped_lines(spark):
    text = "\n".join("menu" if i in (1, 63, 640) else str(i) for i in range(5_000))
    docs = made_up.create_df(spark, [(1, text), (2, "menu"), (3, "untouched")])
    bitmaps = repeated_lines.build_keep_bitmaps(docs, min_documents=2)
    expected = [(1, 3, [(0, 2**63 - 3), (10, -2)]), (2, 1, [(0, -2)])]
    assert_same_rows(bitmaps.select("document.doc_id", "n_dropped", "keep"), expected)


def test_plans_use_native_operators_and_range_partition_hashes(odd_docs, written_plans):
    plans = [
        physical_plan(repeated_lines.drop_repeated_lines(odd_docs)),
        *written_plans,
    ]
    assert not re.search("Python|Arrow|Pandas|RDD", "".join(plans))
    assert any("rangepartitioning(hash_high" in plan for plan in plans)


def test_empty_input(no_docs):
    assert repeated_lines.drop_repeated_lines(no_docs).isEmpty()
