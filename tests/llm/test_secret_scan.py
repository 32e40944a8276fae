"""Tests for secret detection by fixed patterns and learned formats. All credentials are synthetic."""

import math
import random
import string

import pytest

from roamrank.llm import automata
from roamrank.llm.secret_scan import TokenFormats, learn_formats, scan_secrets
from tests.comparison import assert_same_rows
from tests.llm import brute_force, made_up

HEX = "0123456789abcdef"
FORMATS = {
    "": (HEX, 40),
    "AKIA": (string.ascii_uppercase + string.digits, 16),
    "demo_": (string.ascii_letters + string.digits, 36),
    "b64.": (string.ascii_letters + string.digits + "+/", 64),
}

EDGE_CASES = [
    "password=12345 password=123456",
    "token: token: abcdefgh",
    "⛵ é API_KEY'  :  'abc/def+g==' ApiKey=\"x.y-z_12\"",
    "to\N{KELVIN SIGN}en=abcdefgh \N{LATIN SMALL LETTER LONG S}ecret=abcdefgh",
    "secret\t=abcdefgh secret=\nabcdefgh",
    f"AKIA{'A' * 15} AKIA{'B' * 16} xAKIAAKIA{'1' * 24}",
    f"{'a' * 23} {'b' * 24} {'C' * 24} g{'0' * 5_000}g",
    f"passwd = {'f' * 24}",
]


def make_credential(rng, prefix):
    alphabet, length = FORMATS[prefix]
    return prefix + "".join(rng.choices(alphabet, k=length))


def make_non_secret_token(rng):
    words = [word for word in made_up.words(rng, 30) if word.isascii()]
    number = "".join(rng.choices(string.digits, k=16))
    return rng.choice(
        ["".join(words[:5]), "_".join(words[:5]), "/".join(words[:5]) + ".html", number]
    )


def test_state_merging_infers_loop_in_regular_language():
    rng = random.Random(0)
    examples = [
        "x" + "ab" * int(rng.expovariate(math.log(2))) + "y" for _ in range(3_000)
    ]
    automaton = automata.infer(examples)

    unseen = "x" + "ab" * 40 + "y"
    assert len(automaton) == 4
    assert automata.log_likelihood(automaton, unseen) == pytest.approx(
        -41 * math.log(2), rel=0.05
    )
    assert automata.log_likelihood(automaton, "xay") == -math.inf


def test_transition_probabilities_sum_to_one_per_state():
    rng = random.Random(1)
    automaton = automata.infer(
        rng.choices("abc", k=rng.randrange(12)) for _ in range(500)
    )
    for state in automaton:
        assert sum(
            math.exp(log_prob) for _, log_prob in state.values()
        ) == pytest.approx(1)


@pytest.mark.parametrize("per_format", [8, 500])
def test_learned_formats_classify_held_out_tokens(per_format):
    rng = random.Random(2)
    examples = [
        make_credential(rng, prefix) for prefix in FORMATS for _ in range(per_format)
    ]
    formats = TokenFormats.infer(
        examples, [make_non_secret_token(rng) for _ in range(2_000)]
    )

    def flagged_fraction(tokens):
        return sum(formats.log_odds(token) >= math.log(20) for token in tokens) / len(
            tokens
        )

    assert (
        flagged_fraction(
            [make_credential(rng, prefix) for prefix in FORMATS for _ in range(200)]
        )
        >= 0.99
    )
    assert flagged_fraction([make_non_secret_token(rng) for _ in range(2_000)]) == 0
    assert not any(example[-12:] in repr(formats) for example in examples)


def test_variable_length_format_generalizes_to_unseen_lengths():
    rng = random.Random(4)

    def make_signed_token(payload_length):
        parts = [
            "".join(rng.choices(FORMATS["demo_"][0], k=size))
            for size in (30, payload_length, 43)
        ]
        return "sig" + ".".join(parts)

    examples = [make_signed_token(2 * rng.randint(20, 70)) for _ in range(60)]
    formats = TokenFormats.infer(
        examples, [make_non_secret_token(rng) for _ in range(2_000)]
    )
    assert all(
        formats.log_odds(make_signed_token(length)) >= math.log(20)
        for length in (41, 99, 161)
    )


def test_fixed_patterns_match_brute_force_on_edge_cases(spark, odd_rows):
    rows = [*enumerate(EDGE_CASES), *odd_rows]
    docs = made_up.add_conflicting_columns(made_up.create_df(spark, rows))

    actual = [
        (*row[:-1], [span for span in row.spans if span.kind != "format"])
        for row in scan_secrets(docs).collect()
    ]

    expected = [
        (
            *row,
            *made_up.CONFLICTING_COLUMN_NAMES,
            brute_force.find_pattern_spans(row[1]),
        )
        for row in rows
    ]
    assert_same_rows(actual, expected)


def test_format_learned_from_assignments_detects_standalone_token(spark):
    rng = random.Random(3)
    standalone_token = make_credential(rng, "demo_")
    texts = [f"Café ⛵ {standalone_token}. Next"]
    texts += [
        f'{made_up.prose(rng, 20)} token = "{make_credential(rng, "demo_")}"'
        for _ in range(30)
    ]
    texts += [
        f"{made_up.prose(rng, 20)} {make_non_secret_token(rng)}" for _ in range(100)
    ]

    result = (
        scan_secrets(made_up.create_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )

    assert result[0].spans == [("format", 7, 7 + len(standalone_token))]
    assert all(
        [span.kind for span in row.spans] == ["assign", "format"]
        for row in result[1:31]
    )
    assert not any(row.spans for row in result[31:])


def test_empty_or_null_input_learns_no_formats(spark, no_docs):
    assert scan_secrets(no_docs).isEmpty()
    nulls_df = spark.createDataFrame(
        [(None, True), ("x", None)], "token string, is_secret boolean"
    )
    assert learn_formats(nulls_df).log_odds(HEX) == -math.inf
