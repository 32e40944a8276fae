"""Tests that token counts match a reference unigram tokenizer."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from roamrank.llm.queries import (
    COUNT_VOCABULARY_FILE,
    ID_TOKENIZER_FILE,
    resolve_tokenizer_path,
)
from roamrank.llm.token_counts import TokenCounter, Vocabulary, count_tokens
from tests.comparison import assert_same_rows, physical_plan
from tests.llm.made_up import CONFLICTING_COLUMN_NAMES


def build_tokenizer(vocabulary):
    byte_pieces = [
        (f"<0x{byte:02X}>", 0.0) for byte in range(256) if vocabulary.byte_fallback
    ]
    pieces = [("<unk>", 0.0), *byte_pieces, *vocabulary.scores.items()]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, vocabulary.byte_fallback))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(split=False)
    return tokenizer


@settings(max_examples=500, deadline=None)
@given(
    scores=st.dictionaries(
        st.text("abé▁", min_size=1, max_size=4),
        st.integers(-4, -1).map(float),
        min_size=1,
    ),
    byte_fallback=st.booleans(),
    texts=st.lists(st.text("aaabbé ▁\n⛵"), min_size=1),
)
def test_counts_match_tokenizer_with_tied_scores_and_unknown_characters(
    scores, byte_fallback, texts
):
    tokenizer = build_tokenizer(Vocabulary(scores, byte_fallback))
    counts = TokenCounter(scores, byte_fallback)(pa.array(texts))
    assert counts.to_pylist() == [len(tokenizer.encode(text)) for text in texts]


def test_tie_break_prefers_longer_last_piece_over_fewer_tokens():
    scores = {"▁": -1.0, "a": -1.0, "bc": -1.0, "▁ab": -2.0, "c": -1.0, "b": -9.0}
    assert TokenCounter(scores, False)(pa.array(["abc"])).to_pylist() == [3]


def test_edge_case_rows_with_real_vocabulary(odd_docs, odd_rows, no_docs):
    vocabulary = Vocabulary.load(resolve_tokenizer_path(COUNT_VOCABULARY_FILE))
    tokenizer = build_tokenizer(vocabulary)

    counts_df = count_tokens(odd_docs, vocabulary)

    expected = [
        (*row, *CONFLICTING_COLUMN_NAMES, len(tokenizer.encode(row[1] or "")))
        for row in odd_rows
    ]
    assert_same_rows(counts_df, expected)
    assert "Exchange" not in physical_plan(counts_df)
    assert count_tokens(no_docs, vocabulary).isEmpty()


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    docs = spark.sql("SELECT 1L AS doc_id, string(X'61FF61') AS text")
    counts_df = count_tokens(
        docs, Vocabulary({"▁a": -1.0, "a": -1.0}, byte_fallback=True)
    )
    assert counts_df.select("n_tokens").first().n_tokens == 5


def test_vocabulary_loads_only_unigram_models(tmp_path):
    build_tokenizer(Vocabulary({"a": -1.5}, False)).save(str(tmp_path / "unigram.json"))
    assert Vocabulary.load(str(tmp_path / "unigram.json")) == (
        {"<unk>": 0.0, "a": -1.5},
        False,
    )
    with pytest.raises(ValueError, match="no piece scores"):
        Vocabulary.load(resolve_tokenizer_path(ID_TOKENIZER_FILE))
