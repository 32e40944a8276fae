"""Tests that token files store the exact token ids in doc_id order and can be memory-mapped."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from roamrank.llm.queries import resolve_tokenizer_path
from roamrank.llm.token_files import Encoder, read_token_files, write_token_files
from roamrank.llm.words import WordCache
from tests.comparison import assert_same_rows
from tests.llm import made_up

BY_WORD = "word_bpe_49k.json"
BY_BYTE = "byte_bpe_50k.json"


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoders():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BY_WORD))
    return tokenizer, Encoder(tokenizer.to_str(), "<u2", by_word=True)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text() | st.text("aAsIJÉßµª .,!'\n\t\x85\xa01́̌İΣ"), min_size=1))
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    tokenizer, encoder = encoders
    ids, lengths = encoder(pa.array(texts))
    expected = [encode_text(tokenizer, text) for text in texts]
    assert (ids.tolist(), lengths.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_per_word_encoding_rejects_whitespace_sensitive_tokenizer():
    with pytest.raises(ValueError, match="cannot go by word"):
        Encoder(
            Path(resolve_tokenizer_path(BY_BYTE)).read_text(encoding="utf-8"),
            "<u2",
            by_word=True,
        )


def test_word_cache_is_bounded_and_retains_earliest_entries():
    misses = []
    cache = WordCache(
        lambda words: [misses.append(word) or word * 2 for word in words], capacity=8
    )
    for number in [*range(50), 10]:
        assert cache(pa.array(["the", str(number)])) == ["thethe", str(number) * 2]
    assert (misses.count("the"), misses.count("10")) == (1, 2)


@pytest.mark.parametrize(("name", "by_word"), [(BY_WORD, True), (BY_BYTE, False)])
def test_edge_case_rows_round_trip(
    spark, odd_docs, odd_rows, tmp_path, configure, name, by_word
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    output_dir = str(tmp_path / "with space")
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    write_token_files(
        odd_docs, output_dir, resolve_tokenizer_path(name), 2, by_word, shard_tokens=50
    )

    actual = read_token_files(spark, output_dir).orderBy("start").collect()

    expected = [
        (doc_id, [*encode_text(tokenizer, text), 2]) for doc_id, text in odd_rows
    ]
    assert_same_rows([(row.doc_id, row.ids) for row in actual], expected)
    doc_ids = [row.doc_id for row in actual]
    assert doc_ids == [None] * 3 + sorted(doc_ids[3:])
    lengths = [len(row.ids) for row in actual]
    assert [row.n_tokens for row in actual] == lengths
    assert [row.start for row in actual] == np.cumsum([0, *lengths[:-1]]).tolist()
    assert (
        len(list(Path(output_dir).glob("*.tokens")))
        > spark.sparkContext.defaultParallelism
    )


def test_shards_can_be_memory_mapped_and_large_ids_use_uint32(spark, tmp_path):
    tokenizer = Tokenizer(
        models.WordLevel({str(token_id): token_id for token_id in range(70_000)}, "0")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.enable_truncation(1)
    tokenizer.save(str(tmp_path / "numbers.json"))
    doc_ids = random.Random(0).sample(range(70_000), 200)
    docs = made_up.create_df(spark, [(doc_id, f"{doc_id} 69999") for doc_id in doc_ids])

    write_token_files(docs, str(tmp_path), str(tmp_path / "numbers.json"), end_id=1)

    stream = []
    for shard in pq.read_table(tmp_path / "manifest").sort_by("shard").to_pylist():
        assert (shard["id_bytes"], shard["base"]) == (4, len(stream))
        stream += np.memmap(tmp_path / f"{shard['shard']}.tokens", "<u4", "r").tolist()
        offsets = np.memmap(tmp_path / f"{shard['shard']}.offsets", "<u8", "r")
        assert offsets.tolist() == list(range(0, shard["n_tokens"] + 1, 3))
    assert stream == [
        token_id for doc_id in sorted(doc_ids) for token_id in (doc_id, 69_999, 1)
    ]


def test_ignores_unlisted_shards_and_rejects_overwrite_and_truncation(spark, tmp_path):
    docs = made_up.create_df(spark, [(1, "one"), (2, "two")])
    write_token_files(docs, str(tmp_path), resolve_tokenizer_path(BY_WORD), 2)
    shard_path = next(tmp_path.glob("*.tokens"))
    (tmp_path / "00000000-00000000-lostattempt0.tokens").write_bytes(b"half")
    assert read_token_files(spark, str(tmp_path)).count() == 2

    with pytest.raises(FileExistsError):
        write_token_files(docs, str(tmp_path), resolve_tokenizer_path(BY_WORD), 2)
    shard_path.write_bytes(shard_path.read_bytes()[:-2])
    with pytest.raises(Exception, match="sizes that the manifest states"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input_round_trips(spark, no_docs, tmp_path):
    write_token_files(no_docs, str(tmp_path), resolve_tokenizer_path(BY_WORD), 2)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
