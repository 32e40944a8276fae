"""Test that the pipeline drops injected bad rows, keeps clean ones and tolerates executor loss."""

import random
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from roamrank.llm import cli, queries
from roamrank.llm.token_files import read_token_files
from roamrank.sources.outputs import output_table
from tests.comparison import assert_same_rows, rows_of
from tests.llm import brute_force, made_up
from tests.test_executor_loss import simulate_executor_loss


@pytest.fixture
def stage_inputs(monkeypatch):
    """Capture the input rows of each pipeline stage."""
    inputs_by_stage = {}

    def wrap_stage(name, stage):
        def stage_spy(spark, docs, sf_dir, *args):
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
            inputs_by_stage[name] = rows_of(docs)
            return stage(spark, docs, sf_dir, *args)

        return name, stage_spy

    stages = [wrap_stage(*entry) for entry in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    return inputs_by_stage


@pytest.fixture
def losing_executors(spark, monkeypatch):
    original_write = DataFrameWriter.parquet

    def write_after_executor_loss(*args, **kwargs):
        simulate_executor_loss(spark)
        original_write(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_executor_loss)


def test_pipeline_applies_every_stage(
    spark, tmp_path, odd_rows, stage_inputs, losing_executors
):
    rng = random.Random(7)
    corpus = made_up.make_labelled_corpus(400, seed=8)
    clean_docs = {doc_id: text for doc_id, text, quality in corpus if quality}
    long_doc_ids = [
        doc_id for doc_id, text in clean_docs.items() if len(text.split()) > 150
    ]
    items = [(item_id, made_up.prose(rng, 30)) for item_id in range(10)]
    duplicates = {
        1_000
        + doc_id: made_up.replace_random_words(rng, clean_docs[doc_id], doc_id % 2)
        for doc_id in long_doc_ids[:30]
    }
    leaks = {
        2_000 + item_id: f"{made_up.prose(rng, 90)} {text}" for item_id, text in items
    }
    edge_cases = [
        row
        for row in odd_rows
        if row[0] not in (None, -7) and len(row[1] or "") < 9_999
    ]
    rows = [
        *[row[:2] for row in corpus],
        *duplicates.items(),
        *leaks.items(),
        *edge_cases,
    ]
    data_dir = made_up.write_tables(
        tmp_path,
        documents=[(*row, None, ["a", "b", None][row[0] % 3]) for row in rows],
        labels=[(doc_id, quality) for doc_id, _, quality in corpus],
        benchmark=items,
    )

    result = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out"))

    input_ids = {
        name: {row[0] for row in input_rows} - dict(edge_cases).keys()
        for name, input_rows in stage_inputs.items()
    }
    assert (
        input_ids["near_dedup"] == clean_docs.keys() | duplicates.keys() | leaks.keys()
    )
    assert input_ids["decontamination"] == clean_docs.keys() | leaks.keys()
    assert input_ids["source_mixing"] == clean_docs.keys()
    mixed_rows = stage_inputs["token_ids"]
    word_counts = Counter()
    for _, text, _, source, _ in mixed_rows:
        word_counts[source] += len(brute_force.words(text))
    actual_weights = [
        6 * word_counts[source] / word_counts.total() for source in ("a", "b", None)
    ]
    assert actual_weights == pytest.approx([1, 2, 3], abs=0.1)
    tokenizer_path = queries.resolve_tokenizer_path(queries.ID_TOKENIZER_FILE)
    assert_same_rows(
        result,
        brute_force.token_audit([row[:2] for row in mixed_rows], tokenizer_path, 2),
    )
    assert read_token_files(spark, str(tmp_path / "out" / "tokens")).count() == len(
        mixed_rows
    )


def test_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, made_up.write_tables(tmp_path)).isEmpty()


def test_cli_writes_and_prints_result(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "create_session", lambda master: spark)
    data_dir = made_up.write_tables(tmp_path, documents=[(1, "one two", None, "a")])

    cli.main(["source_mix", "--data", data_dir, "--out", data_dir])

    assert rows_of(output_table(spark, data_dir, "result").read()) == [
        (1, 2, 2, 2.0, 2, "a", 1)
    ]
    assert "source_size" in capsys.readouterr().out
