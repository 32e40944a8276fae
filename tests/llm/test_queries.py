"""Tests that jobs return one row per document with the documented columns and match reference SQL."""

import hashlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from roamrank.llm import queries
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    documented_columns,
    rows_of,
)
from tests.llm import brute_force, made_up


def read_table_rows(data_dir, name, *columns):
    return rows_of(pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns)))


@pytest.fixture(scope="module")
def documents(medium_dir):
    return read_table_rows(medium_dir, "documents", "doc_id", "text")


@pytest.mark.parametrize("name", queries.JOBS)
def test_job_handles_empty_tables(spark, name, tmp_path):
    result = queries.JOBS[name](spark, made_up.write_tables(tmp_path))
    assert result.columns == documented_columns(queries.JOBS[name].__doc__)
    assert result.isEmpty()


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.duplicate_components, queries.DUPLICATE_COMPONENTS_SQL),
        (queries.boilerplate_removal, queries.BOILERPLATE_REMOVAL_SQL),
    ],
    ids=["duplicate_components", "boilerplate_removal"],
)
def test_job_matches_reference_sql(spark, medium_dir, job, statement):
    assert_matches_sql(job(spark, medium_dir), statement, medium_dir)


def test_token_ids(spark, medium_dir, documents):
    expected = brute_force.token_audit(
        documents, queries.resolve_tokenizer_path(queries.ID_TOKENIZER_FILE), 2
    )
    assert_same_rows(queries.token_ids(spark, medium_dir), expected)


def test_secret_findings(spark, medium_dir, documents):
    actual = rows_of(queries.secret_findings(spark, medium_dir))
    for (doc_id, text), (*summary, spans) in zip(documents, actual, strict=True):
        pattern_spans = [
            ":".join(map(str, span)) for span in brute_force.find_pattern_spans(text)
        ]
        counts = [
            sum(kind in span for span in pattern_spans)
            for kind in ("assign", "access", "hex")
        ]
        assert summary == [
            doc_id,
            *counts,
            hashlib.sha256(",".join(pattern_spans).encode()).hexdigest(),
        ]
        assert set(pattern_spans) <= set(spans.split(",")) and bool(spans) == bool(
            pattern_spans
        )


def test_benchmark_leaks(spark, medium_dir, documents):
    benchmark = read_table_rows(medium_dir, "benchmark", "item_id", "text")
    items = [" ".join(text.lower().split()) for _, text in benchmark]
    texts = {doc_id: " ".join(text.lower().split()) for doc_id, text in documents}
    contaminated_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged_ids = {
        row[0] for row in rows_of(queries.benchmark_leaks(spark, medium_dir)) if row[1]
    }
    assert (
        contaminated_ids
        and contaminated_ids <= flagged_ids
        and len(flagged_ids) <= 1.1 * len(contaminated_ids)
    )


def test_quality_job_predictions_match_labels(spark, medium_dir):
    labels = dict(read_table_rows(medium_dir, "labels", "doc_id", "quality"))
    scores = queries.quality_scores(spark, medium_dir).filter("held_out")[
        "doc_id", "predicted"
    ]
    verdicts = queries.rule_verdicts(spark, medium_dir).filter("NOT base_failed")[
        "doc_id", "kept"
    ]
    for result in (scores, verdicts):
        matches = [
            labels[doc_id] == prediction
            for doc_id, prediction in rows_of(result)
            if doc_id in labels
        ]
        assert np.mean(matches) >= 0.95


def test_tokenizer_dir_env_var_is_required(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        queries.resolve_tokenizer_path("any.json")
