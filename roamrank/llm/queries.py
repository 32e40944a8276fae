"""Jobs that run each corpus operator on the full ``documents`` table of a data directory.

Jobs that can be expressed in plain SQL have an equivalent DuckDB query in a ``<JOB>_SQL`` constant.
"""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roamrank.llm import (
    decontamination,
    licenses,
    mixing,
    near_duplicates,
    quality_classifier,
    quality_rules,
    repeated_lines,
    secret_scan,
    token_counts,
    token_files,
)
from roamrank.llm.labels import is_held_out
from roamrank.llm.tables import read_table
from roamrank.operators import sizing
from roamrank.sources import files
from roamrank.sources.outputs import output_root

ID_TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
COUNT_VOCABULARY_FILE = "piece_bpe_32k.model"

_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary file's path in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    base_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not base_dir:
        raise ValueError(
            "Pass tokenizer_dir or set TOKENIZER_DIR to the folder of vocabularies"
        )
    return os.path.join(base_dir, filename)


def export_and_audit(
    docs: DataFrame, out_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write tokenized ``docs`` to ``tokens`` and read back each document's offset and checksum."""
    spark = docs.sparkSession
    tokens_dir = files.join(output_root(spark, out_dir), "tokens")
    tokenizer_path = resolve_tokenizer_path(ID_TOKENIZER_FILE, tokenizer_dir)
    token_files.write_token_files(
        docs, tokens_dir, tokenizer_path, END_ID, by_word=True
    )
    exported_df = token_files.read_token_files(spark, tokens_dir, packed=True)
    return exported_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training labels, excluding the 20% holdout set."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def token_ids(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as binary token files in id order and audit the output.

    Returns one row per document: ``doc_id, start, n_tokens, ids_crc32``.
    """
    return export_and_audit(
        read_table(spark, data_dir, "documents"), out_dir, tokenizer_dir
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document with the base rules and an isolation forest calibrated on the labels.

    Returns one row per document: ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, anomaly``.
    """
    docs = _read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    return quality_rules.apply_quality_rules(docs, labels)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every document for credentials using fixed patterns and learned formats.

    ``spans`` lists all findings as ``kind:start:end``, and ``base_sha256`` is the digest of that
    list restricted to fixed-pattern matches.

    Returns one row per document: ``doc_id, n_assign, n_access, n_hex, base_sha256, spans``.
    """
    scanned_df = secret_scan.scan_secrets(_read_documents(spark, data_dir))
    pattern_kinds = [pattern.kind for pattern in secret_scan.SECRET_PATTERNS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        fields = "kind", "start", "end"
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", *[span[field] for field in fields])
        )
        return F.array_join(formatted, ",")

    return scanned_df.select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pattern_kinds
        ],
        F.sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens of every document's best unigram segmentation.

    Returns one row per document: ``doc_id, n_tokens``.
    """
    vocabulary = token_counts.Vocabulary.load(
        resolve_tokenizer_path(COUNT_VOCABULARY_FILE, tokenizer_dir)
    )
    counts_df = token_counts.count_tokens(_read_documents(spark, data_dir), vocabulary)
    return counts_df.select("doc_id", "n_tokens")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a corpus-sized data mixture, cycling through weights 1, 2, 3 in source name order.

    Sizes are in words. No source is repeated more than three times.

    Returns one row per document: ``doc_id, size, source_size, target, taken, source, copies``.
    """
    sizes_df = mixing.compute_document_sizes(_read_documents(spark, data_dir))
    copies_df = mixing.sample_copy_counts(
        sizes_df,
        mixing.compute_source_targets(sizes_df, mixing.assign_cyclic_weights(sizes_df)),
    )
    sampled_size = (F.col("size") * F.col("copies")).alias("taken")
    size_cols = "size", "source_size", "target", sampled_size
    return copies_df.select("document.doc_id", *size_cols, "source", "copies")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and report the highest similarity.

    Returns one row per document: ``doc_id, contaminated, n_items, similarity``.
    """
    docs = _read_documents(spark, data_dir)
    benchmark_df = read_table(spark, data_dir, "benchmark")
    return decontamination.mark_leaks(docs, benchmark_df).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("bigint").alias("n_items"),
        F.zeroifnull(F.array_max("leaks.similarity")).alias("similarity"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licenses by their text, header or notice and report them as a comma-separated list.

    Returns one row per document: ``doc_id, n_licenses, licenses``.
    """
    scanned_df = licenses.scan_licenses(_read_documents(spark, data_dir))
    license_count = F.size("licenses").cast("bigint").alias("n_licenses")
    return scanned_df.select(
        "doc_id", license_count, F.array_join("licenses", ",").alias("licenses")
    )


def duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates (five-word shingles, Jaccard >= 0.75) and keep one per cluster.

    Returns one row per document: ``doc_id, n_shingles, component_id, kept``.
    """
    return near_duplicates.find_components(_read_documents(spark, data_dir))


DUPLICATE_COMPONENTS_SQL = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS w FROM documents
),
words AS (
    SELECT doc_id, len(w) AS n, generate_subscripts(w, 1) AS place, unnest(w) AS word FROM worded
),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle
    FROM words
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 4 FOLLOWING)
    QUALIFY place <= greatest(n - 4, 1)
),
entries AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM entries a JOIN entries b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, coalesce(max(size), 0) AS n_shingles, min(other) AS component_id,
       doc_id = min(other) AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM entries) USING (doc_id)
GROUP BY doc_id
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality classifier trained without the 20% holdout set.

    Returns one row per document: ``doc_id, held_out, score, predicted``.
    """
    docs = _read_documents(spark, data_dir)
    classifier = quality_classifier.fit_classifier(
        docs, read_training_labels(spark, data_dir)
    )
    scored_df = docs.withColumns(
        {"held_out": is_held_out(), "score": classifier.score()}
    )
    meets_threshold = F.col("score") >= quality_classifier.MIN_SCORE
    return scored_df.select(
        "doc_id", "held_out", "score", meets_threshold.cast("int").alias("predicted")
    )


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that occur in ten or more documents and checksum the remaining text.

    Returns one row per document: ``doc_id, n_lines, n_dropped, kept_sha256``.
    """
    cleaned_df = repeated_lines.drop_repeated_lines(_read_documents(spark, data_dir))
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned_df.select("doc_id", "n_lines", "n_dropped", digest)


BOILERPLATE_REMOVAL_SQL = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (
    SELECT doc_id, generate_subscripts(lines, 1) AS position, unnest(lines) AS text FROM split
),
keyed AS (
    SELECT *,
           regexp_replace({_LOWERCASE_TEXT_SQL}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM lines
),
judged AS (
    SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(text, chr(10) ORDER BY position) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged
GROUP BY doc_id
"""


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return sizing.repartition_for_compute(
        read_table(spark, data_dir, "documents"), "doc_id"
    )


JOBS = {
    job.__name__: job
    for job in (
        rule_verdicts,
        quality_scores,
        secret_findings,
        document_licenses,
        boilerplate_removal,
        duplicate_components,
        benchmark_leaks,
        unigram_token_counts,
        source_mix,
        token_ids,
    )
}
