"""Detect licenses by hashing their normalized text, using only Spark SQL.

Documents and known licenses go through the same normalization, based on the SPDX matching
guidelines. A license file must match a known text in full, while a file header or notice must match
as a whole paragraph or line. Passing mentions of a license and modified conditions do not match.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roamrank.llm import known_licenses, rows

# Line prefixes to strip before matching: list markers and copyright statements. A copyright
# statement requires a symbol or a year and extends up to any notice on the same line.
_COPYRIGHT_PATTERN = (
    r"(?:copyright[\h:]*+(?:\(c\)|©|\d{4}|[\[<](?:year|yyyy))|©|\(c\)\h*+\d{4})"
    r"[^\n]*?(?=all rights reserved|(?:licen[cs]ed|released|distributed) under|$)"
)
_LIST_MARKER_PATTERN = r"\(?(?:\d{1,2}|[a-h])[.)]\h"
_LINE_PREFIX_PATTERN = (
    rf"(?md)^[^\p{{L}}\p{{N}}\n©(]*+(?:{_COPYRIGHT_PATTERN}|{_LIST_MARKER_PATTERN})"
)

# Punctuation and whitespace, except newlines and single spaces between words.
_SEPARATOR_PATTERN = r"(?! [\p{L}\p{N}])[^\p{L}\p{N}\n]++"
_BLANK_LINES_PATTERN = r"\n *\n[ \n]*"

# Spelling variants mapped to their canonical form.
_SPELLING_REPLACEMENTS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authoris": "authoriz",
    r"copyright\s+owner": "copyright holder",
    "favour": "favor",
    "https": "http",
    "licenc": "licens",
    r"non\s+(commercial|infringement)": "non$1",
    "organis": "organiz",
    "programme": "program",
    r"share\s+alike": "sharealike",
    r"sub\s+licens": "sublicens",
    "whilst": "while",
    "wilful": "willful",
}

# Normalize equivalent version formats ("Version 2.0", "v2", "2") and common notice prefixes.
_VERSION_PATTERN = r" (?:version |v ?)?(\d++)(?: 0\b)?"
_NOTICE_PREFIX_PATTERN = (
    r"\A(?:(?:this|the|all) (?:\S+ ){1,3}(?:is|are) )?"
    r"(?:licensed|released|distributed|published|provided|(?:made )?available)"
    r" under (?:the terms of )?(?:the |an? )?"
)


def load_builtin_catalog(spark: SparkSession) -> DataFrame:
    """Return ``license, text`` for the few hundred built-in variants, with a broadcast hint."""
    entries = [
        {"license": name, "text": text}
        for name, text in known_licenses.iter_license_variants()
    ]
    parsed = F.from_json(
        F.lit(json.dumps(entries)), "array<struct<license: string, text: string>>"
    )
    return F.broadcast(spark.range(1, numPartitions=1).select(F.inline(parsed)))


def find_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Return distinct ``document, license, scope`` rows for passages that match the catalog.

    ``catalog`` has the columns ``license, text`` and defaults to :func:`load_builtin_catalog`.
    Entries with a null license or no words are ignored. ``scope`` is ``text``, ``paragraph`` or
    ``line``. A passage that qualifies for several scopes is reported with the narrowest.
    """
    catalog = load_builtin_catalog(docs.sparkSession) if catalog is None else catalog
    valid_entries = catalog.filter(
        F.isnotnull("license") & _normalize_text(F.col("text")).rlike(r"\S")
    )
    digests = valid_entries.select(
        "license", _hash_passage(_normalize_text(F.col("text"))).alias("digest")
    )
    texts = docs.select(
        rows.document_key(), F.lit("text"), _normalize_text(F.col("text"))
    )
    passages = texts.toDF("document", "scope", "text")
    passages = _split_passages(passages, "text", "paragraph", _BLANK_LINES_PATTERN)
    passages = _split_passages(passages, "paragraph", "line", "\n")
    matches = passages.withColumn("digest", _hash_passage(F.col("text"))).join(
        digests, "digest"
    )
    return matches.select("document", "license", "scope").distinct()


def scan_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Return ``doc_id, licenses`` for every row, with the licenses as a sorted array.

    Null or empty text yields an empty array. Each row is matched on its own text, even if its ID
    is null or duplicated. Other columns are ignored.
    """
    matches = (
        find_licenses(docs, catalog)
        .groupBy("document")
        .agg(F.sort_array(F.collect_set("license")).alias("licenses"))
    )
    joined = docs.select(rows.document_key().alias("document")).join(
        matches, "document", "left"
    )
    licenses = F.coalesce("licenses", F.array().cast("array<string>"))
    return joined.select("document.doc_id", licenses.alias("licenses"))


def _normalize_text(text: Column) -> Column:
    """Normalize case and spelling and strip punctuation and copyright lines, keeping newlines."""
    text = F.regexp_replace(F.lower(text), _LINE_PREFIX_PATTERN, "")
    text = F.regexp_replace(
        F.replace(text, F.lit(" & "), F.lit(" and ")), _SEPARATOR_PATTERN, " "
    )
    for variant, canonical in _SPELLING_REPLACEMENTS.items():
        text = F.regexp_replace(text, variant, canonical)
    return text


def _split_passages(
    passages: DataFrame, parent_scope: str, child_scope: str, separator: str
) -> DataFrame:
    """Add a row per part of each ``parent_scope`` passage. A single part replaces its parent."""
    parts = F.split(F.btrim("text", F.lit(" \n")), separator)
    empty = F.array().cast("array<string>")
    with_parts = passages.withColumn(
        "parts", F.when(F.col("scope") == parent_scope, parts).otherwise(empty)
    )
    parent = F.when(F.size("parts") != 1, F.col("text"))
    exploded = with_parts.select(
        "document", "scope", F.posexplode(F.array_prepend("parts", parent))
    )
    scope = F.when(F.col("pos") == 0, F.col("scope")).otherwise(child_scope)
    return (
        exploded.filter(F.col("col") != "")
        .select("document", scope, "col")
        .toDF(*passages.columns)
    )


def _hash_passage(normalized_text: Column) -> Column:
    """Return the SHA-256 of a passage collapsed to one line.

    The result is non-nullable so that a join does not evaluate it twice.
    """
    text = F.trim(F.regexp_replace(normalized_text, r" ?\n[ \n]*+", " "))
    text = F.regexp_replace(text, _VERSION_PATTERN, " $1")
    text = F.regexp_replace(text, _NOTICE_PREFIX_PATTERN, "licensed under ")
    return F.coalesce(F.sha2(text, 256), F.lit(""))
