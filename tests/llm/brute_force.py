"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

Rows = list[tuple[int | None, str | None]]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def windows(items: list, width: int) -> list[tuple]:
    return list(zip(*[items[offset:] for offset in range(width)]))


def rule_counts(text: str | None) -> tuple[int, ...]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_counts = Counter(windows(tokens, 8))
    repeat_starts = [
        start
        for start, ngram in enumerate(windows(tokens, 8))
        if ngram_counts[ngram] > 1
    ]
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len({start + offset for start in repeat_starts for offset in range(8)}),
    )


def shingles(text: str | None) -> set[tuple]:
    tokens = words(lower_ascii(text))
    return set(windows(tokens, min(len(tokens), 5)))


def near_duplicate_components(rows: Rows) -> list[tuple]:
    """Return ``doc_id, n_shingles, component_id, kept`` using all-pairs Jaccard similarity."""
    shingle_sets = [shingles(text) for _, text in rows]
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            old_label, new_label = labels[i], labels[j]
            labels = [new_label if label == old_label else label for label in labels]
    ids_by_label = defaultdict(set)
    for (doc_id, _), label in zip(rows, labels):
        ids_by_label[label] |= {doc_id} - {None}
    min_ids = [min(ids_by_label[label], default=None) for label in labels]
    return [
        (row[0], len(shingle_set), min_id, row[0] == min_id)
        for row, shingle_set, min_id in zip(rows, shingle_sets, min_ids)
    ]


def remove_repeated_lines(
    rows: Rows, min_documents: int, keep_first: bool
) -> list[tuple]:
    """Deduplicate lines across documents and return ``doc_id, text, n_lines, n_dropped``."""

    def normalize_line(line: str) -> str:
        return lower_ascii(line.strip(" \t\n\v\f\r"))

    occurrences_by_key = defaultdict(list)
    for row in sorted(set(rows), key=lambda row: (row[0] is not None, row[0] or 0)):
        for position, line in enumerate((row[1] or "").split("\n")):
            occurrences_by_key[normalize_line(line)].append((row, position))
    dropped = {
        occurrence
        for key, occurrences in occurrences_by_key.items()
        if key and len({row for row, _ in occurrences}) >= min_documents
        for occurrence in occurrences[keep_first:]
    }
    results = []
    for row in rows:
        lines = (row[1] or "").split("\n")
        retained = [
            line
            for position, line in enumerate(lines)
            if (row, position) not in dropped
        ]
        results.append(
            (row[0], "\n".join(retained), len(lines), len(lines) - len(retained))
        )
    return results


def find_pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [("assign", assignment_pattern, 2, 6), ("access", "AKIA[A-Z0-9]+", 0, 20)]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in [*rules, ("hex", "[0-9a-f]+", 0, 24)]
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def token_audit(rows: Rows, tokenizer_file: str, eos_id: int) -> list[tuple]:
    """Encode each text without chunking and return ``doc_id, start, n_tokens, ids_crc32``."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    start = 0
    audit = []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        token_ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            eos_id,
        ]
        audit.append(
            (doc_id, start, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        )
        start += len(token_ids)
    return audit
