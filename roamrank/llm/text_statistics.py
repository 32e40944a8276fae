"""Text statistics used by the quality rules and the quality classifier."""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from roamrank.functions import batches
from roamrank.llm.tasks import map_texts
from roamrank.llm.words import WordIndex, flatten_bytes, segment_sums

SYMBOLS = "#*$%&|<>"

# ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
# the words covered by 8-grams that occur more than once in the text.
COUNT_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SHORT_WORD_LENGTH = 3


def statistics_column(text: Column | str) -> Column:
    """Return a struct column with each text's :data:`COUNT_FIELDS` and ``features`` array."""

    def build_struct(texts: pa.Array) -> pa.Array:
        counts, features = compute_statistics(texts)
        columns = [
            *(counts[name] for name in COUNT_FIELDS),
            batches.from_matrix(features),
        ]
        return pa.StructArray.from_arrays(columns, [*COUNT_FIELDS, "features"])

    fields = ", ".join(f"{name} bigint" for name in COUNT_FIELDS)
    return map_texts(build_struct, f"{fields}, features array<float>", text)


def compute_statistics(texts: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return counts by name and one row of finite features per text. Empty texts yield zeros."""
    words = WordIndex.of(texts)
    lengths = pc.utf8_length(words.distinct).to_numpy()
    counts = {
        "n_words": words.counts,
        "word_chars": words.total(lengths),
        "n_symbols": _count_characters(words, SYMBOLS),
        **_count_lines(texts),
        **_count_repetitions(words),
    }
    n_words, n_chars, n_lines = (
        np.maximum(counts[name], 1) for name in ("n_words", "word_chars", "n_lines")
    )
    features = [
        np.log1p(counts["n_words"]),
        np.log1p(counts["n_words"] / n_lines),
        counts["word_chars"] / n_words,
        words.total(lengths <= _SHORT_WORD_LENGTH) / n_words,
        words.total(pc.utf8_is_alpha(words.distinct)) / n_words,
        words.total(pc.utf8_is_upper(words.distinct)) / n_words,
        words.total(pc.utf8_is_lower(words.distinct)) / n_words,
        counts["n_symbols"] / n_chars,
        _count_characters(words, string.digits) / n_chars,
        _count_characters(words, string.punctuation) / n_chars,
        _count_characters(words, ".!?") / n_words,
        counts["n_dup_lines"] / n_lines,
        np.log1p(counts["n_distinct_words"]) / np.log1p(n_words),
        counts["n_top_word"] / n_words,
        counts["n_repeat_pair_words"] / n_words,
        counts["n_repeat_words"] / n_words,
    ]
    return counts, np.column_stack(features).astype(np.float32)


def _count_characters(words: WordIndex, ascii_characters: str) -> np.ndarray:
    data, lengths = flatten_bytes(words.distinct)
    byte_mask = np.zeros(256, bool)
    byte_mask[list(ascii_characters.encode())] = True
    return words.total(segment_sums(byte_mask[data], lengths))


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    encoded = lines.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy()[codes]
        > 0
    )
    text_indices = batches.list_parent_indices(lines)[has_word]
    is_duplicate = pd.Index(text_indices << 32 | codes[has_word]).duplicated()
    return {
        "n_lines": np.bincount(text_indices, minlength=len(texts)),
        "n_dup_lines": np.bincount(text_indices[is_duplicate], minlength=len(texts)),
    }


def _count_repetitions(words: WordIndex) -> dict[str, np.ndarray]:
    """Count repetitions per text, using prefix doubling to assign exact ids to 1- to 8-grams."""
    num_texts = len(words.counts)
    positions = np.arange(len(words.codes))
    text_indices = np.repeat(np.arange(num_texts), words.counts)
    words_remaining = np.cumsum(words.counts)[text_indices] - positions

    ngram_ids, unique_keys = pd.factorize(
        text_indices * len(words.distinct) + words.codes
    )
    key_text_indices = unique_keys // max(len(words.distinct), 1)
    max_freq = np.zeros(num_texts, np.int64)
    np.maximum.at(max_freq, key_text_indices, np.bincount(ngram_ids))

    coverage = {}
    for n in (2, 4, 8):
        ngram_ids, _ = pd.factorize(
            ngram_ids * len(ngram_ids) + np.roll(ngram_ids, -n // 2)
        )
        in_bounds = words_remaining >= n
        is_repeated = in_bounds & (
            np.bincount(ngram_ids[in_bounds], minlength=len(ngram_ids))[ngram_ids] > 1
        )
        last_start = np.maximum.accumulate(np.where(is_repeated, positions, -n))
        coverage[n] = segment_sums(positions - last_start < n, words.counts)
    return {
        "n_distinct_words": np.bincount(key_text_indices, minlength=num_texts),
        "n_top_word": max_freq,
        "n_repeat_pair_words": coverage[2],
        "n_repeat_words": coverage[8],
    }
