"""Dictionary-encode the words in a batch of texts so each distinct word is processed once."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from roamrank.functions import batches

WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MAX_CACHED_WORDS = 690_000
_MAX_CACHED_WORD_LENGTH = 40


def word_count(text: Column | str) -> Column:
    """Return the number of words in a text, or 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(WORD_PATTERN))).cast("bigint")


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum integers over consecutive segments of the given lengths. Empty segments sum to 0."""
    prefix_sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return np.diff(prefix_sums[np.cumsum(lengths)], prepend=0)


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the raw bytes and per-value byte lengths of a string or binary array without nulls."""
    binary = strings.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def as_list(strings: pa.Array) -> list:
    """Convert a string or binary array to a list, several times faster than ``to_pylist``."""
    return strings.to_numpy(zero_copy_only=False).tolist()


class WordIndex(NamedTuple):
    """The distinct words, the dictionary index of each occurrence, and the word count per text."""

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordIndex:
        """Build an index by splitting texts on whitespace."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        # Leading or trailing whitespace produces an empty string.
        is_word = codes != pc.index(encoded.dictionary, "").as_py()
        return cls(
            encoded.dictionary,
            codes[is_word],
            segment_sums(is_word, batches.list_lengths(word_lists)),
        )

    def total(self, word_values: pa.Array | np.ndarray) -> np.ndarray:
        """Sum ``word_values`` (one value per distinct word) over the words of each text."""
        return segment_sums(np.asarray(word_values)[self.codes], self.counts)


class WordCache:
    """A bounded cache of per-word ``convert`` results."""

    def __init__(
        self, convert: Callable[[list], Iterable], capacity: int = _MAX_CACHED_WORDS
    ) -> None:
        self._convert = convert
        self._capacity = capacity
        self._known: dict = {}

    def __call__(self, distinct_words: pa.Array) -> list:
        """Return the converted value of each word, computing it on a cache miss."""
        words = as_list(distinct_words)
        values = list(map(self._known.get, words))
        miss_indices = [i for i, value in enumerate(values) if value is None]
        # Frequent words tend to be cached first, so evict the newest entries.
        if len(self._known) + len(miss_indices) > self._capacity:
            self._known = dict(islice(self._known.items(), self._capacity // 2))
        converted = self._convert([words[i] for i in miss_indices])
        for i, value in zip(miss_indices, converted, strict=True):
            values[i] = value
            if len(words[i]) <= _MAX_CACHED_WORD_LENGTH:
                self._known[words[i]] = value
        return values
