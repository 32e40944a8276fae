"""Tokenize texts into term hashes, ignoring case, accents, punctuation and whitespace."""

from __future__ import annotations

import re
import sys
import unicodedata

import numpy as np
import pyarrow as pa
import xxhash

from roamrank.llm.shingles import GOLDEN_GAMMA, mix
from roamrank.llm.words import as_list

# Terms of up to this many characters are mostly function words.
_MAX_SHORT_TERM_LENGTH = 3

# Character roles: unclassified, separator, ignored, single-character term, part of a term.
_NEW, _GAP, _SILENT, _ALONE, _LETTER = range(5)

# Unicode name prefixes for scripts written without spaces between words.
_UNSPACED_SCRIPTS = ("CJK", "HIRAGANA", "KATAKANA", "KHMER", "LAO", "THAI")

# Process text in whitespace-terminated chunks to bound memory usage on long documents.
_CHUNK_PATTERN = re.compile(r"(?s).{0,65536}\S*\s")


def is_content_term(term_hashes: np.ndarray) -> np.ndarray:
    """Return a mask of terms long enough to be content words, flagged by the hash's lowest bit."""
    return (term_hashes & np.uint64(1)).astype(bool)


class TermTokenizer:
    """Splits texts into terms: alphanumeric runs, or single characters in unspaced scripts."""

    def __init__(self) -> None:
        self._roles = np.zeros(sys.maxunicode + 1, np.uint8)
        self._values = np.zeros(sys.maxunicode + 1, np.uint64)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated term hashes and the term count for each text."""
        casefolded = [text.casefold() + " " for text in as_list(texts)]
        text_ends = np.cumsum([len(text) for text in casefolded])
        results = [
            self._read(match[0], match.start())
            for match in _CHUNK_PATTERN.finditer("".join(casefolded))
        ]
        hashes, starts = map(np.concatenate, zip(*results))
        return hashes, np.diff(starts.searchsorted(text_ends), prepend=0)

    def _read(self, chunk: str, offset: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and start offset of each term in a chunk of text."""
        code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4")
        roles = self._roles_of(code_points)
        char_indices = np.flatnonzero(roles >= _ALONE)
        roles = roles[roles != _SILENT]
        is_continuation = (roles == _LETTER) & (np.roll(roles, 1) == _LETTER)
        term_starts = np.flatnonzero(~is_continuation[roles != _GAP])
        lengths = np.diff(term_starts, append=len(char_indices))

        char_hashes = self._values.take(code_points.take(char_indices))
        multipliers = mix(
            np.arange(lengths.max(initial=0), dtype=np.uint64) + GOLDEN_GAMMA
        ) | np.uint64(1)
        char_hashes *= multipliers.take(
            np.arange(len(char_hashes)) - np.repeat(term_starts, lengths)
        )
        hashes = mix(np.add.reduceat(char_hashes, term_starts)) << np.uint64(1) | (
            lengths > _MAX_SHORT_TERM_LENGTH
        )
        return hashes, offset + char_indices[term_starts]

    def _roles_of(self, code_points: np.ndarray) -> np.ndarray:
        roles = self._roles.take(code_points)
        if roles.all():
            return roles
        for code in np.unique(code_points[roles == _NEW]).tolist():
            self._roles[code], self._values[code] = _classify_and_hash_char(chr(code))
        return self._roles.take(code_points)


def _classify_and_hash_char(character: str) -> tuple[int, int]:
    """Return a character's role and a hash shared with its accented and full-width variants."""
    decomposed = unicodedata.normalize("NFKD", character)
    base = "".join(
        part for part in decomposed if not unicodedata.combining(part)
    ).casefold()
    category = unicodedata.category(character)
    if not base or category == "Cf":
        return _SILENT, 0
    if category[0] not in "LMN":
        return _GAP, 0
    is_unspaced = unicodedata.name(character, "").startswith(_UNSPACED_SCRIPTS)
    return _ALONE if is_unspaced else _LETTER, xxhash.xxh3_64_intdigest(base.encode())
