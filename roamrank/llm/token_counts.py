"""Count the tokens of a unigram tokenizer without materializing them.

Counts match the ``tokenizers`` library's ``Unigram`` model with a ``Metaspace`` pre-tokenizer
that marks spaces and the start of the text. No other normalization is applied.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Mapping
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from roamrank.llm.tasks import WorkerSingleton, map_texts
from roamrank.llm.words import WordCache, WordIndex, flatten_bytes

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# Subtracted from the lowest piece score to get the score of an unknown character.
_UNKNOWN_PENALTY = 10.0


class Vocabulary(NamedTuple):
    """Unigram piece scores, and whether unknown characters fall back to byte tokens."""

    scores: dict[str, float]
    byte_fallback: bool

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a SentencePiece ``.model`` file or a unigram ``tokenizers`` ``.json`` file."""
        if path.endswith(".json"):
            model = json.loads(Path(path).read_text(encoding="utf-8"))["model"]
            if model["type"] != "Unigram":
                raise ValueError(
                    f"{path} holds a {model['type']} model, which has no piece scores"
                )
            return cls(dict(model["vocab"]), model.get("byte_fallback", False))
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        regular_ids = [i for i in ids if not any(check(i) for check in special_checks)]
        scores = {model.id_to_piece(i): model.get_score(i) for i in regular_ids}
        return cls(scores, any(map(model.is_byte, ids)))


class TokenCounter:
    """Counts tokens by Viterbi search, with a score and count per position and no backpointers."""

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool) -> None:
        # Replace the three-byte space marker with a one-byte space in both pieces and texts.
        valid_scores = {
            piece: score for piece, score in scores.items() if " " not in piece
        }
        pieces = {
            piece.replace(SPACE_MARKER, " "): score
            for piece, score in valid_scores.items()
        }
        self._byte_fallback = byte_fallback
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._characters = {piece for piece in pieces if len(piece) == 1}
        self._matcher = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self._matcher.add_word(piece, (len(piece), score, False))
        self._matcher.make_automaton()
        self._may_cut = self._safe_cuts(pieces)
        self._cache = WordCache(lambda segments: map(self.count_segment, segments))

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the token count for each text."""
        normalized = pc.replace_substring(texts.cast(pa.string()), SPACE_MARKER, " ")
        prefix = pc.if_else(
            pc.or_(pc.starts_with(normalized, " "), pc.equal(normalized, "")), "", " "
        )
        segments = self._split(pc.binary_join_element_wise(prefix, normalized, ""))
        return pa.array(
            segments.total(np.array(self._cache(segments.distinct), np.int64))
        )

    def count_segment(self, text: str) -> int:
        """Return the token count of the highest-scoring path through a text segment.

        Matches are ordered by end position, longest first, and only a strictly higher score
        replaces a path. Ties therefore go to the longer final piece, as in the tokenizer.
        """
        matches = self._matcher.iter(text)
        if not self._characters.issuperset(text):
            unk_entry = 1, self._unknown_score, True
            unk_matches = [
                (i, unk_entry)
                for i, char in enumerate(text)
                if char not in self._characters
            ]
            matches = sorted([*matches, *unk_matches], key=lambda match: match[0])
        best_scores = [0.0] + [-math.inf] * len(text)
        counts = [0] * (len(text) + 1)
        ends_with_unk = [False] * (len(text) + 1)
        for last_idx, (length, score, is_unknown) in matches:
            end = last_idx + 1
            start = end - length
            if best_scores[start] + score > best_scores[end]:
                best_scores[end], ends_with_unk[end] = (
                    best_scores[start] + score,
                    is_unknown,
                )
                counts[end] = counts[start] + (
                    self._unknown_tokens(text[last_idx], ends_with_unk[start])
                    if is_unknown
                    else 1
                )
        return counts[-1]

    def _unknown_tokens(self, character: str, follows_unknown: bool) -> int:
        """Count one token per byte with byte fallback, else one per run of unknown characters."""
        if self._byte_fallback:
            return len(character.replace(" ", SPACE_MARKER).encode())
        return int(not follows_unknown)

    def _safe_cuts(self, pieces: Iterable[str]) -> np.ndarray:
        """Build a lookup table of byte pairs that are always separated by a token boundary."""
        can_split = np.zeros((256, 256), bool)
        if self._byte_fallback:
            can_split[:, :0x80] = can_split[:, 0xC0:] = True
        else:
            can_split[:, [ord(char) for char in self._characters if char.isascii()]] = (
                True
            )
        for first, second in {
            pair for piece in pieces for pair in pairwise(piece.encode())
        }:
            can_split[first, second] = False
        return can_split.ravel()

    def _split(self, texts: pa.Array) -> WordIndex:
        """Split texts at guaranteed token boundaries so each distinct segment is searched once."""
        data, lengths = flatten_bytes(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[np.cumsum(lengths)] = True
        offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        encoded = pa.Array.from_buffers(
            pa.large_string(), len(offsets) - 1, buffers
        ).dictionary_encode()
        counts = np.diff(offsets.searchsorted(np.cumsum(lengths)), prepend=0)
        return WordIndex(encoded.dictionary, encoded.indices.to_numpy(), counts)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace an ``n_tokens`` column holding the token count of each row's text.

    Null or empty texts have 0 tokens. Rows are counted independently, regardless of their ids.
    """
    counter = WorkerSingleton(docs.sparkSession, TokenCounter, *vocabulary)
    counts = map_texts(lambda texts: counter.get()(texts), "bigint", "text")
    return docs.withColumn("n_tokens", counts)
