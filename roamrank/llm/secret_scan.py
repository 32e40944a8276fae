"""Credential detection using fixed regex patterns and token formats learned from examples.

Each token is encoded as a *shape*: the literal characters of a known prefix, then, for each
remaining character, the character class of its run. One probabilistic automaton is inferred from
credential shapes and another from non-secret shapes. Every long token is then scored by its
likelihood ratio, so a format first seen after ``token =`` is also detected without that context.
The model stores only shapes and common prefixes, never a credential.
"""

from __future__ import annotations

import math
import os.path
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamrank.llm import automata
from roamrank.llm.labels import sample_by_hash
from roamrank.llm.tasks import map_texts
from roamrank.llm.words import as_list
from roamrank.sources import scratch

MAX_EXAMPLES = 10_000
MAX_EXAMPLE_LENGTH = 256
MIN_ODDS = 20.0
LEARNED_KIND = "format"


class SecretPattern(NamedTuple):
    """A regex for one kind of secret. ``group`` must capture at least ``min_length`` characters."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 0


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)

# Match tokens of 16 or more characters, excluding a trailing period but including Base64 padding.
_CANDIDATE_PATTERN = (
    r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-][A-Za-z0-9+/_.-]{14,}[A-Za-z0-9+/_-]={0,2}"
)

# Character classes for an alphanumeric run, most specific first.
_ALPHABETS = {
    "digit": "[0-9]+",
    "lower_hex": "[0-9a-f]+",
    "upper_hex": "[0-9A-F]+",
    "words": "[A-Z]?[a-z]+(?:[A-Z][a-z]+)*",
    "lower": "[0-9a-z]+",
    "upper": "[0-9A-Z]+",
    "mixed": "[0-9A-Za-z]+",
}
_CHAR_RUN_PATTERN = re.compile(
    "|".join(
        f"(?P<{name}>{regex})(?![0-9A-Za-z])" for name, regex in _ALPHABETS.items()
    )
    + "|."
)

# Minimum length and support (number of credentials) for a prefix to be treated as a literal.
_PREFIX_LENGTH = 3
_MIN_PREFIX_SUPPORT = 5

# Assumed upper bound on the probability of a character at any position: that of a random digit.
_LETTER_PROBABILITY = 0.1

_SPANS_ARROW_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


@dataclass(frozen=True)
class TokenFormats:
    """Learned shape models for credentials and non-secret tokens.

    ``unseen`` is the log-likelihood floor for any shape under the non-secret model. It is lowered
    for each character of a credential prefix, which a non-secret would have to match by chance.
    """

    prefixes: dict[str, str]
    credentials: automata.Automaton
    harmless: automata.Automaton
    unseen: float

    @classmethod
    def infer(
        cls, credentials: Sequence[str], non_secrets: Sequence[str]
    ) -> TokenFormats:
        """Fit the shape models to example credentials and non-secret tokens."""
        prefixes = _find_common_prefixes(credentials)
        models = [
            automata.infer(_get_token_shape(token, prefixes) for token in tokens)
            for tokens in (credentials, non_secrets)
        ]
        return cls(prefixes, *models, unseen=-math.log(len(non_secrets) + 1_000))

    def log_odds(self, token: str) -> float:
        """Return the credential versus non-secret log-likelihood ratio of a token's shape."""
        shape = _get_token_shape(token, self.prefixes)
        credential_log_prob = automata.log_likelihood(self.credentials, shape)
        if credential_log_prob == -math.inf:
            return credential_log_prob
        floor = self.unseen + len(_match_prefix(token, self.prefixes)) * math.log(
            _LETTER_PROBABILITY
        )
        return credential_log_prob - max(
            automata.log_likelihood(self.harmless, shape), floor
        )


def label_by_patterns(docs: DataFrame) -> DataFrame:
    """Build ``token, is_secret`` training labels for the distinct candidate tokens in a corpus.

    A token is labelled as a secret if a fixed pattern captures it in any document.
    """
    matches = [
        F.regexp_extract_all("text", F.lit(pattern.regex), pattern.group)
        for pattern in SECRET_PATTERNS
    ]
    text_by_label = F.create_map(
        F.lit(True), F.concat_ws(" ", *matches), F.lit(False), F.col("text")
    )
    tokens = F.array_distinct(
        F.regexp_extract_all("source", F.lit(_CANDIDATE_PATTERN), 0)
    )
    return (
        docs.select(F.explode(text_by_label).alias("is_secret", "source"))
        .select(F.explode(tokens).alias("token"), "is_secret")
        .groupBy("token")
        .agg(F.max("is_secret").alias("is_secret"))
    )


def learn_formats(
    labelled_df: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_length: int = MAX_EXAMPLE_LENGTH,
) -> TokenFormats:
    """Infer token formats from a sample of ``token, is_secret`` rows.

    The sample has at most ``max_examples`` tokens per label, of up to ``max_length`` characters.
    Rows with nulls are ignored. If there are no credential examples, the model flags nothing.
    """
    valid_df = (
        labelled_df.select("token", "is_secret")
        .dropna()
        .filter(F.length("token") <= max_length)
    )
    with scratch.staged(valid_df) as staged_df:
        samples = [
            sample_by_hash(
                staged_df.filter(F.col("is_secret") == label), max_examples, "token"
            )
            for label in (True, False)
        ]
        return TokenFormats.infer(
            *[sample.toArrow()["token"].to_pylist() for sample in samples]
        )


def find_secret_spans(
    text: Column | str, formats: TokenFormats, min_odds: float = MIN_ODDS
) -> Column:
    """Return a text's secrets as ``(kind, start, end)`` spans, in code points, end exclusive.

    Each fixed pattern contributes the full span of its leftmost non-overlapping matches. Every
    candidate token with odds of at least ``min_odds`` adds a span of kind ``format``. Spans are
    sorted by start, then by kind in :data:`SECRET_PATTERNS` order. A null or empty text has none.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        strings = as_list(texts)
        spans = [[] for _ in strings]
        for pattern in SECRET_PATTERNS:
            # Prefilter with Arrow: it cannot list matches, but finds matching rows much faster.
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, pattern.regex)
            ).tolist():
                spans[row] += _iter_matches(pattern, strings[row])
        for row_spans, string in zip(spans, strings):
            for match in re.finditer(_CANDIDATE_PATTERN, string):
                if formats.log_odds(match[0]) >= math.log(min_odds):
                    row_spans.append((LEARNED_KIND, *match.span()))
            row_spans.sort(key=lambda span: span[1])
        return pa.array(spans, _SPANS_ARROW_TYPE)

    return map_texts(
        scan_batch, "array<struct<kind: string, start: bigint, end: bigint>>", text
    )


def scan_secrets(docs: DataFrame, formats: TokenFormats | None = None) -> DataFrame:
    """Add or replace the ``spans`` column of ``docs`` using :func:`find_secret_spans`.

    If ``formats`` is omitted, it is learned from the fixed-pattern matches in ``docs`` itself.
    Each row is scanned independently, regardless of its id.
    """
    formats = formats or learn_formats(label_by_patterns(docs))
    return docs.withColumn("spans", find_secret_spans("text", formats))


def _iter_matches(pattern: SecretPattern, text: str) -> Iterator[tuple[str, int, int]]:
    for match in re.finditer(pattern.regex, text, re.ASCII):
        if len(match[pattern.group]) >= pattern.min_length:
            yield pattern.kind, *match.span()


def _find_common_prefixes(credentials: Sequence[str]) -> dict[str, str]:
    """Return prefixes that are more frequent than chance, keyed by their leading characters."""
    groups = defaultdict(set)
    for credential in credentials:
        groups[credential[:_PREFIX_LENGTH]].add(credential)
    min_support = _MIN_PREFIX_SUPPORT * math.ceil(
        len(credentials) * _LETTER_PROBABILITY**_PREFIX_LENGTH
    )
    return {
        prefix_key: os.path.commonprefix(list(group))
        for prefix_key, group in groups.items()
        if len(group) >= min_support
    }


def _match_prefix(token: str, prefixes: dict[str, str]) -> str:
    prefix = prefixes.get(token[:_PREFIX_LENGTH], "")
    return prefix if token.startswith(prefix) else ""


def _get_token_shape(token: str, prefixes: dict[str, str]) -> list[str]:
    shape = list(_match_prefix(token, prefixes))
    for part in re.split("([.=])", token[len(shape) :]):
        symbols = [
            run.lastgroup or run[0]
            for run in _CHAR_RUN_PATTERN.finditer(part)
            for _ in run[0]
        ]
        # In Base64-like encodings, punctuation occurs at random and says nothing about the format.
        shape += (
            ["mixed"] * len(part) if 2 * symbols.count("mixed") > len(part) else symbols
        )
    return shape
