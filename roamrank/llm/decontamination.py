"""Detect benchmark contamination so that models are not evaluated on their training data.

A SimHash fingerprint is computed for every text window of roughly an item's length. An index
returns the candidate items within a Hamming radius, and each is verified by exact weighted
similarity over three-term shingles. Items are broadcast in blocks of bounded size, so the search
does not shuffle the corpus.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamrank import limits
from roamrank.functions import batches
from roamrank.llm import rows
from roamrank.llm.leak_search import SHINGLE_TERMS, LeakSearch, hash_term_shingles
from roamrank.llm.tasks import WorkerSingleton, map_texts
from roamrank.llm.terms import TermTokenizer
from roamrank.operators import joins, ranking
from roamrank.sources import scratch

# Number of benchmark terms per broadcast block. Each extra block adds a pass over the corpus.
BLOCK_TERMS = limits.Limit("spark.roamrank.llm.benchmarkBlockTerms", 200_000)

_LEAKS_SCHEMA = "array<struct<item_id: bigint, similarity: double, position: bigint>>"


@dataclass(frozen=True)
class MatchSettings:
    """Thresholds for leak detection.

    All windows whose 64-bit fingerprint is within Hamming distance ``radius`` are verified. An
    exact copy has distance 0, and the default also finds nearly all items with one term in fifteen
    replaced. A match requires a weighted Jaccard similarity of at least ``min_similarity``. Items
    shorter than ``min_terms`` terms are ignored because they occur in ordinary text by chance.
    """

    radius: int = 11
    min_similarity: float = 0.5
    min_terms: int = 5


def find_leaks(
    docs: DataFrame, items: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return ``doc_id, item_id, similarity, position`` for each item found in each row's text.

    ``items`` has the columns ``item_id, text``. Matching ignores case, punctuation and whitespace.
    ``position`` is the term offset of the best window, with ties going to the earliest. Null and
    empty texts on either side never match. IDs are passed through, so they may be null or
    duplicated; duplicate items count once. Other columns are ignored.
    """
    matches = _search_documents(docs, _build_search_columns(items, settings))
    return matches.select("document.doc_id", "item_id", "similarity", "position")


def mark_leaks(
    docs: DataFrame, items: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Add or replace a ``leaks`` column with each row's :func:`find_leaks` matches.

    The column is an array of distinct ``(item_id, similarity, position)`` structs, empty if there
    are no matches. No shuffle is needed when the items fit in one block.
    """
    *other_searches, last_search = _build_search_columns(items, settings)
    marked = rows.pack_row(docs, document=rows.document_key(), last=last_search)
    leaks = F.col("last")
    if other_searches:
        leak_set = F.collect_set(F.struct("item_id", "similarity", "position")).alias(
            "earlier"
        )
        matches = (
            _search_documents(docs, other_searches).groupBy("document").agg(leak_set)
        )
        marked = marked.join(matches, "document", "left")
        leaks = F.coalesce(F.concat("earlier", leaks), leaks)
    row = F.col("row").withField("leaks", F.sort_array(F.array_distinct(leaks)))
    return marked.select(row.alias("row")).select("row.*")


def drop_contaminated(
    docs: DataFrame, items: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return the rows with no :func:`find_leaks` matches, preserving all columns."""
    *other_searches, last_search = _build_search_columns(items, settings)
    if other_searches:
        keyed = rows.pack_row(docs, document=rows.document_key())
        docs = keyed.join(
            _search_documents(docs, other_searches), "document", "anti"
        ).select("row.*")
    return docs.filter(F.size(last_search) == 0)


def _search_documents(docs: DataFrame, searches: list[Column]) -> DataFrame:
    document = rows.document_key().alias("document")
    block_results = [
        docs.select(document, search.alias("leaks")) for search in searches
    ]
    # With an inner explode, Spark would add a filter that evaluates each search twice.
    exploded = reduce(DataFrame.union, block_results).select(
        "document", F.inline_outer("leaks")
    )
    return exploded.dropna(subset="similarity")


def _build_search_columns(items: DataFrame, settings: MatchSettings) -> list[Column]:
    """Build one column per item block listing the leaks in ``text``. Always return at least one."""
    spark, searches = items.sparkSession, []
    with scratch.scope():
        tokenized = scratch.stage(
            _tokenize_items(items, max(settings.min_terms, SHINGLE_TERMS))
        )
        num_items, num_terms = tokenized.agg(
            F.count("*"), F.sum(F.size("terms"))
        ).first()
        # Start a new block whenever the cumulative term count exceeds a multiple of the limit.
        lengths = {"through": F.size("terms")}
        limit = BLOCK_TERMS.of(spark)
        weighted = ranking.running_totals(
            _add_shingle_weights(tokenized, num_items), ["item"], lengths
        )
        search_args = math.log1p(num_items), settings.radius, settings.min_similarity
        for offset in range(0, num_terms or 1, limit):
            block = weighted.filter(
                F.col("through").between(offset + 1, offset + limit)
            ).toArrow()
            searches.append(
                _to_search_column(
                    WorkerSingleton(spark, LeakSearch, block, *search_args)
                )
            )
    return searches


def _to_search_column(search: WorkerSingleton[LeakSearch]) -> Column:
    return map_texts(lambda texts: search.get()(texts), _LEAKS_SCHEMA, "text")


def _tokenize_items(items: DataFrame, min_terms: int) -> DataFrame:
    """Return ``item, item_id, terms, shingles`` for distinct items of ``min_terms`` or more terms."""

    def tokenize(texts: pa.Array) -> pa.Array:
        terms, counts = TermTokenizer()(texts)
        shingles = [
            np.unique(hash_term_shingles(item))
            for item in np.split(terms, counts.cumsum()[:-1])
        ]
        columns = batches.to_lists(terms.view(np.int64), counts), pa.array(shingles)
        return pa.StructArray.from_arrays(columns, ["terms", "shingles"])

    tokens = map_texts(tokenize, "terms array<bigint>, shingles array<bigint>", "text")
    tokenized = items.select(F.col("item_id").cast("bigint"), tokens.alias("parts"))
    eligible_items = tokenized.select("item_id", "parts.*").filter(
        F.size("terms") >= min_terms
    )
    return eligible_items.distinct().withColumn("item", F.monotonically_increasing_id())


def _add_shingle_weights(items: DataFrame, num_items: int) -> DataFrame:
    """Add IDF ``weights`` to down-weight shingles shared by many items, such as template text."""
    postings = items.select("item", F.explode("shingles").alias("shingle"))
    idf = F.log1p(num_items / F.count("*")).alias("weight")
    weighted = joins.lookup_join(
        postings, postings.groupBy("shingle").agg(idf), "shingle"
    )
    pairs = F.collect_list(F.struct("shingle", "weight")).alias("pairs")
    return items.join(weighted.groupBy("item").agg(pairs), "item").select(
        "item",
        "item_id",
        "terms",
        F.col("pairs.shingle").alias("shingles"),
        F.col("pairs.weight").alias("weights"),
    )
