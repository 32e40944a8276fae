"""Cluster near-duplicate documents using SetSketch LSH banding and exact verification.

Identical shingle sets are first collapsed into one *node*, so exact duplicates add no further
cost. Nodes that match on a band of registers share a *bucket*. The result is equivalent to
verifying every pair in every bucket, without materializing the pairs:

1. Compare each node with two *leaders*, the best-connected members of its buckets. This links
   nearly all of a near-duplicate cluster in linear time, regardless of its size.
2. Find unresolved buckets, whose members still span multiple components. Prune members with too
   few shingles in other components, which eliminates buckets caused by boilerplate.
3. Split the remaining candidates into *tiles* of bounded size and compare them within tasks.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roamrank import limits
from roamrank.llm import rows
from roamrank.llm.similarity import SimilaritySettings
from roamrank.operators import graph, joins, ranking, sizing
from roamrank.sources import scratch

# Number of shingles and registers per block of a bucket. A task holds two blocks at a time.
BLOCK_SIZE = limits.Limit("spark.roamrank.llm.blockShingles", 250_000)

_DIGEST_COLUMNS = ["high", "low"]
_NUM_LEADERS = 2
_MIN_BLOCK_FRACTION = 1 / 16


def find_components(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for every row.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and ``kept`` is true if
    it equals the row's ID. Texts with no words have no shingles and are never linked. Linking
    depends only on text, so duplicate rows get the same result. A row with a null ID is kept only
    if all IDs in its component are null. Other columns are ignored.
    """
    assignments = scratch.stage_result(
        docs.sparkSession, lambda: _place(docs, similarity)
    )
    doc_id = F.col("document.doc_id")
    component_id = F.col("keeper.doc_id")
    is_canonical = doc_id.eqNullSafe(component_id).alias("kept")
    return assignments.select(
        doc_id, "n_shingles", component_id.alias("component_id"), is_canonical
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep exactly one row per component from :func:`find_components`, preserving all columns."""

    def count_copies() -> DataFrame:
        canonical_docs = _place(docs, similarity).filter(
            F.col("document") == F.col("keeper")
        )
        counts = F.count("*").alias("alike"), F.lit(1).alias("copies")
        return canonical_docs.groupBy(F.col("document").alias("key")).agg(*counts)

    return rows.replicate_rows(
        docs, rows.document_key(), scratch.stage_result(docs.sparkSession, count_copies)
    )


def _place(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return each row's ``document, n_shingles`` and its component's canonical doc, ``keeper``."""
    keyed_docs = docs.select(rows.document_key().alias("document"), "text")
    with_signature = keyed_docs.select(
        "document", similarity.signature("text").alias("signature")
    )
    signatures = scratch.stage(with_signature.select("document", "signature.*"))
    nodes = scratch.stage(
        signatures.filter(F.col("size") > 0)
        .groupBy(*_DIGEST_COLUMNS, "size")
        .agg(
            _min_document_by_id("document").alias("document"),
            F.first("buckets").alias("buckets"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    members = _build_bucket_members(nodes)
    sets = _recompute_shingle_sets(
        keyed_docs, nodes.join(members.select("node"), "node", "semi"), similarity
    )

    edges = _compare(_build_leader_tiles(members, similarity), sets, similarity)
    unresolved = _find_unresolved_buckets(members, graph.label_components(edges))
    unresolved_sets = scratch.stage(
        sets.join(unresolved.select("node", "label").distinct(), "node")
    )
    tiles = _build_bucket_tiles(
        _filter_link_candidates(unresolved, unresolved_sets, similarity), similarity
    )
    edges = edges.union(_compare(tiles, unresolved_sets.drop("label"), similarity))

    labelled = _with_labels(nodes.drop("buckets"), graph.label_components(edges))
    canonical_docs = scratch.stage(
        labelled.groupBy("label").agg(_min_document_by_id("document").alias("keeper"))
    )
    by_digest = scratch.stage(
        joins.lookup_join(labelled, canonical_docs, "label").select(
            *_DIGEST_COLUMNS, "keeper"
        )
    )
    return joins.lookup_join(signatures, by_digest, _DIGEST_COLUMNS, "left").select(
        "document",
        F.col("size").alias("n_shingles"),
        F.coalesce("keeper", "document").alias("keeper"),
    )


def _min_document_by_id(document: str) -> Column:
    """Select the document with the lowest ID, ordering nulls last."""
    return F.min_by(document, F.struct(F.isnull(f"{document}.doc_id"), document))


def _with_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each node's component as ``label``. An isolated node forms its own component."""
    return df.join(labels, "node", "left").withColumn(
        "label", F.coalesce("label", "node")
    )


def _join_aggregate(df: DataFrame, summary: DataFrame, key: str) -> DataFrame:
    """Join rows to their aggregate, which must be staged for Spark to split skewed keys."""
    return df.join(scratch.stage(summary), key)


def _filter_multi_label_keys(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Keep rows whose ``key`` has more than one label, and add the per-key aggregates."""
    has_multiple_labels = (F.min("label") < F.max("label")).alias("spans")
    summary = (
        df.groupBy(key)
        .agg(has_multiple_labels, *aggregates)
        .filter("spans")
        .drop("spans")
    )
    return _join_aggregate(df, summary, key)


def _build_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return ``bucket, node, size, reach`` for buckets with more than one node.

    ``reach`` is the total member count across a node's buckets. It is highest for the most
    representative text in a near-duplicate cluster.
    """
    entries = nodes.select(F.explode("buckets").alias("bucket"), "node", "size")
    shared_buckets = entries.groupBy("bucket").count().filter(F.col("count") > 1)
    total_members = F.sum("count").over(Window.partitionBy("node")).alias("reach")
    return scratch.stage(
        _join_aggregate(entries, shared_buckets, "bucket").select(
            *entries.columns, total_members
        )
    )


def _recompute_shingle_sets(
    keyed_docs: DataFrame, nodes: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Recompute ``node, registers, shingles`` from the text of the given nodes only."""
    texts = keyed_docs.join(
        nodes.select("document", "node"), "document"
    ).dropDuplicates(["document"])
    sets = texts.select("node", similarity.full_set("text").alias("full"))
    return scratch.stage(sets.select("node", "full.*"))


def _build_leader_tiles(
    members: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Build tiles pairing a leader with a block of nodes that share the most buckets with it."""
    leader = F.max(F.struct("reach", "node", "size")).alias("leader")
    leaders = members.groupBy("bucket").agg(leader)
    sizes = "size", "leader.size"
    pair_counts = (
        _join_aggregate(members, leaders, "bucket")
        .filter(F.col("node") != F.col("leader.node"))
        .filter(similarity.could_reach(F.least(*sizes), F.greatest(*sizes)))
        .groupBy("node", "leader")
        .count()
    )
    top_leaders = ranking.top_per_group(
        pair_counts, ["node"], [F.desc("count"), F.desc("leader")], _NUM_LEADERS
    )
    estimated_size = F.col("leader.reach") * (
        F.col("leader.size") + similarity.num_registers
    )
    block = F.pmod(
        F.xxhash64("node"), F.ceil(estimated_size / BLOCK_SIZE.of(members.sparkSession))
    )
    pairs = top_leaders.select(
        "node", F.col("leader.node").alias("leader"), block.alias("block")
    )
    tile_members = pairs.withColumn(
        "node", F.explode(F.array("node", "leader"))
    ).distinct()
    return tile_members.select(
        F.struct("leader", "block").alias("tile"),
        "node",
        F.col("node").alias("label"),
        (F.col("node") == F.col("leader")).alias("probe"),
    )


def _find_unresolved_buckets(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return members of multi-component buckets, with ``label`` and the ``smallest`` set size."""
    min_size = F.min("size").alias("smallest")
    return scratch.stage(
        _filter_multi_label_keys(_with_labels(members, labels), "bucket", min_size)
    )


def _filter_link_candidates(
    unresolved: DataFrame, unresolved_sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return ``bucket, node, size, label`` for members that could still link two components.

    The number of a node's shingles that occur in other components is an upper bound on its overlap
    with any node in those components. If that bound is too low to match even a bucket's smallest
    member, the node is pruned from the bucket without any comparison.
    """
    shingles = unresolved_sets.select(
        "node", "label", F.explode("shingles").alias("shingle")
    )
    overlap_bounds = (
        _filter_multi_label_keys(shingles, "shingle").groupBy("node").count()
    )
    min_union_size = F.col("size") + F.greatest(
        F.col("smallest") - F.col("count"), F.lit(0)
    )
    can_match = similarity.could_reach(F.col("count"), min_union_size)
    candidates = unresolved.join(overlap_bounds, "node").filter(can_match)
    return scratch.stage(candidates.select("bucket", "node", "size", "label"))


def _build_bucket_tiles(
    candidates: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Build two-block tiles that cover all cross-component pairs in each bucket.

    Blocks of a bucket's largest component need not be compared with each other, so the cost is
    linear for a large component with a few outliers. When the outliers are cheap to replicate,
    that component is split into smaller blocks than memory requires to increase parallelism.
    """
    spark = candidates.sparkSession
    block_size = BLOCK_SIZE.of(spark)
    num_tasks = sizing.full_parallelism(spark)
    weight = F.sum(F.col("size") + similarity.num_registers).alias("weight")
    main_weight = F.max("weight")
    other_weight = F.sum("weight") - F.max("weight")
    parallelism = F.least(
        main_weight / (other_weight + _MIN_BLOCK_FRACTION * block_size),
        F.lit(num_tasks),
    )
    layouts = (
        candidates.groupBy("bucket", "label")
        .agg(weight)
        .groupBy("bucket")
        .agg(
            F.max_by("label", "weight").alias("main_label"),
            F.ceil(F.greatest(main_weight / block_size, parallelism)).alias(
                "main_blocks"
            ),
            F.ceil(other_weight / block_size).alias("other_blocks"),
        )
        .filter(F.col("other_blocks") > 0)
    )
    main_blocks = F.col("main_blocks")
    other_blocks = F.col("other_blocks")
    node_hash = F.xxhash64("node")
    in_main = F.col("label") == F.col("main_label")
    block = F.when(in_main, other_blocks + F.pmod(node_hash, main_blocks)).otherwise(
        F.pmod(node_hash, other_blocks)
    )
    partner_blocks = F.sequence(
        F.lit(0),
        F.when(in_main, other_blocks).otherwise(other_blocks + main_blocks) - 1,
    )
    pairs = _join_aggregate(candidates, layouts, "bucket").select(
        "bucket",
        "node",
        "label",
        block.alias("block"),
        F.explode(partner_blocks).alias("partner"),
    )
    tile = F.struct(
        "bucket", F.least("block", "partner"), F.greatest("block", "partner")
    )
    is_probe = F.col("block") < F.col("partner")
    return pairs.filter(F.col("block") != F.col("partner")).select(
        tile.alias("tile"), "node", "label", is_probe.alias("probe")
    )


def _compare(
    tiles: DataFrame, sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return verified edges ``a, b`` between labels, given ``tile, node, label, probe`` rows."""

    def find_edges(tile: pa.Table) -> pa.Table:
        return similarity.spanning_links(tile)

    grouped_tiles = tiles.join(sets, "node").groupBy("tile")
    return scratch.stage(grouped_tiles.applyInArrow(find_edges, "a bigint, b bigint"))
