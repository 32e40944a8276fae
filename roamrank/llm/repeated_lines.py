"""Line-level deduplication of boilerplate, such as menus and footers, using only Spark SQL.

Texts are split on line feeds. The deduplication key is the trimmed, ASCII-lowercased line; blank
lines have no key and are always kept. Duplicate detection shuffles 128-bit key hashes rather than
text, and the results are joined back as one small bitmap per document.

A document is identified by its ``doc_id`` and text: rows that match on both are counted once and
get the same result. A null id is treated like any other id.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roamrank.llm import rows
from roamrank.llm.words import WHITE_SPACE
from roamrank.operators import joins
from roamrank.sources import scratch

MIN_DOCUMENTS = 10

_HASH_COLUMNS = ["hash_high", "hash_low"]
_WORD_BITS = 64


def build_keep_bitmaps(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, keep_first: bool = False
) -> DataFrame:
    """Return ``document, n_dropped, keep`` for each document that has lines to drop.

    A line is dropped if its key occurs in at least ``min_documents`` documents. With
    ``keep_first``, the first occurrence in the document with the lowest id is kept.

    ``keep`` is a compressed bitmap: a sorted list of ``(word, bits)``, where bit ``b`` is set if
    line ``64 * word + b`` is kept. Words with no dropped lines are omitted.
    """

    def build_bitmaps() -> DataFrame:
        counts_df = _add_document_counts(scratch.stage(_extract_line_occurrences(docs)))
        is_exempt = F.col("is_first") & F.lit(keep_first)
        dropped_df = counts_df.filter(
            (F.col("n_documents") >= min_documents) & ~is_exempt
        )
        word_index = F.floor(F.col("position") / _WORD_BITS).cast("int").alias("word")
        keep_bits = F.bitwise_not(
            F.bit_or(F.expr(f"shiftleft(1L, position % {_WORD_BITS})"))
        )
        bitmap_words_df = dropped_df.groupBy("document", word_index).agg(
            keep_bits.alias("bits")
        )
        return bitmap_words_df.groupBy("document").agg(
            F.sum(_WORD_BITS - F.bit_count("bits")).alias("n_dropped"),
            F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("keep"),
        )

    return scratch.stage_result(docs.sparkSession, build_bitmaps)


def apply_bitmaps(docs: DataFrame, bitmaps_df: DataFrame) -> DataFrame:
    """Remove the dropped lines from each row's ``text`` and add ``n_lines, n_dropped``.

    A null or empty text counts as one empty line. Existing columns with these names are
    overwritten; all others are preserved.
    """
    joined_df = rows.pack_row(docs, document=rows.document_key()).join(
        bitmaps_df, "document", "left"
    )
    text = F.coalesce("row.text", F.lit(""))
    lines = F.split(text, "\n")
    masked_lines = F.zip_with(
        lines,
        _decode_bitmap(F.col("keep")),
        lambda line, keep: F.when(keep.isNull() | keep, line),
    )
    row = (
        F.col("row")
        .withField(
            "text",
            F.when(F.isnull("keep"), text).otherwise(F.array_join(masked_lines, "\n")),
        )
        .withField("n_lines", F.size(lines).cast("bigint"))
        .withField("n_dropped", F.zeroifnull("n_dropped"))
    )
    return joined_df.select(row.alias("row")).select("row.*")


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, keep_first: bool = False
) -> DataFrame:
    """Remove the repeated lines that :func:`build_keep_bitmaps` finds in ``docs``."""
    return apply_bitmaps(docs, build_keep_bitmaps(docs, min_documents, keep_first))


def _extract_line_occurrences(docs: DataFrame) -> DataFrame:
    """Return the key hash, document and position of every non-blank line."""
    lines = F.posexplode(F.split("text", "\n")).alias("position", "line")
    lines_df = docs.select(rows.document_key().alias("document"), "text").select(
        "document", lines
    )
    trimmed_df = lines_df.withColumn("line", F.btrim("line", F.lit(WHITE_SPACE)))
    keyed_df = trimmed_df.filter(F.col("line") != "").withColumn(
        "key", _lower_ascii(F.col("line"))
    )
    hash_cols = [F.xxhash64(F.lit(name), "key").alias(name) for name in _HASH_COLUMNS]
    return keyed_df.select(*hash_cols, "document", "position")


def _lower_ascii(text: Column) -> Column:
    # ``lower`` is much faster than ``translate``, but it also lowercases non-ASCII letters.
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def _add_document_counts(occurrences_df: DataFrame) -> DataFrame:
    """Add ``n_documents`` (the key's document frequency) and ``is_first`` to each occurrence.

    Occurrences are range-partitioned by hash and sorted by document and position, so both columns
    come from an ordered scan of each hash group. To mitigate skew, hot keys are salted by document
    to spread them across partitions, and their partial counts are summed afterwards.
    """
    num_salt_buckets = joins.salt_bucket_count(
        _HASH_COLUMNS[0], joins.find_hot_keys(occurrences_df, _HASH_COLUMNS[0])
    )
    partition_cols = [*_HASH_COLUMNS, "piece"]
    order_cols = ["document", "position"]
    window = Window.partitionBy(*partition_cols)
    partial_counts_df = (
        occurrences_df.withColumn(
            "piece", F.pmod(F.xxhash64("document"), num_salt_buckets)
        )
        .repartitionByRange(*partition_cols)
        .sortWithinPartitions(*partition_cols, *order_cols)
        .withColumn("is_first", F.rank().over(window.orderBy(*order_cols)) == 1)
        .withColumn("n_documents", F.dense_rank().over(window.orderBy("document")))
        .withColumn("n_documents", F.max("n_documents").over(window))
    )

    sort_key = F.struct(*order_cols)
    # Safe to broadcast: one row per hot key, and at most four hot keys per shuffle partition.
    hot_key_totals_df = (
        partial_counts_df.filter((num_salt_buckets > 1) & F.col("is_first"))
        .distinct()
        .groupBy(*_HASH_COLUMNS)
        .agg(
            F.sum("n_documents").alias("all_documents"), F.min(sort_key).alias("first")
        )
    )
    return partial_counts_df.join(
        F.broadcast(hot_key_totals_df), _HASH_COLUMNS, "left"
    ).select(
        *order_cols,
        F.coalesce("all_documents", "n_documents").alias("n_documents"),
        F.coalesce(sort_key == F.col("first"), "is_first").alias("is_first"),
    )


def _decode_bitmap(bitmap: Column) -> Column:
    """Decode a compressed bitmap into one flag per line, up to the end of its last stored word."""

    def decode_word(entry: Column, index: Column) -> Column:
        previous_word = F.coalesce(F.get(bitmap, index - 1)["word"], F.lit(-1))
        gap_flags = F.array_repeat(
            F.lit(True), (entry["word"] - previous_word - 1) * _WORD_BITS
        )
        bit_positions = F.sequence(F.lit(0), F.lit(_WORD_BITS - 1))
        return F.concat(
            gap_flags,
            F.transform(bit_positions, lambda bit: F.bit_get(entry["bits"], bit) == 1),
        )

    return F.flatten(F.transform(bitmap, decode_word))
