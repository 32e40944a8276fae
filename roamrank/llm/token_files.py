"""Read and write token ids as flat binary files that a trainer can memory-map.

A directory holds shards in ascending ``doc_id`` order. Each shard has three little-endian files:

- ``<shard>.tokens``: the concatenated token ids of its documents, as unsigned 16-bit integers,
  or 32-bit if the vocabulary requires it;
- ``<shard>.offsets``: unsigned 64-bit token offsets of each document's start and the shard's end;
- ``<shard>.docs``: the signed 64-bit ``doc_id`` of each document.

The ``manifest`` Parquet table lists the shards with their sizes and ``base``, the token count of
all preceding shards. It is written last and only listed shards are read, so orphaned files from a
lost executor are harmless.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from itertools import compress, groupby, islice
from operator import not_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from roamrank.functions import batches
from roamrank.llm.tasks import WorkerSingleton, pieces, sanitize_text
from roamrank.llm.words import (
    WordCache,
    WordIndex,
    as_list,
    flatten_bytes,
    segment_sums,
)
from roamrank.operators import ranking, sizing
from roamrank.sources import files, scratch

SHARD_TOKENS = 1 << 28

_SHARD_SCHEMA = "shard string, id_bytes int, n_documents bigint, n_without_id bigint, n_tokens bigint"
_READ_BATCH_TOKENS = 1 << 21
_WORDS_PER_CALL = 512
_PROBE_TEXT = "It's  a Test,\n\tof 2 <b>Words</b>: Déjà vu? Yes! "

# A simple word consists of these letters followed by at most one of these punctuation marks.
_LETTERS = "".join(char for char in map(chr, range(256)) if char.isalpha())
_PUNCTUATION = ".,:;!?"


class Encoder:
    """Encodes texts with a ``tokenizers`` tokenizer, without adding special tokens.

    ``by_word`` is for uncased tokenizers that drop whitespace and split punctuation from letters.
    Their token ids are independent of a word's context and case, so each word is encoded once.
    """

    def __init__(self, tokenizer_json: str, dtype: str, by_word: bool) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._dtype = np.dtype(dtype)
        self._cache = WordCache(self._encode_words) if by_word else None
        if by_word:
            expected = _encode(self._tokenizer, _PROBE_TEXT)
            self._model_alone = Tokenizer(self._tokenizer.model)
            self._model_alone.pre_tokenizer = WhitespaceSplit()
            self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])
            if self(pa.array([_PROBE_TEXT]))[0].tolist() != expected:
                raise ValueError(
                    "This tokenizer heeds case or spacing, so it cannot go by word"
                )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count for each text."""
        if not self._cache:
            ids = [
                np.array(_encode(self._tokenizer, text), self._dtype)
                for text in as_list(texts)
            ]
            return np.concatenate(ids), np.array([len(token_ids) for token_ids in ids])
        words = WordIndex.of(texts)
        suffixes = pc.utf8_ltrim(words.distinct, _LETTERS)
        is_simple = pc.is_in(suffixes, pa.array(["", *_PUNCTUATION]))
        normalized = pc.ascii_lower(pc.ascii_rtrim(words.distinct, _PUNCTUATION))
        parts = pc.if_else(is_simple, normalized, words.distinct), pc.if_else(
            is_simple, suffixes, ""
        )
        packed = pc.binary_join_element_wise(*map(self._packed_ids, parts), b"")
        data, lengths = flatten_bytes(packed.take(words.codes))
        return (
            data.view(self._dtype),
            segment_sums(lengths, words.counts) // self._dtype.itemsize,
        )

    def _packed_ids(self, words: pa.Array) -> pa.Array:
        encoded = words.dictionary_encode()
        return pa.array(self._cache(encoded.dictionary), pa.binary()).take(
            encoded.indices
        )

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        """Return each word's packed token ids. Words containing only a-z skip normalization."""
        fast_path_mask = [
            word.isascii() and word.isalpha() and word.islower() for word in words
        ]
        fast_ids = self._encode_joined(
            self._model_alone, " . ", compress(words, fast_path_mask)
        )
        slow_ids = self._encode_joined(
            self._tokenizer, "\n", compress(words, map(not_, fast_path_mask))
        )
        return (
            next(fast_ids if use_fast_path else slow_ids)
            for use_fast_path in fast_path_mask
        )

    def _encode_joined(
        self, tokenizer: Tokenizer, separator: str, words: Iterator[str]
    ) -> Iterator[bytes]:
        """Encode words in batches, delimited by a separator whose token occurs in none of them."""
        (separator_id,), id_bytes = _encode(tokenizer, separator), self._dtype.itemsize
        while batch := list(islice(words, _WORDS_PER_CALL)):
            ids = np.array(_encode(tokenizer, separator.join(batch) + separator))
            data, start = ids.astype(self._dtype).tobytes(), 0
            for end in (np.flatnonzero(ids == separator_id) * id_bytes).tolist():
                yield data[start:end]
                start = end + id_bytes


def _encode(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


class _EncodedBatch(NamedTuple):
    """A batch of consecutive encoded documents. ``before`` is its token offset within the task."""

    doc_ids: pa.Array
    ids: np.ndarray
    lengths: np.ndarray
    before: int


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    end_id: int,
    by_word: bool = False,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Encode each row's text, append ``end_id`` and write the tokens in ascending ``doc_id`` order.

    Null or empty texts produce only ``end_id``. Null ids sort first, and rows with duplicate ids
    are all written, ordered by text hash. Empty input produces an empty manifest. Other columns
    are ignored. ``output_dir`` must not already contain a manifest, and must be accessible to all
    executors through Arrow: a shared mount, HDFS, S3 or GCS. See :class:`Encoder` for ``by_word``.
    Each task starts a new shard after about ``shard_tokens`` tokens.
    """
    spark = docs.sparkSession
    manifest_path = files.join(output_dir, "manifest")
    if files.exists(spark, files.join(manifest_path, "_SUCCESS")):
        raise FileExistsError(f"{output_dir} already holds token files")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    dtype = "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
    encoder = WorkerSingleton(spark, Encoder, tokenizer.to_str(), dtype, by_word)
    uri = files.qualify_path(spark, output_dir)

    def encode_partition(
        partition: Iterator[pa.RecordBatch],
    ) -> Iterator[_EncodedBatch]:
        token_offset = 0
        for batch in partition:
            for chunk in pieces(batch["text"]):
                ids, lengths = encoder.get()(batch["text"][chunk])
                ids_with_eos = np.insert(ids, np.cumsum(lengths), end_id)
                yield _EncodedBatch(
                    batch["doc_id"][chunk], ids_with_eos, lengths + 1, token_offset
                )
                token_offset += len(ids_with_eos)

    def write_partition(
        partition: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard_idx, shard_batches in groupby(
            encode_partition(partition), lambda batch: batch.before // shard_tokens
        ):
            name = f"{TaskContext.get().partitionId():08d}-{shard_idx:08d}-{uuid.uuid4().hex[:12]}"
            yield _write_shard(uri, name, shard_batches)

    sort_keys = "doc_id", "text_hash"
    sorted_docs = (
        docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
        .withColumn("text_hash", F.xxhash64("text"))
        .repartitionByRange(sizing.slice_count(docs), *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    with scratch.scope():
        shards = scratch.stage(sorted_docs.mapInArrow(write_partition, _SHARD_SCHEMA))
        with_totals = ranking.running_totals(
            shards, ["shard"], {"base": F.col("n_tokens")}
        )
        manifest = with_totals.withColumn("base", F.col("base") - F.col("n_tokens"))
        manifest.hint("rebalance").write.parquet(manifest_path)


def read_token_files(
    spark: SparkSession, input_dir: str, packed: bool = False
) -> DataFrame:
    """Read a directory of token files as one ``doc_id, start, n_tokens, ids`` row per document.

    ``start`` is the token count of all preceding documents. ``ids`` is an array, or a binary value
    of little-endian unsigned 32-bit integers if ``packed`` is set.
    """
    uri = files.qualify_path(spark, input_dir)

    def read_partition(partition: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in partition:
            for shard in batch.to_pylist():
                yield from _read_shard(uri, shard, packed)

    shards = spark.read.parquet(files.join(input_dir, "manifest"))
    ids_type = "binary" if packed else "array<bigint>"
    return shards.repartition(max(shards.count(), 1)).mapInArrow(
        read_partition, f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}"
    )


def _write_shard(
    uri: str, name: str, shard_batches: Iterable[_EncodedBatch]
) -> pa.RecordBatch:
    """Write a shard's three files and return its manifest row."""
    filesystem, directory = _resolve_filesystem(uri)
    filesystem.create_dir(directory)
    row = {
        "shard": name,
        "id_bytes": 0,
        "n_documents": 0,
        "n_without_id": 0,
        "n_tokens": 0,
    }
    with (
        filesystem.open_output_stream(f"{directory}/{name}.tokens") as token_file,
        filesystem.open_output_stream(f"{directory}/{name}.offsets") as offset_file,
        filesystem.open_output_stream(f"{directory}/{name}.docs") as doc_id_file,
    ):
        offset_file.write(np.zeros(1, "<u8"))
        for batch in shard_batches:
            token_file.write(batch.ids)
            offset_file.write(
                (row["n_tokens"] + np.cumsum(batch.lengths)).astype("<u8")
            )
            doc_id_file.write(batch.doc_ids.fill_null(0).to_numpy().astype("<i8"))
            row["id_bytes"] = np.int32(batch.ids.itemsize)
            row["n_documents"] += len(batch.doc_ids)
            row["n_without_id"] += batch.doc_ids.null_count
            row["n_tokens"] += len(batch.ids)
    return pa.RecordBatch.from_pylist([row])


def _read_shard(uri: str, shard: dict, packed: bool) -> Iterator[pa.RecordBatch]:
    """Yield a shard's documents in batches of a few million tokens."""
    filesystem, directory = _resolve_filesystem(uri)
    stem = f"{directory}/{shard['shard']}"
    id_bytes = shard["id_bytes"]
    with (
        filesystem.open_input_file(f"{stem}.tokens") as token_file,
        filesystem.open_input_file(f"{stem}.offsets") as offset_file,
        filesystem.open_input_file(f"{stem}.docs") as doc_id_file,
    ):
        offsets = np.frombuffer(offset_file.read_buffer(), "<i8")
        doc_ids = np.frombuffer(doc_id_file.read_buffer(), "<i8")
        actual_sizes = token_file.size() / id_bytes, len(doc_ids), len(offsets) - 1
        if actual_sizes != (
            shard["n_tokens"],
            shard["n_documents"],
            shard["n_documents"],
        ):
            raise ValueError(
                f"The files of {stem} do not have the sizes that the manifest states"
            )
        start = 0
        while start < len(doc_ids):
            stop = min(
                np.searchsorted(offsets, offsets[start] + _READ_BATCH_TOKENS),
                len(doc_ids),
            )
            batch_offsets = offsets[start : stop + 1] - offsets[start]
            token_file.seek(offsets[start] * id_bytes)
            ids = np.frombuffer(
                token_file.read_buffer(batch_offsets[-1] * id_bytes), f"<u{id_bytes}"
            )
            is_null_id = np.arange(start, stop) < shard["n_without_id"]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids[start:stop], mask=is_null_id),
                    "start": shard["base"] + offsets[start:stop],
                    "n_tokens": np.diff(batch_offsets),
                    "ids": _to_arrow_column(ids, batch_offsets, packed),
                }
            )
            start = stop


def _to_arrow_column(ids: np.ndarray, offsets: np.ndarray, packed: bool) -> pa.Array:
    if not packed:
        return batches.to_lists(ids.astype(np.int64), np.diff(offsets))
    buffers = [
        None,
        pa.py_buffer((4 * offsets).astype(np.int32)),
        pa.py_buffer(ids.astype("<u4")),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop URI. Local files are memory-mapped."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(use_mmap=True), path
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)
