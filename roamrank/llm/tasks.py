"""Run vectorized functions over a task's texts in chunks to bound memory usage."""

from __future__ import annotations

from collections.abc import Callable
from typing import Generic, TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from roamrank.functions import batches

_Value = TypeVar("_Value")

_CHUNK_BYTES = 2 << 20

# Per-row overhead added to each text's size, which caps the number of short texts in a chunk.
_ROW_BYTES = 512


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace invalid UTF-8 and convert nulls to empty strings so Python can process the text."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def pieces(texts: pa.Array) -> list[slice]:
    """Return slices that group consecutive whole texts into chunks of about 2 MB."""
    return batches.slice_by_weight(
        pc.binary_length(texts).to_numpy() + _ROW_BYTES, _CHUNK_BYTES
    )


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply ``func`` as a chunked Arrow UDF. It must return one ``return_type`` value per text."""

    @F.arrow_udf(return_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        values = pa.concat_arrays([func(texts[chunk]) for chunk in pieces(texts)])
        # Workers are reused across tasks and would otherwise retain their peak memory allocation.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
        return values

    return apply_in_chunks(sanitize_text(text))


class WorkerSingleton(Generic[_Value]):
    """An object built once per Python worker from broadcast values and reused across tasks.

    It may hold caches, but results must not depend on its state, since each new worker rebuilds it.
    """

    def __init__(
        self, spark: SparkSession, factory: Callable[..., _Value], *values: object
    ) -> None:
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"values": values})

    def get(self) -> _Value:
        """Return this worker's instance, building it on first use."""
        state = self._shared.value
        if "instance" not in state:
            state["instance"] = self._build(*state["values"])
        return state["instance"]
