"""Materialize intermediate DataFrames in the cluster's shared checkpoint folder.

Staging a table protects it against executor loss, truncates the lineage of iterative jobs and gives
the optimizer accurate size statistics for join planning.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from roamrank.sources.files import ManagedFolder

CHECKPOINT_OPTION = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_OPTION = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


def shared_root(spark: SparkSession) -> str:
    """Return the scratch root shared by all executors, making it the checkpoint folder if unset.

    It must be configured except in local mode, which defaults to a folder that is deleted on exit.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_OPTION, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_OPTION} to a folder that all executors share."
            )
        root = tempfile.mkdtemp(prefix="roamrank-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_folder(spark: SparkSession) -> ManagedFolder:
    """Create an empty shared folder that is deleted when the application or current scope exits."""
    folder = ManagedFolder(spark, shared_root(spark), "roamrank")
    folder.remove_at_exit()
    scope_folders = _scoped_folders.get()
    if scope_folders is not None:
        scope_folders.append(folder)
    return folder


def stage(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``df`` in a shared folder and return a DataFrame that reads it back."""
    return stage_in(new_folder(df.sparkSession), df, partition_by)


def stage_in(
    folder: ManagedFolder, df: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`stage`, but write to an existing folder, which can outlive the current scope."""
    # Vector elements rarely repeat, and attempting dictionary encoding doubles their write time.
    array_cols = [name for name, dtype in df.dtypes if dtype.startswith("array")]
    options = {
        f"parquet.enable.dictionary#{name}.list.element": "false" for name in array_cols
    }
    df.write.options(**options).parquet(folder.path, "append", list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


def stage_result(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of ``compute`` and delete any intermediate tables it staged.

    Shuffle files are cleaned up as each step finishes instead of waiting for garbage collection.
    """
    folder = new_folder(spark)
    original_setting = spark.conf.get(_SHUFFLE_CLEANUP_OPTION)
    spark.conf.set(_SHUFFLE_CLEANUP_OPTION, "true")
    try:
        with scope():
            return stage_in(folder, compute())
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_OPTION, original_setting)


def stage_chain(
    df: DataFrame, transforms: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply ``transforms`` in order, staging each result. Only the final table is retained."""
    previous_folder = None
    for transform in transforms:
        folder = new_folder(df.sparkSession)
        with scope():
            df = stage_in(folder, transform(df))
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return df


@contextmanager
def staged(df: DataFrame, partition_by: Sequence[str] = ()) -> Iterator[DataFrame]:
    """Like :func:`stage`, but delete the staged table when the block exits."""
    folder = new_folder(df.sparkSession)
    try:
        yield stage_in(folder, df, partition_by)
    finally:
        folder.remove()


@contextmanager
def scope() -> Iterator[None]:
    """Delete tables staged in the block on exit, so they do not accumulate in long-running jobs."""
    folders: list[ManagedFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()
