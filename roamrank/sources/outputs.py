"""Job outputs with atomic commits, so readers never see partial writes.

Spark's overwrite mode deletes a folder before writing, so a failure in between loses the table,
and its append mode duplicates rows when a micro-batch is replayed. Here every write goes to a new
subfolder of plain files and is committed by creating a ``_FINISHED`` marker. The subfolder name
starts with the range of versions it covers: an append covers only its own batch ID, and an
overwrite covers all versions so far.

Concurrent writers to the same output are not supported.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roamrank.sources import files, scratch

_MARKER = "_FINISHED"
_NUMBER_PATTERN = "[0-9]" * 8
_FOLDER_PATTERN = f"{_NUMBER_PATTERN}-{_NUMBER_PATTERN}-*"

# Compact the latest commits once this many each cover the same number of batches.
_COMPACTION_THRESHOLD = 8


class _Commit(NamedTuple):
    first: int
    last: int
    name: str


def output_root(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if set, otherwise a new temporary folder on shared storage."""
    return out_dir or scratch.new_folder(spark).path


def output_path(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """Return the path of ``name`` under the job's output root."""
    return files.join(output_root(spark, out_dir), name)


def output_table(spark: SparkSession, out_dir: str | None, name: str) -> OutputTable:
    """Return the table ``name`` under the job's output root."""
    return OutputTable(spark, output_path(spark, out_dir, name))


class Output:
    """An output folder, in any file format, that is overwritten atomically."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._written: list[files.ManagedFolder] = []

    def publish(self, write_fn: Callable[[str], None]) -> str:
        """Call ``write_fn`` on an empty folder and commit it, superseding all earlier commits."""
        return self._commit(0, self.last_number() + 1, write_fn)

    def paths(self) -> list[str]:
        """Return the paths of the active commits, oldest first."""
        return [files.join(self.folder, commit.name) for commit in self._current()]

    def superseded_paths(self) -> list[str]:
        """Return superseded commit paths. The caller must clean up those from earlier runs."""
        superseded_names = set(self._finished()) - {
            commit.name for commit in self._current()
        }
        return [files.join(self.folder, name) for name in sorted(superseded_names)]

    def last_number(self) -> int:
        """Return the latest committed version, or -1 if there are no commits."""
        return max((commit.last for commit in self._current()), default=-1)

    def _finished(self) -> list[str]:
        return files.find_folders_with_file(
            self.spark, files.join(self.folder, _FOLDER_PATTERN), _MARKER
        )

    def _current(self) -> list[_Commit]:
        commits = [
            _Commit(*map(int, name.split("-")[:2]), name) for name in self._finished()
        ]
        active_commits: list[_Commit] = []
        for commit in sorted(commits, key=lambda c: (-c.last, c.first, c.name)):
            if not active_commits or commit.last < active_commits[0].first:
                active_commits.insert(0, commit)
        return active_commits

    def _commit(
        self, first_version: int, last_version: int, write_fn: Callable[[str], None]
    ) -> str:
        # Superseded commits are retained until the next write so in-flight reads can finish.
        self._remove_own_superseded()
        target = files.ManagedFolder(
            self.spark, self.folder, f"{first_version:08d}-{last_version:08d}"
        )
        try:
            write_fn(target.path)
        except Exception:
            target.remove()
            raise
        files.touch(self.spark, files.join(target.path, _MARKER))
        self._written.append(target)
        return target.path

    def _remove_own_superseded(self) -> None:
        superseded = self.superseded_paths() if self._written else []
        for folder in [
            written for written in self._written if written.path in superseded
        ]:
            folder.remove()
            self._written.remove(folder)


class OutputTable(Output):
    """A Parquet table that supports atomic overwrites and idempotent batch appends.

    With ``merge``, an append is a merge-on-read upsert: ``merge`` reduces rows from multiple
    batches to one row per key. It runs on read and during compaction, so write cost scales with
    the batch size rather than the table size. With ``partition_by``, which must be an integer
    column, batches are partitioned by that column and partitions can be read selectively.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str | None = None,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        partition_by: str | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self._schema = schema
        self._merge = merge
        self._partition_by = partition_by

    def read(self) -> DataFrame:
        """Read the table as of its latest commit."""
        return self._scan(self.paths())

    def read_partitions(self, values: Iterable[int]) -> DataFrame:
        """Read the given partitions without opening or listing files in any other partition."""
        partition_regex = f"{self._partition_by}=({'|'.join(map(str, values))})"
        partition_paths = [
            p
            for path in self.paths()
            for p in files.list_paths(self.spark, path, partition_regex)
        ]
        df = (
            self.spark.read.load(partition_paths, "parquet", self._schema)
            if partition_paths
            else self._scan([])
        )
        return df.drop(self._partition_by)

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table with ``df`` and return a DataFrame that reads the written files."""
        self._schema = df.schema
        writer = df.write.mode("append").partitionBy(*partition_by)
        return self._scan([self.publish(writer.parquet)])

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch unless it is already committed. Batch IDs must be increasing."""
        if batch_id <= self.last_number():
            return
        self._commit(batch_id, batch_id, self._writer(df))
        while True:
            latest_commits = self._current()[-_COMPACTION_THRESHOLD:]
            if (
                len(latest_commits) < _COMPACTION_THRESHOLD
                or len({c.last - c.first for c in latest_commits}) > 1
            ):
                return
            compacted_df = self._scan(self.paths()[-_COMPACTION_THRESHOLD:])
            self._commit(latest_commits[0].first, batch_id, self._writer(compacted_df))

    def _writer(self, df: DataFrame) -> Callable[[str], None]:
        if self._partition_by is None:
            return df.write.mode("append").parquet
        rebalanced_df = df.hint("rebalance", self._partition_by)
        return (
            rebalanced_df.write.mode("append").partitionBy(self._partition_by).parquet
        )

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            if self._schema is None:
                raise FileNotFoundError(f"No finished table in {self.folder}")
            return self.spark.createDataFrame([], self._schema).limit(0)
        # Spark's partition discovery only works under a single base path.
        path_groups = [[path] for path in paths] if self._partition_by else [paths]
        dfs = [
            self.spark.read.load(group, "parquet", self._schema)
            for group in path_groups
        ]
        df = reduce(DataFrame.unionByName, dfs)
        return self._merge(df) if self._merge and len(paths) > 1 else df
