"""Export DataFrames to plain folders that any tool can read, overwriting files in place.

Exported files have deterministic names such as ``export-000000.csv``. A new export is written to a
staging folder and then moved to these names. Stale export files are overwritten with zero-row
files, so no duplicate or outdated rows remain. Unrelated files are left untouched.

The commit is not atomic. An ``_INCOMPLETE`` marker exists while it runs and, after a failure,
remains until the export is rerun. A killed process may leave its hidden ``_new`` folder behind.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from roamrank import parallel
from roamrank.sources import files

_INCOMPLETE = "_INCOMPLETE"
_PART_FILE_PATTERN = "part-.*"
_MAX_CONCURRENT_MOVES = 32


def export(
    parts: Sequence[DataFrame],
    folder: str,
    file_format: str,
    partition_by: str | None = None,
    **options: object,
) -> None:
    """Overwrite the export in ``folder`` with ``parts``. File name order preserves row order.

    With ``partition_by``, the output uses Hive-style partition folders for that column.
    """
    spark = parts[0].sparkSession
    staging = files.ManagedFolder(spark, folder, "_new")

    def write_to_staging(name: str, df: DataFrame, partition_col: str | None) -> str:
        df.write.save(
            files.join(staging.path, name),
            file_format,
            partitionBy=partition_col,
            **options,
        )
        return files.join(staging.path, name)

    try:
        staged_paths = [
            write_to_staging(str(index), df, partition_by)
            for index, df in enumerate(parts)
        ]
        moves, stale_files = _assign_names(
            spark, staged_paths, folder, file_format, partition_by
        )
        if stale_files:
            empty_output_path = write_to_staging(
                "blank", parts[0].drop(*filter(None, [partition_by])).limit(0), None
            )
            (empty_file,) = files.list_paths(
                spark, empty_output_path, _PART_FILE_PATTERN
            )
        with files.flagged(spark, files.join(folder, _INCOMPLETE)):
            parallel.map_concurrently(
                spark,
                lambda move: files.move(spark, *move),
                moves,
                _MAX_CONCURRENT_MOVES,
            )
            for file in stale_files:
                files.copy(spark, empty_file, file)
    finally:
        staging.remove()


def export_table(
    df: DataFrame, folder: str, partition_by: str | None = None
) -> DataFrame:
    """Export ``df`` as Parquet and return a DataFrame that reads the exported files."""
    export([df], folder, "parquet", partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def require_complete(spark: SparkSession, folder: str) -> None:
    """Raise ``OSError`` if ``folder`` contains an incomplete export."""
    if files.exists(spark, files.join(folder, _INCOMPLETE)):
        raise OSError(f"The export in {folder} is incomplete; run it again")


def _assign_names(
    spark: SparkSession,
    staged_paths: list[str],
    folder: str,
    suffix: str,
    partition_by: str | None,
) -> tuple[list[tuple[str, str]], list[str]]:
    """Return (source, target) moves for staged files, and the stale files they do not overwrite."""
    subfolders = {""}
    if partition_by:
        partition_paths = [
            files.list_paths(spark, path, f"{partition_by}=.*")
            for path in [*staged_paths, folder]
        ]
        subfolders = set(map(files.name_of, chain(*partition_paths)))
    moves, stale_files = [], []
    for name in subfolders:
        staged_files = [
            files.list_paths(spark, files.join(path, name), _PART_FILE_PATTERN)
            for path in staged_paths
        ]
        source_by_target = {
            files.join(folder, name, f"export-{index:06d}.{suffix}"): file
            for index, file in enumerate(chain(*staged_files))
        }
        existing_files = files.list_paths(
            spark, files.join(folder, name), rf"export-\d{{6,}}\.{suffix}"
        )
        moves += [(source, target) for target, source in source_by_target.items()]
        stale_files += [file for file in existing_files if file not in source_by_target]
    return moves, stale_files
