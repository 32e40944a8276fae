"""Hadoop file system utilities for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    """Join path components onto ``folder``, which may be a URI."""
    return posixpath.join(folder, *names)


def name_of(path: str) -> str:
    """Return the base name of a path."""
    return posixpath.basename(path)


def as_pattern(uri: str) -> str:
    """Decode a URI and escape its glob characters so that Spark reads exactly that file."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, so that it resolves identically on every node."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def list_paths(spark: SparkSession, folder: str, name_regex: str) -> list[str]:
    """Return the sorted paths whose names fully match the regex, or [] if ``folder`` is missing."""
    file_system, path = _get_fs_and_path(spark, folder)
    if not file_system.exists(path):
        return []
    names = sorted(
        status.getPath().getName() for status in file_system.listStatus(path)
    )
    return [join(folder, name) for name in names if re.fullmatch(name_regex, name)]


def find_folders_with_file(
    spark: SparkSession, pattern: str, file_name: str
) -> list[str]:
    """Return the names of folders that match a glob pattern and contain ``file_name``."""
    file_system, path = _get_fs_and_path(spark, join(pattern, file_name))
    return [
        status.getPath().getParent().getName()
        for status in file_system.globStatus(path) or []
    ]


def touch(spark: SparkSession, file: str) -> None:
    """Create an empty file, failing if it already exists."""
    file_system, path = _get_fs_and_path(spark, file)
    file_system.create(path, False).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a fully written file within one file system, overwriting ``target``."""
    file_system, source_path = _get_fs_and_path(spark, source)
    file_context = _hadoop_fs_class(spark, "FileContext").getFileContext(
        file_system.getUri(), _hadoop_conf(spark)
    )
    rename_enum = _hadoop_fs_class(spark, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    _, target_path = _get_fs_and_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    file_context.rename(source_path, target_path, options)


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small file to ``target``."""
    source_and_target = *_get_fs_and_path(spark, source), *_get_fs_and_path(
        spark, target
    )
    _hadoop_fs_class(spark, "FileUtil").copy(
        *source_and_target, False, _hadoop_conf(spark)
    )


@contextmanager
def flagged(spark: SparkSession, file: str) -> Iterator[None]:
    """Create an empty marker file on entry and delete it only if the block succeeds."""
    file_system, path = _get_fs_and_path(spark, file)
    file_system.create(path, True).close()
    yield
    file_system.delete(path, False)


class ManagedFolder:
    """A new, uniquely named folder. Only folders created by this class are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = join(parent, f"{prefix}-{uuid.uuid4().hex}")
        self._file_system, self._hadoop_path = _get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._hadoop_path)

    def remove_at_exit(self) -> None:
        """Schedule the folder for deletion when the application exits."""
        self._file_system.deleteOnExit(self._hadoop_path)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._file_system.cancelDeleteOnExit(self._hadoop_path)
        self._file_system.delete(self._hadoop_path, True)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _hadoop_fs_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(_hadoop_conf(spark)), hadoop_path


def _hadoop_fs_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _hadoop_conf(spark: SparkSession) -> JavaObject:
    return spark._jsc.hadoopConfiguration()
