"""Hadoop file system helpers for operations that DataFrame readers and writers don't provide."""

import uuid
from collections.abc import Iterator
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI for use on executors."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def glob_names(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Yield the names of files and directories matching a glob pattern, in descending order."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    for status in reversed(fs.globStatus(hadoop_path) or []):
        yield status.getPath().getName()


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a path or glob pattern."""
    return any(glob_names(spark, pattern))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as file:
        return bytes(file.readAllBytes()).decode()


def create(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically, raising ``FileExistsError`` if it already exists."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = resolve_hadoop_path(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as file:
        file.write(text.encode())
    move(spark, temp_path, path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    fs, source_path = resolve_hadoop_path(spark, source)
    _, target_path = resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        error_cls = FileExistsError if fs.exists(target_path) else OSError
        raise error_cls(f"Could not move {source} to {target}")
