"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def join(folder: str, *segments: str) -> str:
    """Join path segments onto ``folder``, which may be a plain path or a URI."""
    return "/".join([str(folder).rstrip("/"), *segments])


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob pattern."""
    escaped_folder = re.sub(r"([*?\[\]{}\\])", r"\\\1", str(folder))
    fs, hadoop_path = resolve_hadoop_path(spark, join(escaped_folder, pattern))
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, creating parent directories as needed."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file by writing a temporary file and renaming it."""
    temp_path = f"{path}.draft"
    write_text(spark, temp_path, text)
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.rename(resolve_hadoop_path(spark, temp_path)[1], hadoop_path):
        raise OSError(f"could not write {path}")


def create_temp_dir(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted on application exit. Raise if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
