"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

import re
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file. Fails if the path already exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file. Fails if the path already exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def ensure_directory(spark: SparkSession, path: str) -> str:
    """Create a directory if it does not exist and return its fully qualified path."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def read(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def to_escaped_globs(uris: Iterable[str]) -> list[str]:
    """Decode file URIs reported by Spark and escape glob characters so they match literally."""
    return [re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri)) for uri in uris]
