"""Hadoop FileSystem helpers for path operations that Spark has no API for."""

from __future__ import annotations

import re
from contextlib import closing

from pyspark.sql import SparkSession

# A Parquet file starts with its magic bytes, followed by the first byte of a Thrift struct.
PARQUET_SIGNATURE = b"PAR1\x15"


def join(directory: str, *names: str) -> str:
    """Join path segments onto a directory path or URI."""
    return "/".join([str(directory).rstrip("/"), *names])


def is_parquet(spark: SparkSession, location: str) -> bool:
    """Detect Parquet by the location's extension, or its first data file's extension or magic bytes."""
    if str(location).rstrip("/").endswith(".parquet"):
        return True
    first_file = first_data_file(spark, location)
    if first_file is None or first_file.endswith(".parquet"):
        return first_file is not None
    fs, hadoop_path = _resolve_hadoop_path(spark, first_file)
    with closing(fs.open(hadoop_path)) as file:
        return file.readNBytes(len(PARQUET_SIGNATURE)) == PARQUET_SIGNATURE


def first_data_file(spark: SparkSession, location: str) -> str | None:
    """Return the URI of the first non-empty, non-hidden file at or under a path or glob, if any."""
    fs, pattern = _resolve_hadoop_path(spark, location)

    def search(statuses) -> str | None:
        for status in statuses:
            path = status.getPath()
            if status.isDirectory():
                entries = fs.listStatus(path)
                if uri := search(entry for entry in entries if not _is_hidden(entry)):
                    return uri
            elif status.getLen() and not _is_hidden(status):
                return path.toString()
        return None

    return search(fs.globStatus(pattern) or [])


def base_folder(spark: SparkSession, location: str) -> str:
    """Return the base directory URI: the directory itself, or the parent of a file or glob."""
    uri = qualify(spark, location)
    if is_file(spark, uri):
        return uri.rpartition("/")[0]
    return re.sub(r"/[^/]*[*?\[{].*", "", uri)


def qualify(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a regular file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the URIs that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as file:
        file.write(content)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as file:
        return file.readAllBytes().decode()


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a new directory that is deleted when the application exits."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def _is_hidden(status) -> bool:
    """Return whether Spark ignores a file or directory because of its name."""
    return bool(re.match(r"\.|_[^=]*$", status.getPath().getName()))


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
