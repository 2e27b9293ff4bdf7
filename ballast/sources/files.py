"""File and directory utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from contextlib import closing
from datetime import UTC, datetime

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_modification_time(spark: SparkSession, path: str) -> int | None:
    """Return a file's modification time in epoch milliseconds, or None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        fs.getFileStatus(hadoop_path).getModificationTime()
        if fs.exists(hadoop_path)
        else None
    )


def matching(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under ``folder`` that match the glob ``pattern``."""
    escaped_folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", folder)
    fs, glob_path = _resolve_hadoop_path(spark, f"{escaped_folder}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(glob_path) or ()]


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a directory to ``new_path``, which must not already exist."""
    (fs, source), (_, target) = _resolve_hadoop_path(spark, path), _resolve_hadoop_path(
        spark, new_path
    )
    if fs.exists(target) or not (
        fs.mkdirs(target.getParent()) and fs.rename(source, target)
    ):
        raise OSError(f"Could not move {path} to {new_path}")


def archive_path(spark: SparkSession, path: str, attic: str) -> None:
    """Move ``path``, if it exists, into the archive directory ``attic``, named with the current UTC timestamp."""
    if exists(spark, path):
        move(spark, path, f"{attic}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}")


def create_temp_dir(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory in ``parent`` that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path
