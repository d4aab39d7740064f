"""Utilities for small files and versioned folders on any file system that Spark can access.

Nothing is overwritten. A folder's content is replaced by writing a new version alongside the
old one and marking it complete, so readers never see partial output and the last successful
version stays current after a failed run.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_COMPLETE = "_COMPLETE"
_VERSION = re.compile(r"v(\d{6})-[0-9a-f]{8}")


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    return (
        sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))
        if fs.exists(hadoop_path)
        else []
    )


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_path_depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in the absolute form of `path`."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def resolve_path(spark: SparkSession, folder: str, path: str) -> str:
    """Resolve `path` against `folder`, unless it is already absolute."""
    return spark._jvm.org.apache.hadoop.fs.Path(folder or ".", path).toString()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file, failing if it exists."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _list_versions(spark: SparkSession, folder: str) -> list[re.Match]:
    return [
        match for match in map(_VERSION.fullmatch, list_names(spark, folder)) if match
    ]


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield an unused path under `folder`, which becomes its current version if the block succeeds."""
    next_version = (
        max((int(match[1]) for match in _list_versions(spark, folder)), default=0) + 1
    )
    path = f"{folder}/v{next_version:06d}-{uuid.uuid4().hex[:8]}"
    yield path
    write_text(spark, f"{path}/{_COMPLETE}", "")


def find_latest_version(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest complete version, or None if there is none."""
    paths = (
        f"{folder}/{match[0]}" for match in reversed(_list_versions(spark, folder))
    )
    return next((path for path in paths if exists(spark, f"{path}/{_COMPLETE}")), None)


def require_latest_version(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest complete version, raising FileNotFoundError if there is none."""
    path = find_latest_version(spark, folder)
    if path is None:
        raise FileNotFoundError(f"{folder} holds no complete version.")
    return path


class VersionManager:
    """Creates and cleans up folder versions. Only versions created by this instance are ever deleted."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: set[str] = set()

    @contextmanager
    def new(self, folder: str) -> Iterator[str]:
        with new_version(self._spark, folder) as path:
            self._made.add(path)
            yield path

    def discard_except(self, retained_paths: Collection[str]) -> None:
        for path in self._made.difference(retained_paths):
            fs, hadoop_path = _locate(self._spark, path)
            fs.delete(hadoop_path, True)
            self._made.remove(path)
