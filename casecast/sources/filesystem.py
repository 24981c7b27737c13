"""Path and folder utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

from casecast.errors import StorageError


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme, as Spark reports it in file paths."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Fetch all paths as one "{a,b}" string, because thousands of Py4J round trips take seconds.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    if len(paths) == 0:
        return []
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
    return sorted(entry[:-1] for entry in listing.split(f"{paths[0].getParent()}/")[1:])


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder in ``parent`` and delete only that folder on exit."""
    path = f"{parent}/casecast-{uuid.uuid4().hex}"
    fs, temp_path = _resolve_hadoop_path(spark, path)
    if not fs.mkdirs(temp_path):
        raise StorageError(f"cannot make a folder in {parent}")
    try:
        yield path
    finally:
        fs.delete(temp_path, True)


@contextmanager
def appearing_whole(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a staging path in ``parent``, hidden from Spark until it is renamed on success."""
    name = uuid.uuid4().hex
    yield f"{parent}/_{name}"
    fs, staging_path = _resolve_hadoop_path(spark, f"{parent}/_{name}")
    if not fs.rename(staging_path, _resolve_hadoop_path(spark, f"{parent}/{name}")[1]):
        raise StorageError(f"cannot publish {parent}/_{name}")


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a URI."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
