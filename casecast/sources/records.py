"""Read and write small JSON records, such as model settings, on any Spark-supported filesystem."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from casecast.sources.store import VersionedFolder


def write_record(spark: SparkSession, record: Mapping[str, Any], path: str) -> None:
    """Write ``record`` as a single line of JSON to a new directory."""
    spark.range(1, numPartitions=1).select(F.lit(json.dumps(record))).write.text(path)


def read_record(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a record written by ``write_record``."""
    return json.loads(spark.read.text(path).first().value)


def get_or_create_record(
    spark: SparkSession, path: str, factory: Callable[[], Mapping[str, Any]]
) -> dict[str, Any]:
    """Return the record at ``path``, calling ``factory`` to create it only if none exists."""
    versions = VersionedFolder(spark, path)
    if not versions.exists():
        write_record(spark, factory(), versions.begin().path)
    return read_record(spark, versions.latest().path)
