"""Split files of any size into byte ranges that tasks can read independently."""

from __future__ import annotations

from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casecast.operators.skew import get_shuffle_partitions
from casecast.sources.filesystem import exists, qualify_path
from casecast.workspace import materialize

_BYTES_PER_TASK = 2**28


def list_byte_ranges(
    spark: SparkSession, directory: str, pattern: str, range_bytes: int
) -> DataFrame:
    """Return one row per byte range of each file under ``directory`` matching the glob ``pattern``.

    Columns are the file's ``uri``, its relative path as ``file``, its size as ``file_bytes``, and
    the zero-based range ``number``. A file's ranges are distributed across partitions. Empty files
    and missing directories produce no rows.
    """
    if range_bytes < 1:
        raise ValueError("a range holds at least one byte")
    if exists(spark, directory):
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
        listing = (
            reader.option("pathGlobFilter", pattern)
            .load(directory)
            .select("path", "length")
        )
    else:
        listing = spark.createDataFrame([], "path string, length long")
    files = materialize(listing.filter("length > 0"), "files")
    total_bytes = files.agg(F.sum("length")).first()[0] or 0

    depth = len(qualify_path(spark, directory).rstrip("/").split("/"))
    relative_path = F.regexp_replace("path", f"^([^/]*/){{{depth}}}", "")
    last_range_idx = F.call_function("div", F.col("length") - 1, F.lit(range_bytes))
    ranges = files.select(
        F.col("path").alias("uri"),
        relative_path.alias("file"),
        F.col("length").alias("file_bytes"),
        F.explode(F.sequence(F.lit(0).cast("long"), last_range_idx)).alias("number"),
    )
    n_partitions = max(get_shuffle_partitions(spark), total_bytes // _BYTES_PER_TASK)
    return ranges.repartition(n_partitions, "uri", "number")


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark URI, which is not percent-encoded, to an Arrow filesystem and path."""
    scheme, separator, path = uri.partition(":/")
    if not separator or scheme == "file":
        return fs.LocalFileSystem(), f"/{path.lstrip('/')}" if separator else uri
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:/{quote(path, ':@/')}"
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = resolve_filesystem(uri)
    return filesystem.open_input_file(path)
