"""Scratch storage shared by all executors.

Intermediate results are written as Parquet under ``spark.checkpoint.dir``. This lets them survive
executor loss, enables column pruning in later steps, and gives Spark accurate size statistics.
"""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from functools import wraps
from pathlib import Path
from typing import Any, TypeVar

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from casecast.errors import StorageError
from casecast.sources import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_Result = TypeVar("_Result")

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SORT_AGGREGATE_SETTING = "spark.sql.execution.replaceHashWithSortAgg"
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_RUN_NAME = f"casecast-{uuid.uuid4().hex}"
_scoped_folder: ContextVar[str | None] = ContextVar("scoped_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared folder. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise StorageError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(Path(tempfile.mkdtemp(prefix="casecast-")).as_uri())
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the current scratch folder."""
    folder = _scoped_folder.get() or f"{get_shared_folder(spark)}/{_RUN_NAME}"
    return f"{folder}/{name}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Create a dedicated scratch folder for the block and delete it on exit.

    DataFrames created in the block may read from it, so save any results before exiting.
    """
    with filesystem.temporary_folder(spark, get_shared_folder(spark)) as folder:
        token = _scoped_folder.set(folder)
        try:
            yield
        finally:
            _scoped_folder.reset(token)


def releases_scratch(job: Callable[..., _Result]) -> Callable[..., _Result]:
    """Decorate a job to run in its own ``scratch_scope``.

    The job must save everything it returns and take a session or DataFrame as its first argument.
    """

    @wraps(job)
    def wrapper(
        spark_or_df: SparkSession | DataFrame, *args: Any, **kwargs: Any
    ) -> _Result:
        with scratch_scope(
            spark_or_df.sparkSession
            if isinstance(spark_or_df, DataFrame)
            else spark_or_df
        ):
            return job(spark_or_df, *args, **kwargs)

    return wrapper


def materialize(
    df: DataFrame,
    name: str = "stage",
    spark: SparkSession | None = None,
    **options: str,
) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, by default in its own session.

    ``options`` are passed to the Parquet writer.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark, name)
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_and_release(
    spark: SparkSession,
    build: Callable[[], DataFrame],
    name: str = "result",
    **options: str,
) -> DataFrame:
    """Materialize the result of ``build`` and delete its intermediate scratch tables."""
    path = new_scratch_path(spark, name)
    with scratch_scope(spark):
        df = build()
        df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files when each query ends instead of at the next garbage collection."""
    return _override_conf(spark, _SHUFFLE_CLEANUP_SETTING, "true")


def prefer_sort_aggregate(spark: SparkSession) -> AbstractContextManager[None]:
    """Use sort-based aggregation when the input is already sorted by the grouping key.

    Otherwise an aggregate that collects lists adds two more sorts, and a task buffers all three.
    """
    return _override_conf(spark, _SORT_AGGREGATE_SETTING, "true")


def min_shuffle_partitions(
    spark: SparkSession, n_partitions: int
) -> AbstractContextManager[None]:
    """Use at least ``n_partitions`` shuffle partitions. Spark may still coalesce small ones."""
    configured = int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING))
    return _override_conf(
        spark, _SHUFFLE_PARTITIONS_SETTING, str(max(n_partitions, configured))
    )


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module with the tasks that use it, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


@contextmanager
def _override_conf(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    previous = spark.conf.get(setting)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.set(setting, previous)
