"""Versioned result tables stored as numbered Parquet directories.

Each write goes to a new subdirectory, such as ``00000003-change-batch7``, and is committed once
Spark writes its ``_SUCCESS`` marker. Nothing is overwritten or deleted, so a failed write leaves
the table unchanged and earlier versions stay readable. Concurrent writers are not supported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casecast.errors import VersionNotFoundError, StorageError
from casecast.sources import filesystem

_SNAPSHOT, _CHANGE = "snapshot", "change"
_VERSION_FOLDER_PATTERN = re.compile(
    rf"(\d{{8}})-({_SNAPSHOT}|{_CHANGE})(?:-batch(\d+))?"
)
_VERSION_COL = "_version"
_BUCKET_COL = "key_bucket"


@dataclass(frozen=True)
class Version:
    """Metadata for a single write to a versioned folder."""

    number: int
    is_snapshot: bool
    batch: int | None
    path: str


class VersionedFolder:
    """A directory whose numbered subdirectories are successive versions of a table or model."""

    def __init__(
        self, spark: SparkSession, path: str, marker: str = "_SUCCESS"
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._marker = marker

    def finished(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for version in reversed(self._started()):
            if filesystem.exists(self.spark, f"{version.path}/{self._marker}"):
                yield version

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return next(self.finished(), None) is not None

    def latest(self, max_version: int | None = None) -> Version:
        """Return the latest committed version, no newer than ``max_version`` if given."""
        for version in self.finished():
            if max_version is None or version.number <= max_version:
                return version
        raise VersionNotFoundError(f"nothing has been stored at {self.path}")

    def begin(self, is_snapshot: bool = True, batch: int | None = None) -> Version:
        """Return the next version to write. Numbers of uncommitted writes are never reused."""
        number = max((version.number for version in self._started()), default=0) + 1
        name = f"{number:08d}-{_SNAPSHOT if is_snapshot else _CHANGE}"
        suffix = "" if batch is None else f"-batch{batch}"
        return Version(number, is_snapshot, batch, f"{self.path}/{name}{suffix}")

    def has_batch(self, batch: int | None) -> bool:
        """Return whether ``batch`` is committed. Replaying any but the latest batch raises."""
        if batch is None:
            return False
        last_batch = next((v.batch for v in self.finished() if v.batch is not None), -1)
        if batch < last_batch:
            raise StorageError(
                f"{self.path} is past batch {batch}; was its checkpoint lost?"
            )
        return batch == last_batch

    def _started(self) -> list[Version]:
        versions = []
        for name in filesystem.list_child_names(self.spark, self.path):
            if match := _VERSION_FOLDER_PATTERN.fullmatch(name):
                number, kind, batch = match.groups()
                batch = int(batch) if batch else None
                path = f"{self.path}/{name}"
                versions.append(Version(int(number), kind == _SNAPSHOT, batch, path))
        return versions


class Table(VersionedFolder):
    """A versioned table that supports full replacement and batch appends."""

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` as a new snapshot and return a DataFrame backed by the written files."""
        path = self.begin().path
        df.write.partitionBy(*partition_by).parquet(path)
        stored_df = self.spark.read.schema(df.schema).parquet(path)
        return stored_df.select(
            *[f"`{name.replace('`', '``')}`" for name in df.columns]
        )

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Append ``df``, skipping an already committed batch. Batch IDs must increase."""
        if not self.has_batch(batch):
            df.write.parquet(self.begin(is_snapshot=False, batch=batch).path)

    def compact(self, cluster_by: Sequence[str], max_parts: int = 1) -> None:
        """Compact into one snapshot, sorted for file skipping, if ``max_parts`` is exceeded."""
        if len(self._in_force()) > max_parts:
            self.replace(self.read().orderBy(*cluster_by))

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest."""
        return self._read(self._in_force(version))

    def _in_force(self, max_version: int | None = None) -> list[Version]:
        """Return the latest snapshot and the changes committed after it, newest first."""
        latest_number = self.latest(max_version).number
        versions = []
        for version in self.finished():
            if version.number <= latest_number:
                versions.append(version)
                if version.is_snapshot:
                    break
        return versions

    def _read(self, versions: Sequence[Version]) -> DataFrame:
        return self.spark.read.parquet(*[version.path for version in versions])


class KeyedTable(Table):
    """A merge-on-read table with one row per key and last-write-wins semantics.

    An upsert writes only the changed rows, so its cost scales with the batch size, not the table
    size. Reads merge the changes into the latest snapshot, and every ``max_changes`` upserts the
    table is compacted into a new snapshot. Keys must not be null.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], max_changes: int = 32
    ) -> None:
        super().__init__(spark, path)
        self.keys = list(keys)
        self._max_changes = max_changes

    def upsert(self, df: DataFrame, batch: int | None = None) -> None:
        """Upsert ``df``, which must have unique keys. An already committed batch is skipped."""
        self.append(df.withColumn(_VERSION_COL, F.lit(self.begin().number)), batch)
        self.compact(self.keys, self._max_changes)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the latest row for each key, as of ``version`` if given."""
        versions = self._in_force(version)
        snapshots = [v for v in versions if v.is_snapshot]
        if snapshots == versions:
            return self._read(snapshots)

        changes_df = self._read([v for v in versions if not v.is_snapshot])
        upserts_df = changes_df.drop(_VERSION_COL)
        if len(versions) - len(snapshots) > 1:
            latest_row = F.max_by(F.struct(*upserts_df.columns), _VERSION_COL).alias(
                "newest"
            )
            upserts_df = (
                changes_df.groupBy(*self.keys).agg(latest_row).select("newest.*")
            )
        if not snapshots:
            return upserts_df
        unchanged_df = self._read(snapshots).join(
            changes_df.select(*self.keys), self.keys, "left_anti"
        )
        return upserts_df.unionByName(unchanged_df)


class BucketedTable(VersionedFolder):
    """An append-only table, hash-partitioned by ``key`` into ``n_buckets`` directories.

    Reads and compactions touch only the files of the requested buckets. A snapshot supersedes
    earlier versions only for the buckets it contains. A table's bucket count must never change.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: str, n_buckets: int
    ) -> None:
        super().__init__(spark, path)
        self._bucket = F.pmod(F.xxhash64(key), F.lit(n_buckets)).alias(_BUCKET_COL)
        self._listings: dict[int, set[str]] = {}

    def buckets_of(self, df: DataFrame) -> list[int]:
        """Return the sorted, distinct bucket IDs that the keys in ``df`` hash to."""
        return sorted(row[0] for row in df.select(self._bucket).distinct().collect())

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Append ``df``, skipping an already committed batch. Batch IDs must increase."""
        if not self.has_batch(batch):
            self._write(df, self.begin(is_snapshot=False, batch=batch))

    def read(self, buckets: Sequence[int]) -> DataFrame:
        """Read all rows in ``buckets``. At least one of the buckets must contain data."""
        return self.spark.read.parquet(
            *chain.from_iterable(self._parts(buckets).values())
        )

    def compact(self, buckets: Sequence[int], max_parts: int = 1) -> None:
        """Compact each of the given buckets that has more than ``max_parts`` parts."""
        to_compact = [
            bucket
            for bucket, paths in self._parts(buckets).items()
            if len(paths) > max_parts
        ]
        if to_compact:
            self._write(self.read(to_compact), self.begin())

    def _write(self, df: DataFrame, version: Version) -> None:
        # Rebalance so that small buckets get a single file and buckets with a skewed key are split.
        bucketed_df = df.select("*", self._bucket).hint("rebalance", _BUCKET_COL)
        bucketed_df.write.partitionBy(_BUCKET_COL).parquet(version.path)

    def _parts(self, buckets: Sequence[int]) -> dict[int, list[str]]:
        """Return each bucket's partition paths, back to and including its latest snapshot."""
        paths_by_bucket, pending_buckets = {bucket: [] for bucket in buckets}, set(
            buckets
        )
        for version in self.finished():
            if not pending_buckets:
                break
            if version.number not in self._listings:
                self._listings[version.number] = set(
                    filesystem.list_child_names(self.spark, version.path)
                )
            version_buckets = {
                bucket
                for bucket in pending_buckets
                if f"{_BUCKET_COL}={bucket}" in self._listings[version.number]
            }
            for bucket in version_buckets:
                paths_by_bucket[bucket].append(f"{version.path}/{_BUCKET_COL}={bucket}")
            if version.is_snapshot:
                pending_buckets -= version_buckets
        return paths_by_bucket


def save_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return a DataFrame backed by the new files."""
    return Table(df.sparkSession, path).replace(df, partition_by)


def load_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of a table written with ``replace`` or ``append``."""
    return Table(spark, path).read()
