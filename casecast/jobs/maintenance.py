"""Incrementally apply updates to a stored event log and its derived case table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casecast.functions.clock import epoch_seconds
from casecast.operators.skew import lookup_join
from casecast.operators.timeline import build_case_paths
from casecast.sources.event_log import filter_complete_events
from casecast.sources.store import KeyedTable, Table
from casecast.workspace import materialize


class StoredLog:
    """An event log that upserts by ``event_order``, regardless of update batching or order.

    An update consists of an ``update_id``, ``is_delete`` and the full new row. Each stored row
    records the update that wrote it, and deleted rows remain as tombstones, so an older update
    can never overwrite a newer one.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(spark, path, ["event_order"])

    def initialize(self, log: DataFrame) -> None:
        """Write the initial snapshot of the log, unless the table already exists."""
        if not self._table.exists():
            default_metadata = {
                "update_id": F.lit(None).cast("long"),
                "is_delete": F.lit(False),
            }
            self._table.replace(log.withColumns(default_metadata))

    def read(self) -> DataFrame:
        """Return the non-deleted rows, each with its latest ``update_id`` or null."""
        return _drop_tombstones(self._table.read())

    def version(self) -> int:
        """Return the current version number, which increases with every commit."""
        return self._table.latest().number

    def pending(self, updates: DataFrame) -> DataFrame:
        """Return the latest update per ``event_order``, excluding stale or already applied ones."""
        stored = self._table.read()
        latest = F.max_by(F.struct(*stored.columns), "update_id").alias("newest")
        latest_updates = updates.groupBy("event_order").agg(latest).select("newest.*")
        applied = stored.filter(F.col("update_id").isNotNull()).select(
            "event_order", F.col("update_id").alias("applied_id")
        )
        is_newer = F.col("applied_id").isNull() | (
            F.col("update_id") > F.col("applied_id")
        )
        new_updates = latest_updates.join(applied, "event_order", "left").filter(
            is_newer
        )
        return materialize(new_updates.select(*stored.columns), "updates")

    def commit(self, pending: DataFrame) -> None:
        """Upsert the rows returned by ``pending``."""
        self._table.upsert(pending)

    def apply(self, updates: DataFrame) -> None:
        """Merge one batch of updates."""
        self.commit(self.pending(updates))


class CaseTable:
    """Each case's ``activities`` and ``total_duration``, kept in sync with a stored log."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.log = StoredLog(spark, f"{folder}/log")
        self.changes = Table(spark, f"{folder}/changes")
        self._cases = KeyedTable(spark, f"{folder}/cases", ["trace_id"])

    def initialize(self, log: DataFrame) -> None:
        """Write the log and build the full case table, unless they already exist."""
        self.log.initialize(log)
        if not self._cases.exists():
            self._cases.replace(
                _build_cases(self.log.read()).withColumn("revised", F.lit(False))
            )

    def read(self) -> DataFrame:
        """Return the current cases, excluding removed ones (stored with null ``activities``)."""
        return (
            self._cases.read().filter(F.col("activities").isNotNull()).drop("revised")
        )

    def net_changes(self) -> DataFrame:
        """Return the cases that differ between the initial and current versions of the table."""
        revised = self._cases.read().filter("revised").drop("revised")
        initial = self._cases.read(
            min(version.number for version in self._cases.finished())
        )
        before = initial.drop("revised").join(revised, "trace_id", "left_semi")
        return _diff_snapshots(before, revised.filter(F.col("activities").isNotNull()))

    def refresh(self, updates: DataFrame) -> DataFrame:
        """Apply updates, rebuilding only the affected cases, and return the changed cases.

        The log is committed last, so after a failure at any earlier step the updates are still
        pending and a retry completes the work. Changes are appended with the starting log version
        as their batch ID, which makes the append idempotent.
        """
        pending = self.log.pending(updates)
        before = self.log.read()
        updated_keys = pending.select("event_order")
        old_trace_ids = before.join(updated_keys, "event_order", "left_semi").select(
            "trace_id"
        )
        affected_ids = materialize(
            old_trace_ids.union(pending.select("trace_id")).distinct(), "touched"
        )

        affected_events = lookup_join(
            before, affected_ids, ["trace_id"], ["event_order"], "left_semi"
        )
        after = affected_events.join(
            updated_keys, "event_order", "left_anti"
        ).unionByName(_drop_tombstones(pending))
        changes = materialize(
            _diff_snapshots(
                self.read().join(affected_ids, "trace_id", "left_semi"),
                _build_cases(materialize(after, "events")),
            ),
            "changes",
        )

        self.changes.append(changes, batch=self.log.version())
        rebuilt = changes.select(
            "trace_id", "activities_after", "total_after", F.lit(True)
        )
        self._cases.upsert(rebuilt.toDF(*_CASE_TABLE_COLUMNS, "revised"))
        self.log.commit(pending)
        return changes


_CASE_TABLE_COLUMNS = ("trace_id", "activities", "total_duration")


def batch_by_issue_time(updates: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split updates by ``issued_at`` into consecutive batches of similar size."""
    issued_seconds = epoch_seconds("issued_at")
    quantiles = [batch / n_batches for batch in range(1, n_batches + 1)]
    bounds = (
        updates.agg(F.percentile_approx(issued_seconds, quantiles)).first()[0] or []
    )
    batch_index = sum(
        (F.when(issued_seconds > bound, 1).otherwise(0) for bound in bounds[:-1]),
        F.lit(0),
    )
    return [updates.filter(batch_index == batch) for batch in range(n_batches)]


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(~F.col("is_delete")).drop("is_delete")


def _build_cases(log: DataFrame) -> DataFrame:
    return build_case_paths(filter_complete_events(log)).select(*_CASE_TABLE_COLUMNS)


def _diff_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    old = before.toDF("trace_id", "activities_before", "total_before")
    new = after.toDF("trace_id", "activities_after", "total_after")
    is_changed = old.activities_before != new.activities_after
    is_changed |= old.total_before != new.total_after
    change_kind = (
        F.when(old.activities_before.isNull(), "new")
        .when(new.activities_after.isNull(), "removed")
        .when(is_changed, "changed")
    )
    joined = old.join(new, "trace_id", "full").withColumn("change_kind", change_kind)
    return joined.filter(F.col("change_kind").isNotNull())
