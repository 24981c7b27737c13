"""Shared streaming infrastructure: checkpointing, idempotent batch writes, and deduplication."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from casecast.errors import VersionNotFoundError
from casecast.sources.store import KeyedTable
from casecast.workspace import materialize, scratch_scope


class StreamJob(ABC):
    """Base class for streaming jobs that keep their output tables and checkpoint in ``folder``.

    On restart, Spark replays the last micro-batch with the same batch ID, and each table skips an
    ID it has already committed. Output is therefore exactly-once across runs on the same folder.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including all that use Spark's state store."""
        return stream_df

    def capture(self, batch_df: DataFrame) -> DataFrame:
        """Materialize a micro-batch so stateful operators run once, however often it is read."""
        return materialize(batch_df, "batch", self.spark)

    @abstractmethod
    def handle(self, batch_df: DataFrame, batch_id: int | None) -> None:
        """Write a materialized micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has written so far."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. ``1 minute``) or once if unset."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._on_batch)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all input that arrived since the last run, then stop and return the result."""
        self.start(stream_df).awaitTermination()
        try:
            return self.result()
        except VersionNotFoundError:
            # No input files yet. Process an empty batch without a batch ID to create the tables.
            self._on_batch(
                self.spark.createDataFrame([], self.prepare(stream_df).schema), None
            )
            return self.result()

    def _on_batch(self, batch_df: DataFrame, batch_id: int | None) -> None:
        with scratch_scope(self.spark):
            self.handle(self.capture(batch_df), batch_id)


class StreamingAggregationJob(StreamJob):
    """A streaming aggregation whose updated rows are upserted into ``current`` by ``keys``.

    No watermark is used: late rows still count toward their group, and the latest groups are
    written without waiting for further input.
    """

    output_mode = "update"
    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.current = KeyedTable(spark, f"{self.folder}/current", self.keys)

    def handle(self, batch_df: DataFrame, batch_id: int | None) -> None:
        self.current.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.current.read()


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, no matter how late the duplicates arrive.

    A watermark cannot guarantee this, so keys are kept in the state store indefinitely.
    """
    return stream_df.dropDuplicates([key])
