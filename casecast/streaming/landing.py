"""Ingest a live event stream into a persisted event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casecast.sources.event_log import rejection_reason, is_complete
from casecast.sources.store import Table
from casecast.streaming.job import StreamJob, deduplicate_stream


class EventIngestion(StreamJob):
    """Deduplicates events, appending complete ones to ``log`` and the rest to ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.log = Table(spark, f"{self.folder}/log")
        self.quarantine = Table(spark, f"{self.folder}/quarantine")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(stream_df, "event_order").withColumns(
            {
                "received_date": F.col("received_at").cast("date"),
                "status": F.coalesce(rejection_reason(), F.lit("stored")),
            }
        )

    def handle(self, batch_df: DataFrame, batch_id: int | None) -> None:
        self.log.append(batch_df.filter(is_complete()), batch_id)
        self.quarantine.append(batch_df.filter(~is_complete()), batch_id)

    def result(self) -> DataFrame:
        return self.log.read().unionByName(self.quarantine.read())
