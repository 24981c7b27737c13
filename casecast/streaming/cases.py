"""Streaming jobs that incrementally maintain tables with one row per case.

A late event can land anywhere in its case and changes the time gaps on both sides, so a case's
state is its full event history. The history is kept in a table because a very large case would not
fit in a single state store value. Each micro-batch recomputes only the affected cases, using the
same operators as the batch jobs. Events are bucketed by case, so a micro-batch reads and compacts
only the affected buckets.
"""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casecast.functions.sequences import collect_ordered_list
from casecast.models.bundle import ModelBundle
from casecast.models.inputs import INPUT_COLUMNS
from casecast.operators.encoder import Encoder
from casecast.operators.prefixes import build_running_prefixes
from casecast.operators.skew import lookup_join
from casecast.operators.timeline import (
    BOOKED,
    first_event_aggregates,
    build_event_timeline,
    summarize_cases,
)
from casecast.sources import csv_log
from casecast.sources.csv_log import SERVICE_DESK_LAYOUT, CsvLayout
from casecast.sources.event_log import (
    LOG_COLUMNS,
    get_attribute_columns,
    filter_complete_events,
)
from casecast.sources.records import get_or_create_record
from casecast.sources.store import BucketedTable, KeyedTable, Table
from casecast.streaming.job import StreamJob, deduplicate_stream
from casecast.workspace import materialize

CASE_BUCKETS_SETTING = "spark.casecast.caseBuckets"

_DEFAULT_CASE_BUCKETS = 32
_MAX_BUCKET_PARTS = 32


class CaseStream(StreamJob):
    """Appends new events to ``events`` and upserts the affected cases into ``cases``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        configured_buckets = int(
            spark.conf.get(CASE_BUCKETS_SETTING, str(_DEFAULT_CASE_BUCKETS))
        )
        layout = get_or_create_record(
            spark, f"{self.folder}/layout", lambda: {"n_buckets": configured_buckets}
        )
        self.events = BucketedTable(
            spark, f"{self.folder}/events", "trace_id", **layout
        )
        self.cases = KeyedTable(spark, f"{self.folder}/cases", ["trace_id"])

    @abstractmethod
    def describe(self, events_df: DataFrame) -> DataFrame:
        """Aggregate each case's full event history into a single row."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(filter_complete_events(stream_df), "event_order")

    def handle(self, batch_df: DataFrame, batch_id: int | None) -> None:
        buckets = self.events.buckets_of(batch_df)
        self.events.append(batch_df, batch_id)
        events_df = (
            batch_df
            if batch_id == 0 or not buckets
            else self._whole_cases(batch_df, buckets)
        )
        self.cases.upsert(self.describe(events_df), batch_id)
        self.events.compact(buckets, _MAX_BUCKET_PARTS)

    def result(self) -> DataFrame:
        return self.cases.read()

    def _whole_cases(self, batch_df: DataFrame, buckets: list[int]) -> DataFrame:
        """Return all stored events for the cases in ``batch_df``."""
        trace_ids_df = materialize(batch_df.select("trace_id").distinct(), "touched")
        bucket_events_df = self.events.read(buckets)
        events_df = lookup_join(
            bucket_events_df, trace_ids_df, ["trace_id"], ["event_order"], "left_semi"
        )
        return materialize(events_df, "events")


class RunningPrefixes(CaseStream):
    """Maintains the fixed-width network input for each running case."""

    def __init__(self, spark: SparkSession, folder: str, encoder: Encoder) -> None:
        super().__init__(spark, folder)
        self._encoder = encoder

    def describe(self, events_df: DataFrame) -> DataFrame:
        return build_running_prefixes(events_df, self._encoder)


class RiskForecasts(CaseStream):
    """Updates a running case's forecast with a saved model bundle whenever a new event arrives.

    The bundle version is pinned on the first run, so a restart never mixes two models in a table.
    Columns the bundle does not use are pruned before the data is shuffled and stored.
    """

    def __init__(self, spark: SparkSession, folder: str, model_path: str) -> None:
        super().__init__(spark, folder)
        self.bundle = ModelBundle.pinned(
            spark, model_path, f"{self.folder}/model_in_use"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        duration_cols = ["duration"] if self.bundle.time_basis == BOOKED else []
        unused_cols = set(stream_df.columns) - {
            *LOG_COLUMNS,
            *self.bundle.encoder.attributes,
            *duration_cols,
        }
        return super().prepare(stream_df.drop(*unused_cols))

    def describe(self, events_df: DataFrame) -> DataFrame:
        return self.bundle.forecast(events_df).drop(*INPUT_COLUMNS)


class CsvDropFolder(CaseStream):
    """Maintains a case table from CSV files that arrive complete, in any order.

    Events are ordered by file name and then line number, whichever subdirectory a file is in.
    """

    def __init__(
        self, spark: SparkSession, folder: str, layout: CsvLayout = SERVICE_DESK_LAYOUT
    ) -> None:
        super().__init__(spark, folder)
        self.quarantine = Table(spark, f"{self.folder}/quarantine")
        self._layout = layout

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def capture(self, batch_df: DataFrame) -> DataFrame:
        lines_df = super().capture(csv_log.with_line_ids(batch_df))
        parsed_df = csv_log.parse_lines(
            csv_log.with_column_positions(lines_df, self._layout), self._layout
        )
        return csv_log.number_lines(materialize(parsed_df, "parsed"))

    def handle(self, batch_df: DataFrame, batch_id: int | None) -> None:
        self.quarantine.append(csv_log.select_rejected_lines(batch_df), batch_id)
        # Global line numbers are only valid within one micro-batch, so use a composite sort key.
        sort_key = F.struct("file_name", "file_order.folder", "line_no")
        super().handle(
            csv_log.select_accepted_events(batch_df).withColumn(
                "event_order", sort_key
            ),
            batch_id,
        )

    def describe(self, events_df: DataFrame) -> DataFrame:
        return summarize_cases(
            build_event_timeline(events_df),
            collect_ordered_list("activity").alias("activities"),
            F.size(F.collect_set("file_name")).alias("n_files"),
            *first_event_aggregates(*get_attribute_columns(events_df)),
        )
