"""Streaming case finalization: forecast open cases and evaluate the forecasts on completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casecast.evaluation.metrics import mean_absolute_error, time_error
from casecast.models.recurrent.scoring import with_network_time
from casecast.models.recurrent.weights import TIME, read_tensors, require_agreement
from casecast.operators.encoder import Encoder
from casecast.operators.prefixes import with_surrounding_codes, build_encoded_timeline
from casecast.operators.skew import lookup_join
from casecast.sources.event_log import LOG_COLUMNS, filter_complete_events
from casecast.sources.service import SERVICE_SHAPE, ServiceShape
from casecast.sources.store import Table
from casecast.streaming.job import StreamJob
from casecast.workspace import materialize

END_MARKERS_SCHEMA = "trace_id long, n_events long"


class CaseFinalizer(StreamJob):
    """Appends each case to ``settled`` once its end marker and all its events have arrived.

    Until then, its rows are buffered in ``open_rows`` and ``forecasts`` holds the time network's
    prediction after each event. Both tables contain only open cases, so state size scales with the
    number of open cases rather than the full history. Redelivered rows have no effect.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        encoder: Encoder,
        weights: DataFrame,
        shape: ServiceShape = SERVICE_SHAPE,
    ) -> None:
        super().__init__(spark, folder)
        require_agreement(encoder, shape)
        self.open_rows = Table(spark, f"{self.folder}/open_rows")
        self.forecasts = Table(spark, f"{self.folder}/forecasts")
        self.settled = Table(spark, f"{self.folder}/settled")
        self._encoder = encoder
        self._tensors = read_tensors(weights, TIME, shape)

    def merge(self, events: DataFrame, end_markers: DataFrame) -> DataFrame:
        """Union events and end markers (``END_MARKERS_SCHEMA``) into this job's input stream."""
        complete_events = filter_complete_events(events).select(
            *LOG_COLUMNS, *self._encoder.attributes
        )
        return complete_events.unionByName(
            end_markers.dropna(), allowMissingColumns=True
        )

    def handle(self, batch_df: DataFrame, batch_id: int | None) -> None:
        """Append completed cases before evicting their state, so a batch is safe to retry."""
        batch_case_ids = materialize(batch_df.select("trace_id").distinct(), "touched")
        case_rows = materialize(
            self._with_earlier_rows(batch_df, batch_case_ids), "known"
        )
        is_complete = F.max("n_events") == F.count("event_order")
        cases = case_rows.groupBy("trace_id").agg(
            F.coalesce(is_complete, F.lit(False)).alias("whole")
        )
        cases = materialize(cases, "cases")
        completed, running = (
            cases.filter(condition).drop("whole")
            for condition in ("whole", "NOT whole")
        )
        forecasts = materialize(
            self._forecast(filter_complete_events(case_rows)), "forecasts"
        )

        case_metrics = materialize(_evaluate_forecasts(forecasts), "verdicts")
        self.settled.append(
            _filter_by_cases(case_metrics, completed, "left_semi"), batch_id
        )
        # Both joins retain the same rows. Use the smaller side, as it is more likely to broadcast.
        open_filter = (
            (running, "left_semi")
            if running.count() < completed.count()
            else (completed, "left_anti")
        )
        current_forecasts = forecasts.select("trace_id", "k", "predicted_remaining")
        for table, new_state in (
            (self.forecasts, current_forecasts),
            (self.open_rows, case_rows),
        ):
            new_state = _filter_by_cases(new_state, *open_filter)
            if table.exists():
                new_state = new_state.unionByName(
                    _filter_by_cases(table.read(), batch_case_ids, "left_anti")
                )
            table.replace(new_state)

    def result(self) -> DataFrame:
        return self.settled.read()

    def _with_earlier_rows(self, df: DataFrame, batch_case_ids: DataFrame) -> DataFrame:
        """Union the batch with its cases' buffered rows, drop finalized cases and deduplicate."""
        if self.open_rows.exists():
            df = df.unionByName(
                _filter_by_cases(self.open_rows.read(), batch_case_ids, "left_semi")
            )
        if self.settled.exists():
            finalized_ids = _filter_by_cases(
                self.settled.read().select("trace_id"), batch_case_ids, "left_semi"
            )
            df = _filter_by_cases(df, materialize(finalized_ids, "closed"), "left_anti")
        return df.distinct()

    def _forecast(self, events: DataFrame) -> DataFrame:
        """Return the predicted and observed remaining time per case and prefix length ``k``."""
        encoder = self._encoder
        label_columns = {
            f"label_{i}": name for i, name in enumerate(encoder.attributes)
        }
        encoded = encoder.encode_attributes(events, spread_by=["event_order"])
        steps = build_encoded_timeline(encoded, encoder, first=label_columns).select(
            "trace_id",
            F.col("position").alias("k"),
            "n",
            "total_duration",
            (F.col("total_duration") - F.col("elapsed")).alias("remaining"),
            F.array(*label_columns).alias("input_2"),
            "code",
            "known",
            "known_so_far",
        )
        steps = materialize(steps, "steps")
        inputs = with_surrounding_codes(
            steps.drop("code", "known"), steps, encoder.max_length, ["k"]
        )
        scored = with_network_time(
            inputs.withColumnRenamed("codes_before", "input_1"), self._tensors
        )
        return scored.drop("known_so_far", "input_1", "input_2", "codes_after")


def _filter_by_cases(df: DataFrame, case_ids: DataFrame, how: str) -> DataFrame:
    return lookup_join(df, case_ids, ["trace_id"], df.columns, how)


def _evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Compute per-case errors for forecasts made before the last event, or after the only one."""
    eligible = forecasts.filter((F.col("k") < F.col("n")) | (F.col("n") == 1))
    return eligible.groupBy("trace_id", "n", "total_duration").agg(
        F.min_by("predicted_remaining", "k").alias("first_forecast"),
        mean_absolute_error().alias("mae"),
        F.max(F.abs(time_error())).alias("max_error"),
    )
