"""Streaming jobs over a data folder. Each processes all available data and returns its table.

Rerunning a job with the same ``out_dir`` resumes from its checkpoint and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casecast.evaluation.time_scores import GroundTruth
from casecast.jobs.training import model_path, train_for_scoring
from casecast.models.bundle import bundle_versions
from casecast.operators.sla import compute_median_sla
from casecast.operators.timeline import compute_case_totals
from casecast.plans.folder import (
    read_finished_events,
    resolve_output_folder,
    conform_to_schema,
)
from casecast.sources.csv_log import add_files, stream_lines
from casecast.sources.records import get_or_create_record
from casecast.sources.service import read_service_activities, read_service_encoder
from casecast.sources.tables import read_table, stream_table
from casecast.streaming.alerts import SlaAlerts
from casecast.streaming.cases import CsvDropFolder, RiskForecasts, RunningPrefixes
from casecast.streaming.landing import EventIngestion
from casecast.streaming.monitors import (
    ForecastErrors,
    LatestForecasts,
    UnknownActivityRate,
)
from casecast.streaming.service import BundleScoring, RequestScoring, RequestTraffic
from casecast.workspace import materialize


def stream_ingest_live_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest every live event exactly once, quarantining incomplete events."""
    job = EventIngestion(spark, resolve_output_folder(spark, out_dir))
    return job.catch_up(stream_table(spark, data_dir, "live_events")).select(
        "event_order",
        "trace_id",
        "activity",
        "start_ts",
        "end_ts",
        "received_date",
        "status",
    )


def stream_csv_drop_folder(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update a case table from CSV files in a drop folder. Cases may span files."""
    job = CsvDropFolder(spark, resolve_output_folder(spark, out_dir))
    drop_folder = f"{job.folder}/drop"
    add_files(read_table(spark, data_dir, "log_file_lines"), drop_folder)
    return job.catch_up(stream_lines(spark, drop_folder)).select(
        "trace_id", "activities", "total_duration", "n_files", "account_ref"
    )


def stream_running_case_prefixes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the encoded network input for each running case, handling out-of-order events."""
    encoder = read_service_encoder(spark, data_dir)
    job = RunningPrefixes(spark, resolve_output_folder(spark, out_dir), encoder)
    return conform_to_schema(
        job.catch_up(stream_table(spark, data_dir, "live_events")),
        "trace_id long, n int, last_activity string, elapsed long, "
        "input_1 array<int>, input_2 array<int>",
    )


def stream_sla_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit one alert per threshold when a running case exceeds 1x, 1.5x and 2x the SLA."""

    def compute_initial_sla() -> dict:
        return {
            "sla": compute_median_sla(
                materialize(compute_case_totals(read_finished_events(spark, data_dir)))
            )
        }

    out_dir = resolve_output_folder(spark, out_dir)
    job = SlaAlerts(
        spark,
        out_dir,
        **get_or_create_record(spark, f"{out_dir}/sla", compute_initial_sla),
    )
    alerts = job.catch_up(stream_table(spark, data_dir, "live_events"))
    return alerts.select("trace_id", "alert_level", "threshold")


def stream_risk_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update a running case's predicted remaining time and SLA risk on each new event."""
    out_dir = resolve_output_folder(spark, out_dir)
    job = RiskForecasts(
        spark, out_dir, _get_or_train_time_model(spark, data_dir, out_dir)
    )
    return conform_to_schema(
        job.catch_up(stream_table(spark, data_dir, "live_events")),
        "trace_id long, n int, elapsed long, predicted_remaining double, sla double, "
        "risk_predicted int",
    )


def stream_score_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score incoming JSON requests with the deployed time network."""
    weights = read_table(spark, data_dir, "saved_weights")
    job = RequestScoring(spark, resolve_output_folder(spark, out_dir), weights)
    return job.catch_up(stream_table(spark, data_dir, "scoring_requests"))


def stream_serve_trained_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save the time model if needed, then use it to score incoming JSON requests."""
    out_dir = resolve_output_folder(spark, out_dir)
    request_encoder = read_service_encoder(spark, data_dir)
    job = BundleScoring(
        spark,
        out_dir,
        _get_or_train_time_model(spark, data_dir, out_dir),
        request_encoder,
    )
    return job.catch_up(stream_table(spark, data_dir, "scoring_requests"))


def stream_request_traffic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track hourly counts of requests, invalid requests and unknown attributes per caller."""
    job = RequestTraffic(spark, resolve_output_folder(spark, out_dir))
    return conform_to_schema(
        job.catch_up(stream_table(spark, data_dir, "scoring_requests")),
        "window_start timestamp_ntz, caller string, n_requests long, n_invalid long, "
        "n_instances long, max_instances int, n_unknown long",
    )


def stream_unknown_activity_rate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track the share of live events with an unknown activity over six-hour windows."""
    encoder = read_service_activities(spark, data_dir)
    job = UnknownActivityRate(spark, resolve_output_folder(spark, out_dir), encoder)
    return conform_to_schema(
        job.catch_up(stream_table(spark, data_dir, "live_events")),
        "window_start timestamp_ntz, n_events long, n_unknown long, unknown_share double, "
        "unknown_activities array<string>",
    )


def stream_forecast_errors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track each time model's daily error as its logged predictions arrive."""
    ground_truth = GroundTruth.of(read_finished_events(spark, data_dir))
    job = ForecastErrors(spark, resolve_output_folder(spark, out_dir), ground_truth)
    errors = job.catch_up(stream_table(spark, data_dir, "time_scores"))
    return errors.select("model_version", "score_date", "n_scores", "mae", "max_error")


def stream_latest_forecasts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge both models' output streams into the latest time and suffix predictions per case."""
    encoder = read_service_activities(spark, data_dir)
    job = LatestForecasts(spark, resolve_output_folder(spark, out_dir), encoder)
    streams = [
        stream_table(spark, data_dir, name) for name in ("time_scores", "suffix_scores")
    ]
    return job.catch_up(job.merge(*streams)).drop("predicted_codes")


def _get_or_train_time_model(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Return the path of the stream's time model, training it first if it does not exist."""
    if not bundle_versions(spark, model_path(out_dir)).exists():
        train_for_scoring(
            read_finished_events(spark, data_dir), out_dir, with_suffix=False
        )
    return model_path(out_dir)
