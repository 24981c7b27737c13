"""Predictions for running cases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casecast.analytics.deviations import find_path_deviations
from casecast.analytics.workload import forecast_workload
from casecast.jobs import scoring, training
from casecast.models import baselines
from casecast.operators.timeline import BOOKED
from casecast.plans.folder import (
    read_finished_events,
    read_raw_live_events,
    resolve_output_folder,
    read_running_events,
    conform_to_schema,
)
from casecast.sources.service import read_service_encoder
from casecast.sources.tables import read_table


def score_running_cases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save both models, then score every running case with the saved models."""
    out_dir = resolve_output_folder(spark, out_dir)
    training.train_for_scoring(read_finished_events(spark, data_dir), out_dir)
    return conform_to_schema(
        scoring.score_cases(
            read_running_events(spark, data_dir), training.model_path(out_dir), out_dir
        ),
        "trace_id long, n int, elapsed long, predicted_sequence array<string>, "
        "predicted_remaining double, sla double, risk_predicted int",
    )


def train_and_score_booked_times(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train both models on booked step durations and score running cases on the same time basis."""
    out_dir = resolve_output_folder(spark, out_dir)
    training.train_and_report(read_finished_events(spark, data_dir), out_dir, BOOKED)
    return conform_to_schema(
        scoring.score_cases(
            read_running_events(spark, data_dir), training.model_path(out_dir), out_dir
        ),
        "trace_id long, n int, time_basis string, elapsed long, predicted_sequence array<string>, "
        "predicted_remaining double, sla double, risk_predicted int",
    )


def imported_time_network_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each running case's remaining time with the deployed recurrent network."""
    predictions = scoring.score_with_time_network(
        read_running_events(spark, data_dir),
        read_service_encoder(spark, data_dir),
        read_table(spark, data_dir, "saved_weights"),
        resolve_output_folder(spark, out_dir),
    )
    return conform_to_schema(
        predictions,
        "trace_id long, elapsed long, predicted_remaining double, predicted_total_duration double",
    )


def imported_suffix_network_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each running case's remaining activities with the deployed recurrent network."""
    predictions = scoring.score_with_suffix_network(
        read_running_events(spark, data_dir),
        read_service_encoder(spark, data_dir),
        read_table(spark, data_dir, "saved_weights"),
        resolve_output_folder(spark, out_dir),
    )
    return conform_to_schema(
        predictions,
        "trace_id long, predicted_codes array<int>, predicted_sequence array<string>, "
        "confidence double",
    )


def forecast_activity_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the expected steps and working time of running cases by district and activity."""
    workload = forecast_workload(
        read_finished_events(spark, data_dir),
        read_running_events(spark, data_dir),
        read_service_encoder(spark, data_dir),
        read_table(spark, data_dir, "saved_weights"),
        "district",
    )
    return conform_to_schema(
        workload,
        "district string, activity string, n_cases long, expected_steps double, "
        "predicted_steps long, mean_step double, expected_seconds double",
    )


def running_case_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where each running case deviates from all known paths, so history cannot predict it."""
    return conform_to_schema(
        find_path_deviations(
            read_finished_events(spark, data_dir), read_running_events(spark, data_dir)
        ),
        "trace_id long, n int, matched_length int, support long, deviating_activity string, "
        "usual_activity string, unseen_transitions int",
    )


def baseline_running_case_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict SLA risk from historical median remaining times, as a baseline for time models."""
    finished_events = read_finished_events(spark, data_dir)
    running_events = read_running_events(spark, data_dir)
    return conform_to_schema(
        baselines.forecast_median_time(finished_events, running_events),
        "trace_id long, k int, elapsed long, predicted_remaining double, support long, "
        "sla double, risk_predicted int",
    )


def baseline_suffixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict running cases' suffixes from historical frequencies, as a suffix model baseline."""
    finished_events = read_finished_events(spark, data_dir)
    running_events = read_raw_live_events(spark, data_dir)
    return conform_to_schema(
        baselines.forecast_most_frequent_suffix(finished_events, running_events),
        "trace_id long, last_activity string, support long, predicted_sequence array<string>",
    )
