"""Audit jobs for a prediction service's logged requests and responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casecast.evaluation import suffix_scores
from casecast.evaluation.metrics import mean_absolute_error, suffix_accuracy_metrics
from casecast.evaluation.points import STATUS_INSIDE, split_cases_at_points
from casecast.evaluation.time_scores import (
    GroundTruth,
    get_latest_scores,
    filter_matched_scores,
)
from casecast.functions.sequences import decode
from casecast.jobs.reports import report
from casecast.models.recurrent.examples import network_examples
from casecast.models.recurrent.scoring import with_network_suffix, with_network_time
from casecast.models.recurrent.weights import (
    SUFFIX,
    TIME,
    read_tensors,
    require_agreement,
)
from casecast.operators.encoder import Encoder
from casecast.operators.examples import require_consistent_durations
from casecast.operators.sla import build_risk_report
from casecast.sources.requests import (
    select_invalid_requests,
    parse_requests,
    explode_instances,
)
from casecast.sources.service import SERVICE_SHAPE, ServiceShape
from casecast.sources.store import save_table
from casecast.workspace import materialize


def decode_requests(requests: DataFrame, encoder: Encoder, out_dir: str) -> DataFrame:
    """Decode the activities and labels of each request instance, quarantining invalid requests."""
    parsed = materialize(
        parse_requests(requests.dropDuplicates(["request_id"])), "requests"
    )
    save_table(select_invalid_requests(parsed), f"{out_dir}/quarantine")
    instances = explode_instances(parsed, "request_id").withColumn(
        "activities", decode(F.col("input_1"), encoder.activity_names)
    )
    instance_keys = ["request_id", "instance_no"]
    return encoder.decode_attributes(
        instances, "input_2", "attr_labels", spread_by=instance_keys
    )


def decode_scores(scores: DataFrame, encoder: Encoder, out_dir: str) -> DataFrame:
    """Decode valid suffix scores to codes and activities, quarantining invalid scores."""
    save_table(suffix_scores.get_invalid_scores(scores), f"{out_dir}/quarantine")
    return suffix_scores.add_predicted_sequence(
        suffix_scores.get_valid_scores(scores), encoder
    )


def split_cases_and_report(
    points: DataFrame, events: DataFrame, out_dir: str
) -> DataFrame:
    """Split cases at the given prediction points, and report how many points match no case."""
    split_cases = split_cases_at_points(points, events)
    report(
        split_cases.groupBy("status").agg(F.count("*").alias("n_points")),
        out_dir,
        "points",
    )
    return require_consistent_durations(
        split_cases.filter(F.col("status") == STATUS_INSIDE)
    )


def grade_logged_scores(
    scores: DataFrame, events: DataFrame, out_dir: str
) -> DataFrame:
    """Write the risk table for each model's latest score per case, and report counts by status."""
    ground_truth = GroundTruth.of(events)
    assessed = materialize(ground_truth.assess(scores), "scores")
    report(
        assessed.groupBy("status").agg(F.count("*").alias("n_scores")),
        out_dir,
        "scores",
    )
    latest = get_latest_scores(
        filter_matched_scores(assessed), "trace_id", "model_version"
    )
    return save_table(build_risk_report(latest, ground_truth.sla()), f"{out_dir}/risks")


def evaluate_networks(
    events: DataFrame,
    encoder: Encoder,
    weights: DataFrame,
    shape: ServiceShape = SERVICE_SHAPE,
) -> DataFrame:
    """Compute both networks' MAE and accuracies per split, on the examples training would use."""
    require_agreement(encoder, shape)
    time_scored = with_network_time(
        network_examples(events, encoder), read_tensors(weights, TIME, shape)
    )
    scored = with_network_suffix(time_scored, read_tensors(weights, SUFFIX, shape))
    return scored.groupBy("split").agg(
        F.count("*").alias("n_cases"),
        mean_absolute_error().alias("mae"),
        *suffix_accuracy_metrics("target_codes", "predicted_codes"),
    )
