"""Audits of logged requests and predictions, using finished cases as ground truth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casecast.evaluation import suffix_scores, time_scores
from casecast.evaluation.edit_similarity import compute_edit_similarities
from casecast.evaluation.points import (
    POINT_KEYS,
    get_distinct_points,
    encode_cases_at_points,
)
from casecast.evaluation.time_scores import GroundTruth
from casecast.functions.sequences import one_hot_encode
from casecast.jobs import audits, datasets
from casecast.plans.folder import (
    read_finished_events,
    read_time_scores,
    resolve_output_folder,
    conform_to_schema,
)
from casecast.sources.service import (
    SERVICE_SHAPE,
    read_service_activities,
    read_service_encoder,
)
from casecast.sources.tables import read_table


def export_scoring_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a JSON request for each previously scored point, for replay against a new service."""
    return datasets.export_requests(
        get_distinct_points(read_table(spark, data_dir, "time_scores")),
        read_finished_events(spark, data_dir),
        read_service_encoder(spark, data_dir),
        resolve_output_folder(spark, out_dir),
    )


def decode_scoring_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode logged scoring requests into each instance's activities and attribute labels."""
    return audits.decode_requests(
        read_table(spark, data_dir, "scoring_requests"),
        read_service_encoder(spark, data_dir),
        resolve_output_folder(spark, out_dir),
    )


def decode_suffix_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode each logged suffix prediction into its most likely activities."""
    decoded_df = audits.decode_scores(
        read_table(spark, data_dir, "suffix_scores"),
        read_service_activities(spark, data_dir),
        resolve_output_folder(spark, out_dir),
    )
    return decoded_df.drop("scored_at", "probs")


def cut_cases_at_scored_points(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the actual prefix, suffix, and elapsed and remaining seconds at each scored point."""
    score_dfs = [
        read_table(spark, data_dir, name) for name in ("time_scores", "suffix_scores")
    ]
    cuts_df = audits.split_cases_and_report(
        get_distinct_points(*score_dfs),
        read_finished_events(spark, data_dir),
        resolve_output_folder(spark, out_dir),
    )
    return cuts_df.select(
        *POINT_KEYS, "prefix", "suffix", "elapsed", "remaining", "total_duration"
    )


def one_hot_suffix_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the actual suffix at each scored point, in the model's output shape."""
    points_df = get_distinct_points(read_table(spark, data_dir, "suffix_scores"))
    encoder = read_service_activities(spark, data_dir)
    codes = F.col("codes_after")
    return encode_cases_at_points(
        points_df, read_finished_events(spark, data_dir), encoder
    ).select(
        *POINT_KEYS,
        codes.alias("target_codes"),
        one_hot_encode(codes, SERVICE_SHAPE.n_classes).alias("target"),
    )


def suffix_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each suffix model's per-step accuracy, excluding padding, and exact-match rate."""
    return suffix_scores.compute_accuracies(
        _load_suffixes_with_ground_truth(spark, data_dir, "predicted_codes")
    )


def suffix_cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each suffix model's cross-entropy loss, overall and by suffix position."""
    return suffix_scores.compute_loss_by_position(
        _load_suffixes_with_ground_truth(spark, data_dir, "probs")
    )


def suffix_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each suffix model's predicted probabilities with its observed accuracy."""
    return suffix_scores.compute_calibration(
        _load_suffixes_with_ground_truth(spark, data_dir, "probs")
    )


def suffix_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each suffix model's confusion matrix, including missed and spurious activities."""
    scores_df = _load_suffixes_with_ground_truth(spark, data_dir, "predicted_codes")
    return conform_to_schema(
        suffix_scores.compute_confusion_matrix(
            scores_df, read_service_activities(spark, data_dir)
        ),
        "model_version string, true_code int, predicted_code int, true_activity string, "
        "predicted_activity string, n_positions long, share double",
    )


def suffix_edit_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each predicted suffix by edit distance, which tolerates shifted steps."""
    similarities_df = compute_edit_similarities(
        suffix_scores.get_valid_scores(read_table(spark, data_dir, "suffix_scores")),
        read_finished_events(spark, data_dir),
        read_service_activities(spark, data_dir),
    )
    return conform_to_schema(
        similarities_df,
        "score_id long, model_version string, predicted_length int, true_length int, "
        "distance int, similarity double",
    )


def remaining_time_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each remaining-time model's MAE and bias, overall and by prefix length."""
    ground_truth = GroundTruth.of(read_finished_events(spark, data_dir))
    return time_scores.compute_error_by_prefix(
        ground_truth.match(read_time_scores(spark, data_dir))
    )


def logged_risk_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare the risk tier of each model's latest prediction per case with the actual tier."""
    scores_df = read_time_scores(spark, data_dir)
    events_df = read_finished_events(spark, data_dir)
    return conform_to_schema(
        audits.grade_logged_scores(
            scores_df, events_df, resolve_output_folder(spark, out_dir)
        ),
        "trace_id long, model_version string, score_id long, total_duration long, "
        "predicted_total_duration double, sla double, risk int, risk_predicted int, "
        "correct_prediction boolean",
    )


def risk_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the risk tier confusion matrix for each remaining-time model."""
    ground_truth = GroundTruth.of(read_finished_events(spark, data_dir))
    return time_scores.compute_tier_confusion_matrix(
        ground_truth.match(read_time_scores(spark, data_dir)), ground_truth.sla()
    )


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare remaining-time models pairwise on the same points, to choose which to serve."""
    ground_truth = GroundTruth.of(read_finished_events(spark, data_dir))
    return time_scores.compare_models_pairwise(
        ground_truth.match(read_time_scores(spark, data_dir))
    )


def early_warning_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each remaining-time model's detected SLA misses, lead time and false alarms."""
    ground_truth = GroundTruth.of(read_finished_events(spark, data_dir))
    return time_scores.evaluate_early_warnings(
        ground_truth.match(read_time_scores(spark, data_dir)), ground_truth.sla()
    )


def imported_network_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both deployed networks on finished cases, as a baseline for retrained models."""
    return audits.evaluate_networks(
        read_finished_events(spark, data_dir),
        read_service_encoder(spark, data_dir),
        read_table(spark, data_dir, "saved_weights"),
    )


def _load_suffixes_with_ground_truth(
    spark: SparkSession, data_dir: str, prediction: str
) -> DataFrame:
    scores_df = suffix_scores.get_valid_scores(
        read_table(spark, data_dir, "suffix_scores")
    )
    return suffix_scores.add_true_codes(
        scores_df.select("score_id", "model_version", *POINT_KEYS, prediction),
        read_finished_events(spark, data_dir),
        read_service_activities(spark, data_dir),
    )
