"""Evaluate logged suffix probabilities against the actual suffixes of the cases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casecast.evaluation.metrics import (
    log_loss,
    fraction_where,
    suffix_accuracy_metrics,
)
from casecast.evaluation.points import encode_cases_at_points
from casecast.functions.sequences import argmax, decode, is_finite_matrix, lookup_name
from casecast.operators.encoder import Encoder
from casecast.sources.service import SERVICE_SHAPE, ServiceShape


def has_valid_probs(shape: ServiceShape = SERVICE_SHAPE) -> Column:
    """Check that ``probs`` holds a finite probability for every position and class."""
    return is_finite_matrix(F.col("probs"), shape.width, shape.n_classes)


def argmax_codes() -> Column:
    """Return the most probable code at each position of ``probs``."""
    return F.transform("probs", argmax)


def get_valid_scores(
    scores: DataFrame, shape: ServiceShape = SERVICE_SHAPE
) -> DataFrame:
    """Return the valid scores, deduplicated by ``score_id``, with ``predicted_codes`` added.

    The codes are computed before deduplication, so ``probs`` is shuffled only if it is needed.
    """
    valid = scores.filter(has_valid_probs(shape)).withColumn(
        "predicted_codes", argmax_codes()
    )
    return valid.dropDuplicates(["score_id"])


def get_invalid_scores(
    scores: DataFrame, shape: ServiceShape = SERVICE_SHAPE
) -> DataFrame:
    """Return the invalid scores, deduplicated by ``score_id``, with a rejection ``reason``."""
    has_valid_shape = (F.size("probs") == shape.width) & F.forall(
        "probs", lambda class_probs: F.size(class_probs) == shape.n_classes
    )
    reason = F.when(F.col("probs").isNull(), "missing").when(
        has_valid_shape, "not_finite"
    )
    invalid = scores.filter(~has_valid_probs(shape)).dropDuplicates(["score_id"])
    return invalid.withColumn("reason", reason.otherwise("misshapen"))


def add_predicted_sequence(predictions: DataFrame, encoder: Encoder) -> DataFrame:
    """Add ``predicted_sequence`` by decoding ``predicted_codes`` to activity names."""
    sequence = decode(F.col("predicted_codes"), encoder.activity_names)
    return predictions.withColumn("predicted_sequence", sequence)


def add_true_codes(scores: DataFrame, events: DataFrame, encoder: Encoder) -> DataFrame:
    """Add the padded actual suffix as ``true_codes``, keeping only scores within their case."""
    encoded = encode_cases_at_points(scores, events, encoder, ["score_id"])
    return encoded.withColumnRenamed("codes_after", "true_codes")


def compute_accuracies(scores: DataFrame) -> DataFrame:
    """Compute each model's accuracy on non-padding steps (micro-averaged) and padded suffixes."""
    metrics = suffix_accuracy_metrics("true_codes", "predicted_codes")
    return scores.groupBy("model_version").agg(F.count("*").alias("n_scores"), *metrics)


def compute_loss_by_position(scores: DataFrame) -> DataFrame:
    """Compute each model's cross-entropy per position, with the overall loss as position 0."""
    true_probs = F.zip_with(
        "probs", "true_codes", lambda probs, code: F.get(probs, code)
    )
    positions = scores.select(
        "model_version", F.posexplode(true_probs).alias("index", "chance")
    )
    losses = positions.groupBy(
        "model_version", (F.col("index") + 1).alias("position")
    ).agg(
        F.count("*").alias("n_scores"), F.avg(log_loss(F.col("chance"))).alias("loss")
    )
    # Every position covers all of the model's scores, so the mean of means is the overall mean.
    keys = ["model_version", "position"]
    return (
        losses.groupingSets([keys, keys[:1]], *keys)
        .agg(F.max("n_scores").alias("n_scores"), F.avg("loss").alias("loss"))
        .fillna(0, "position")
    )


def compute_confusion_matrix(scores: DataFrame, encoder: Encoder) -> DataFrame:
    """Count how often each true class was predicted as each class, per model."""
    pairs = F.arrays_zip(
        F.col("true_codes").alias("true_code"),
        F.col("predicted_codes").alias("predicted_code"),
    )
    positions = scores.select("model_version", F.inline(pairs))
    counts = positions.groupBy(*positions.columns).agg(
        F.count("*").alias("n_positions")
    )
    true_class_window = Window.partitionBy("model_version", "true_code")
    return counts.withColumns(
        {
            "true_activity": lookup_name(F.col("true_code"), encoder.activity_names),
            "predicted_activity": lookup_name(
                F.col("predicted_code"), encoder.activity_names
            ),
            "share": F.col("n_positions")
            / F.sum("n_positions").over(true_class_window),
        }
    )


def compute_calibration(scores: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compute mean confidence and accuracy per model and 1-based confidence bin."""
    outcomes = F.zip_with(
        "probs",
        "true_codes",
        lambda probs, code: F.struct(
            F.array_max(probs).cast("double").alias("confidence"),
            (argmax(probs) == code).alias("is_right"),
        ),
    )
    bin_index = F.least(
        F.greatest(F.col("confidence") * n_bins, F.lit(0)), F.lit(n_bins - 1)
    )
    return (
        scores.select("model_version", F.inline(outcomes))
        .groupBy("model_version", (bin_index.cast("int") + 1).alias("confidence_band"))
        .agg(
            F.count("*").alias("n_positions"),
            F.avg("confidence").alias("mean_confidence"),
            fraction_where(F.col("is_right")).alias("hit_rate"),
        )
    )
