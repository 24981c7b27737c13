"""Loss and accuracy metrics, as column expressions and aggregates usable with any grouping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from casecast.functions.sequences import PADDING_CODE

PROBABILITY_FLOOR = 1e-7


def log_loss(probability: Column) -> Column:
    """Return the negative natural log of a probability, after clipping it away from 0 and 1."""
    lower_clipped = F.greatest(probability.cast("double"), F.lit(PROBABILITY_FLOOR))
    return -F.log(F.least(lower_clipped, F.lit(1 - PROBABILITY_FLOOR)))


def count_non_padding_positions(true_col: str) -> Column:
    """Count the non-padding positions in an array of codes."""
    return F.size(F.array_remove(true_col, PADDING_CODE))


def count_correct_positions(true_col: str, predicted_col: str) -> Column:
    """Count correctly predicted non-padding positions. Extra predicted steps are not penalized."""
    matches = F.zip_with(
        true_col,
        predicted_col,
        lambda actual, predicted: (actual != PADDING_CODE) & (actual == predicted),
    )
    return F.size(F.array_remove(matches, False))


def fraction_where(condition: Column) -> Column:
    """Return the fraction of rows in a group that satisfy the condition."""
    return F.count_if(condition) / F.count("*")


def suffix_accuracy_metrics(true_col: str, predicted_col: str) -> list[Column]:
    """Return aggregates for non-padding and correct positions, masked and exact-match accuracy."""
    n_positions = F.sum(count_non_padding_positions(true_col))
    n_correct = F.sum(count_correct_positions(true_col, predicted_col))
    return [
        n_positions.alias("n_positions"),
        n_correct.alias("n_hits"),
        F.try_divide(n_correct, n_positions).alias("masked_accuracy"),
        fraction_where(F.col(true_col) == F.col(predicted_col)).alias(
            "sequence_accuracy"
        ),
    ]


def time_error() -> Column:
    """Return ``predicted_remaining`` minus the true ``remaining``, in seconds."""
    return F.col("predicted_remaining") - F.col("remaining")


def mean_absolute_error() -> Column:
    """Return a group's mean absolute error of remaining time, in seconds."""
    return F.avg(F.abs(time_error()))


def tier_accuracy() -> Column:
    """Return the percentage of rows in a group whose risk tier was predicted correctly."""
    return 100 * fraction_where(F.col("correct_prediction"))
