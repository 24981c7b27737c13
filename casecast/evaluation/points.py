"""Prediction points, keyed by ``trace_id`` and ``prefix_len`` (the event count at scoring time)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casecast.functions.sequences import take_first, drop_first, collect_ordered_list
from casecast.operators.encoder import Encoder
from casecast.operators.prefixes import with_surrounding_codes, build_encoded_timeline
from casecast.operators.skew import lookup_join
from casecast.operators.timeline import (
    clock_step,
    build_event_timeline,
    gap_after,
    summarize_cases,
)
from casecast.workspace import materialize

POINT_KEYS = ("trace_id", "prefix_len")
STATUS_INSIDE = "inside"


def get_distinct_points(scores: DataFrame, *other_scores: DataFrame) -> DataFrame:
    """Return the distinct prediction points across all the given score tables."""
    points = scores.select(*POINT_KEYS)
    for other in other_scores:
        points = points.union(other.select(*POINT_KEYS))
    return points.distinct()


def filter_scored_cases(timeline: DataFrame, points: DataFrame) -> DataFrame:
    """Filter an event timeline to the cases that have at least one prediction point."""
    case_ids = materialize(points.select("trace_id").distinct(), "cases")
    return lookup_join(timeline, case_ids, ["trace_id"], ["event_order"], "left_semi")


def split_cases_at_points(points: DataFrame, events: DataFrame) -> DataFrame:
    """Split each case at its prediction points into a prefix and a suffix.

    Adds ``prefix``, ``suffix``, ``elapsed``, ``remaining`` and a ``status`` that indicates whether
    the point is within its case. The wait after the prefix has not happened yet, so it counts
    toward ``remaining``. Times are read from the event at the point rather than from arrays.
    """
    step_and_gap = clock_step() + gap_after()
    timeline = build_event_timeline(
        events, running={"passed": step_and_gap}, totals={"whole": step_and_gap}
    )
    remaining = (F.col("whole") - F.col("passed") + gap_after()).alias("remaining")
    step_cols = (
        "trace_id",
        "position",
        "activity",
        "activity_duration",
        "wait",
        "elapsed",
        remaining,
    )
    steps = materialize(
        filter_scored_cases(timeline, points).select(*step_cols), "steps"
    )
    paths = materialize(
        summarize_cases(steps, collect_ordered_list("activity").alias("path")), "paths"
    )
    prefix_times = steps.withColumnRenamed("position", "prefix_len").select(
        *POINT_KEYS, "elapsed", "remaining"
    )
    points_with_paths = lookup_join(
        points.join(prefix_times, list(POINT_KEYS), "left"),
        paths,
        ["trace_id"],
        ["prefix_len"],
    )

    path = F.col("path")
    prefix_len = F.col("prefix_len")
    is_inside = F.col("elapsed").isNotNull()
    unmatched_status = F.when(path.isNull(), "no_case").otherwise("outside_case")
    split_cols = {
        "status": F.when(is_inside, STATUS_INSIDE).otherwise(unmatched_status),
        "prefix": F.when(is_inside, take_first(path, prefix_len)),
        "suffix": F.when(is_inside, drop_first(path, prefix_len)),
    }
    return points_with_paths.withColumns(split_cols).drop("path")


def encode_cases_at_points(
    points: DataFrame,
    events: DataFrame,
    encoder: Encoder,
    salt_cols: Sequence[str] = POINT_KEYS,
) -> DataFrame:
    """Add the encoded case to each prediction point, dropping points outside their case.

    ``codes_before`` and ``codes_after`` are the padded activity codes on either side of the point,
    and ``features`` holds the attribute codes.
    """
    points = materialize(points, "points")
    steps = filter_scored_cases(build_encoded_timeline(events, encoder), points)

    is_first = F.col("prefix_len") == 1
    first_event_attributes = [
        F.when(is_first, F.col(name)).alias(name) for name in encoder.attributes
    ]
    steps = steps.withColumnRenamed("position", "prefix_len")
    steps = materialize(
        steps.select(
            *POINT_KEYS, "code", "known_so_far", "known", *first_event_attributes
        ),
        "codes",
    )

    valid_points = lookup_join(
        points,
        steps.select(*POINT_KEYS, "known_so_far"),
        POINT_KEYS,
        salt_cols,
        "inner",
    )
    if encoder.attributes:
        cases = steps.filter(is_first).select("trace_id", *encoder.attributes)
        features = materialize(encoder.attribute_vector(cases), "features")
        valid_points = lookup_join(valid_points, features, ["trace_id"], salt_cols)
    return with_surrounding_codes(
        valid_points, steps, encoder.max_length, salt_cols
    ).drop("known_so_far")
