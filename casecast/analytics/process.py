"""Process discovery and performance analysis: activity transitions, working and waiting times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casecast.operators.encoder import UNKNOWN, fit_vocabulary
from casecast.operators.examples import transition_label
from casecast.operators.quantiles import exact_quantile
from casecast.operators.timeline import (
    booked_step,
    build_case_traces,
    clock_step,
    build_event_timeline,
)
from casecast.workspace import materialize


def build_process_map(events: DataFrame) -> DataFrame:
    """Return one row per observed transition, with its frequency, probability and waiting times."""
    edge_cols = ["activity", "next_activity"]
    wait = F.col("transition_duration")
    # Use a struct as a null-safe join key, since the last event of a case has no next activity.
    transitions = materialize(
        build_event_timeline(events).select(
            F.struct(*edge_cols).alias("edge"), "trace_id", wait
        ),
        "moves",
    )
    counts = transitions.groupBy("edge").agg(
        F.count("*").alias("n_events"),
        F.count_distinct("trace_id").alias("n_cases"),
        F.sum(wait).alias("total_wait"),
        F.count_if(wait < 0).alias("negative_waits"),
    )
    medians = exact_quantile(
        transitions, ["edge"], "transition_duration", "median_wait"
    )

    vocabulary = fit_vocabulary(events, attributes=())
    source_codes = vocabulary.select(
        F.col("label").alias("activity"), "code", "frequency"
    )
    target_codes = vocabulary.select(
        F.col("label").alias("next_activity"), F.col("code").alias("next_code")
    )
    return (
        counts.join(medians, "edge")
        .select("*", "edge.*")
        .join(source_codes, "activity")
        .join(target_codes, "next_activity", "left")
        .fillna(UNKNOWN, "next_code")
        .withColumn("transition", transition_label("code", "next_code"))
        .withColumn("probability", F.col("n_events") / F.col("frequency"))
        .drop("edge", "frequency")
    )


def compute_activity_times(events: DataFrame) -> DataFrame:
    """Compute the working time, preceding waiting time and rework time of each activity."""
    steps = materialize(
        build_event_timeline(events).select(
            "activity",
            "trace_id",
            "position",
            F.col("activity_duration").alias("step"),
            "wait",
        ),
        "steps",
    )
    time_spent = F.col("step") + F.col("wait")
    per_case = steps.groupBy("activity", "trace_id").agg(
        F.count("*").alias("n_events"),
        F.sum("step").alias("total_step"),
        F.sum("wait").alias("total_wait"),
        (F.sum(time_spent) - F.min_by(time_spent, "position")).alias("rework_seconds"),
    )
    sum_cols = ("n_events", "total_step", "total_wait", "rework_seconds")
    totals = per_case.groupBy("activity").agg(
        F.count("*").alias("n_cases"), *[F.sum(name).alias(name) for name in sum_cols]
    )
    median_step = exact_quantile(steps, ["activity"], "step", "median_step")
    p90_wait = exact_quantile(steps, ["activity"], "wait", "p90_wait", fraction=0.9)
    return totals.join(median_step, "activity").join(p90_wait, "activity")


def build_booked_traces(events: DataFrame) -> DataFrame:
    """Build readable traces from the source's booked durations and compare to wall-clock totals."""
    traces = build_case_traces(
        build_event_timeline(events, booked_step()),
        F.count_if(F.col("duration").isNull()).alias("missing_durations"),
        F.sum(clock_step() + F.col("wait")).alias("clock_total"),
    )
    return traces.withColumn(
        "difference", F.col("total_duration") - F.col("clock_total")
    )
