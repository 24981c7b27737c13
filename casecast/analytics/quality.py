"""Data quality checks and training set size statistics for an event log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casecast.operators.skew import lookup_join
from casecast.operators.timeline import clock_step, build_event_timeline
from casecast.sources.event_log import (
    get_attribute_columns,
    filter_complete_events,
    rejection_reason,
    is_complete,
)
from casecast.workspace import materialize


def run_quality_checks(log: DataFrame) -> DataFrame:
    """Return the number of failing rows and cases for every check, including checks that pass.

    Three completeness checks reject rows with a missing case ID, activity or timestamp. The other
    checks flag timing anomalies and duplicate event IDs in the remaining events. A row may fail
    several checks.
    """
    completeness_checks = {
        "no_trace_id": F.col("trace_id").isNull(),
        "no_activity": F.col("activity").isNull(),
        "no_time": F.col("start_ts").isNull() | F.col("end_ts").isNull(),
    }
    timing_checks = {
        "negative_step": F.col("end_ts") < F.col("start_ts"),
        "overlap": F.col("start_ts") < F.col("previous_end"),
        "out_of_order": F.col("start_ts") < F.col("previous_start"),
        "duration_mismatch": ~F.col("duration").between(
            clock_step() - 1, clock_step() + 1
        ),
    }
    uniqueness_checks = {"repeated_event": F.col("event_order") > F.col("first_logged")}

    events = filter_complete_events(log)
    duplicates = lookup_join(
        events,
        _find_duplicate_event_ids(events),
        ["event_id"],
        ["event_order"],
        "inner",
    )
    failures = (
        _explode_failed_checks(log.filter(~is_complete()), completeness_checks)
        .union(_explode_failed_checks(build_event_timeline(events), timing_checks))
        .union(_explode_failed_checks(duplicates, uniqueness_checks))
    )
    counts = failures.groupBy("check_name").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("trace_id").alias("n_cases"),
        F.min("event_order").alias("first_event_order"),
    )
    check_names = F.explode(
        F.lit([*completeness_checks, *timing_checks, *uniqueness_checks])
    ).alias("check_name")
    all_checks = log.sparkSession.range(1).select(check_names)
    return all_checks.join(counts, "check_name", "left").fillna(
        0, ["n_rows", "n_cases"]
    )


def find_incomplete_rows(log: DataFrame) -> DataFrame:
    """Return rows missing a required field, each with the first applicable rejection ``reason``."""
    return log.filter(~is_complete()).withColumn("reason", rejection_reason())


def summarize_log(log: DataFrame) -> DataFrame:
    """Return a one-row summary to size a training run: counts, classes, longest case, padding."""
    # Count cases and activities in a single scan; incomplete rows fall into the null groups.
    group_keys = log.select(
        *[
            F.when(is_complete(), F.col(name)).alias(name)
            for name in ("trace_id", "activity")
        ]
    )
    group_counts = group_keys.groupingSets(
        [["trace_id"], ["activity"]], "trace_id", "activity"
    ).agg(F.count("*").alias("rows"), (F.grouping("activity") == 1).alias("by_case"))
    case_length = F.when(F.col("trace_id").isNotNull(), F.col("rows"))
    skipped_rows = F.when(F.col("by_case") & F.col("trace_id").isNull(), F.col("rows"))
    longest_case = F.min(
        F.when(case_length.isNotNull(), F.struct(-case_length, "trace_id"))
    )
    return group_counts.agg(
        F.coalesce(F.sum(case_length), F.lit(0)).alias("n_events"),
        F.count(case_length).alias("n_cases"),
        F.coalesce(F.sum(skipped_rows), F.lit(0)).alias("skipped_rows"),
        (F.count("activity") + 1).cast("int").alias("n_classes"),
        F.max(case_length).cast("int").alias("max_length"),
        longest_case["trace_id"].alias("longest_trace_id"),
        F.count_if(case_length == 1).alias("single_event_cases"),
        (1 - F.avg(case_length) / F.max(case_length)).alias("padding_share"),
        F.lit(get_attribute_columns(log)).cast("array<string>").alias("attributes"),
    )


def _find_duplicate_event_ids(events: DataFrame) -> DataFrame:
    """Return each duplicated ``event_id`` with the ``event_order`` of its first occurrence."""
    grouped = events.filter(F.col("event_id").isNotNull()).groupBy("event_id")
    id_counts = grouped.agg(
        F.min("event_order").alias("first_logged"), F.count("*").alias("times")
    )
    return materialize(id_counts.filter(F.col("times") > 1).drop("times"), "repeats")


def _explode_failed_checks(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    failed_checks = F.array(
        *[F.when(is_failure, name) for name, is_failure in checks.items()]
    )
    exploded = df.select(
        "trace_id", "event_order", F.explode(failed_checks).alias("check_name")
    )
    return exploded.filter(F.col("check_name").isNotNull())
