"""Baseline forecasts from historical statistics, used to benchmark the trained models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casecast.functions.sequences import collect_ordered_list
from casecast.operators.lags import count_lags
from casecast.operators.quantiles import exact_median, exact_quantile
from casecast.operators.skew import lookup_join
from casecast.operators.sla import with_predicted_risk, compute_median_sla
from casecast.operators.timeline import compute_case_totals, build_event_timeline
from casecast.workspace import materialize


def _is_valid_cut_point() -> Column:
    """Check whether a prefix can end at an event: any but the last, unless it is the only one."""
    return (F.col("position") < F.col("n")) | (F.col("n") == 1)


def forecast_median_time(finished: DataFrame, running: DataFrame) -> DataFrame:
    """Forecast each running case as the median remaining time of cases in the same state.

    These are the finished cases with the same activity at the same position ``k``; ``support``
    counts them. If none match, fall back to the overall median remaining time.
    """
    remaining_time = F.col("total_duration") - F.col("elapsed")
    prefixes = (
        build_event_timeline(finished)
        .filter(_is_valid_cut_point())
        .withColumn("remainder", remaining_time)
    )
    prefixes = materialize(
        prefixes.select(
            F.col("position").alias("k"), "activity", "remainder", "total_duration"
        ),
        "cuts",
    )
    state_keys = ["k", "activity"]
    medians = exact_quantile(prefixes, state_keys, "remainder", "predicted_remaining")
    state_stats = medians.join(
        prefixes.groupBy(*state_keys).agg(F.count("*").alias("support")), state_keys
    )

    cases = compute_case_totals(
        running, (), F.max_by("activity", "position").alias("activity")
    )
    cases = cases.withColumnsRenamed({"n": "k", "total_duration": "elapsed"})
    overall_median = F.lit(exact_median(prefixes, "remainder"))
    forecasts = (
        lookup_join(
            cases, materialize(state_stats, "history"), state_keys, ["trace_id"]
        )
        .fillna(0, "support")
        .withColumn(
            "predicted_remaining", F.coalesce("predicted_remaining", overall_median)
        )
    )
    return with_predicted_risk(
        forecasts, compute_median_sla(prefixes.filter(F.col("k") == 1))
    )


def forecast_most_frequent_suffix(finished: DataFrame, running: DataFrame) -> DataFrame:
    """Forecast each running case's suffix as the most frequent step at each following position.

    Frequencies are conditioned on the case's last activity. Ties are broken in favour of predicting
    no step, then of the activity that appears first in the log.
    """
    steps = materialize(
        build_event_timeline(finished).select(
            "trace_id", "position", "n", "activity", "event_order"
        )
    )
    prefixes = steps.filter(_is_valid_cut_point()).select(
        "trace_id",
        "n",
        F.col("position").alias("k"),
        F.col("activity").alias("last_activity"),
        (F.col("n") - F.col("position")).alias("suffix_length"),
    )
    activity_stats = materialize(
        exact_quantile(
            prefixes, ["last_activity"], "suffix_length", "median_length"
        ).join(
            prefixes.groupBy("last_activity").agg(F.count("*").alias("support")),
            "last_activity",
        ),
        "groups",
    )
    suffixes = activity_stats.join(
        _most_frequent_steps(steps, prefixes, activity_stats), "last_activity", "left"
    )

    cases = running.groupBy("trace_id").agg(
        F.max_by("activity", "event_order").alias("last_activity")
    )
    return (
        lookup_join(
            cases, materialize(suffixes, "suffixes"), ["last_activity"], ["trace_id"]
        )
        .fillna(0, "support")
        .withColumn("predicted_sequence", F.coalesce("predicted_sequence", F.array()))
        .drop("median_length")
    )


def _most_frequent_steps(
    steps: DataFrame, prefixes: DataFrame, activity_stats: DataFrame
) -> DataFrame:
    """Return, per last activity, the steps that are the most frequent outcome at their position.

    Beyond a group's median suffix length at least half of its suffixes have ended, so no step can
    outnumber them. Each prefix therefore looks only that far ahead, not to the end of its case.
    """
    max_lags = activity_stats.select(
        "last_activity", F.floor("median_length").alias("reach")
    )
    lag_counts = count_lags(
        lookup_join(prefixes, max_lags, ["last_activity"], ["trace_id", "k"]), steps
    )
    lag_counts = lag_counts.join(activity_stats, "last_activity")
    group_keys = ["last_activity", "support", "ahead"]
    first_seen = steps.groupBy("activity").agg(F.min("event_order").alias("first_seen"))
    top_steps = (
        lag_counts.join(first_seen, "activity")
        .groupBy(*group_keys)
        .agg(
            F.min_by("activity", F.struct(-F.col("count"), "first_seen")).alias(
                "activity"
            ),
            (F.max("count") > F.col("support") - F.sum("count")).alias("beats_no_step"),
        )
    )
    return (
        top_steps.filter("beats_no_step")
        .groupBy("last_activity")
        .agg(collect_ordered_list("activity", "ahead").alias("predicted_sequence"))
    )
