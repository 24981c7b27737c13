"""Process mining analyses: timings, the process map and case variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casecast.analytics import process, variants
from casecast.models.markov import compute_expected_remaining
from casecast.operators.timeline import build_event_timeline
from casecast.plans.folder import read_finished_events, conform_to_schema


def event_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's duration, next activity, transition duration and total case duration."""
    return conform_to_schema(
        build_event_timeline(read_finished_events(spark, data_dir)),
        "event_order long, trace_id long, position int, activity string, next_activity string, "
        "next_start timestamp_ntz, activity_duration long, transition_duration long, "
        "total_duration long",
    )


def case_traces_booked_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each case's steps with booked durations, and compare booked and wall-clock totals."""
    return conform_to_schema(
        process.build_booked_traces(read_finished_events(spark, data_dir)),
        "trace_id long, activities array<string>, activity_durations array<long>, "
        "transition_durations array<long>, missing_durations int, total_duration long, "
        "clock_total long, difference long",
    )


def transition_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the directly-follows graph, with the frequency and wait time of each transition."""
    return conform_to_schema(
        process.build_process_map(read_finished_events(spark, data_dir)),
        "transition string, activity string, next_activity string, n_events long, n_cases long, "
        "probability double, total_wait long, median_wait double, negative_waits long",
    )


def activity_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down case duration by activity into processing, waiting and rework time."""
    return conform_to_schema(
        process.compute_activity_times(read_finished_events(spark, data_dir)),
        "activity string, n_events long, n_cases long, total_step long, total_wait long, "
        "median_step double, p90_wait double, rework_seconds long",
    )


def case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all process variants by case count, with median duration and SLA misses."""
    return conform_to_schema(
        variants.rank_variants(read_finished_events(spark, data_dir)),
        "variant_rank long, activities array<string>, n_cases long, first_trace_id long, "
        "cumulative_share double, median_total double, n_misses long",
    )


def approx_frequent_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find variants that cover at least 1% of cases, without counting the infrequent ones."""
    return variants.find_frequent_variants(read_finished_events(spark, data_dir))


def expected_remaining_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected remaining steps and seconds after each activity, per product."""
    return compute_expected_remaining(
        read_finished_events(spark, data_dir), by="product"
    )
