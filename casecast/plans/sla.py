"""SLA compliance analyses for finished cases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casecast.analytics import accounts, sla
from casecast.operators.timeline import compute_case_totals
from casecast.plans.folder import read_finished_events, conform_to_schema


def case_risk_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each case a risk tier by how far it exceeded the SLA (the median case duration)."""
    return sla.assign_risk_tiers(
        compute_case_totals(read_finished_events(spark, data_dir)).drop("n")
    )


def risk_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize SLA misses by account, channel, product and other case attributes."""
    return conform_to_schema(
        sla.summarize_risk_by_label(read_finished_events(spark, data_dir)),
        "attr_name string, label string, n_cases long, median_total double, "
        "tier_counts array<long>, miss_share double",
    )


def account_sla_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign risk tiers and rank cases per account, using its median case duration as the SLA."""
    return conform_to_schema(
        accounts.compute_account_risk(read_finished_events(spark, data_dir)),
        "trace_id long, account_ref string, total_duration long, account_cases long, sla double, "
        "risk int, slowness_rank long",
    )


def account_case_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the account's backlog and historical durations as of each case's start time."""
    return accounts.compute_account_load(read_finished_events(spark, data_dir))


def rolling_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's SLA over the preceding 30 days and count that day's misses."""
    return conform_to_schema(
        sla.compute_daily_sla(read_finished_events(spark, data_dir)),
        "end_date date, n_cases long, history_cases long, sla double, n_misses long",
    )


def sla_breach_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where each late case breached the SLA, and whether it was waiting or being worked on."""
    return conform_to_schema(
        sla.find_sla_breaches(read_finished_events(spark, data_dir)),
        "trace_id long, position int, activity string, elapsed long, events_left int, "
        "phase string, sla double",
    )


def approx_sla_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail quantiles of case duration in one pass, by month and overall."""
    return conform_to_schema(
        sla.estimate_duration_quantiles(read_finished_events(spark, data_dir)),
        "period string, percent int, n_cases long, estimate long",
    )
