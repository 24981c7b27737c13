"""SLA analytics: risk tiers, breach points within cases, and SLA trends over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casecast.evaluation.metrics import fraction_where
from casecast.functions.clock import format_year_month
from casecast.functions.labels import unpivot_labels
from casecast.functions.risk import TIERS, risk_tier
from casecast.operators.quantiles import exact_quantile
from casecast.operators.sla import with_actual_risk, compute_median_sla, with_sla
from casecast.operators.timeline import compute_case_totals, build_event_timeline
from casecast.sources.event_log import get_attribute_columns
from casecast.workspace import materialize

# Accuracy for percentile_approx; the relative rank error is 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def assign_risk_tiers(cases: DataFrame) -> DataFrame:
    """Add the median ``sla``, the ``risk`` tier and its upper-inclusive variant ``risk_closed``."""
    materialized_cases = materialize(cases, "cases")
    risk_closed = risk_tier(F.col("total_duration"), F.col("sla"), closed_upper=True)
    return with_actual_risk(
        with_sla(materialized_cases, compute_median_sla(materialized_cases))
    ).withColumn("risk_closed", risk_closed)


def summarize_risk_by_label(events: DataFrame) -> DataFrame:
    """Compute case count, median duration, tier counts and SLA breach rate per attribute label.

    Each case takes its labels from its first event.
    """
    attributes = get_attribute_columns(events)
    cases = assign_risk_tiers(compute_case_totals(events, attributes))
    case_labels = unpivot_labels(cases, attributes, "total_duration", "sla", "risk")
    keys = ["field", "label"]
    counts = case_labels.groupBy(*keys).agg(
        F.count("*").alias("n_cases"),
        F.array(*[F.count_if(F.col("risk") == tier) for tier in TIERS]).alias(
            "tier_counts"
        ),
        fraction_where(F.col("total_duration") > F.col("sla")).alias("miss_share"),
    )
    medians = exact_quantile(case_labels, keys, "total_duration", "median_total")
    return counts.join(medians, keys).withColumnRenamed("field", "attr_name")


def find_sla_breaches(events: DataFrame) -> DataFrame:
    """Return the first event at which each case's elapsed time exceeded the SLA.

    ``phase`` indicates whether the breach occurred while waiting for the event or during it.
    """
    timeline = with_sla(
        build_event_timeline(events),
        compute_median_sla(materialize(compute_case_totals(events))),
    )
    breached_while_waiting = F.col("elapsed") - F.col("activity_duration") > F.col(
        "sla"
    )
    breach = F.struct(
        "position",
        "activity",
        "elapsed",
        (F.col("n") - F.col("position")).alias("events_left"),
        F.when(breached_while_waiting, "waiting").otherwise("working").alias("phase"),
        "sla",
    )
    overdue_events = timeline.filter(F.col("elapsed") > F.col("sla"))
    first_breaches = overdue_events.groupBy("trace_id").agg(
        F.min_by(breach, "position").alias("breach")
    )
    return first_breaches.select("trace_id", "breach.*")


def compute_daily_sla(events: DataFrame, history_days: int = 30) -> DataFrame:
    """Compute a rolling SLA and the number of breaches for each case end date.

    The SLA is the median duration of the cases that ended in the preceding ``history_days`` days.
    """
    end_date = F.max("end_ts").cast("date").alias("end_date")
    histogram = materialize(
        compute_case_totals(events, (), end_date)
        .groupBy("end_date", "total_duration")
        .agg(F.count("*").alias("cases")),
        "totals",
    )
    # Replicate the daily histogram, rather than the case rows, into each later day's window.
    history = histogram.withColumn(
        "days_later", F.explode(F.sequence(F.lit(1), F.lit(history_days)))
    ).withColumn("end_date", F.date_add("end_date", F.col("days_later")))
    history_counts = history.groupBy("end_date").agg(
        F.sum("cases").alias("history_cases")
    )
    slas = exact_quantile(
        history, ["end_date"], "total_duration", "sla", weight="cases"
    )
    daily_slas = materialize(history_counts.join(slas, "end_date"), "days")

    breach_flag = (F.col("total_duration") > F.col("sla")).cast("int")
    return (
        histogram.join(daily_slas, "end_date", "left")
        .fillna(0, "history_cases")
        .groupBy("end_date", "history_cases", "sla")
        .agg(
            F.sum("cases").alias("n_cases"),
            F.sum(F.col("cases") * breach_flag).alias("n_misses"),
        )
    )


def estimate_duration_quantiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 75, 90, 99)
) -> DataFrame:
    """Estimate case duration quantiles per start month and overall, using quantile sketches."""
    periods = F.explode(F.array(format_year_month("start_ts"), F.lit("all"))).alias(
        "period"
    )
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx("total_duration", fractions, _QUANTILE_ACCURACY)
    return (
        compute_case_totals(events, ["start_ts"])
        .select(periods, "total_duration")
        .groupBy("period")
        .agg(F.count("*").alias("n_cases"), estimates.alias("estimates"))
        .select(
            "period", "n_cases", F.posexplode("estimates").alias("index", "estimate")
        )
        .withColumn("percent", F.lit(list(percentiles))[F.col("index")])
        .drop("index")
    )
