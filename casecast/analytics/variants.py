"""Process variant analysis. A variant is a distinct end-to-end sequence of activities."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casecast.functions.sequences import collect_ordered_list
from casecast.operators.quantiles import exact_quantile
from casecast.operators.scan import scan_groups
from casecast.operators.sla import compute_median_sla
from casecast.operators.timeline import build_case_paths, build_event_timeline
from casecast.workspace import materialize

# Sketch counters per expected candidate. This limits the count error to a small fraction of the
# frequency threshold, so the candidate set cannot miss a frequent variant.
_COUNTERS_PER_CANDIDATE = 32


def rank_variants(events: DataFrame) -> DataFrame:
    """Rank variants by case count, with cumulative coverage, median duration and SLA breaches."""
    cases = materialize(build_case_paths(events), "cases")
    counts = cases.groupBy("activities").agg(
        F.count("*").alias("n_cases"),
        F.min("trace_id").alias("first_trace_id"),
        F.count_if(F.col("total_duration") > F.lit(compute_median_sla(cases))).alias(
            "n_misses"
        ),
    )
    medians = exact_quantile(cases, ["activities"], "total_duration", "median_total")
    ranked = scan_groups(
        counts.join(medians, "activities"),
        [],
        [-F.col("n_cases"), "first_trace_id"],
        running={"variant_rank": F.lit(1), "covered": F.col("n_cases")},
        totals={"all_cases": F.col("n_cases")},
    )
    return ranked.withColumn("cumulative_share", F.col("covered") / F.col("all_cases"))


def find_frequent_variants(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the variants followed by at least ``min_share`` of all cases.

    A fixed-size top-k sketch of path hashes selects the candidates, and only those are counted.
    """
    n_events, n_cases = events.agg(F.count("*"), F.count_distinct("trace_id")).first()
    min_cases = max(1, math.ceil(Fraction(str(min_share)) * n_cases))
    # Prune paths too long to be frequent: min_cases of them would exceed the total event count.
    eligible_events = build_event_timeline(events).filter(
        F.col("n") <= n_events // min_cases
    )
    paths = eligible_events.groupBy("trace_id").agg(
        collect_ordered_list("activity").alias("activities")
    )
    cases = materialize(
        paths.select("activities", F.xxhash64("activities").alias("fingerprint"))
    )

    n_candidates = math.ceil(2 / min_share)
    n_counters = n_candidates * _COUNTERS_PER_CANDIDATE
    candidates = cases.agg(
        F.expr(f"approx_top_k(fingerprint, {n_candidates}, {n_counters})")
    ).first()[0]
    return (
        cases.filter(
            F.col("fingerprint").isin([candidate.item for candidate in candidates])
        )
        .groupBy("activities")
        .agg(
            F.count("*").alias("estimated_cases"),
            F.lit(n_cases).cast("long").alias("all_cases"),
        )
        .filter(F.col("estimated_cases") >= min_cases)
    )
