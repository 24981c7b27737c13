"""Attribute profiling, vocabulary growth, and drift between live and historical data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casecast.functions.clock import format_year_month
from casecast.functions.labels import to_label, unpivot_labels
from casecast.operators.encoder import ACTIVITY, Encoder
from casecast.operators.timeline import get_first_events
from casecast.sources.event_log import get_attribute_columns
from casecast.workspace import materialize

# 2 ** 14 registers give a standard error below 1%.
_HLL_LG_CONFIG_K = 14


def attribute_profile(events: DataFrame) -> DataFrame:
    """Profile each attribute with exact counts of cardinality, skew, nulls and in-case changes."""
    attributes = get_attribute_columns(events)
    label_counts = (
        unpivot_labels(events, attributes, "trace_id", "event_order")
        .groupBy("field", "label")
        .agg(
            F.count("*").alias("rows"),
            F.min("event_order").alias("first_seen"),
            (F.min("trace_id") == F.max("trace_id")).alias("in_one_case"),
        )
    )
    label_stats = label_counts.groupBy("field").agg(
        F.count("*").alias("n_labels"),
        F.min_by("label", F.struct(-F.col("rows"), "first_seen")).alias("top_label"),
        F.max("rows").alias("top_rows"),
        F.count_if("in_one_case").alias("single_case_labels"),
    )

    case_aggs = [
        F.struct(
            F.lit(name).alias("field"),
            F.count_if(F.col(name).isNull()).alias("null_rows"),
            (F.min(to_label(events, name)) != F.max(to_label(events, name))).alias(
                "changes"
            ),
        )
        for name in attributes
    ]
    cases = events.groupBy("trace_id").agg(F.array(*case_aggs).alias("fields"))
    case_stats = (
        cases.select(F.inline("fields"))
        .groupBy("field")
        .agg(
            F.sum("null_rows").alias("null_rows"),
            F.count_if("changes").alias("changing_cases"),
        )
    )
    return label_stats.join(case_stats, "field").withColumnRenamed("field", "attr_name")


def estimate_vocabulary_growth(events: DataFrame) -> DataFrame:
    """Estimate the monthly and cumulative distinct label counts of each attribute.

    Only fixed-size HyperLogLog sketches are shuffled. The cumulative count is estimated from the
    union of the monthly sketches.
    """
    events_with_period = events.withColumn("period", format_year_month("start_ts"))
    labels = unpivot_labels(events_with_period, get_attribute_columns(events), "period")
    # Hash the labels first: HLL sketches ignore the empty string, which is a valid label here.
    sketch = F.hll_sketch_agg(F.xxhash64("label"), _HLL_LG_CONFIG_K)
    monthly_sketches = labels.groupBy("field", "period").agg(
        F.count("*").alias("n_events"), sketch.alias("sketch")
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("field").orderBy("period")
    )
    return monthly_sketches.select(
        F.col("field").alias("attr_name"),
        "period",
        "n_events",
        F.hll_sketch_estimate("sketch").alias("month_labels"),
        F.hll_sketch_estimate(cumulative_sketch).alias("labels_so_far"),
    )


def find_unknown_labels(events: DataFrame, encoder: Encoder) -> DataFrame:
    """Return out-of-vocabulary labels in live events, with their frequency and first arrival."""
    label_stats = (
        unpivot_labels(
            events, [ACTIVITY, *encoder.attributes], "trace_id", "received_at"
        )
        .groupBy("field", "label")
        .agg(
            F.count("*").alias("n_events"),
            F.count_distinct("trace_id").alias("n_cases"),
            F.try_divide(F.count("*"), F.lit(events.count())).alias("event_share"),
            F.min("received_at").alias("first_received"),
        )
    )
    return label_stats.join(encoder.vocabulary, ["field", "label"], "left_anti")


def compute_label_drift(finished: DataFrame, running: DataFrame) -> DataFrame:
    """Measure each attribute's label distribution drift between finished and running cases.

    ``distance`` is the total variation distance. Each case is counted once, using its first label.
    """
    attributes = get_attribute_columns(finished)
    finished_cases = get_first_events(finished, attributes).withColumn(
        "is_running", F.lit(False)
    )
    running_cases = get_first_events(running, attributes).withColumn(
        "is_running", F.lit(True)
    )
    counts = materialize(
        unpivot_labels(
            finished_cases.unionByName(running_cases), attributes, "is_running"
        )
        .groupBy("field", "label")
        .agg(
            F.count_if(~F.col("is_running")).alias("finished"),
            F.count_if("is_running").alias("running"),
        ),
        "labels",
    )
    first_attribute_counts = counts.filter(F.col("field") == attributes[0])
    n_finished, n_running = first_attribute_counts.agg(
        F.sum("finished"), F.sum("running")
    ).first()

    share_diff = F.abs(
        F.col("finished") / (n_finished or 1) - F.col("running") / (n_running or 1)
    )
    is_new = F.col("finished") == 0
    return counts.groupBy(F.col("field").alias("attr_name")).agg(
        (F.sum(share_diff) / 2).alias("distance"),
        F.max(share_diff).alias("max_shift"),
        F.count_if(is_new).alias("new_labels"),
        F.sum(F.when(is_new, F.col("running")).otherwise(0)).alias("new_label_cases"),
    )
