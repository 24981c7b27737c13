"""Detect where running cases deviate from the activity paths of finished cases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casecast.operators.scan import scan_groups
from casecast.operators.skew import lookup_join
from casecast.workspace import materialize

_HASH_COLUMNS = ("path_hash", "path_check")
_PREFIX_KEYS = ["position", *_HASH_COLUMNS]
_TRANSITION_COLUMNS = ["activity", "next_activity"]


def find_path_deviations(finished: DataFrame, running: DataFrame) -> DataFrame:
    """Find each running case's longest common prefix with finished cases, and where it deviates.

    ``support`` counts the finished cases that share the first ``matched_length`` activities.
    ``deviating_activity`` is the running case's next activity, and ``usual_activity`` is the most
    frequent next activity in those finished cases, with ties broken by code point order.
    ``unseen_transitions`` counts the case's transitions that occur in no finished case.
    """
    finished_prefixes = materialize(_build_prefixes(finished), "prefixes")
    next_counts = finished_prefixes.groupBy(*_PREFIX_KEYS, "next_activity").count()
    sort_key = F.when(
        F.col("next_activity").isNotNull(), F.struct(-F.col("count"), "next_activity")
    )
    prefix_stats = next_counts.groupBy(*_PREFIX_KEYS).agg(
        F.sum("count").alias("support"),
        F.min_by("next_activity", sort_key).alias("usual_activity"),
    )
    known_transitions = (
        finished_prefixes.select(*_TRANSITION_COLUMNS)
        .dropna()
        .distinct()
        .withColumn("is_seen", F.lit(True))
    )

    salt_cols = ["trace_id", "position"]
    steps = lookup_join(
        _build_prefixes(running),
        materialize(prefix_stats, "precedents"),
        _PREFIX_KEYS,
        salt_cols,
    )
    steps = lookup_join(
        steps, materialize(known_transitions, "moves"), _TRANSITION_COLUMNS, salt_cols
    )
    is_match = F.col("support").isNotNull() | (F.col("position") == 0)
    deviation = F.struct(
        F.col("position").alias("matched_length"),
        F.coalesce("support", F.lit(0)).alias("support"),
        F.col("next_activity").alias("deviating_activity"),
        "usual_activity",
    )
    is_transition = F.col("activity").isNotNull() & F.col("next_activity").isNotNull()
    cases = steps.groupBy("trace_id").agg(
        F.max("position").alias("n"),
        F.max(F.when(is_match, deviation)).alias("fork"),
        F.count_if(is_transition & F.col("is_seen").isNull()).alias(
            "unseen_transitions"
        ),
    )
    return cases.select("trace_id", "n", "fork.*", "unseen_transitions")


def _build_prefixes(events: DataFrame) -> DataFrame:
    """Return one row per case prefix, including the empty prefix, with its next activity.

    Each prefix is keyed by two running sums of 64-bit hashes of its positions and activities. This
    avoids array columns, so row size does not grow with case length.
    """
    partition_cols = ["trace_id"]
    order_cols = ["event_order"]
    numbered_events = scan_groups(
        events.select(*partition_cols, *order_cols, "activity"),
        partition_cols,
        order_cols,
        following={"next_activity": "activity"},
        running={"position": F.lit(1)},
    )
    hashes = {
        name: F.xxhash64(F.lit(name), "position", "activity").cast("decimal(28)")
        for name in _HASH_COLUMNS
    }
    current_prefix = F.struct(*_PREFIX_KEYS, *_TRANSITION_COLUMNS)
    empty_prefix = F.struct(
        *[F.lit(0).alias(name) for name in _PREFIX_KEYS],
        F.lit(None).alias("activity"),
        F.col("activity").alias("next_activity"),
    )
    prefixes = F.when(
        F.col("position") == 1, F.array(current_prefix, empty_prefix)
    ).otherwise(F.array(current_prefix))
    return scan_groups(
        numbered_events, partition_cols, order_cols, running=hashes
    ).select(*partition_cols, F.inline(prefixes))
