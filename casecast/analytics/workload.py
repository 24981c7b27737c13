"""Forecast the remaining workload of running cases for staff planning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casecast.functions.labels import to_label
from casecast.models.recurrent.scoring import with_network_steps
from casecast.models.recurrent.weights import SUFFIX, read_tensors, require_agreement
from casecast.operators.encoder import ACTIVITY, Encoder
from casecast.operators.prefixes import build_running_prefixes
from casecast.operators.timeline import clock_step, get_first_events
from casecast.sources.service import SERVICE_SHAPE, ServiceShape


def forecast_workload(
    finished: DataFrame,
    running: DataFrame,
    encoder: Encoder,
    weights: DataFrame,
    group_col: str,
    shape: ServiceShape = SERVICE_SHAPE,
) -> DataFrame:
    """Forecast the remaining steps and seconds per ``group_col`` label and known activity.

    ``expected_steps`` sums the suffix network's probabilities over all cases and positions, and
    ``predicted_steps`` counts its argmax predictions. ``mean_step`` is the activity's mean working
    time in finished cases. Both ``mean_step`` and ``expected_seconds`` are null for activities
    that occur in no finished case.
    """
    require_agreement(encoder, shape)
    scored = with_network_steps(
        build_running_prefixes(running, encoder), read_tensors(weights, SUFFIX, shape)
    )
    case_groups = get_first_events(running, [group_col]).withColumn(
        group_col, to_label(running, group_col)
    )
    per_code = scored.join(case_groups, "trace_id").select(
        group_col,
        "predicted_steps",
        F.posexplode("expected_steps").alias("code", "expected"),
    )
    totals = per_code.groupBy(group_col, "code").agg(
        F.count("*").alias("n_cases"),
        F.sum("expected").alias("expected_steps"),
        F.sum(F.col("predicted_steps")[F.col("code")]).alias("predicted_steps"),
    )
    mean_durations = finished.groupBy("activity").agg(
        F.avg(clock_step()).alias("mean_step")
    )
    activity_totals = totals.join(
        encoder.entries(ACTIVITY).toDF("activity", "code"), "code"
    ).drop("code")
    expected_seconds = F.col("expected_steps") * F.col("mean_step")
    return activity_totals.join(mean_durations, "activity", "left").withColumn(
        "expected_seconds", expected_seconds
    )
