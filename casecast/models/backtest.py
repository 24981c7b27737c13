"""Backtest the remaining-time model on a temporal train/test split.

A random split lets a model train on cases that ended after its test cases began, which hides
process drift. Here, no training case ends after the cutoff.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casecast.evaluation.metrics import mean_absolute_error, tier_accuracy
from casecast.functions.clock import epoch_seconds, format_year_month
from casecast.models.inputs import TrainingSet
from casecast.models.remaining_time import TimeModel
from casecast.operators.quantiles import exact_quantiles
from casecast.operators.sla import compute_median_sla, build_risk_report


def run_backtest(events: DataFrame, train_share: float = 0.5) -> DataFrame:
    """Train on the ``train_share`` of cases that closed first, and score those that opened later.

    Return one row per opening month with the model's MAE, the MAE of a training-median baseline,
    and the percentage of correct risk tiers against the training set's SLA.
    """
    event_times = epoch_seconds("start_ts"), epoch_seconds("end_ts")
    dataset = TrainingSet.from_events(
        events,
        F.min(F.least("start_ts", "end_ts")).alias("opened_at"),
        F.max(F.greatest(*event_times)).alias("closed"),
        test_share=0,
    )
    cutoff = F.lit(exact_quantiles(dataset.cases, "closed", [train_share])[0])
    train_cases = dataset.cases.filter(F.col("closed") <= cutoff)
    test_cases = dataset.cases.filter(epoch_seconds("opened_at") > cutoff)

    model = TimeModel.fit(train_cases, dataset.encoder)
    return (
        build_risk_report(model.predict(test_cases), compute_median_sla(train_cases))
        .groupBy(format_year_month("opened_at").alias("period"))
        .agg(
            F.count("*").alias("n_cases"),
            mean_absolute_error().alias("mae"),
            F.avg(F.abs(F.col("remaining") - model.scale.median)).alias("baseline_mae"),
            tier_accuracy().alias("accuracy_percentage"),
        )
    )
