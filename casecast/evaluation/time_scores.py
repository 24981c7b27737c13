"""Evaluate logged remaining-time predictions against completed cases."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casecast.evaluation.metrics import mean_absolute_error, time_error
from casecast.evaluation.points import POINT_KEYS
from casecast.functions.sequences import is_finite
from casecast.operators.quantiles import exact_quantile
from casecast.operators.skew import lookup_join
from casecast.operators.sla import compute_median_sla, build_risk_report, with_sla
from casecast.operators.timeline import build_event_timeline
from casecast.workspace import materialize

STATUS_MATCHED = "matched"


@dataclass(frozen=True)
class GroundTruth:
    """Actual ``elapsed`` and ``remaining`` time after every event of every completed case."""

    points: DataFrame

    @classmethod
    def of(cls, events: DataFrame) -> GroundTruth:
        """Compute the actual times once and materialize them as one narrow row per event."""
        points = build_event_timeline(events).select(
            "trace_id",
            F.col("position").alias("prefix_len"),
            "elapsed",
            "total_duration",
        )
        return cls(materialize(points, "truth"))

    def sla(self) -> float | None:
        """Return the median total duration of all cases, including unscored ones."""
        return compute_median_sla(self.points.filter(F.col("prefix_len") == 1))

    def assess(self, scores: DataFrame) -> DataFrame:
        """Join each score to the actual times at its prediction point and add a ``status``."""
        joined = lookup_join(scores, self.points, POINT_KEYS, ["score_id"])
        status = (
            F.when(~is_finite(F.col("predicted_remaining")), "unusable")
            .when(F.col("elapsed").isNull(), "unmatched")
            .otherwise(STATUS_MATCHED)
        )
        remaining = F.col("total_duration") - F.col("elapsed")
        return joined.withColumns({"status": status, "remaining": remaining})

    def match(self, scores: DataFrame) -> DataFrame:
        """Return the finite scores that fall within their case, joined to the actual times."""
        return filter_matched_scores(self.assess(scores))


def filter_matched_scores(assessed: DataFrame) -> DataFrame:
    """Keep the assessed scores whose ``status`` is ``matched``."""
    return assessed.filter(F.col("status") == STATUS_MATCHED)


def get_latest_scores(scores: DataFrame, *keys: str) -> DataFrame:
    """Return the latest score per key by ``scored_at``, breaking ties by ``score_id``."""
    latest = F.max_by(F.struct(*scores.columns), F.struct("scored_at", "score_id"))
    return scores.groupBy(*keys).agg(latest.alias("latest")).select("latest.*")


def compute_error_by_prefix(scores: DataFrame) -> DataFrame:
    """Compute each model's error per prefix length, with the overall error as ``prefix_len`` 0."""
    keys = ["model_version", "prefix_len"]
    errors = scores.groupingSets([keys, keys[:1]], *keys).agg(
        F.count("*").alias("n_scores"),
        mean_absolute_error().alias("mae"),
        F.avg(time_error()).alias("bias"),
    )
    return errors.fillna(0, "prefix_len")


def compute_tier_confusion_matrix(scores: DataFrame, sla: float | None) -> DataFrame:
    """Count each model's scores by actual and predicted risk tier, with its accuracy percentage."""
    counts = (
        build_risk_report(scores, sla)
        .groupBy("model_version", "risk", "risk_predicted")
        .agg(
            F.count("*").alias("n_scores"),
            F.count_if("correct_prediction").alias("n_correct"),
        )
    )
    model_window = Window.partitionBy("model_version")
    accuracy = (
        100
        * F.sum("n_correct").over(model_window)
        / F.sum("n_scores").over(model_window)
    )
    return counts.withColumn("accuracy_percentage", accuracy).drop("n_correct")


def compare_models_pairwise(scores: DataFrame) -> DataFrame:
    """Compare each pair of models on the prediction points that both scored.

    Scores are first deduplicated to the latest per point and model. This bounds the self-join
    fan-out: however often a point was scored, it yields no more rows than the result has.
    """
    latest = get_latest_scores(scores, *POINT_KEYS, "model_version")
    errors = materialize(
        latest.select(*POINT_KEYS, "model_version", F.abs(time_error()).alias("error"))
    )
    left, right = (
        errors.toDF(*POINT_KEYS, f"version_{side}", f"error_{side}") for side in "ab"
    )
    return (
        left.join(right, list(POINT_KEYS))
        .filter(F.col("version_a") < F.col("version_b"))
        .groupBy("version_a", "version_b")
        .agg(
            F.count("*").alias("n_points"),
            F.avg("error_a").alias("mae_a"),
            F.avg("error_b").alias("mae_b"),
            F.count_if(F.col("error_a") < F.col("error_b")).alias("wins_a"),
            F.count_if(F.col("error_b") < F.col("error_a")).alias("wins_b"),
        )
    )


def evaluate_early_warnings(scores: DataFrame, sla: float | None) -> DataFrame:
    """Report each model's SLA breaches predicted in advance, median lead time and false alarms."""
    sla_limit = F.col("sla")
    elapsed = F.col("elapsed")
    is_warning = (elapsed <= sla_limit) & (
        elapsed + F.col("predicted_remaining") > sla_limit
    )
    cases = materialize(
        with_sla(scores, sla)
        .groupBy("model_version", "trace_id")
        .agg(
            F.bool_or(F.col("total_duration") > sla_limit).alias("missed"),
            F.min(F.when(is_warning, elapsed)).alias("warned_at"),
        ),
        "warnings",
    )

    def count_warned(condition: Column) -> Column:
        return F.count_if(condition & F.col("warned_at").isNotNull())

    counts = cases.groupBy("model_version").agg(
        F.count("*").alias("n_cases"),
        F.count_if("missed").alias("n_misses"),
        count_warned(F.col("missed")).alias("n_caught"),
        count_warned(~F.col("missed")).alias("n_false_alarms"),
    )
    lead_times = exact_quantile(
        cases.filter("missed"), ["model_version"], "warned_at", "median"
    ).select("model_version", (F.lit(sla) - F.col("median")).alias("median_lead"))
    return counts.join(lead_times, "model_version", "left")
