"""SLA computation and risk tier assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casecast.functions.risk import risk_tier
from casecast.operators.quantiles import exact_median


def compute_median_sla(cases_df: DataFrame) -> float | None:
    """Compute the SLA as the exact median ``total_duration`` of finished cases."""
    return exact_median(cases_df, "total_duration")


def with_sla(df: DataFrame, sla: float | None) -> DataFrame:
    """Add a constant ``sla`` column."""
    return df.withColumn("sla", F.lit(sla).cast("double"))


def with_actual_risk(cases_df: DataFrame) -> DataFrame:
    """Add ``risk``, the risk tier of ``total_duration`` relative to the row's ``sla``."""
    return cases_df.withColumn("risk", risk_tier(F.col("total_duration"), F.col("sla")))


def with_predicted_risk(forecasts_df: DataFrame, sla: float | None) -> DataFrame:
    """Add the SLA, the unclamped sum of ``elapsed`` and ``predicted_remaining``, and its tier."""
    predicted_total = F.col("elapsed") + F.col("predicted_remaining")
    return with_sla(forecasts_df, sla).withColumns(
        {
            "predicted_total_duration": predicted_total,
            "risk_predicted": risk_tier(predicted_total, F.col("sla")),
        }
    )


def build_risk_report(forecasts_df: DataFrame, sla: float | None) -> DataFrame:
    """Add predicted and actual risk tiers to forecasts of finished cases, and flag matches."""
    tiers_df = with_actual_risk(with_predicted_risk(forecasts_df, sla))
    return tiers_df.withColumn(
        "correct_prediction", F.col("risk") == F.col("risk_predicted")
    )
