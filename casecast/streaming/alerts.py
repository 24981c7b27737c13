"""Alerts for running cases that exceed the SLA or a multiple of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casecast.functions.clock import seconds_between
from casecast.functions.risk import TIER_FACTORS
from casecast.sources.event_log import filter_complete_events
from casecast.sources.store import Table
from casecast.streaming.job import StreamJob


class SlaAlerts(StreamJob):
    """Appends an alert to ``alerts`` in the batch where a case's age first exceeds a threshold.

    Age is measured from the earliest start to the latest end. These two timestamps are the only
    state kept per case, and neither duplicates nor late events can decrease the age.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, sla: float | None) -> None:
        super().__init__(spark, folder)
        self.alerts = Table(spark, f"{self.folder}/alerts")
        self._sla = sla

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        time_bounds = F.min("start_ts").alias("opened"), F.max("end_ts").alias(
            "last_seen"
        )
        return filter_complete_events(stream_df).groupBy("trace_id").agg(*time_bounds)

    def handle(self, batch_df: DataFrame, batch_id: int | None) -> None:
        sla = F.lit(self._sla).cast("double")
        levels = [
            F.struct(
                F.lit(level).alias("alert_level"), (sla * factor).alias("threshold")
            )
            for level, factor in enumerate(TIER_FACTORS, start=1)
        ]
        ages_df = batch_df.select(
            "trace_id", seconds_between("opened", "last_seen").alias("age")
        )
        alerts_df = ages_df.select("*", F.inline(F.array(*levels))).filter(
            F.col("age") > F.col("threshold")
        )
        if self.alerts.exists():
            alerts_df = alerts_df.join(
                self.alerts.read(), ["trace_id", "alert_level"], "left_anti"
            )
        self.alerts.append(alerts_df, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()
