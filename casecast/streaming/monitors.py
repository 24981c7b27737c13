"""Streaming monitors for the deployed encoder and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casecast.evaluation import suffix_scores
from casecast.evaluation.metrics import time_error
from casecast.evaluation.time_scores import (
    STATUS_MATCHED,
    GroundTruth,
    filter_matched_scores,
)
from casecast.functions.sequences import is_finite
from casecast.operators.encoder import ACTIVITY, Encoder
from casecast.sources.event_log import filter_complete_events
from casecast.sources.store import KeyedTable, Table
from casecast.streaming.job import (
    StreamingAggregationJob,
    StreamJob,
    deduplicate_stream,
)
from casecast.workspace import materialize


class UnknownActivityRate(StreamingAggregationJob):
    """Tracks the rate of out-of-vocabulary activities per sliding window over ``start_ts``."""

    keys = ("window_start",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        encoder: Encoder,
        length: str = "6 hours",
        slide: str = "1 hour",
    ) -> None:
        super().__init__(spark, folder)
        self._codes = encoder.entries(ACTIVITY).withColumnRenamed("label", "activity")
        self._window = F.window("start_ts", length, slide)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        encoded_df = filter_complete_events(stream_df).join(
            self._codes, "activity", "left"
        )
        unknown_activity = F.when(F.col("code").isNull(), F.col("activity")).alias(
            "unknown"
        )
        return (
            deduplicate_stream(
                encoded_df.select("event_order", "start_ts", unknown_activity),
                "event_order",
            )
            .groupBy(self._window)
            .agg(
                F.count("*").alias("n_events"),
                F.count("unknown").alias("n_unknown"),
                (F.count("unknown") / F.count("*")).alias("unknown_share"),
                F.sort_array(F.collect_set("unknown")).alias("unknown_activities"),
            )
            .withColumn("window_start", F.col("window.start"))
            .drop("window")
        )


class LatestForecasts(StreamingAggregationJob):
    """Maintains one row per case with its latest time score and latest suffix score."""

    keys = ("trace_id",)

    def __init__(self, spark: SparkSession, folder: str, encoder: Encoder) -> None:
        super().__init__(spark, folder)
        self._encoder = encoder

    @staticmethod
    def merge(time_scores_df: DataFrame, suffix_scores_df: DataFrame) -> DataFrame:
        """Union the valid scores from both models into this job's input stream."""
        time_score = F.struct("scored_at", "score_id", "predicted_remaining")
        suffix_score = F.struct(
            "scored_at", "score_id", suffix_scores.argmax_codes().alias("codes")
        )
        time_scores_df = time_scores_df.filter(is_finite(F.col("predicted_remaining")))
        suffix_scores_df = suffix_scores_df.filter(suffix_scores.has_valid_probs())
        merged_df = time_scores_df.select(
            "trace_id", time_score.alias("time")
        ).unionByName(
            suffix_scores_df.select("trace_id", suffix_score.alias("suffix")),
            allowMissingColumns=True,
        )
        return merged_df.filter(F.col("trace_id").isNotNull())

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # Structs compare by scored_at, then score_id, so an older score never replaces a newer one.
        latest_df = stream_df.groupBy("trace_id").agg(
            F.max("time").alias("time"), F.max("suffix").alias("suffix")
        )
        forecasts_df = latest_df.select(
            "trace_id",
            F.col("time.score_id").alias("time_score_id"),
            "time.predicted_remaining",
            F.col("suffix.score_id").alias("suffix_score_id"),
            F.col("suffix.codes").alias("predicted_codes"),
        )
        return suffix_scores.add_predicted_sequence(forecasts_df, self._encoder)


class ForecastErrors(StreamJob):
    """Tracks each time model's daily error in ``errors``; unusable scores go to ``set_aside``."""

    def __init__(
        self, spark: SparkSession, folder: str, ground_truth: GroundTruth
    ) -> None:
        super().__init__(spark, folder)
        self.errors = KeyedTable(
            spark, f"{self.folder}/errors", ["model_version", "score_date"]
        )
        self.set_aside = Table(spark, f"{self.folder}/set_aside")
        self._truth = ground_truth

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        scores_df = stream_df.withColumn("score_date", F.col("scored_at").cast("date"))
        return deduplicate_stream(scores_df, "score_id")

    def handle(self, batch_df: DataFrame, batch_id: int | None) -> None:
        evaluated_df = materialize(self._truth.assess(batch_df), "scores")
        self.set_aside.append(
            evaluated_df.filter(F.col("status") != STATUS_MATCHED), batch_id
        )

        keys = self.errors.keys
        abs_error = F.abs(time_error())
        daily_df = _merge_metrics(
            filter_matched_scores(evaluated_df)
            .select(*keys, F.lit(1), abs_error, abs_error)
            .toDF(*keys, *_METRIC_AGGREGATES),
            keys,
        )
        if self.errors.exists():
            daily_df = _merge_metrics(
                daily_df.unionByName(
                    self.errors.read().join(daily_df, keys, "left_semi")
                ),
                keys,
            )
        self.errors.upsert(daily_df, batch_id)

    def result(self) -> DataFrame:
        return self.errors.read().withColumn(
            "mae", F.col("total_error") / F.col("n_scores")
        )


_METRIC_AGGREGATES = {"n_scores": F.sum, "total_error": F.sum, "max_error": F.max}


def _merge_metrics(metrics_df: DataFrame, keys: list[str]) -> DataFrame:
    agg_exprs = [
        agg_fn(name).alias(name) for name, agg_fn in _METRIC_AGGREGATES.items()
    ]
    return metrics_df.groupBy(*keys).agg(*agg_exprs)
