"""Streaming jobs that serve prediction requests and monitor request traffic."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casecast.functions.sequences import decode, take_last
from casecast.models.bundle import ModelBundle
from casecast.models.recurrent.scoring import with_network_time
from casecast.models.recurrent.weights import TIME, read_tensors, require_agreement
from casecast.operators.encoder import ACTIVITY, UNKNOWN, Encoder
from casecast.sources.requests import (
    select_invalid_requests,
    is_valid,
    parse_requests,
    explode_instances,
)
from casecast.sources.service import SERVICE_SHAPE, ServiceShape
from casecast.sources.store import Table
from casecast.streaming.job import (
    StreamingAggregationJob,
    StreamJob,
    deduplicate_stream,
)
from casecast.workspace import materialize


class RequestService(StreamJob):
    """Responds once per JSON request in ``responses``; invalid ones also go to ``quarantine``."""

    def __init__(
        self, spark: SparkSession, folder: str, shape: ServiceShape = SERVICE_SHAPE
    ) -> None:
        super().__init__(spark, folder)
        self.responses = Table(spark, f"{self.folder}/responses")
        self.quarantine = Table(spark, f"{self.folder}/quarantine")
        self._shape = shape

    @abstractmethod
    def answer(self, instances_df: DataFrame) -> DataFrame:
        """Add the response columns to a DataFrame with ``input_1`` and ``input_2``."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return parse_requests(deduplicate_stream(stream_df, "request_id"), self._shape)

    def handle(self, batch_df: DataFrame, batch_id: int | None) -> None:
        invalid_df = select_invalid_requests(batch_df)
        self.quarantine.append(invalid_df, batch_id)
        # Repartition to spread bulk requests across tasks; scoring costs far more than the shuffle.
        instances_df = explode_instances(batch_df, "request_id").repartition(
            "request_id", "instance_no"
        )
        scored_df = self.answer(instances_df.withColumn("status", F.lit("ok"))).drop(
            "input_1", "input_2"
        )
        rejected_df = invalid_df.select(
            "request_id",
            F.lit(0).alias("instance_no"),
            F.lit("invalid").alias("status"),
        )
        self.responses.append(
            scored_df.unionByName(rejected_df, allowMissingColumns=True), batch_id
        )

    def result(self) -> DataFrame:
        return self.responses.read()


class RequestScoring(RequestService):
    """Scores requests with an imported remaining-time network, using callers' codes unchanged."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        weights: DataFrame,
        shape: ServiceShape = SERVICE_SHAPE,
    ) -> None:
        super().__init__(spark, folder, shape)
        self._tensors = read_tensors(weights, TIME, shape)

    def answer(self, instances_df: DataFrame) -> DataFrame:
        return with_network_time(instances_df, self._tensors)


class BundleScoring(RequestService):
    """Scores requests encoded with ``caller_encoder`` using a bundle saved by a training job.

    Codes are decoded to labels and re-encoded for the model; a code with no label is treated as
    unseen. The bundle version is pinned on the first run, so restarts use the same model.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model_path: str,
        caller_encoder: Encoder,
        shape: ServiceShape = SERVICE_SHAPE,
    ) -> None:
        super().__init__(spark, folder, shape)
        require_agreement(caller_encoder, shape)
        self.bundle = ModelBundle.pinned(
            spark, model_path, f"{self.folder}/model_in_use"
        )
        self._caller_codes = caller_encoder
        activity_names = caller_encoder.activity_names
        model_code_by_activity = dict(
            self.bundle.encoder.entries(ACTIVITY)
            .filter(F.col("label").isin(activity_names))
            .collect()
        )
        self._own_codes = [model_code_by_activity.get(name) for name in activity_names]

    def answer(self, instances_df: DataFrame) -> DataFrame:
        caller_encoder = self._caller_codes
        model_encoder = self.bundle.encoder
        keys = ["request_id", "instance_no"]
        code_lookup = F.lit(self._own_codes).cast("array<int>")
        activity_codes = F.array_compact(
            F.transform("input_1", lambda code: F.get(code_lookup, code))
        )

        decoded_df = caller_encoder.decode_attributes(
            instances_df, "input_2", "labels", keys
        )
        caller_labels = {
            name: F.col("labels")[i] for i, name in enumerate(caller_encoder.attributes)
        }
        labels = {
            name: caller_labels.get(name, F.lit(None).cast("string"))
            for name in model_encoder.attributes
        }
        attribute_codes = [
            F.when(label.isNull(), UNKNOWN).otherwise(F.col(name))
            for name, label in labels.items()
        ]
        inputs_df = model_encoder.encode_attributes(
            decoded_df.withColumns(labels), keys
        ).select(
            *instances_df.columns,
            decode(F.col("input_1"), caller_encoder.activity_names).alias("activities"),
            F.struct(*keys).alias("trace_id"),
            take_last(activity_codes, model_encoder.max_length).alias("sequence"),
            F.array(*attribute_codes).cast("array<int>").alias("features"),
        )
        predictions_df = self.bundle.predict(materialize(inputs_df, "inputs"))
        return predictions_df.select(
            *instances_df.columns, "activities", "predicted_remaining"
        )


class RequestTraffic(StreamingAggregationJob):
    """Tracks request, instance and error counts per caller in hourly tumbling windows."""

    keys = ("window_start", "caller")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        instances = F.coalesce("instances", F.array())
        unknown_instances = F.filter(
            instances, lambda x: F.array_contains(x.input_2, UNKNOWN)
        )
        caller = F.coalesce("caller", F.lit("unknown")).alias("caller")
        return (
            parse_requests(deduplicate_stream(stream_df, "request_id"))
            .groupBy(F.window("received_at", "1 hour"), caller)
            .agg(
                F.count("*").alias("n_requests"),
                F.count_if(~is_valid()).alias("n_invalid"),
                F.sum(F.size(instances)).alias("n_instances"),
                F.max(F.size(instances)).alias("max_instances"),
                F.sum(F.size(unknown_instances)).alias("n_unknown"),
            )
            .withColumn("window_start", F.col("window.start"))
            .drop("window")
        )
