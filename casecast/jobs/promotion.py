"""Retrain the time model and promote it only if it outperforms the incumbent on recent cases."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casecast.functions.draws import sample_cut_point
from casecast.models.bundle import ModelBundle
from casecast.models.inputs import TrainingSet
from casecast.models.recurrent.scoring import with_network_time
from casecast.models.recurrent.weights import (
    TIME,
    read_tensors,
    require_agreement,
    tensor_table,
)
from casecast.models.remaining_time import TimeModel
from casecast.operators.encoder import Encoder
from casecast.operators.examples import (
    cut_time_aggregates,
    require_consistent_durations,
)
from casecast.operators.prefixes import build_running_prefixes
from casecast.operators.sampling import DEFAULT_TEST_SHARE
from casecast.operators.scan import with_row_number
from casecast.operators.skew import lookup_join
from casecast.operators.sla import compute_median_sla
from casecast.operators.timeline import build_event_timeline, summarize_cases
from casecast.sources.records import get_or_create_record, read_record, write_record
from casecast.sources.store import VersionedFolder, load_table, save_table
from casecast.workspace import materialize, releases_scratch

NETWORK, TREES = "network", "trees"


class TimeModelRegistry:
    """Registry of a service's time models and their deployment history.

    A model is referenced by its ``kind`` and ``version``. It is fully written before a record
    points to it, and nothing is overwritten, so a failure always leaves a complete model deployed
    and every version loadable.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.history = VersionedFolder(spark, f"{self.folder}/in_service")

    def start_with(self, encoder: Encoder, weights: DataFrame) -> None:
        """Deploy an imported network as the initial model, unless a deployment already exists."""
        if not self.history.exists():
            require_agreement(encoder)
            tensors = tensor_table(self.spark, TIME, read_tensors(weights, TIME))
            save_table(tensors, f"{self.folder}/{NETWORK}/weights")
            version = encoder.save(f"{self.folder}/{NETWORK}/encoder")
            self.switch_to({"kind": NETWORK, "version": version})

    def add(self, bundle: ModelBundle) -> dict:
        """Register a trained bundle without deploying it, and return its model reference."""
        return {"kind": TREES, "version": bundle.save(f"{self.folder}/{TREES}")}

    def switch_to(self, model_ref: dict) -> None:
        """Deploy a registered model."""
        write_record(self.spark, model_ref, self.history.begin().path)

    def in_service(self) -> dict:
        """Return the reference of the currently deployed model."""
        return read_record(self.spark, self.history.latest().path)

    def predict(self, model_ref: dict, events: DataFrame) -> DataFrame:
        """Load a model and return ``trace_id`` and ``predicted_remaining`` per running case."""
        path = f"{self.folder}/{model_ref['kind']}"
        if model_ref["kind"] == TREES:
            forecasts = ModelBundle.load(
                self.spark, path, model_ref["version"]
            ).forecast(events)
        else:
            encoder = Encoder.load(self.spark, f"{path}/encoder", model_ref["version"])
            tensors = read_tensors(load_table(self.spark, f"{path}/weights"), TIME)
            forecasts = with_network_time(
                build_running_prefixes(events, encoder), tensors
            )
        return forecasts.select("trace_id", "predicted_remaining")


@releases_scratch
def retrain_and_promote(
    events: DataFrame,
    service: TimeModelRegistry,
    test_share: float = DEFAULT_TEST_SHARE,
) -> DataFrame:
    """Train a candidate, holding out the latest cases, and promote it if its holdout MAE is lower.

    Returns one row per test case, cut at a random point, with both models' predictions, whether
    the candidate was ``promoted``, and the prediction of the model deployed afterwards. Each step
    is checkpointed under a hash of the events, so a rerun on the same log skips completed steps
    and adds no model version.
    """
    spark = events.sparkSession
    events = materialize(events, "events")
    n_rows, digest = events.agg(
        F.count("*"), F.bit_xor(F.xxhash64(*events.columns))
    ).first()
    trial_dir = f"{service.folder}/trials/{n_rows}-{(digest or 0) % 2**64:016x}"
    test_cases, train_events, test_prefixes = _split_temporal_holdout(
        events, test_share
    )

    def add_predictions(df: DataFrame, model_ref: dict, role: str) -> DataFrame:
        return df.join(
            service.predict(model_ref, test_prefixes).toDF(
                "trace_id", f"{role}_remaining"
            ),
            "trace_id",
        )

    def train_candidate() -> dict:
        data = TrainingSet.from_events(train_events, test_share=0)
        model = TimeModel.fit(data.train, data.encoder)
        return service.add(
            ModelBundle(
                data.encoder, time_model=model, sla=compute_median_sla(data.cases)
            )
        )

    def evaluate_candidate() -> dict:
        model_refs = {
            "incumbent": service.in_service(),
            "candidate": get_or_create_record(
                spark, f"{trial_dir}/candidate", train_candidate
            ),
        }
        predictions = test_cases
        for role, model_ref in model_refs.items():
            predictions = add_predictions(predictions, model_ref, role)
        mae_exprs = [
            F.avg(F.abs(F.col(f"{role}_remaining") - F.col("remaining"))).alias(
                f"{role}_mae"
            )
            for role in model_refs
        ]
        metrics = (
            save_table(predictions, f"{trial_dir}/predictions").agg(*mae_exprs).first()
        )
        return (
            model_refs
            | metrics.asDict()
            | {"promoted": metrics.candidate_mae < metrics.incumbent_mae}
        )

    decision = get_or_create_record(spark, f"{trial_dir}/decision", evaluate_candidate)
    if decision["promoted"] and service.in_service() == decision["incumbent"]:
        service.switch_to(decision["candidate"])
    predictions = load_table(spark, f"{trial_dir}/predictions").withColumn(
        "promoted", F.lit(decision["promoted"])
    )
    return save_table(
        add_predictions(predictions, service.in_service(), "served"),
        f"{service.folder}/comparison",
    )


def _split_temporal_holdout(
    events: DataFrame, test_share: float
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Hold out the most recently closed cases, each cut at a random point.

    Returns the test cases, the training events and the test cases' prefix events.
    """
    timeline = materialize(
        build_event_timeline(events).withColumn("k", sample_cut_point(F.col("n"))),
        "timeline",
    )
    cases = require_consistent_durations(
        summarize_cases(
            timeline, *cut_time_aggregates(), F.max("end_ts").alias("closed")
        )
    )
    cases = materialize(cases, "cases")
    n_cases = cases.count()
    is_test = F.col("rank") > n_cases - math.ceil(Fraction(str(test_share)) * n_cases)
    test_cases = with_row_number(cases, [], ["closed", "trace_id"], "rank").filter(
        is_test
    )
    test_cases = materialize(
        test_cases.select("trace_id", "n", "total_duration", "k", "remaining"), "tests"
    )

    def join_test_ids(df: DataFrame, how: str) -> DataFrame:
        return lookup_join(
            df, test_cases.select("trace_id"), ["trace_id"], ["event_order"], how
        )

    prefixes = timeline.filter(F.col("position") <= F.col("k")).select(*events.columns)
    return (
        test_cases,
        join_test_ids(events, "left_anti"),
        join_test_ids(prefixes, "left_semi"),
    )
