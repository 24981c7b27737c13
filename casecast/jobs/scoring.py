"""Batch scoring of running cases with saved models. No training happens here."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casecast.evaluation.suffix_scores import add_predicted_sequence
from casecast.models.bundle import ModelBundle
from casecast.models.inputs import INPUT_COLUMNS
from casecast.models.recurrent.scoring import with_network_suffix, with_network_time
from casecast.models.recurrent.weights import (
    SUFFIX,
    TIME,
    read_tensors,
    require_agreement,
)
from casecast.operators.encoder import Encoder
from casecast.operators.prefixes import build_running_prefixes
from casecast.sources.service import SERVICE_SHAPE, ServiceShape
from casecast.sources.store import save_table
from casecast.workspace import releases_scratch


@releases_scratch
def score_cases(events: DataFrame, model_path: str, out_dir: str) -> DataFrame:
    """Score each running case with a saved model bundle and overwrite the ``forecasts`` table."""
    forecasts = ModelBundle.load(events.sparkSession, model_path).forecast(events)
    output_df = forecasts.drop(*INPUT_COLUMNS, "predicted_codes", "predicted_steps")
    return save_table(output_df, f"{out_dir}/forecasts")


def score_with_time_network(
    events: DataFrame,
    encoder: Encoder,
    weights: DataFrame,
    out_dir: str,
    shape: ServiceShape = SERVICE_SHAPE,
) -> DataFrame:
    """Predict and save each running case's remaining and total time with a recurrent network."""
    require_agreement(encoder, shape)
    tensors = read_tensors(weights, TIME, shape)
    scored = with_network_time(build_running_prefixes(events, encoder), tensors)
    total_duration = F.col("elapsed") + F.col("predicted_remaining")
    predictions = scored.withColumn("predicted_total_duration", total_duration)
    return save_table(predictions, f"{out_dir}/predictions")


def score_with_suffix_network(
    events: DataFrame,
    encoder: Encoder,
    weights: DataFrame,
    out_dir: str,
    shape: ServiceShape = SERVICE_SHAPE,
) -> DataFrame:
    """Predict and save each running case's remaining activities with a recurrent network."""
    require_agreement(encoder, shape)
    tensors = read_tensors(weights, SUFFIX, shape)
    scored = with_network_suffix(build_running_prefixes(events, encoder), tensors)
    return save_table(add_predicted_sequence(scored, encoder), f"{out_dir}/predictions")
