"""Vocabulary fitting, event and case encoding, and training set generation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casecast.functions.draws import sample_cut_point
from casecast.functions.sequences import take_first, drop_first
from casecast.jobs import datasets
from casecast.operators.encoder import Encoder
from casecast.operators.examples import encoded_events
from casecast.operators.prefixes import build_running_prefixes
from casecast.operators.timeline import build_case_paths
from casecast.plans.folder import (
    read_finished_events,
    resolve_output_folder,
    read_running_events,
    conform_to_schema,
)
from casecast.sources.service import read_service_encoder


def fit_encoder(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save the activity and attribute vocabularies, and return the saved entries."""
    path = f"{resolve_output_folder(spark, out_dir)}/encoder"
    Encoder.fit(read_finished_events(spark, data_dir)).save(path)
    return Encoder.load(spark, path).vocabulary


def extend_saved_encoder(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save a new version of the deployed encoder with unseen labels added and old codes kept."""
    path = f"{resolve_output_folder(spark, out_dir)}/encoder"
    deployed_encoder = read_service_encoder(spark, data_dir)
    deployed_encoder.save(path)
    deployed_encoder.extend(read_finished_events(spark, data_dir)).save(path)
    return Encoder.load(spark, path).vocabulary


def encode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each event's activity, next activity and attributes."""
    events_df = read_finished_events(spark, data_dir)
    encoder = Encoder.fit(events_df)
    return encoded_events(events_df, encoder).select(
        "event_order",
        "trace_id",
        "activity_code",
        "next_code",
        "transition",
        *encoder.attributes,
    )


def prepare_encoded_cases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one row per case with its activity codes, step durations, gaps and attribute codes."""
    events_df = read_finished_events(spark, data_dir)
    return datasets.store_encoded_cases(
        events_df, resolve_output_folder(spark, out_dir)
    )


def encode_running_cases(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Encode running cases as fixed-width inputs for the deployed networks."""
    encoder = read_service_encoder(spark, data_dir)
    return conform_to_schema(
        build_running_prefixes(read_running_events(spark, data_dir), encoder, strict),
        "trace_id long, n int, unknown_activities int, is_truncated boolean, "
        "input_1 array<int>, input_2 array<int>",
    )


def sample_cut_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each finished case at a reproducible random point to simulate a running case."""
    traces_df = build_case_paths(read_finished_events(spark, data_dir))
    activities, k = F.col("activities"), F.col("k")
    cuts_df = traces_df.withColumn("k", sample_cut_point(F.col("n"))).withColumns(
        {"prefix": take_first(activities, k), "suffix": drop_first(activities, k)}
    )
    return conform_to_schema(
        cuts_df,
        "trace_id long, n int, k int, prefix array<string>, suffix array<string>",
    )


def split_cases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create a deterministic train/test split that holds out exactly 20% of cases."""
    events_df = read_finished_events(spark, data_dir)
    cases_df = datasets.store_case_splits(
        events_df, resolve_output_folder(spark, out_dir)
    )
    return conform_to_schema(
        cases_df, "trace_id long, n int, split string, row_no long"
    )


def suffix_training_set(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write padded training examples with the remaining activities as the target."""
    columns = (
        "trace_id long, n int, max_length int, k int, split string, "
        "truncated_tokenized array<int>, remaining_tokenized array<int>, features array<int>"
    )
    return _build_training_set(spark, data_dir, out_dir, columns)


def remaining_time_training_set(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write padded training examples with the remaining time in seconds as the target."""
    columns = (
        "trace_id long, n int, k int, split string, truncated_tokenized array<int>, "
        "features array<int>, total_duration long, elapsed long, remaining long"
    )
    return _build_training_set(spark, data_dir, out_dir, columns)


def _build_training_set(
    spark: SparkSession, data_dir: str, out_dir: str | None, columns: str
) -> DataFrame:
    events_df = read_finished_events(spark, data_dir)
    column_names = StructType.fromDDL(columns).names
    examples_df = datasets.store_training_set(
        events_df, column_names, resolve_output_folder(spark, out_dir)
    )
    return conform_to_schema(examples_df, columns)
