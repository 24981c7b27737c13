"""Data profiling for event logs and their attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casecast.analytics import attributes
from casecast.analytics.quality import summarize_log
from casecast.plans.folder import (
    read_finished_events,
    read_raw_live_events,
    read_running_events,
    conform_to_schema,
)
from casecast.sources.service import read_service_encoder
from casecast.sources.tables import read_table


def profile_log_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the class count, maximum case length and padding ratio, to size a training run."""
    return summarize_log(read_table(spark, data_dir, "event_log"))


def profile_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each attribute for ID-like cardinality, skew, nulls and changes within a case."""
    return conform_to_schema(
        attributes.attribute_profile(read_finished_events(spark, data_dir)),
        "attr_name string, n_labels long, null_rows long, top_label string, top_rows long, "
        "single_case_labels long, changing_cases long",
    )


def approx_attribute_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each attribute's cardinality by month; unbounded growth suggests an identifier."""
    return attributes.estimate_vocabulary_growth(read_finished_events(spark, data_dir))


def unknown_label_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List live labels missing from the deployed encoder, to show when it needs refitting."""
    encoder = read_service_encoder(spark, data_dir)
    return attributes.find_unknown_labels(read_running_events(spark, data_dir), encoder)


def attribute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each attribute's distribution drift between training and running cases."""
    return attributes.compute_label_drift(
        read_finished_events(spark, data_dir), read_raw_live_events(spark, data_dir)
    )
