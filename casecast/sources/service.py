"""Tensor shapes and saved encoder of the deployed prediction service."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from casecast.operators.encoder import Encoder
from casecast.sources.tables import read_table


@dataclass(frozen=True)
class ServiceShape:
    """Sequence length, number of classes per position, and attribute names in input order."""

    width: int
    n_classes: int
    attributes: tuple[str, ...]


SERVICE_SHAPE = ServiceShape(
    width=12,
    n_classes=30,
    attributes=("account_ref", "channel", "product", "urgency", "district", "is_vip"),
)


def read_service_encoder(
    spark: SparkSession, data_dir: str, shape: ServiceShape = SERVICE_SHAPE
) -> Encoder:
    """Load the encoder from the ``saved_activities`` and ``saved_attributes`` tables."""
    activities_df = read_table(spark, data_dir, "saved_activities")
    labels_df = read_table(spark, data_dir, "saved_attributes")
    return Encoder.from_tables(activities_df, labels_df, shape.attributes, shape.width)


def read_service_activities(
    spark: SparkSession, data_dir: str, shape: ServiceShape = SERVICE_SHAPE
) -> Encoder:
    """Load the service encoder without attributes, for jobs that only need activity codes."""
    activities_df = read_table(spark, data_dir, "saved_activities")
    return Encoder.from_tables(activities_df, None, (), shape.width)
