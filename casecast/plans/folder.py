"""Shared helpers for the built-in analyses: input readers, output paths and result schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casecast.sources.csv_log import write_lines
from casecast.sources.event_log import (
    LOG_COLUMNS,
    get_attribute_columns,
    filter_complete_events,
)
from casecast.sources.tables import read_table
from casecast.workspace import materialize, new_scratch_path


def read_finished_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the events of finished cases from ``event_log``."""
    return filter_complete_events(read_table(spark, data_dir, "event_log"))


def read_running_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read, deduplicate and materialize the events of running cases from ``live_events``."""
    raw_df = read_raw_live_events(spark, data_dir)
    projected_df = raw_df.select(
        *LOG_COLUMNS, *get_attribute_columns(raw_df), "duration", "received_at"
    )
    return materialize(projected_df.distinct(), "events")


def read_raw_live_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``live_events`` without deduplicating, for computations unaffected by duplicates."""
    return filter_complete_events(read_table(spark, data_dir, "live_events"))


def read_time_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate the logged remaining-time predictions from ``time_scores``."""
    return read_table(spark, data_dir, "time_scores").distinct()


def restore_csv_files(
    spark: SparkSession, data_dir: str, csv_dir: str | None = None
) -> str:
    """Rebuild the CSV files from ``log_file_lines`` and return the directory they are in."""
    csv_dir = csv_dir or new_scratch_path(spark, "csv")
    write_lines(read_table(spark, data_dir, "log_file_lines"), csv_dir)
    return csv_dir


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if provided, otherwise a new scratch directory."""
    return out_dir or new_scratch_path(spark, "output")


def conform_to_schema(df: DataFrame, schema_ddl: str) -> DataFrame:
    """Select only the columns in ``schema_ddl`` and cast them to their declared types."""
    schema = StructType.fromDDL(schema_ddl)
    return df.select(*[F.col(field.name).cast(field.dataType) for field in schema])
