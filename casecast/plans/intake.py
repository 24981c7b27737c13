"""Event log ingestion, validation and incremental updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casecast.analytics.sla import assign_risk_tiers
from casecast.jobs import intake
from casecast.jobs.maintenance import CaseTable, StoredLog, batch_by_issue_time
from casecast.operators.timeline import build_case_paths
from casecast.plans.folder import (
    restore_csv_files,
    resolve_output_folder,
    conform_to_schema,
)
from casecast.sources.csv_log import (
    LINE_STATUS_COLUMNS,
    SERVICE_DESK_LAYOUT,
    parse_lines,
)
from casecast.sources.event_log import ColumnMapping, filter_complete_events
from casecast.sources.tables import as_ddl, read_table, require_columns, get_table_path
from casecast.workspace import materialize

_NUM_UPDATE_BATCHES = 2

_USER_DAY_MAPPING = ColumnMapping(
    case=("user_id", "case_date"),
    order=("event_id", "ts", "event_type"),
    activity="event_type",
    start="ts",
    end=None,
)


def ingest_csv_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest raw CSV logs into a typed event table, preserving file order within each case."""
    events_df = intake.ingest_csv(
        spark,
        restore_csv_files(spark, data_dir),
        resolve_output_folder(spark, out_dir),
        SERVICE_DESK_LAYOUT,
    )
    return conform_to_schema(
        events_df,
        f"file_name string, position int, {as_ddl(SERVICE_DESK_LAYOUT.columns)}",
    )


def quarantine_csv_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid CSV lines with a rejection reason, so they can be fixed upstream."""
    parsed_df = parse_lines(
        read_table(spark, data_dir, "log_file_lines"), SERVICE_DESK_LAYOUT
    )
    line_status_df = materialize(parsed_df.select(*LINE_STATUS_COLUMNS), "parsed")
    return intake.quarantine_invalid_lines(
        line_status_df, resolve_output_folder(spark, out_dir)
    )


def validate_event_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count invalid and suspicious rows in the event log before it is used for training."""
    log_df = read_table(spark, data_dir, "event_log", verify=True)
    return intake.validate_log(log_df, resolve_output_folder(spark, out_dir))


def merge_log_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge corrections, late-arriving events and deletions into the stored log."""
    stored_log = StoredLog(spark, f"{resolve_output_folder(spark, out_dir)}/log")
    stored_log.initialize(read_table(spark, data_dir, "event_log"))
    for batch_df in batch_by_issue_time(
        read_table(spark, data_dir, "log_updates"), _NUM_UPDATE_BATCHES
    ):
        stored_log.apply(batch_df)
    return stored_log.read()


def refresh_case_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recompute only the cases affected by log updates, and return before and after values."""
    case_table = CaseTable(spark, resolve_output_folder(spark, out_dir))
    case_table.initialize(read_table(spark, data_dir, "event_log"))
    case_table.refresh(read_table(spark, data_dir, "log_updates"))
    return conform_to_schema(
        case_table.net_changes(),
        "trace_id long, change_kind string, activities_before array<string>, total_before long, "
        "activities_after array<string>, total_after long",
    )


def map_point_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group single-timestamp ``events`` into one case per user and day, and assign risk tiers."""
    raw_df = spark.read.parquet(get_table_path(data_dir, "events"))
    require_columns(raw_df, [_USER_DAY_MAPPING.start], "events")
    log_df = _USER_DAY_MAPPING.apply(
        raw_df.withColumn("case_date", raw_df[_USER_DAY_MAPPING.start].cast("date"))
    )
    traces_df = build_case_paths(filter_complete_events(log_df))
    cases_df = assign_risk_tiers(
        traces_df.select("trace_id.*", "activities", "total_duration")
    )
    return cases_df.drop("risk_closed")
