"""Ingest raw event logs, writing valid rows and quarantining invalid ones."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casecast.analytics.quality import run_quality_checks, find_incomplete_rows
from casecast.errors import DataQualityError, SchemaError
from casecast.jobs.reports import report
from casecast.operators.scan import with_row_number
from casecast.sources import csv_log
from casecast.sources.csv_exports import read_exports
from casecast.sources.csv_log import CsvLayout
from casecast.sources.event_log import (
    ColumnMapping,
    filter_complete_events,
    parse_rejection_reason,
)
from casecast.sources.store import save_table
from casecast.workspace import materialize, releases_scratch

logger = logging.getLogger(__name__)


def quarantine_invalid_lines(
    parsed: DataFrame, out_dir: str, strict: bool = False
) -> DataFrame:
    """Write and return the ``quarantine`` table for parsed, numbered CSV lines.

    The ``files`` report records each file's header check and line counts. With ``strict``, an
    invalid header or a rejected line raises an error after both outputs have been written.
    """
    quarantine = save_table(
        csv_log.select_rejected_lines(parsed), f"{out_dir}/quarantine"
    )
    file_report = report(csv_log.build_file_report(parsed), out_dir, "files")

    if invalid_file := file_report.filter(~F.col("header_ok")).first():
        message = f"{invalid_file.file_name} does not start with a header of the declared columns"
        if strict:
            raise SchemaError(message)
        logger.warning(message)
    if strict and (line := quarantine.first()):
        raise DataQualityError(f"{line.file_name}, line {line.line_no}: {line.reason}")
    return quarantine


def read_csv_events(
    spark: SparkSession,
    csv_path: str,
    out_dir: str,
    layout: CsvLayout | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read events from CSV files in file order, inferring the ``layout`` if none is given."""
    layout = layout or CsvLayout.infer(spark, csv_path)
    lines = csv_log.with_column_positions(csv_log.read_lines(spark, csv_path), layout)
    materialized = materialize(csv_log.parse_lines(lines, layout), "parsed")
    parsed = csv_log.number_lines(materialized)
    quarantine_invalid_lines(parsed, out_dir, strict)
    return csv_log.with_inferred_types(
        csv_log.select_accepted_events(parsed).drop("file_order"), layout
    )


@releases_scratch
def ingest_csv(
    spark: SparkSession,
    csv_path: str,
    out_dir: str,
    layout: CsvLayout | None = None,
    strict: bool = False,
) -> DataFrame:
    """Ingest CSV files into the typed ``events`` table, adding each event's case ``position``."""
    events = read_csv_events(spark, csv_path, out_dir, layout, strict)
    numbered = with_row_number(events, ["trace_id"], ["event_order"], "position")
    return save_table(numbered, f"{out_dir}/events")


@releases_scratch
def ingest_exports(
    spark: SparkSession, folder: str, columns: Mapping[str, str], out_dir: str
) -> DataFrame:
    """Ingest multi-line CSV exports into ``events``, writing rejected records to ``quarantine``."""
    records = materialize(read_exports(spark, folder, columns), "parsed")
    rejected = records.filter(F.col("reason").isNotNull())
    save_table(
        rejected.select("file_name", "line_no", "reason", "record_text"),
        f"{out_dir}/quarantine",
    )
    events = records.filter(F.col("reason").isNull()).drop("reason", "record_text")
    numbered = with_row_number(events, ["trace_id"], ["record_order"], "position")
    return save_table(numbered, f"{out_dir}/events")


@releases_scratch
def ingest_table(
    table: DataFrame, mapping: ColumnMapping, out_dir: str, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split a source table into ``events`` and ``quarantine``, then write and return both.

    Rejected rows keep their ``time_texts`` and carry the rejection reason in ``status``. The
    ``rows`` report counts rows per status. With ``strict``, an unparseable timestamp raises an
    error and no events are written.
    """
    mapped = materialize(mapping.apply(table, keep_texts=True), "mapped")
    mapped = mapped.withColumn(
        "status", F.coalesce(parse_rejection_reason(), F.lit("ok"))
    )
    quarantine = save_table(
        mapped.filter(F.col("status") != "ok"), f"{out_dir}/quarantine"
    )
    report(mapped.groupBy("status").agg(F.count("*").alias("n_rows")), out_dir, "rows")
    if strict and (
        row := quarantine.filter("start_ts IS NULL OR end_ts IS NULL").first()
    ):
        raise DataQualityError(
            f"row {row.event_order} has an unreadable time: {row.time_texts}"
        )
    events = filter_complete_events(mapped).drop("status", "time_texts")
    return save_table(events, f"{out_dir}/events"), quarantine


def validate_log(log: DataFrame, out_dir: str, strict: bool = False) -> DataFrame:
    """Split a log into ``clean_log`` and ``quarantine``, and return the data quality report.

    With ``strict``, any rejected row raises an error and no clean log is written.
    """
    events = filter_complete_events(log)
    quarantine = save_table(find_incomplete_rows(log), f"{out_dir}/quarantine")
    if strict and (n_rejected := quarantine.count()):
        raise DataQualityError(
            f"{n_rejected} rows were rejected; see {out_dir}/quarantine"
        )
    save_table(events, f"{out_dir}/clean_log")
    return report(run_quality_checks(log), out_dir, "checks")
