"""Read and write event logs as CSV files with one record per line.

Files are read as numbered lines and then parsed with ``from_csv`` against the declared layout.
Spark's CSV reader alone is not enough: line order defines event order and must be preserved, and
rejected lines must be reported with their line number and raw text.
"""

from __future__ import annotations

import csv
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casecast.errors import SchemaError
from casecast.functions.clock import parse_timestamp_with_formats, parse_utc
from casecast.operators.scan import scan_groups
from casecast.operators.skew import lookup_join
from casecast.sources import filesystem
from casecast.sources.event_log import sanitize_attribute_name, parse_rejection_reason
from casecast.sources.tables import DEFAULT_BATCH_BYTES, as_ddl
from casecast.workspace import materialize

# Strings parsed as null, whether or not they are quoted.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

# Maps each standard header name to its output column name and data type.
STANDARD_FIELDS = {
    "index": ("source_index", "bigint"),
    "EVENTID": ("event_id", "string"),
    "traceId": ("trace_id", "string"),
    "activity": ("activity", "string"),
    "start": ("start_ts", "timestamp_ntz"),
    "end": ("end_ts", "timestamp_ntz"),
    "duration": ("duration", "bigint"),
    "VariantId": ("variant_id", "string"),
}
REQUIRED_FIELDS = ("traceId", "activity", "start", "end")

ACCEPTED = "accepted"
REJECTED = "rejected"
IGNORED = "ignored"

# Columns that identify a line and describe its parse result.
LINE_STATUS_COLUMNS = (
    "file_name",
    "line_no",
    "names_columns",
    "status",
    "reason",
    "line_text",
)

# Matches one CSV field, either quoted (with inner quotes doubled) or unquoted.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'

_SPLIT_KEYS = ["file_part", "split_start"]
_INFERRED_TYPES = ("double", "boolean")

_QUOTE_ESCAPE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z"


@dataclass(frozen=True)
class CsvLayout:
    """Schema of a CSV file: its ordered ``header`` names and the ``types`` of non-string columns.

    Header lines are detected by the required field names, or by the ``header_start`` prefix if set.
    Timestamps are ISO 8601 unless ``time_format`` gives a Spark datetime pattern. The ``untyped``
    columns are parsed as strings, and ``with_inferred_types`` infers their types later.
    """

    header: tuple[str, ...]
    types: Mapping[str, str]
    header_start: str | None = None
    time_format: str | None = None
    untyped: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        missing = [name for name in REQUIRED_FIELDS if name not in self.header]
        if missing:
            raise SchemaError(f"the CSV header lacks {', '.join(missing)}")
        if len({name.lower() for name in self.columns}) < len(self.header):
            raise SchemaError("the CSV header names a column twice")

    @property
    def columns(self) -> dict[str, str]:
        """The event column names and their data types, in file order."""
        columns = {}
        for name in self.header:
            column, data_type = STANDARD_FIELDS.get(name) or (
                sanitize_attribute_name(name),
                "string",
            )
            columns[column] = self.types.get(name, data_type)
        return columns

    @classmethod
    def infer(
        cls, spark: SparkSession, path: str, time_format: str | None = None
    ) -> CsvLayout:
        """Infer the layout from the first file's header, leaving non-standard fields untyped."""
        lines = read_lines(spark, path)
        first_line = (
            lines.filter(F.col("split_start") == 0)
            .orderBy(*_SPLIT_KEYS, "line_id")
            .first()
        )
        if first_line is None:
            raise SchemaError(f"there is no CSV header at {path}")
        header = tuple(next(csv.reader([first_line.line_text]), ()))
        extra_columns = tuple(
            sanitize_attribute_name(name)
            for name in header
            if name not in STANDARD_FIELDS
        )
        return cls(
            header,
            {"duration": "double"},
            time_format=time_format,
            untyped=extra_columns,
        )


SERVICE_DESK_LAYOUT = CsvLayout(
    header=(
        *STANDARD_FIELDS,
        *(
            "account_ref",
            "channel",
            "product",
            "urgency",
            "district",
            "is_vip",
            "step_cost",
        ),
    ),
    types={"is_vip": "boolean", "step_cost": "double"},
    header_start="index,",
)


def write_lines(lines: DataFrame, folder: str) -> None:
    """Write rows of ``file_name``, ``line_no`` and ``line_text`` as text files in a new folder.

    Each file becomes a ``file_name=...`` partition of part files in line order, so large files can
    be written in parallel. The readers in this module treat each partition as one logical file.
    """
    sorted_lines = lines.repartitionByRange(
        "file_name", "line_no"
    ).sortWithinPartitions("file_name", "line_no")
    sorted_lines.select("file_name", "line_text").write.partitionBy("file_name").text(
        folder
    )


def add_files(lines: DataFrame, folder: str) -> None:
    """Write the files in ``lines`` that are not yet in ``folder`` and publish them atomically."""
    spark = lines.sparkSession
    if filesystem.exists(spark, folder):
        part_files = spark.read.format("binaryFile").load(
            folder, recursiveFileLookup=True
        )
        existing_files = part_files.select(
            _file_sort_key(F.col("_metadata.file_path"))["name"].alias("file_name")
        )
        lines = lookup_join(
            lines,
            materialize(existing_files.distinct()),
            ["file_name"],
            ["line_no"],
            "left_anti",
        )
        if lines.isEmpty():
            return
    with filesystem.appearing_whole(spark, folder) as staging_path:
        write_lines(lines, staging_path)


def read_lines(
    spark: SparkSession, path: str, line_break: str | None = None
) -> DataFrame:
    """Read lines from a file or folder (recursively), with the metadata ``number_lines`` needs."""
    raw_lines = spark.read.text(path, lineSep=line_break, recursiveFileLookup=True)
    return with_line_ids(_with_file_metadata(raw_lines))


def stream_lines(
    spark: SparkSession, folder: str, batch_bytes: int = DEFAULT_BATCH_BYTES
) -> DataFrame:
    """Stream lines from files arriving under a folder, to be numbered in each micro-batch."""
    reader = spark.readStream.option("maxBytesPerTrigger", batch_bytes)
    # Files may arrive long after they were last modified and must not be skipped as too old.
    reader = reader.option("maxFileAge", "36500d")
    return _with_file_metadata(reader.text(folder, recursiveFileLookup=True))


def with_line_ids(lines: DataFrame) -> DataFrame:
    """Add a ``line_id`` in read order within each file split. Call before any reordering."""
    return lines.withColumn("line_id", F.monotonically_increasing_id())


def number_lines(materialized_lines: DataFrame) -> DataFrame:
    """Add ``file_name``, ``line_no`` and a global ``event_order`` to materialized lines.

    Files are ordered by folder and then by name; ``file_order`` holds that sort key. Each split's
    offset is computed from per-split line counts, which avoids sorting the lines themselves.
    """
    split_counts = materialized_lines.groupBy(*_SPLIT_KEYS).agg(
        F.min("line_id").alias("first_id"), F.count("*").alias("n")
    )
    keyed_splits = split_counts.withColumn(
        "file_order", _file_sort_key(F.col("file_part"))
    )
    cumulative_counts = scan_groups(
        keyed_splits,
        [],
        ["file_order", "split_start"],
        running={"lines_through": F.col("n")},
    )

    lines_before = F.col("lines_through") - F.col("n")
    file_window = Window.partitionBy("file_order.folder", "file_order.name")
    offsets = cumulative_counts.select(
        *_SPLIT_KEYS,
        "file_order",
        F.col("file_order.name").alias("file_name"),
        (lines_before - F.col("first_id") + 1).alias("_offset"),
        F.min(lines_before).over(file_window).alias("_file_offset"),
    )
    event_order = F.col("line_id") + F.col("_offset")
    return (
        materialized_lines.join(materialize(offsets, "splits"), _SPLIT_KEYS)
        .withColumns(
            {"line_no": event_order - F.col("_file_offset"), "event_order": event_order}
        )
        .drop(*_SPLIT_KEYS, "line_id", "_offset", "_file_offset")
    )


def with_column_positions(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Add column positions to lines from files whose header differs from the layout.

    ``column_places`` holds the 1-based position of each declared column, or 0 if it is missing.
    """
    file_key = _file_sort_key(F.col("file_part"))
    first_lines = (
        lines.filter(F.col("split_start") == 0)
        .groupBy("file_part")
        .agg(F.min_by("line_text", "line_id").alias("line_text"))
    )
    header = F.first("line_text").over(
        Window.partitionBy(file_key["folder"], file_key["name"]).orderBy(file_key)
    )
    headers = first_lines.withColumn("line_text", header).withColumn(
        "names", _split_fields(layout)
    )
    positions = F.transform(
        F.lit(list(layout.header)), lambda name: F.array_position("names", name)
    )
    is_header = F.size(F.array_except(F.lit(list(REQUIRED_FIELDS)), "names")) == 0
    mismatched_headers = headers.filter(
        is_header & (F.col("names") != F.lit(list(layout.header)))
    )
    mismatched_headers = materialize(
        mismatched_headers.select("file_part", positions.alias("column_places")),
        "headers",
    )
    return (
        lines
        if mismatched_headers.isEmpty()
        else lookup_join(lines, mismatched_headers, ["file_part"], ["line_id"])
    )


def parse_lines(lines: DataFrame, layout: CsvLayout = SERVICE_DESK_LAYOUT) -> DataFrame:
    """Parse each line into typed columns, adding a ``status`` and, if rejected, a ``reason``.

    Empty lines and headers are ignored anywhere in a file. ``names_columns`` is true if a line has
    every declared column name in its expected position. Only rejected lines retain their raw text.
    """
    text, columns = F.col("line_text"), layout.columns
    # Use a generator (explode) so each line is split once, not again by every field filter.
    split_lines = lines.withColumn("fields", F.explode(F.array(_split_fields(layout))))
    has_positions = "column_places" in lines.columns
    positions = (
        F.col("column_places") if has_positions else F.lit(None).cast("array<long>")
    )
    fields = [
        F.get("fields", F.coalesce(positions[index].cast("int") - 1, F.lit(index)))
        for index in range(len(columns))
    ]

    def matches_header(expected_names: Sequence[str]) -> Column:
        actual_values = F.array(
            *[fields[layout.header.index(name)] for name in expected_names]
        )
        return actual_values.eqNullSafe(F.lit(list(expected_names)))

    typed_columns = {
        name: parse_typed_value(field, data_type, layout.time_format)
        for field, (name, data_type) in zip(fields, columns.items())
    }
    typed_lines = split_lines.withColumns(
        {**typed_columns, "names_columns": matches_header(layout.header)}
    )

    header_prefix = layout.header_start
    is_header = matches_header(REQUIRED_FIELDS)
    if header_prefix:
        is_header = text.startswith(header_prefix) | positions.isNotNull() & is_header
    is_ignored = (text == "") | is_header
    reason = F.when(F.col("fields").isNull(), "malformed").otherwise(
        parse_rejection_reason()
    )
    is_rejected = F.col("reason").isNotNull()
    status = F.when(is_ignored, IGNORED).when(is_rejected, REJECTED).otherwise(ACCEPTED)
    validated_lines = typed_lines.withColumn("reason", F.when(~is_ignored, reason))
    status_columns = {"status": status, "line_text": F.when(is_rejected, text)}
    return validated_lines.withColumns(status_columns).drop("fields", "column_places")


def with_inferred_types(events: DataFrame, layout: CsvLayout) -> DataFrame:
    """Cast each untyped column to double or boolean if all its non-null values parse as that type.

    Expects materialized events. Inference reads only those columns and does not reparse the files.
    """
    if not layout.untyped:
        return events

    def infer_type(text: Column) -> Column:
        type_checks = {
            data_type: F.count(parse_typed_value(text, data_type)) == F.count(text)
            for data_type in _INFERRED_TYPES
        }
        return F.coalesce(
            *[
                F.when(all_valid, data_type)
                for data_type, all_valid in type_checks.items()
            ],
            F.lit("string"),
        )

    inferred_types = events.agg(
        *[infer_type(F.col(name)) for name in layout.untyped]
    ).first()
    return events.withColumns(
        {
            name: parse_typed_value(F.col(name), data_type)
            for name, data_type in zip(layout.untyped, inferred_types)
        }
    )


def select_accepted_events(parsed_lines: DataFrame) -> DataFrame:
    """Return the accepted lines as events, dropping the parse status columns."""
    accepted = parsed_lines.filter(F.col("status") == ACCEPTED)
    return accepted.drop("line_text", "names_columns", "status", "reason")


def select_rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw text and rejection reason."""
    rejected = parsed_lines.filter(F.col("status") == REJECTED)
    return rejected.select("file_name", "line_no", "reason", "line_text")


def build_file_report(parsed_lines: DataFrame) -> DataFrame:
    """Report whether each file starts with a valid header, and count its lines by status."""
    statuses = (IGNORED, REJECTED, ACCEPTED)
    return parsed_lines.groupBy("file_name").agg(
        F.bool_or((F.col("line_no") == 1) & F.col("names_columns")).alias("header_ok"),
        *[F.count_if(F.col("status") == status).alias(status) for status in statuses],
    )


def parse_typed_value(
    text: Column, data_type: str, time_format: str | None = None
) -> Column:
    """Parse a string as ``data_type``, returning null for null markers and invalid values."""
    if data_type == "string":
        return F.when(~text.isin(*NULL_MARKERS), text)
    if data_type == "timestamp_ntz":
        return (
            parse_timestamp_with_formats(text, time_format)
            if time_format
            else parse_utc(text)
        )
    if data_type == "boolean":
        return F.when(F.lower(text) == "true", True).when(
            F.lower(text) == "false", False
        )
    return F.when(
        text.rlike(_INTEGER_PATTERN if data_type == "bigint" else _DECIMAL_PATTERN),
        text.try_cast(data_type),
    )


def _split_fields(layout: CsvLayout) -> Column:
    """Split a line into an array of fields, or null if its field count or quoting is invalid."""
    text = F.col("line_text")
    field_names = [f"field_{index}" for index in range(len(layout.header))]
    is_well_formed = text.rlike(
        rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{{len(field_names) - 1}}}\z"
    )
    record = F.from_csv(
        text, as_ddl(dict.fromkeys(field_names, "string")), _QUOTE_ESCAPE_OPTIONS
    )
    field_arrays = F.transform(
        F.array(record),
        lambda fields: F.array(
            *[F.nvl(fields[name], F.lit("")) for name in field_names]
        ),
    )
    return F.when(is_well_formed, field_arrays[0])


def _with_file_metadata(raw_lines: DataFrame) -> DataFrame:
    return raw_lines.select(
        F.col("_metadata.file_path").alias("file_part"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line_text"),
    )


def _file_sort_key(uri: Column) -> Column:
    """Build a sort key from a URI: the logical file's ``folder`` and ``name``, then ``part``."""

    def unescape(name: Column) -> Column:
        return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))

    pattern = r"\A(.*?)/(file_name=([^/]*)/)?([^/]*)\z"
    folder, partition_dir, partition_value, basename = (
        F.regexp_extract(uri, pattern, group) for group in range(1, 5)
    )
    # Partition values are escaped twice: once by the writer and again in the URI.
    name = unescape(
        F.when(partition_dir == "", basename).otherwise(unescape(partition_value))
    )
    part_key = F.struct(F.length(basename), basename)
    return F.struct(folder.alias("folder"), name.alias("name"), part_key.alias("part"))
