"""Event log schema, row validation and column mapping for source tables.

An event log has one row per executed activity: ``trace_id`` identifies the case, ``event_order`` is
the row's unique position in the log, and ``activity`` ran from ``start_ts`` to ``end_ts``. Events
within a case are always ordered by ``event_order``, never by timestamp. Other string and boolean
columns are case attributes.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, TimestampType

from casecast.functions.clock import (
    to_utc_timestamp_ntz,
    parse_timestamp_with_formats,
    parse_utc,
)
from casecast.sources.tables import require_columns

LOG_COLUMNS = ("trace_id", "event_order", "activity", "start_ts", "end_ts")

# Identifier and timing columns, which are never treated as case attributes.
_NON_ATTRIBUTE_COLUMNS = {
    *LOG_COLUMNS,
    *(
        "source_index",
        "event_id",
        "variant_id",
        "duration",
        "file_name",
        "file_part",
        "line_no",
    ),
}

# Names reserved for the derived columns that jobs add alongside the attributes.
_RESERVED_COLUMNS = set("""
    activities activity_code activity_duration at closed code count elapsed features field fields
    group k kind known known_so_far label last_activity line_id line_text n next_activity next_code
    next_start opened opened_at owner page period position prefix previous_activity previous_end
    previous_start reason remaining risk sequence sla split status suffix total_duration transition
    transition_duration wait
    """.split())


def get_attribute_columns(events: DataFrame) -> list[str]:
    """Return the names of the string and boolean case attribute columns, in schema order."""
    return [
        field.name
        for field in events.schema
        if isinstance(field.dataType, (StringType, BooleanType))
        and field.name not in _NON_ATTRIBUTE_COLUMNS
    ]


def sanitize_attribute_name(source_name: str) -> str:
    """Convert a source attribute name to a safe column name, prefixing reserved names."""
    name = re.sub(r"\W", "_", source_name) or "unnamed"
    return (
        f"case_{name}"
        if name.lower() in _RESERVED_COLUMNS | _NON_ATTRIBUTE_COLUMNS
        else name
    )


def rejection_reason() -> Column:
    """Return the rejection reason for a row, or null if it is a valid event."""
    return (
        F.when(F.col("trace_id").isNull(), "no_trace_id")
        .when(F.col("activity").isNull(), "no_activity")
        .when(F.col("start_ts").isNull() | F.col("end_ts").isNull(), "no_time")
    )


def parse_rejection_reason() -> Column:
    """Return a parsed row's rejection reason, specifying which timestamp is invalid, or null."""
    return (
        F.when(F.col("trace_id").isNull(), "no_trace_id")
        .when(F.col("activity").isNull(), "no_activity")
        .when(F.col("start_ts").isNull(), "bad_start")
        .when(F.col("end_ts").isNull(), "bad_end")
    )


def is_complete() -> Column:
    """Check for a non-null case ID, activity and timestamps. Allows Parquet predicate pushdown."""
    has_case_id, has_activity, has_start, has_end = (
        F.col(name).isNotNull()
        for name in ("trace_id", "activity", "start_ts", "end_ts")
    )
    return has_case_id & has_activity & has_start & has_end


def filter_complete_events(events: DataFrame) -> DataFrame:
    """Check that the required columns exist and filter out incomplete events."""
    require_columns(events, LOG_COLUMNS, "the event log")
    return events.filter(is_complete())


@dataclass(frozen=True)
class ColumnMapping:
    """Mapping from a source table's columns to the event log schema.

    Multiple ``case`` or ``order`` columns are combined into a struct. If ``end`` is None, the start
    time is used. ``duration`` names the column of booked step durations. Time columns may be
    timestamps, dates or strings. Strings must be ISO 8601 with seconds unless ``time_formats``
    lists Spark datetime patterns to try in order.
    """

    case: Sequence[str] = ("traceId",)
    order: Sequence[str] = ("index",)
    activity: str = "activity"
    start: str = "start"
    end: str | None = "end"
    duration: str | None = None
    attributes: Sequence[str] = ()
    time_formats: Sequence[str] = ()

    def apply(self, table: DataFrame, keep_texts: bool = False) -> DataFrame:
        """The table as an event log. A case key with a null part, or an unreadable time, is null.

        ``keep_texts`` adds the struct ``time_texts`` with both times as they were written.
        """
        mapped_columns = [
            *self.case,
            *self.order,
            self.activity,
            self.start,
            self.end,
            self.duration,
        ]
        require_columns(
            table, [*filter(None, mapped_columns), *self.attributes], "the mapped table"
        )

        has_key = F.lit(True)
        for name in self.case:
            has_key &= _quoted_column(name).isNotNull()
        duration_columns = (
            [_quoted_column(self.duration).cast("long").alias("duration")]
            if self.duration
            else []
        )
        end_column = self.end or self.start
        raw_timestamps = F.struct(
            _quoted_column(self.start), _quoted_column(end_column)
        ).cast("struct<start: string, end: string>")
        return table.select(
            F.when(has_key, _combine_columns(self.case)).alias("trace_id"),
            _combine_columns(self.order).alias("event_order"),
            _quoted_column(self.activity).cast("string").alias("activity"),
            _to_utc_timestamp(table, self.start, self.time_formats).alias("start_ts"),
            _to_utc_timestamp(table, end_column, self.time_formats).alias("end_ts"),
            *duration_columns,
            *[_cast_attribute(table, name) for name in self.attributes],
            *([raw_timestamps.alias("time_texts")] if keep_texts else []),
        )


def _quoted_column(name: str) -> Column:
    return F.col(f"`{name}`")


def _combine_columns(names: Sequence[str]) -> Column:
    return (
        _quoted_column(names[0])
        if len(names) == 1
        else F.struct(*map(_quoted_column, names))
    )


def _to_utc_timestamp(table: DataFrame, name: str, formats: Sequence[str]) -> Column:
    data_type = table.schema[name].dataType
    if isinstance(data_type, StringType):
        return (
            parse_timestamp_with_formats(_quoted_column(name), *formats)
            if formats
            else parse_utc(_quoted_column(name))
        )
    if isinstance(data_type, TimestampType):
        return to_utc_timestamp_ntz(_quoted_column(name))
    return _quoted_column(name).cast("timestamp_ntz")


def _cast_attribute(table: DataFrame, name: str) -> Column:
    is_boolean = isinstance(table.schema[name].dataType, BooleanType)
    return (
        _quoted_column(name)
        .cast("boolean" if is_boolean else "string")
        .alias(sanitize_attribute_name(name))
    )
