"""Time arithmetic on UTC ``timestamp_ntz`` values, independent of the session time zone."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dates, and timestamps with minute, second or nanosecond precision and an optional offset.
ISO_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd['T'][ ]HH:mm[:ss][.SSSSSSSSS][XXX]")

_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_LOCAL_TIME_PATTERN = (
    r"(?!0000)\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
)
_ZONE_OFFSET_PATTERN = r"Z|[+-](?:[01]\d|2[0-3]):[0-5]\d"
_TIMESTAMP_PATTERN = rf"\A({_LOCAL_TIME_PATTERN})(?:{_ZONE_OFFSET_PATTERN})?\z"


def seconds_between(start: str, end: str) -> Column:
    """Return the signed whole seconds from ``start`` to ``end``, truncated toward zero."""
    return (F.col(end) - F.col(start)).cast("long")


def epoch_seconds(timestamp: str) -> Column:
    """Convert a timestamp to whole seconds since the Unix epoch."""
    return (F.col(timestamp) - F.expr(_EPOCH_SQL)).cast("long")


def format_year_month(timestamp: str) -> Column:
    """Format a timestamp as ``YYYY-MM``."""
    return F.date_format(F.col(timestamp).cast("date"), "yyyy-MM")


def parse_utc(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with seconds to UTC, returning null if it is invalid.

    A space may replace the ``T``. Up to six fractional digits and a ``Z``, ``+hh:mm`` or
    ``-hh:mm`` offset are optional.
    """
    local_ts = F.regexp_extract(text, _TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")
    sign = F.substring(text, -6, 1)
    hours, minutes = (F.substring(text, start, 2).try_cast("int") for start in (-5, -2))
    offset = hours * 60 + minutes
    signed_offset = F.when(sign == "+", offset).when(sign == "-", -offset).otherwise(0)
    return local_ts - F.make_dt_interval(mins=signed_offset)


def parse_timestamp_with_formats(text: Column, *patterns: str) -> Column:
    """Parse a timestamp with the first matching Spark datetime pattern, or return null.

    Timestamps without a zone are treated as UTC, missing fields default to zero, and precision
    is truncated to microseconds.
    """

    def parse_with_pattern(pattern: str) -> Column:
        options = {"timestampFormat": pattern, "timeZone": "UTC", "sep": "\t"}
        instant = F.from_csv(text, "instant timestamp", options)["instant"]
        # Each failed parse throws a costly exception, so pre-check the format with a regex.
        return F.when(text.rlike(_datetime_pattern_to_regex(pattern)), instant)

    return to_utc_timestamp_ntz(F.coalesce(*map(parse_with_pattern, patterns)))


def to_utc_timestamp_ntz(instant: Column) -> Column:
    """Convert a time-zone-aware ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    since_epoch = F.unix_micros(instant) * F.expr("INTERVAL '0.000001' SECOND")
    return F.expr(_EPOCH_SQL) + since_epoch


def _datetime_pattern_to_regex(pattern: str) -> str:
    """Build a permissive regex that matches every string the datetime pattern accepts."""

    def token_to_regex(token: re.Match) -> str:
        if token["quoted"] is not None:
            return re.escape(token["quoted"] or "'")
        if token["letter"]:
            return r"[+-]?\d+" if re.fullmatch("[ydHhmsS]+|MM?", token[0]) else ".+"
        return {"[": "(?:", "]": ")?"}.get(token[0], re.escape(token[0]))

    regex = re.sub(
        r"'(?P<quoted>[^']*)'|(?P<letter>[A-Za-z])(?P=letter)*|.",
        token_to_regex,
        pattern,
    )
    return rf"(?i)\A{regex}\z"
