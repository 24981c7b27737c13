"""Build fixed-width code sequences from logs that may contain out-of-vocabulary activities.

Unknown activities are dropped. Known ones are numbered within their case, so a window of codes can
be selected before aggregation and no row has to hold an entire case.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casecast.errors import DataQualityError
from casecast.functions.sequences import collect_ordered_list, pad_sequence
from casecast.operators.encoder import Encoder
from casecast.operators.skew import lookup_join
from casecast.operators.timeline import (
    first_event_aggregates,
    build_event_timeline,
    summarize_cases,
)
from casecast.sources.tables import require_columns
from casecast.workspace import materialize


def build_encoded_timeline(
    events: DataFrame,
    encoder: Encoder,
    step: Column | None = None,
    first: Mapping[str, str] | None = None,
) -> DataFrame:
    """Build the event timeline with ``code``, running count ``known_so_far`` and total ``known``."""
    require_columns(events, encoder.attributes, "the log to encode")
    is_known = F.col("code").isNotNull().cast("int")
    return build_event_timeline(
        encoder.encode_activities(events),
        step,
        first=first,
        running={"known_so_far": is_known},
        totals={"known": is_known},
    )


def steps_from_end() -> Column:
    """Count the known events after each row of ``build_encoded_timeline``; null on unknown events."""
    return F.when(F.col("code").isNotNull(), F.col("known") - F.col("known_so_far"))


def require_known_activities(events: DataFrame, encoder: Encoder) -> None:
    """Raise ``DataQualityError`` with an example if any activity is missing from the encoder."""
    unknown_event = (
        encoder.encode_activities(events).filter(F.col("code").isNull()).first()
    )
    if unknown_event is not None:
        raise DataQualityError(
            f"case {unknown_event.trace_id} has unknown activity {unknown_event.activity!r}"
        )


def build_running_prefixes(
    events: DataFrame, encoder: Encoder, strict: bool = False
) -> DataFrame:
    """Return one row per running case, with the inputs of a fixed-width network.

    ``input_1`` holds the last ``max_length`` known activity codes, right-padded, and ``input_2`` the
    first event's attribute codes. ``n``, ``elapsed`` and ``last_activity`` cover all events.
    With ``strict``, unknown activities raise an error instead of being dropped.
    """
    if strict:
        require_known_activities(events, encoder)
    width = encoder.max_length
    cases = summarize_cases(
        build_encoded_timeline(events, encoder),
        F.max_by("activity", "position").alias("last_activity"),
        F.count_if(F.col("code").isNull()).alias("unknown_activities"),
        (F.count("code") > width).alias("is_truncated"),
        pad_sequence(
            collect_ordered_list("code", where=steps_from_end() < width), width
        ).alias("input_1"),
        *first_event_aggregates(*encoder.attributes),
    )
    return encoder.attribute_vector(cases, "input_2").withColumnRenamed(
        "total_duration", "elapsed"
    )


def with_surrounding_codes(
    points: DataFrame, timeline: DataFrame, width: int, spread_by: Sequence[str]
) -> DataFrame:
    """Add the ``width`` known codes on either side of each point, right-padded.

    A point is a ``trace_id`` and ``known_so_far`` from ``build_encoded_timeline``. ``codes_before``
    ends at the point and ``codes_after`` follows it. Each case's codes are collected into
    overlapping pages of ``3 * width``, so one join retrieves both sides regardless of case length.
    """
    page_index = F.floor((F.col("known_so_far") - 1) / width)
    paged_events = timeline.filter(F.col("code").isNotNull()).withColumn(
        "page",
        F.explode(F.sequence(F.greatest(page_index - 1, F.lit(0)), page_index + 1)),
    )
    pages = (
        paged_events.filter(F.col("page") * width <= F.col("known"))
        .groupBy("trace_id", "page")
        .agg(collect_ordered_list("code", "known_so_far").alias("page_codes"))
    )
    paged_points = points.withColumn("page", F.floor(F.col("known_so_far") / width))
    joined = lookup_join(
        paged_points, materialize(pages, "pages"), ["trace_id", "page"], spread_by
    )

    page_start = F.greatest(F.col("page") - 1, F.lit(0)) * width
    page_offset = (F.col("known_so_far") - page_start).cast("int")
    code_windows = {
        "codes_before": pad_sequence(F.slice("page_codes", 1, page_offset), width),
        "codes_after": pad_sequence(
            F.slice("page_codes", page_offset + 1, width), width
        ),
    }
    return joined.withColumns(code_windows).drop("page", "page_codes")
