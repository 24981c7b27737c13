"""Events in the order of their cases, and cases summed up from their events."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casecast.functions.clock import seconds_between
from casecast.functions.sequences import collect_ordered_list
from casecast.operators.scan import scan_groups
from casecast.sources.tables import require_columns

CLOCK, BOOKED = "clock", "booked"


def clock_step() -> Column:
    """A step's time as its end minus its start."""
    return seconds_between("start_ts", "end_ts")


def booked_step() -> Column:
    """A step's time as the source booked it in ``duration``; 0 where it booked none."""
    return F.coalesce(F.col("duration"), F.lit(0)).cast("long")


def step_time(events: DataFrame, time_basis: str) -> Column:
    """A step's time on the basis ``clock`` or ``booked``. Fails if the log cannot give it."""
    if time_basis == BOOKED:
        require_columns(events, ["duration"], "a log with booked times")
    return {CLOCK: clock_step, BOOKED: booked_step}[time_basis]()


def gap_after() -> Column:
    """The seconds from an event's end to the ``next_start``; 0 after the last event."""
    return F.coalesce(seconds_between("end_ts", "next_start"), F.lit(0))


def build_event_timeline(
    events: DataFrame,
    step: Column | None = None,
    *,
    first: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
    running: Mapping[str, Column] | None = None,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Place every event in its case, with one shuffle. Columns that go unused cost nothing.

    Times are signed seconds, each difference truncated toward zero. The added columns are:

    - ``position`` from 1, and the case's number of events ``n``;
    - ``previous_activity``, ``previous_start`` and ``previous_end``, null on the first event;
    - ``next_activity`` and ``next_start``, null on the last;
    - ``activity_duration``, the ``step`` time, by default from the clock;
    - ``wait``, the gap before the event, and ``transition_duration``, the gap after it;
    - ``elapsed``, the case's steps and gaps up to the event's end, and its ``total_duration``;
    - any ``first`` and ``previous`` values, ``running`` sums and ``totals``, as in ``scan``.
    """
    step = clock_step() if step is None else step
    wait = F.coalesce(seconds_between("previous_end", "start_ts"), F.lit(0))
    placed = scan_groups(
        events,
        ["trace_id"],
        ["event_order"],
        first=first,
        previous={
            "previous_activity": "activity",
            "previous_start": "start_ts",
            "previous_end": "end_ts",
            **(previous or {}),
        },
        following={"next_activity": "activity", "next_start": "start_ts"},
        running={"position": F.lit(1), "elapsed": step + wait, **(running or {})},
        totals={"n": F.lit(1), "total_duration": step + wait, **(totals or {})},
    )
    times = {
        "activity_duration": step,
        "wait": wait,
        "transition_duration": gap_after(),
    }
    return placed.withColumns(times)


def first_event_aggregates(*names: str) -> list[Column]:
    """Aggregates that keep these columns as the case's first event has them, null included."""
    is_first = F.col("position") == 1
    return [
        F.first(F.when(is_first, F.col(name)), ignorenulls=True).alias(name)
        for name in names
    ]


def summarize_cases(timeline: DataFrame, *aggregates: Column) -> DataFrame:
    """One row per case, with ``n``, ``total_duration`` and the given aggregates.

    It reuses the timeline's partitioning, and pre-aggregates the pieces of an oversized case.
    """
    return timeline.groupBy("trace_id").agg(
        F.count("*").alias("n"),
        F.sum(F.col("activity_duration") + F.col("wait")).alias("total_duration"),
        *aggregates,
    )


def compute_case_totals(
    events: DataFrame, first: Sequence[str] = (), *aggregates: Column
) -> DataFrame:
    """Case summaries by the clock, with the named columns of each case's ``first`` event."""
    return summarize_cases(
        build_event_timeline(events), *first_event_aggregates(*first), *aggregates
    )


def get_first_events(events: DataFrame, names: Sequence[str]) -> DataFrame:
    """Each case's ``trace_id`` and the named columns of its first event, without a timeline."""
    first = F.min_by(F.struct(*names), "event_order").alias("first")
    return events.groupBy("trace_id").agg(first).select("trace_id", "first.*")


def build_case_paths(events: DataFrame) -> DataFrame:
    """Case summaries with the whole ordered list of ``activities``, for results that are paths."""
    return compute_case_totals(
        events, (), collect_ordered_list("activity").alias("activities")
    )


def build_case_traces(
    timeline: DataFrame, *aggregates: Column, step_name: str = "activity"
) -> DataFrame:
    """Case summaries with three parallel lists in event order.

    ``activities`` lists the ``step_name`` column, ``activity_durations`` the step times and
    ``transition_durations`` the gaps after them. A row holds a whole case, so this is only for
    results that are such lists; figures per case come from ``summarize_cases``.
    """
    lists = {
        "activities": step_name,
        "activity_durations": "activity_duration",
        "transition_durations": "transition_duration",
    }
    steps = F.sort_array(F.collect_list(F.struct("position", *lists.values())))
    listed = [steps[source].alias(name) for name, source in lists.items()]
    return summarize_cases(timeline, *listed, *aggregates)
