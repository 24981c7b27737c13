"""Build training examples by cutting completed cases into prefix and suffix arrays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casecast.functions.draws import DEFAULT_SEED, cut_point_from_hash, cut_point_hash
from casecast.functions.sequences import collect_ordered_list, pad_sequence
from casecast.operators.encoder import UNKNOWN, Encoder
from casecast.operators.sampling import DEFAULT_TEST_SHARE, assign_split
from casecast.operators.scan import scan_groups
from casecast.operators.timeline import (
    first_event_aggregates,
    build_case_traces,
    build_event_timeline,
    summarize_cases,
)
from casecast.workspace import materialize


def transition_label(code_col: str, next_code_col: str) -> Column:
    """Format a process map edge, such as ``1->2``, or ``3->-1`` at the end of a case."""
    return F.concat_ws(
        "->", F.col(code_col).cast("string"), F.col(next_code_col).cast("string")
    )


def encoded_events(events: DataFrame, encoder: Encoder) -> DataFrame:
    """Return events with ``activity_code``, ``next_code``, ``transition`` and encoded attributes."""
    encoded = encoder.encode_attributes(
        encoder.encode_activities(events, "activity_code"), spread_by=["event_order"]
    )
    with_next_code = scan_groups(
        encoded, ["trace_id"], ["event_order"], following={"next_code": "activity_code"}
    )
    return with_next_code.fillna(UNKNOWN, "next_code").withColumn(
        "transition", transition_label("activity_code", "next_code")
    )


def build_encoded_traces(
    events: DataFrame, encoder: Encoder, step: Column | None = None
) -> DataFrame:
    """Build case traces of activity codes, leaving the first event's attributes as labels.

    Activities are encoded first so that integers are shuffled instead of strings.
    """
    timeline = build_event_timeline(encoder.encode_activities(events), step)
    return build_case_traces(
        timeline, *first_event_aggregates(*encoder.attributes), step_name="code"
    )


def require_consistent_durations(cuts: DataFrame) -> DataFrame:
    """Fail the job on any row where ``elapsed`` plus ``remaining`` is not ``total_duration``."""
    is_consistent = (F.col("elapsed") + F.col("remaining")).eqNullSafe(
        F.col("total_duration")
    )
    error_message = F.concat(
        F.lit("elapsed and remaining time do not add up in case "),
        F.col("trace_id").cast("string"),
    )
    return cuts.filter(F.assert_true(is_consistent, error_message).isNull())


def cut_time_aggregates() -> list[Column]:
    """Return ``k``, ``elapsed`` and ``remaining`` aggregates for a timeline with cut point ``k``."""
    offset = F.col("position") - F.col("k")
    remaining_activity_time = F.when(offset > 0, F.col("activity_duration")).otherwise(
        0
    )
    remaining_transition_time = F.when(
        offset >= 0, F.col("transition_duration")
    ).otherwise(0)
    return [
        F.max("k").alias("k"),
        F.max(F.when(offset == 0, F.col("elapsed"))).alias("elapsed"),
        F.sum(remaining_activity_time + remaining_transition_time).alias("remaining"),
    ]


def collect_prefix(column: str) -> Column:
    """Collect a timeline column into an ordered array, up to and including event ``k``."""
    return collect_ordered_list(column, where=F.col("position") <= F.col("k"))


def collect_suffix(column: str) -> Column:
    """Collect a timeline column into an ordered array, starting after event ``k``."""
    return collect_ordered_list(column, where=F.col("position") > F.col("k"))


def suffix_codes() -> Column:
    """Collect the activity codes after the cut point, the target of a suffix model."""
    return collect_suffix("code").alias("suffix_codes")


def cut_cases(
    events: DataFrame,
    encoder: Encoder,
    *aggregates: Column,
    step: Column | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cut each case at random into one row of times, prefix ``sequence`` and attribute ``features``.

    ``aggregates`` add case-level columns without an extra shuffle, and may reference the events'
    ``position`` and ``k``. The job fails if elapsed and remaining time do not sum to a case's total.
    """
    # Hashing is expensive, so hash only each case's first event and propagate it with a running sum.
    timeline = build_event_timeline(
        encoder.encode_activities(events),
        step,
        previous={"_previous_case": "trace_id"},
        running={
            "_drawn": F.when(F.col("_previous_case").isNull(), cut_point_hash(seed))
        },
    )
    case_hash = F.when(F.col("trace_id").isNotNull(), F.col("_drawn"))
    cases = summarize_cases(
        timeline.withColumn("k", cut_point_from_hash(case_hash, F.col("n"))),
        *cut_time_aggregates(),
        collect_prefix("code").alias("sequence"),
        *first_event_aggregates(*encoder.attributes),
        *aggregates,
    )
    return require_consistent_durations(encoder.attribute_vector(cases))


def build_padded_examples(
    events: DataFrame,
    encoder: Encoder,
    step: Column | None = None,
    test_share: float = DEFAULT_TEST_SHARE,
    seed: int = DEFAULT_SEED,
    with_suffix: bool = True,
) -> DataFrame:
    """Build one randomly cut, padded example per case, split into train/test for external training."""
    targets = [suffix_codes()] if with_suffix else []
    examples = materialize(
        cut_cases(events, encoder, *targets, step=step, seed=seed), "examples"
    )
    return pad_to_fixed_width(
        assign_split(examples, test_share, seed), encoder.max_length
    )


def pad_to_fixed_width(cases: DataFrame, width: int) -> DataFrame:
    """Sort cut cases by ``split`` and ``trace_id``, and pad their code arrays to ``width``.

    Padding is applied after the shuffle, since padded arrays are mostly zeros.
    """
    output_names = {
        "sequence": "truncated_tokenized",
        "suffix_codes": "remaining_tokenized",
    }
    padded = {
        new: pad_sequence(F.col(old), width)
        for old, new in output_names.items()
        if old in cases.columns
    }
    return cases.orderBy("split", "trace_id").withColumns(
        {"max_length": F.lit(width), **padded}
    )
