"""Expected remaining steps and seconds, modelling the process map as an absorbing Markov chain.

Events are aggregated to one row per group and transition. The expected remainder after an activity
is ``b + P b + P^2 b + ...``, where ``P`` is the transition matrix and ``b`` the mean cost of the
next transition. Each self-join squares ``P`` and doubles the number of terms, so even a loop with
probability 0.99 converges in about a dozen iterations. Every case terminates, so the powers of
``P`` tend to zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casecast.functions.labels import to_label
from casecast.operators.timeline import build_event_timeline
from casecast.workspace import materialize

_STATE_KEYS = ["group", "activity"]
_PROBABILITY_COL = "chance"
_EXPECTATION_COLUMNS = ("expected_steps", "expected_seconds")
# Well below double precision relative to a probability of 1.
_NEGLIGIBLE_PROBABILITY = 1e-20


def compute_expected_remaining(events: DataFrame, by: str) -> DataFrame:
    """Return the expected remaining steps and seconds per activity and label of attribute ``by``."""
    transitions = materialize(_count_transitions(events, by), "moves")
    # Each event is the target of exactly one transition; a case's first event has a null source.
    states = transitions.groupBy("group", F.col("target").alias("activity")).agg(
        F.sum("moves").alias("n_events")
    )

    def build_entry(kind: str, target: Column, total_col: str) -> Column:
        value = F.col(total_col) / F.col("n_events")
        return F.struct(
            F.lit(kind).alias("kind"), target.alias("target"), value.alias("value")
        )

    costs = [
        build_entry(kind, F.lit(""), total_col)
        for kind, total_col in zip(_EXPECTATION_COLUMNS, ("moves", "seconds"))
    ]
    entries = F.array(build_entry(_PROBABILITY_COL, F.col("target"), "moves"), *costs)
    matrix = _sum_by_state(
        transitions.join(states, _STATE_KEYS).select(*_STATE_KEYS, F.inline(entries))
    )
    while not (
        probabilities := matrix.filter(F.col("kind") == _PROBABILITY_COL)
    ).isEmpty():
        left_factor = probabilities.select(
            *_STATE_KEYS, F.col("target").alias("via"), F.col("value").alias("chance")
        )
        product = left_factor.join(
            matrix.withColumnRenamed("activity", "via"), ["group", "via"]
        )
        product = product.withColumn("value", F.col("chance") * F.col("value"))
        matrix = _sum_by_state(
            matrix.filter(F.col("kind") != _PROBABILITY_COL).union(
                product.select(*matrix.columns)
            )
        )

    expectations = (
        matrix.groupBy(*_STATE_KEYS)
        .pivot("kind", list(_EXPECTATION_COLUMNS))
        .sum("value")
    )
    return (
        states.join(expectations, _STATE_KEYS, "left")
        .fillna(0.0)
        .withColumnRenamed("group", by)
    )


def _count_transitions(events: DataFrame, by: str) -> DataFrame:
    """Count ``activity`` to ``target`` transitions and sum the seconds until the target ends."""
    labelled = events.withColumn("label", to_label(events, by))
    transitions = build_event_timeline(labelled, first={"group": "label"}).select(
        "group",
        F.col("previous_activity").alias("activity"),
        F.col("activity").alias("target"),
        (F.col("wait") + F.col("activity_duration")).alias("seconds"),
    )
    return transitions.groupBy(*_STATE_KEYS, "target").agg(
        F.count("*").alias("moves"), F.sum("seconds").alias("seconds")
    )


def _sum_by_state(entries: DataFrame) -> DataFrame:
    """Sum transition probabilities and costs per state, dropping negligible probabilities."""
    summed = entries.groupBy(*_STATE_KEYS, "kind", "target").agg(
        F.sum("value").alias("value")
    )
    should_keep = (F.col("kind") != _PROBABILITY_COL) | (
        F.col("value") > _NEGLIGIBLE_PROBABILITY
    )
    return materialize(summed.filter(should_keep), "powers")
