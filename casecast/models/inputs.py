"""Per-case model inputs, built the same way for training and scoring.

A model receives two columns: ``sequence``, the ordered activity codes of the full prefix, and
``features``, the encoded attributes of the first event. Times are never used as model inputs.

Both have unbounded cardinality: there are as many labels as accounts, and nearly as many prefixes
as cases. Models therefore store what they learn about each in tables, looked up by context key.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casecast.errors import ModelError
from casecast.functions.draws import DEFAULT_SEED
from casecast.functions.sequences import take_first, take_last, collect_ordered_list
from casecast.operators.encoder import Encoder
from casecast.operators.examples import cut_cases
from casecast.operators.prefixes import build_encoded_timeline, steps_from_end
from casecast.operators.sampling import DEFAULT_TEST_SHARE, assign_split, is_train
from casecast.operators.timeline import (
    CLOCK,
    first_event_aggregates,
    step_time,
    summarize_cases,
)
from casecast.workspace import (
    prefer_sort_aggregate,
    materialize,
    eager_shuffle_cleanup,
    min_shuffle_partitions,
)

INPUT_COLUMNS = ("sequence", "features")

_ROWS_PER_FITTING_TASK = 250_000
_EVENTS_PER_SORTING_TASK = 500_000


@dataclass(frozen=True)
class TrainingSet:
    """Finished cases, each truncated to one random prefix and assigned to a train/test split.

    ``cases`` has one row per case with the model inputs, ``n``, ``k`` and ``split``, plus
    ``elapsed``, ``remaining`` and ``total_duration`` measured on the ``time_basis``.
    """

    encoder: Encoder
    cases: DataFrame
    time_basis: str = CLOCK

    @classmethod
    def from_events(
        cls,
        events: DataFrame,
        *aggregates: Column,
        time_basis: str = CLOCK,
        test_share: float = DEFAULT_TEST_SHARE,
        seed: int = DEFAULT_SEED,
    ) -> TrainingSet:
        """Fit the encoder on all events, truncate cases with ``cut_cases``, and assign splits."""
        step = step_time(events, time_basis)
        encoder = Encoder.fit(events, max_length=0)
        cases = cut_cases(events, encoder, *aggregates, step=step, seed=seed)
        n_tasks = math.ceil(encoder.n_events / _EVENTS_PER_SORTING_TASK)
        with min_shuffle_partitions(events.sparkSession, n_tasks):
            materialized = materialize_cases(cases, "examples")
        # Take max_length from the materialized cases to avoid shuffling the events by case again.
        encoder = replace(
            encoder, max_length=materialized.agg(F.max("n")).first()[0] or 0
        )
        return cls(encoder, assign_split(materialized, test_share, seed), time_basis)

    @property
    def train(self) -> DataFrame:
        """The cases in the training split."""
        return self.cases.filter(is_train())

    @property
    def test(self) -> DataFrame:
        """The cases in the held-out test split."""
        return self.cases.filter(~is_train())


def materialize_cases(cases: DataFrame, name: str) -> DataFrame:
    """Materialize a timeline's case summaries and clean up the upstream shuffle files."""
    with eager_shuffle_cleanup(cases.sparkSession), prefer_sort_aggregate(
        cases.sparkSession
    ):
        return materialize(cases, name)


def build_running_inputs(
    events: DataFrame, encoder: Encoder, time_basis: str = CLOCK
) -> DataFrame:
    """Return one row per running case, with ``n``, ``elapsed`` and the model inputs.

    Unknown activities count towards ``n`` and ``elapsed`` but are excluded from the model inputs.
    A prefix longer than any training case is truncated to its most recent steps.
    """
    cases = summarize_cases(
        build_encoded_timeline(events, encoder, step_time(events, time_basis)),
        collect_ordered_list("code", where=steps_from_end() < encoder.max_length).alias(
            "sequence"
        ),
        *first_event_aggregates(*encoder.attributes),
    )
    return encoder.attribute_vector(cases).withColumnRenamed(
        "total_duration", "elapsed"
    )


def with_predicted_sequence(cases: DataFrame) -> DataFrame:
    """Set ``sequence`` to ``predicted_steps`` reversed, so the next predicted step comes last."""
    return cases.withColumn("sequence", F.reverse("predicted_steps"))


def context_key(name: str, *parts: Column) -> Column:
    """Hash ``name`` and ``parts`` into a lookup key shared by cases with the same values."""
    return F.xxhash64(F.lit(name), *parts)


def last_step_context() -> Column:
    """Return the coarsest context key, based on the last activity only."""
    return context_key("last", take_last(F.col("sequence"), 1))


def path_contexts() -> list[Column]:
    """Return context keys for the full prefix and for subsequences to back off to if it is rare."""
    steps = F.col("sequence")
    subsequences = {
        "last two": take_last(steps, 2),
        "last four": take_last(steps, 4),
        "opening": take_first(steps, 2),
        "without repeats": F.array_distinct(steps),
        "whole": steps,
    }
    return [
        context_key(name, last_step_context(), subsequence)
        for name, subsequence in subsequences.items()
    ]


def label_contexts(n_attributes: int, *cross_with: Column) -> list[Column]:
    """Return a context key for each attribute's label, optionally crossed with other contexts."""
    labels = F.col("features")
    return [
        context_key(f"label {index}", labels[index], *cross_with)
        for index in range(n_attributes)
    ]


def explode_contexts(
    cases: DataFrame, keys: Column, *keep_cols: str | Column
) -> DataFrame:
    """Explode each case's ``keys`` into rows of ``keep_cols``, ``place`` (the index) and ``key``.

    The keys are computed once per case in a separate projection. Inside an explode, Spark would
    re-evaluate their common subexpressions, and for an inner explode it would build each array
    again to filter on it.
    """
    with_keys = cases.select(*keep_cols, keys.alias("keys"))
    return with_keys.select("*", F.posexplode_outer("keys").alias("place", "key")).drop(
        "keys"
    )


@contextmanager
def cached_for_fitting(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str | Column],
    n_tasks: int | None = None,
) -> Iterator[DataFrame]:
    """Cache ``columns`` of materialized rows in balanced partitions for iterative training.

    Partitioning and row order depend only on ``keys``, not on the storage layout or the session
    configuration, so refits are reproducible.
    """
    n_rows = rows.count()
    if n_rows == 0:
        raise ModelError("there are no training cases to learn from")
    n_tasks = n_tasks or math.ceil(n_rows / _ROWS_PER_FITTING_TASK)
    cached = (
        rows.repartition(n_tasks, *keys)
        .sortWithinPartitions(*keys)
        .select(*columns)
        .persist()
    )
    try:
        yield cached
    finally:
        cached.unpersist()
