"""Ordered window computations that stay parallel on skewed groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from casecast.operators.skew import detect_skewed_groups
from casecast.workspace import materialize

_GROUP, _RANGE = "_group", "_range"
_CHUNK_KEYS = [_RANGE, _GROUP]


def scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    *,
    first: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
    running: Mapping[str, Column] | None = None,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add the named window columns, computed per group in ascending ``order``.

    ``first``, ``previous`` and ``following`` add a column's first, lag and lead values. ``running``
    adds cumulative sums that include the current row, and ``totals`` adds sums over the whole
    group. Their expressions may reference the first, lag and lead columns, and nulls count as 0.
    If ``keys`` is empty, the whole DataFrame is treated as one group.

    Non-skewed groups use one shuffle and a regular window. A skewed group is range-partitioned
    into chunks that are windowed independently, then corrected using one summary row per chunk.
    """
    column_mappings = (first, previous, following, running, totals)
    spec = _ScanSpec(list(order), *(columns or {} for columns in column_mappings))
    if not keys:
        return spec.in_pieces(df, keys)
    is_skewed = detect_skewed_groups(df, keys)
    if is_skewed is None:
        return spec.whole(df, keys)
    return spec.whole(df.filter(~is_skewed), keys).unionByName(
        spec.in_pieces(df.filter(is_skewed), keys)
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], name: str
) -> DataFrame:
    """Add a 1-based row number within each group, in ascending ``order``."""
    return scan_groups(df, keys, order, running={name: F.lit(1)})


@dataclass(frozen=True)
class _ScanSpec:
    order: list[str | Column]
    first: Mapping[str, str]
    previous: Mapping[str, str]
    following: Mapping[str, str]
    running: Mapping[str, Column]
    totals: Mapping[str, Column]

    def whole(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*self.order)
        return self._add_sums(self._add_copies(df, window), window)

    def in_pieces(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        # Range boundaries are sampled, so materialize the chunks before anything depends on them.
        partitioned_df = df.repartitionByRange(*keys, *self.order)
        key_columns = {
            _RANGE: F.spark_partition_id(),
            _GROUP: F.struct(*keys) if keys else F.lit(0),
        }
        chunks_df = materialize(partitioned_df.withColumns(key_columns), "pieces")

        chunk_window = Window.partitionBy(*_CHUNK_KEYS).orderBy(*self.order)
        group_window = Window.partitionBy(_GROUP).orderBy(_RANGE)
        if self.first or self.previous or self.following:
            chunks_df = self._stitch_copies(chunks_df, chunk_window, group_window)
        if self.running or self.totals:
            chunks_df = self._stitch_sums(chunks_df, chunk_window, group_window)
        added_columns = [
            *self.first,
            *self.previous,
            *self.following,
            *self.running,
            *self.totals,
        ]
        return chunks_df.select(*df.columns, *added_columns)

    def _add_copies(self, df: DataFrame, window: WindowSpec) -> DataFrame:
        columns = {
            name: F.first(source).over(_cumulative_frame(window))
            for name, source in self.first.items()
        }
        columns |= {
            name: F.lag(source).over(window) for name, source in self.previous.items()
        }
        columns |= {
            name: F.lead(source).over(window) for name, source in self.following.items()
        }
        return df.withColumns(columns)

    def _add_sums(self, df: DataFrame, window: WindowSpec) -> DataFrame:
        columns = {
            name: _window_sum(value, _cumulative_frame(window))
            for name, value in self.running.items()
        }
        columns |= {
            name: _window_sum(value, _unbounded_frame(window))
            for name, value in self.totals.items()
        }
        return df.withColumns(columns)

    def _stitch_copies(
        self, chunks_df: DataFrame, chunk_window: WindowSpec, group_window: WindowSpec
    ) -> DataFrame:
        """Add first, lag and lead columns, carrying values across chunk boundaries."""
        sort_key = F.struct(*self.order)
        boundaries_df = chunks_df.groupBy(*_CHUNK_KEYS).agg(
            *[
                F.max_by(source, sort_key).alias(name)
                for name, source in self.previous.items()
            ],
            *[
                F.min_by(source, sort_key).alias(name)
                for name, source in self.following.items()
            ],
            *[
                F.min_by(source, sort_key).alias(name)
                for name, source in self.first.items()
            ],
        )
        carry_values = {
            name: F.first(name).over(_cumulative_frame(group_window))
            for name in self.first
        }
        carry_values |= {name: F.lag(name).over(group_window) for name in self.previous}
        carry_values |= {
            name: F.lead(name).over(group_window) for name in self.following
        }

        carry_conditions = dict.fromkeys(self.first, F.lit(True))
        carry_conditions |= dict.fromkeys(
            self.previous, F.lag(_RANGE).over(chunk_window).isNull()
        )
        carry_conditions |= dict.fromkeys(
            self.following, F.lead(_RANGE).over(chunk_window).isNull()
        )
        return self._add_copies(
            _join_carry_values(chunks_df, boundaries_df, carry_values), chunk_window
        ).withColumns(
            {
                name: F.when(needs_carry, _carry_column(name)).otherwise(F.col(name))
                for name, needs_carry in carry_conditions.items()
            }
        )

    def _stitch_sums(
        self, chunks_df: DataFrame, chunk_window: WindowSpec, group_window: WindowSpec
    ) -> DataFrame:
        """Add cumulative sums and totals, including partial sums from the group's other chunks."""
        values = {**self.running, **self.totals}
        sums_df = chunks_df.groupBy(*_CHUNK_KEYS).agg(
            *[F.sum(values[name]).alias(name) for name in values]
        )
        preceding_frame = group_window.rowsBetween(Window.unboundedPreceding, -1)
        carry_values = {
            name: _window_sum(F.col(name), preceding_frame) for name in self.running
        }
        carry_values |= {
            name: _window_sum(F.col(name), _unbounded_frame(group_window))
            for name in self.totals
        }

        corrected = {name: _carry_column(name) + F.col(name) for name in self.running}
        corrected |= {name: _carry_column(name) for name in self.totals}
        return self._add_sums(
            _join_carry_values(chunks_df, sums_df, carry_values), chunk_window
        ).withColumns(corrected)


def _join_carry_values(
    chunks_df: DataFrame, summaries_df: DataFrame, carry_values: Mapping[str, Column]
) -> DataFrame:
    """Join carry values to their chunks. Spark broadcasts the materialized values if small."""
    carry_columns = [
        value.alias(f"_carry_{name}") for name, value in carry_values.items()
    ]
    return chunks_df.join(
        materialize(summaries_df.select(*_CHUNK_KEYS, *carry_columns), "carry"),
        _CHUNK_KEYS,
    )


def _carry_column(name: str) -> Column:
    return F.col(f"_carry_{name}")


def _window_sum(value: Column, frame: WindowSpec) -> Column:
    return F.coalesce(F.sum(value).over(frame), F.lit(0))


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
