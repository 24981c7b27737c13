"""Count how often one activity follows another at each lag, for cases of any length.

Joining every event to every later one is quadratic in case length. For long cases the same counts
are computed as FFT cross-correlations, one pair of event pages at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casecast.functions.sequences import collect_ordered_list
from casecast.operators.skew import get_shuffle_partitions
from casecast.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_PAIRWISE_EVENTS = 128
EVENTS_PER_PAGE = 2**16

_LAG_KEYS = ["last_activity", "ahead", "activity"]
_LAG_COUNTS_SCHEMA = "last_activity string, ahead long, activity string, count long"


def count_lags(
    cuts: DataFrame, events: DataFrame, page_events: int = EVENTS_PER_PAGE
) -> DataFrame:
    """Return the ``count`` of each ``activity`` occurring ``ahead`` steps after a ``last_activity``.

    ``events`` is materialized and has ``trace_id``, ``position``, ``n`` and ``activity``. ``cuts``
    has ``trace_id``, ``n``, a cut point ``k``, its ``last_activity``, and that activity's maximum
    lag, ``reach``. The pairwise join and the FFT produce identical counts.
    """
    is_long = F.col("n") > MAX_PAIRWISE_EVENTS
    cuts = cuts.filter((F.col("reach") >= 1) & (F.col("k") < F.col("n")))
    lag = F.explode(F.sequence(F.lit(1), F.least("reach", F.col("n") - F.col("k"))))
    lookaheads = cuts.filter(~is_long).withColumn("ahead", lag)
    lookaheads = lookaheads.withColumn("position", F.col("k") + F.col("ahead"))
    pairs = lookaheads.join(events.filter(~is_long), ["trace_id", "position"])
    counts = pairs.select(*_LAG_KEYS, F.lit(1).alias("count"))
    if not events.filter(is_long).isEmpty():
        counts = counts.union(
            _count_lags_paged(cuts.filter(is_long), events.filter(is_long), page_events)
        )
    return counts.groupBy(*_LAG_KEYS).agg(F.sum("count").alias("count"))


def _count_lags_paged(cuts: DataFrame, events: DataFrame, page_size: int) -> DataFrame:
    """Cross-correlate each page of an activity's cut points with every event page in lag range."""
    event_pages = events.groupBy(
        "trace_id", F.floor(F.col("position") / page_size).alias("page")
    ).agg(
        F.min("position").alias("first"),
        collect_ordered_list("activity").alias("activities"),
    )
    cut_pages = cuts.groupBy(
        "trace_id", "n", "last_activity", "reach", F.floor(F.col("k") / page_size)
    ).agg(F.collect_list("k").alias("cuts"))
    min_position = F.array_min("cuts") + 1
    max_position = F.least(F.array_max("cuts") + F.col("reach"), "n")
    page_index = F.explode(
        F.sequence(F.floor(min_position / page_size), F.floor(max_position / page_size))
    )
    page_pairs = cut_pages.withColumn("page", page_index).join(
        event_pages, ["trace_id", "page"]
    )
    repartitioned = page_pairs.repartition(
        get_shuffle_partitions(cuts.sparkSession), "trace_id", "page", min_position
    )
    inputs = repartitioned.select(
        "last_activity", "reach", "cuts", "first", "activities"
    )
    return inputs.mapInArrow(_cross_correlate, _LAG_COUNTS_SCHEMA)


def _cross_correlate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for last_activity, max_lag, cuts, first_position, activities in zip(
            *batch.columns
        ):
            cuts = cuts.values.to_numpy()
            encoded_page = activities.values.dictionary_encode()
            reversed_cut_counts = np.bincount(cuts.max() - cuts)
            codes = encoded_page.indices.to_numpy()
            fft_size = 1 << (len(reversed_cut_counts) + len(codes)).bit_length()
            spectrum = np.fft.rfft(reversed_cut_counts, fft_size)
            lags = np.arange(fft_size) + first_position.as_py() - cuts.max()
            in_range = (lags >= 1) & (lags <= max_lag.as_py())
            for code, activity in enumerate(encoded_page.dictionary):
                counts = np.rint(
                    np.fft.irfft(
                        spectrum * np.fft.rfft(codes == code, fft_size), fft_size
                    )
                )
                indices = np.flatnonzero(in_range & (counts > 0))
                yield pa.record_batch(
                    {
                        "last_activity": pa.repeat(last_activity, len(indices)),
                        "ahead": lags[indices],
                        "activity": pa.repeat(activity, len(indices)),
                        "count": counts[indices].astype(np.int64),
                    }
                )
