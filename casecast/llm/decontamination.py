"""Detect benchmark contamination, including copies with different numbers, names or units.

The corpus and benchmark are split into sliding windows of template tokens and joined on the window
hash. Consecutive matching windows form a passage. A passage counts as contamination only if its
slots are consistent: slots with equal values in the benchmark item must also be equal in the
passage. Distinct values may become equal, since small numbers often coincide by chance. Templating
cannot detect names in lowercased copies, so windows are also matched verbatim, with slots filled.

A window that is mostly placeholders would cause false positives, so it is extended until it meets
the same minimum number of fixed words as any other window, or covers the whole item.

The benchmark can be arbitrarily large. Only a Bloom filter of its windows is broadcast to tasks,
which prunes nearly all of the corpus before the join with no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casecast.llm.templates import Tokens, tokenize_texts
from casecast.llm.words import hash_pairs, flat_map_texts, hash_ngrams
from casecast.operators.skew import lookup_join
from casecast.workspace import materialize, materialize_and_release

_WINDOW_SCHEMA = (
    "id long, verbatim boolean, length int, place long, first_word long, last_word long, "
    "size int, lead int, stem long, key long, fillers array<long>, back array<long>"
)
_MAX_BLOOM_FILTER_CELLS = 2**21
_BLOOM_HASH_SHIFTS = (40, 46, 52, 58)


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a passage to a benchmark item.

    A passage needs at least ``window`` tokens and more than half that many fixed words. An item
    below either threshold must match in full, and one with no fixed words must match verbatim.
    Items with fewer than ``shortest`` tokens are too short to match reliably and are ignored.
    Spark's stop words for ``languages`` are never treated as names.
    """

    window: int = 13
    shortest: int = 8
    languages: tuple[str, ...] = ("english", "french", "german", "spanish")


@dataclass(frozen=True)
class _WindowBatch:
    """A batch of token windows that share the same base length before extension."""

    starts: np.ndarray
    sizes: np.ndarray
    leads: (
        np.ndarray
    )  # tokens by which the window starts before its position in a run of windows
    stems: np.ndarray  # hash key of the window's base-length prefix
    keys: np.ndarray


def find_matching_passages(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the passages in ``docs`` that match ``benchmark`` items (``item_id``, ``text``).

    Each passage has a ``doc_id``, zero-based ``first_word`` and ``last_word``, whether it matched
    ``verbatim`` or as a template, whether its slots are ``consistent``, and ``item_ids``. When
    several items share a window, only the smallest id is reported.

    Null and empty texts on either side never match, and long texts are not truncated. Duplicate
    rows do not affect the result. An item with a null id still matches, but is not listed.
    """
    stop_words = [
        word
        for language in config.languages
        for word in StopWordsRemover.loadDefaultStopWords(language)
    ]
    lengths = range(min(config.shortest, config.window), config.window + 1)

    def extract_item_windows(batch: pa.RecordBatch) -> pa.RecordBatch:
        def iter_window_batches(
            verbatim: bool, tokens: Tokens
        ) -> Iterator[pa.RecordBatch]:
            base_lengths = np.minimum(np.bincount(tokens.rows), config.window)
            for length in lengths:
                starts, keys = _compute_window_keys(tokens, verbatim, length)
                has_length = base_lengths[tokens.rows[starts]] == length
                windows = _extend_item_windows(
                    tokens, length, starts[has_length], keys[has_length]
                )
                yield _to_record_batch(batch["id"], tokens, verbatim, length, windows)

        views = zip((False, True), tokenize_texts(batch["text"], stop_words))
        return pa.concat_batches(
            [rows for view in views for rows in iter_window_batches(*view)]
        )

    item_windows = flat_map_texts(
        _select_id_and_text(benchmark, "item_id"), extract_item_windows, _WINDOW_SCHEMA
    )
    item_windows = materialize(item_windows.drop("fillers"), "items")
    distinct_shapes = F.collect_set(F.struct("size", "lead"))
    shape_groups = (
        item_windows.groupBy("verbatim", "length").agg(distinct_shapes).collect()
    )
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_windows)
    )

    def extract_candidate_windows(batch: pa.RecordBatch) -> pa.RecordBatch:
        views = tokenize_texts(batch["text"], stop_words)
        window_batches = []
        for verbatim, length, shapes in shape_groups or [(True, config.window, [])]:
            tokens = views[verbatim]
            starts, keys = _compute_window_keys(tokens, verbatim, length)
            for windows in _iter_candidate_windows(
                tokens, length, starts, keys, set(shapes), bloom_filter.value
            ):
                window_batches.append(
                    _to_record_batch(batch["id"], tokens, verbatim, length, windows)
                )
        return pa.concat_batches(window_batches)

    patterns = item_windows.groupBy("key", "back").agg(F.min("id").alias("item_id"))
    patterns = patterns.groupBy("key").agg(
        F.collect_list(F.struct("item_id", "back")).alias("items")
    )
    candidates = flat_map_texts(
        _select_id_and_text(docs, "doc_id"), extract_candidate_windows, _WINDOW_SCHEMA
    )
    candidates = materialize(candidates.drop("size", "stem", "back"), "windows")
    return _merge_hits_into_passages(
        lookup_join(
            candidates, materialize(patterns, "patterns"), ["key"], ["id"], "inner"
        )
    )


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each input row's ``doc_id``, ``contaminated`` flag and matching ``item_ids``.

    ``reparameterised`` is true when only template matches were found. Rows with the same
    ``doc_id``, including null, get the same result. Other edge cases are handled as in
    ``find_matching_passages``.
    """
    flags_df = _compute_contamination_flags(docs, benchmark, config)
    joined_df = docs.select("doc_id").join(
        flags_df, F.col("doc_id").eqNullSafe(F.col("id")), "left"
    )
    return joined_df.select(
        "doc_id",
        F.col("item_ids").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce(~F.col("verbatim"), F.lit(False)).alias("reparameterised"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows of ``docs`` that ``build_contamination_report`` flags as contaminated."""
    flags_df = _compute_contamination_flags(docs, benchmark, config)
    return docs.join(flags_df, docs["doc_id"].eqNullSafe(flags_df["id"]), "left_anti")


def _compute_contamination_flags(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    def build_flags() -> DataFrame:
        passages = find_matching_passages(docs, benchmark, config).filter("consistent")
        item_ids = F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids"))))
        return passages.groupBy(F.col("doc_id").alias("id")).agg(
            item_ids.alias("item_ids"), F.bool_or("verbatim").alias("verbatim")
        )

    return materialize_and_release(docs.sparkSession, build_flags, "verdicts")


def _merge_hits_into_passages(hits: DataFrame) -> DataFrame:
    """Merge consecutive windows into passages and check their slots against the matched items."""
    # Wrapping the id in a struct makes comparisons on it null-safe.
    hits = hits.withColumn("view", F.struct("id", "verbatim", "length"))
    run_id = F.col("place") - F.dense_rank().over(
        Window.partitionBy("view").orderBy("place")
    )
    run_start = F.min("place").over(Window.partitionBy("view", "run"))
    hits = materialize(
        hits.withColumn("run", run_id).withColumn("opening", run_start), "hits"
    )

    checked_df = hits.join(_find_slot_conflicts(hits), ["view", "place", "key"], "left")
    conflict_indices = F.coalesce("contradicted", F.array())
    consistent_items = F.filter(
        "items", lambda _, i: ~F.array_contains(conflict_indices, i)
    )
    item_id = F.coalesce(F.array_min("agreeing.item_id"), F.array_min("items.item_id"))
    # Windows of different sizes can match at the same position; one consistent match is enough.
    is_consistent = F.size("agreeing") > 0
    checked_df = checked_df.withColumn("agreeing", consistent_items)
    checked_df = checked_df.withColumn(
        "met", F.bool_or(is_consistent).over(Window.partitionBy("view", "place"))
    )
    passages = (
        checked_df.filter(is_consistent | ~F.col("met"))
        .groupBy("view", "run")
        .agg(
            F.min("first_word").alias("first_word"),
            F.max("last_word").alias("last_word"),
            F.bool_and("met").alias("consistent"),
            F.array_sort(F.collect_set(item_id)).alias("item_ids"),
        )
    )
    flattened_df = passages.select(
        F.col("view.id").alias("doc_id"), "view.verbatim", "*"
    )
    return flattened_df.drop("view", "run")


def _find_slot_conflicts(hits: DataFrame) -> DataFrame:
    """Return, per window, the indices of ``items`` that repeat a value where the passage does not.

    The earlier slot may precede the window, so it is looked up with a self-join within the passage.
    """
    slots = hits.filter("NOT verbatim").select(
        "*", F.posexplode("fillers").alias("at", "filler")
    )
    slot_position = F.col("place") - F.col("lead") + F.col("at")
    slots = slots.filter("filler <> 0").withColumn("slot", slot_position)
    item_slots = slots.select("*", F.posexplode("items.back").alias("choice", "back"))
    backref_distance = F.col("back")[F.col("at")]
    backrefs = item_slots.filter(backref_distance > 0).withColumn(
        "slot", F.col("slot") - backref_distance
    )

    join_keys = ["view", "slot", "filler"]
    conflicts = backrefs.filter("slot >= opening").join(
        slots.select(join_keys).distinct(), join_keys, "anti"
    )
    return conflicts.groupBy("view", "place", "key").agg(
        F.collect_set("choice").alias("contradicted")
    )


def _select_id_and_text(df: DataFrame, id_col: str) -> DataFrame:
    return df.select(F.col(id_col).cast("long").alias("id"), "text")


def _compute_window_keys(
    tokens: Tokens, verbatim: bool, length: int
) -> tuple[np.ndarray, np.ndarray]:
    starts, hashes = hash_ngrams(tokens.hashes, tokens.rows, length)
    return starts, hashes + np.uint64(2 * length + verbatim)


def _extend_item_windows(
    tokens: Tokens, length: int, positions: np.ndarray, keys: np.ndarray
) -> _WindowBatch:
    """Extend item windows with too few fixed words forwards, or backwards at the end of an item."""
    fixed_cumsum = np.append(0, np.cumsum(tokens.fillers == 0))
    min_fixed = length // 2 + 1
    text_starts, text_ends = _get_text_bounds(tokens, positions)
    ends = np.searchsorted(fixed_cumsum, fixed_cumsum[positions] + min_fixed).clip(
        positions + length, text_ends
    )
    starts = (
        np.searchsorted(fixed_cumsum, fixed_cumsum[ends] - min_fixed, "right") - 1
    ).clip(text_starts, positions)
    # An item's backward-extended windows are all identical, so keep only the first.
    keep = (fixed_cumsum[ends] > fixed_cumsum[starts]) & (positions - starts <= 1)
    starts, sizes, leads = (
        starts[keep],
        (ends - starts)[keep],
        (positions - starts)[keep],
    )

    prefix_keys = keys[np.searchsorted(positions, starts)]
    keys = prefix_keys.copy()
    active = np.arange(len(starts))
    for size in range(length, sizes.max(initial=0)):
        active = active[sizes[active] > size]
        keys[active] = hash_pairs(keys[active], tokens.hashes[starts[active] + size])
    return _WindowBatch(
        starts, sizes, leads, prefix_keys, keys + leads.astype(np.uint64)
    )


def _iter_candidate_windows(
    tokens: Tokens,
    length: int,
    starts: np.ndarray,
    prefix_keys: np.ndarray,
    shapes: set[tuple[int, int]],
    bloom_filter: np.ndarray,
) -> Iterator[_WindowBatch]:
    """Yield the windows of each ``(size, lead)`` in ``shapes`` that pass the Bloom filter.

    A window is only extended if its prefix may match that of an extended item window.
    """

    def build_batch(
        indices: np.ndarray, size: int, lead: int, keys: np.ndarray
    ) -> _WindowBatch:
        sizes = np.full_like(indices, size)
        leads = np.full_like(indices, lead)
        return _WindowBatch(starts[indices], sizes, leads, prefix_keys[indices], keys)

    hits = _probe_bloom_filter(bloom_filter, prefix_keys)
    yield build_batch(hits, length, 0, prefix_keys[hits])

    max_size = max((size for size, _ in shapes), default=length)
    if max_size == length:
        return
    active = _probe_bloom_filter(bloom_filter, ~prefix_keys)
    keys, available_tokens = (
        prefix_keys[active],
        _get_text_bounds(tokens, starts[active])[1] - starts[active],
    )
    for size in range(length + 1, min(max_size, available_tokens.max(initial=0)) + 1):
        in_bounds = available_tokens >= size
        active = active[in_bounds]
        available_tokens = available_tokens[in_bounds]
        keys = hash_pairs(keys[in_bounds], tokens.hashes[starts[active] + size - 1])
        for lead in (0, 1):
            if (size, lead) in shapes:
                hits = _probe_bloom_filter(bloom_filter, keys + np.uint64(lead))
                yield build_batch(
                    active[hits], size, lead, keys[hits] + np.uint64(lead)
                )


def _get_text_bounds(
    tokens: Tokens, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end offsets of the text containing each token position."""
    rows = tokens.rows[positions]
    return np.searchsorted(tokens.rows, rows), np.searchsorted(
        tokens.rows, rows, "right"
    )


def _to_record_batch(
    ids: pa.Array, tokens: Tokens, verbatim: bool, length: int, windows: _WindowBatch
) -> pa.RecordBatch:
    starts, sizes = windows.starts, windows.sizes
    rows = tokens.rows[starts]
    offsets = np.append(0, np.cumsum(sizes))
    token_indices = np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
    return pa.record_batch(
        {
            "id": ids.take(rows),
            "verbatim": np.full(len(starts), verbatim),
            "length": np.full(len(starts), length, np.int32),
            "place": starts + windows.leads - np.searchsorted(tokens.rows, rows),
            "first_word": tokens.first_word[starts],
            "last_word": tokens.last_word[starts + sizes - 1],
            "size": sizes.astype(np.int32),
            "lead": windows.leads.astype(np.int32),
            "stem": windows.stems.view(np.int64),
            "key": windows.keys.view(np.int64),
            "fillers": pa.ListArray.from_arrays(offsets, tokens.fillers[token_indices]),
            "back": pa.ListArray.from_arrays(offsets, tokens.back[token_indices]),
        }
    )


def _build_bloom_filter(df: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter of at most 16 MB, setting four bits of one 64-bit cell per key.

    Extended windows also add their prefix key (``stem``), bitwise inverted to distinguish it from a
    full window key.
    """
    prefix_keys = df.filter(F.col("size") > F.col("length")).select(
        F.bitwise_not("stem")
    )
    df = df.select("key").union(prefix_keys)
    n_cells = min(2 ** (8 * df.count()).bit_length(), _MAX_BLOOM_FILTER_CELLS)
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
        for shift in _BLOOM_HASH_SHIFTS
    )
    cells_df = df.groupBy(F.col("key").bitwiseAND(n_cells - 1)).agg(
        F.bit_or(F.expr(mask_expr))
    )
    indices, values = (column.to_numpy() for column in cells_df.toArrow().columns)
    cells = np.zeros(n_cells, np.int64)
    cells[indices] = values
    return cells.view(np.uint64)


def _probe_bloom_filter(bloom_filter: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the indices of the keys that may be in the Bloom filter."""
    cells = bloom_filter[keys.view(np.int64) & (len(bloom_filter) - 1)]
    hits = np.flatnonzero(cells)
    for shift in _BLOOM_HASH_SHIFTS:
        bit = keys[hits] >> np.uint64(shift) & np.uint64(63)
        hits = hits[(cells[hits] >> bit & np.uint64(1)).astype(bool)]
    return hits
