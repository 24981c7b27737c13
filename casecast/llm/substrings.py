"""Cross-document substring deduplication by level-wise n-gram doubling.

Two documents can share a window of words only if they share all of its n-grams, so short n-grams
are compared first. Windows with a shared n-gram remain candidates and are tested again at twice the
n-gram length, until the full window is compared or no candidates remain. An n-gram's hash (the
``name`` column) is computed from the hashes of its halves (Karp, Miller and Rosenberg, 1972).

At each level a window is represented by its minimizer, the n-gram with the smallest hash
(Schleimer, Wilkerson and Aiken, 2003). Equal windows have equal minimizers, so no duplicate is
missed, and adjacent windows usually share a minimizer, so a single row covers several of them.

Each level groups its rows by hash to find the first document containing it, then joins the result
back. Large levels run in a few passes, each of which shuffles one hash partition and then releases
its shuffle files.

Full windows are compared by a 64-bit hash and a 32-bit checksum of their words. A hash collision
between shorter n-grams only keeps a candidate for one more level.
"""

from __future__ import annotations

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casecast.llm.words import WordBatch, flat_map_texts, iter_chunk_slices, hash_ngrams
from casecast.operators.skew import salted_join, get_shuffle_partitions
from casecast.workspace import (
    materialize,
    materialize_and_release,
    eager_shuffle_cleanup,
)

WINDOW_WORDS = 13

# Each pass scans all rows of its level, so past this limit passes get larger, not more numerous.
_MAX_PASSES = 4


def find_repeated_spans(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    initial_ngram_length: int = 4,
    group_windows: int = 1_000_000,
) -> DataFrame:
    """Find spans covered by a ``window`` that also occurs in a document with a smaller ``doc_id``.

    Returns one row per affected document: ``doc_id`` and its sorted ``spans``, each a zero-based,
    half-open word range ``[start, end)``. Words are compared without normalization, and repeats
    within a single document are ignored. ``initial_ngram_length`` and ``group_windows`` (the target
    rows per task in each pass) affect only performance, not the result.

    Null, empty and short texts have no windows, and long texts are never truncated. Rows with a
    null id are skipped. Rows that share a ``doc_id`` are treated as one document, not as duplicates.
    """
    if window < 1 or initial_ngram_length < 1:
        raise ValueError("windows hold at least one word")
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text").filter(
        "doc_id IS NOT NULL"
    )

    ngram_lengths = [min(initial_ngram_length, window)]
    while ngram_lengths[-1] < window:
        # At the last level the halves overlap, unless its length is exactly twice the previous one.
        ngram_lengths.append(min(2 * ngram_lengths[-1], window))

    def find_matches(level: int) -> DataFrame:
        """Return candidates that occur in another document (an earlier one, at the last level)."""
        candidates = materialize_and_release(
            spark, partial(build_candidates, level), "level"
        )
        n_rows = candidates.count()
        if not n_rows:
            return candidates
        n_passes = min(
            math.ceil(n_rows / group_windows / get_shuffle_partitions(spark)),
            _MAX_PASSES,
        )

        def match_partition(partition_id: int) -> DataFrame:
            return _find_cross_document_matches(
                _filter_hash_partition(candidates, partition_id, n_passes),
                ngram_lengths[level] == window,
            )

        matches = [
            materialize_and_release(spark, partial(match_partition, partition_id))
            for partition_id in range(n_passes)
        ]
        return reduce(DataFrame.union, matches)

    def build_candidates(level: int) -> DataFrame:
        candidate_texts = (
            _attach_candidate_ranges(texts, find_matches(level - 1)) if level else texts
        )
        return _select_minimizers(candidate_texts, ngram_lengths[level], window)

    with eager_shuffle_cleanup(spark):
        return materialize_and_release(
            spark,
            lambda: _merge_spans(find_matches(len(ngram_lengths) - 1), window),
            "spans",
        )


def build_repeated_span_report(
    docs: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed``, ``spans`` and the remaining ``text`` per row.

    Edge cases are handled as in ``find_repeated_spans``; a null text stays null and has no words.
    """
    return _apply_span_removal(docs.select("doc_id", "text"), window).select(
        "row.doc_id", "cut.n_words", "cut.n_removed", "spans", "cut.text"
    )


def remove_repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove repeated spans from ``text`` and drop documents whose words are all removed.

    The remaining text keeps its whitespace. A text with no repeated spans is unchanged, even if it
    is null or empty. Edge cases are handled as in ``find_repeated_spans``.
    """
    cleaned = _apply_span_removal(docs, window).filter(
        "cut.n_removed = 0 OR cut.n_removed < cut.n_words"
    )
    updated_row = F.col("row").withField("text", F.col("cut.text"))
    return cleaned.select(updated_row.alias("row")).select("row.*")


def _select_minimizers(texts: DataFrame, ngram_length: int, window: int) -> DataFrame:
    """Emit the minimizer hash (``name``) of each run of candidate windows in ``[start, end)``.

    When the n-gram is the full window, each window gets its own row, with a ``check`` checksum
    column instead of ``end``.
    """
    extra_column = "check" if ngram_length == window else "end"

    def compute_minimizers(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = WordBatch.of(batch["text"])
        rows, word_hashes = words.rows(), words.names()
        starts, hashes = hash_ngrams(word_hashes, rows, ngram_length)
        hashes = _sliding_minimum(hashes, window - ngram_length + 1)
        starts = starts[: len(hashes)]
        candidate_mask = _is_candidate(batch, words, window)[starts]
        starts = starts[candidate_mask]
        hashes = hashes[candidate_mask]
        if ngram_length == window:
            prefix_sums = np.append(np.uint64(0), np.cumsum(word_hashes))
            extra_values = (
                prefix_sums[starts + window] - prefix_sums[starts]
            ) >> np.uint64(32)
        else:
            is_run_start = np.ones(len(starts), bool)
            is_run_start[1:] = (hashes[1:] != hashes[:-1]) | (np.diff(starts) > 1)
            starts, hashes, last_starts = (
                starts[is_run_start],
                hashes[is_run_start],
                starts[np.roll(is_run_start, -1)],
            )
            extra_values = last_starts + 1 - words.first[rows[starts]]
        return pa.record_batch(
            {
                "name": hashes.view(np.int64),
                "doc_id": batch["doc_id"].take(rows[starts]),
                "start": (starts - words.first[rows[starts]]).astype(np.int32),
                extra_column: extra_values.astype(np.int32),
            }
        )

    return flat_map_texts(
        texts,
        compute_minimizers,
        f"name long, doc_id long, start int, {extra_column} int",
    )


def _sliding_minimum(values: np.ndarray, length: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``length`` values."""
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _is_candidate(batch: pa.RecordBatch, words: WordBatch, window: int) -> np.ndarray:
    """Return a mask of the words that start a window not yet pruned by an earlier level."""
    row_offsets = words.first[:-1]
    n_windows = np.maximum(words.counts() - window + 1, 0)

    def to_batch_offsets(boundaries: pa.Array) -> np.ndarray:
        rows = np.repeat(
            np.arange(len(boundaries)), boundaries.value_lengths().to_numpy()
        )
        return row_offsets[rows] + np.minimum(
            boundaries.flatten().to_numpy(), n_windows[rows]
        )

    starts = row_offsets
    ends = row_offsets + n_windows
    if "starts" in batch.schema.names:
        starts = to_batch_offsets(batch["starts"])
        ends = to_batch_offsets(batch["ends"])
    size = words.first[-1] + 1
    return (
        np.cumsum(
            np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
        )
        > 0
    )


def _filter_hash_partition(
    candidates: DataFrame, partition_id: int, n_partitions: int
) -> DataFrame:
    return candidates.filter(F.pmod("name", F.lit(n_partitions)) == partition_id)


def _find_cross_document_matches(
    candidates: DataFrame, only_earlier: bool
) -> DataFrame:
    """Return rows whose hash occurs in another document, or an earlier one if ``only_earlier``."""
    join_keys = [key for key in ("name", "check") if key in candidates.columns]
    key_stats = candidates.groupBy(join_keys).agg(
        F.min("doc_id").alias("first"),
        F.max("doc_id").alias("last"),
        F.count("*").alias("count"),
    )
    shared_keys = materialize(key_stats.filter("first < last").drop("last"), "shared")
    lookup = (
        shared_keys.drop("count") if only_earlier else shared_keys.select(join_keys)
    )
    joined = salted_join(
        candidates,
        lookup,
        join_keys,
        ["doc_id", "start"],
        "inner",
        key_counts=shared_keys,
    )
    return (
        joined.filter("doc_id > first").select("doc_id", "start")
        if only_earlier
        else joined
    )


def _attach_candidate_ranges(texts: DataFrame, matches: DataFrame) -> DataFrame:
    """Keep texts that still have candidates and add their range ``starts`` and ``ends``."""
    # Rows are partitioned by hash, not by document, so map-side aggregation would gain nothing.
    by_document = matches.repartition(
        get_shuffle_partitions(texts.sparkSession), "doc_id"
    )
    ranges = by_document.groupBy("doc_id").agg(
        F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")
    )
    return texts.join(ranges.hint("merge"), "doc_id")


def _merge_spans(matches: DataFrame, window: int) -> DataFrame:
    """Merge each document's overlapping or adjacent windows into spans."""
    start = F.col("start")
    window_spec = Window.partitionBy("doc_id").orderBy("start")
    is_span_start = F.coalesce(
        start - F.lag(start).over(window_spec) > window, F.lit(True)
    )
    is_span_end = F.coalesce(
        F.lead(start).over(window_spec) - start > window, F.lit(True)
    )
    boundaries = matches.select(
        "doc_id",
        F.when(is_span_start, start).alias("start"),
        F.when(is_span_end, start + window).alias("end"),
    )
    boundary_lists = [
        F.sort_array(F.collect_list(column)).alias(column)
        for column in ("start", "end")
    ]
    spans = (
        boundaries.dropna("all", subset=["start", "end"])
        .groupBy("doc_id")
        .agg(*boundary_lists)
    )
    return spans.select("doc_id", F.arrays_zip("start", "end").alias("spans"))


def _apply_span_removal(docs: DataFrame, window: int) -> DataFrame:
    """Return each input ``row`` as a struct, its ``spans`` and ``cut`` (cleaned text and counts)."""
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    # Mark the UDF nondeterministic so a filter on the counts does not make Spark evaluate it twice.
    remove_spans_udf = F.arrow_udf(
        _remove_spans_from_batch, "text string, n_words long, n_removed long"
    ).asNondeterministic()
    return (
        rows.join(find_repeated_spans(docs, window), "doc_id", "left")
        .withColumn("spans", F.coalesce("spans", F.array()))
        .withColumn("cut", remove_spans_udf(F.make_valid_utf8("row.text"), "spans"))
    )


def _remove_spans_from_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            _remove_spans_from_chunk(texts[chunk], spans[chunk])
            for chunk in iter_chunk_slices(texts)
        ]
    )


def _remove_spans_from_chunk(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove each span together with its trailing whitespace."""
    words = WordBatch.of(texts)
    cleaned_texts = []
    n_removed = np.zeros(len(texts), np.int64)
    for row, row_spans in enumerate(spans.to_pylist()):
        starts = words.starts[words.first[row] : words.first[row + 1]]
        position = words.bounds[row]
        end = words.bounds[row + 1] - 1
        segments = []
        for span in row_spans:
            if span["start"] < len(starts):
                segments.append(words.data[position : starts[span["start"]]])
                position = starts[span["end"]] if span["end"] < len(starts) else end
                n_removed[row] += min(span["end"], len(starts)) - span["start"]
        prefix = b"".join(segments)
        cleaned_texts.append(
            prefix.rstrip() if position == end else prefix + words.data[position:end]
        )
    null_mask = texts.is_null().to_numpy(zero_copy_only=False)
    columns = [
        pa.array(cleaned_texts, pa.binary(), mask=null_mask).cast(pa.string()),
        words.counts(),
        n_removed,
    ]
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])
