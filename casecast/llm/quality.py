"""Quality filtering that rejects statistical outliers within each language and source.

Two base rules apply first: a document must have at least ten words, and at most 20% of them may be
in repeated phrases. Each remaining document is represented by a feature vector of transformed
statistics. It is rejected if its Mahalanobis distance from the robust centre of its peer group
exceeds a threshold derived from a multivariate normal distribution.
"""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casecast.llm.robust import (
    chi_square_quantile,
    fit_mcd,
    squared_mahalanobis_distance,
)
from casecast.llm.words import (
    WHITE_SPACE,
    WordBatch,
    make_byte_class_table,
    hash_pairs,
    apply_text_udf,
    hash_ngrams,
)
from casecast.operators.skew import lookup_join
from casecast.workspace import materialize, materialize_and_release

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
PHRASE_WORDS = 5

_COUNTED_BYTE_CLASSES = {
    # Every code point has exactly one byte that is not a UTF-8 continuation.
    "word_chars": make_byte_class_table(
        set(range(256)) - set(range(0x80, 0xC0)) - set(WHITE_SPACE)
    ),
    "n_symbols": make_byte_class_table(b"#*$%&|<>"),
    "n_capitals": make_byte_class_table(string.ascii_uppercase.encode()),
    "n_digits": make_byte_class_table(string.digits.encode()),
    "n_punctuation": make_byte_class_table(string.punctuation.encode()),
}
STATISTICS = (
    "n_words",
    *_COUNTED_BYTE_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_echoes",
)

# Each entry is (numerator, denominator, smoothing, scale). Smoothing is added to the denominator so
# that a single occurrence in a short text does not inflate the ratio. Scale is the smallest
# meaningful spread after the square root transform.
_RATIO_FEATURES = {
    "symbols": ("n_symbols", "word_chars", 200, 0.03),
    "capitals": ("n_capitals", "word_chars", 200, 0.05),
    "digits": ("n_digits", "word_chars", 200, 0.08),
    "punctuation": ("n_punctuation", "word_chars", 200, 0.03),
    "repeated_lines": ("n_dup_lines", "n_lines", 5, 0.1),
    "repeated_words": ("n_repeat_words", "n_words", 40, 0.1),
    "echoes": ("n_echoes", "n_words", 20, 0.06),
}
_WORD_LENGTH_SPREAD = 0.12
FEATURES = ("word_length", *_RATIO_FEATURES)


def compute_text_statistics(text: Column | str = "text") -> Column:
    """Return a struct of ``STATISTICS`` for the full text, all 0 if it is null or empty.

    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts duplicates of an earlier line.
    ``n_repeat_words`` counts words covered by 5-grams that occur more than once, and ``n_echoes``
    counts words identical to the previous word.
    """
    return apply_text_udf(
        _compute_batch_statistics,
        ", ".join(f"{name} long" for name in STATISTICS),
        text,
    )


def assess_quality(
    docs: DataFrame,
    support: float = 0.75,
    coverage: float = 0.9999,
    min_peers: int = 100,
) -> DataFrame:
    """Return ``doc_id``, ``STATISTICS``, ``base_failed``, ``peers``, ``distance`` and ``kept`` per row.

    A document that passes the base rules is kept if its ``distance`` is within the ``coverage``
    quantile for a multivariate normal distribution. Its peer group (``peers``) is all passing
    documents with the same language and source. A group smaller than ``min_peers`` falls back to
    the language, then to the whole corpus. ``support`` is the fraction of the group used for the
    minimum covariance determinant (MCD) estimate.

    Null and empty texts fail the base rules and have a null distance. A null language or source is
    treated as a regular group. Rows are not deduplicated, and null ids are assessed as usual.
    """

    def build() -> DataFrame:
        stats = docs.select(
            "doc_id", "lang", "source", compute_text_statistics().alias("counts")
        )
        stats = materialize(
            stats.select("doc_id", "lang", "source", "counts.*"), "counts"
        )
        is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
            "n_words"
        )
        base_failed = (F.col("n_words") < MIN_WORDS) | is_repetitive
        df = stats.withColumns(
            {
                "base_failed": base_failed,
                "cell": _peer_group_key("source"),
                **_build_features(),
            }
        )

        peer_groups = _assign_peer_groups(df.where(~base_failed), min_peers)
        df = lookup_join(df, peer_groups, ["cell"], ["doc_id"])
        feature_vectors = df.where(~base_failed).select(
            "doc_id", F.explode("member_of").alias("group"), *FEATURES
        )
        estimates = fit_mcd(materialize(feature_vectors, "points"), FEATURES, support)

        df = lookup_join(df, materialize(estimates, "estimates"), ["group"], ["doc_id"])
        df = df.withColumn(
            "distance",
            F.when(~base_failed, F.sqrt(squared_mahalanobis_distance(FEATURES))),
        )
        is_inlier = (
            F.col("distance") <= chi_square_quantile(coverage, len(FEATURES)) ** 0.5
        )
        is_kept = (~base_failed & is_inlier).alias("kept")
        return df.select(
            "doc_id", *STATISTICS, "base_failed", "peers", "distance", is_kept
        )

    return materialize_and_release(docs.sparkSession, build, "quality")


def drop_low_quality(docs: DataFrame, **kwargs: float) -> DataFrame:
    """Return the rows of ``docs`` that pass ``assess_quality``.

    Rows with a duplicate or null ``doc_id`` are all dropped if any one of them is rejected.
    """
    rejected_ids = (
        assess_quality(docs, **kwargs).where("NOT kept").select("doc_id").distinct()
    )
    return docs.join(
        rejected_ids, docs["doc_id"].eqNullSafe(rejected_ids["doc_id"]), "left_anti"
    )


def _build_features() -> dict[str, Column]:
    """Return length-normalised feature columns, transformed to be approximately normal."""
    word_length = F.log(F.try_divide("word_chars", "n_words")) / _WORD_LENGTH_SPREAD
    return {"word_length": word_length} | {
        name: F.sqrt(F.col(numerator) / (F.col(denominator) + smoothing)) / scale
        for name, (numerator, denominator, smoothing, scale) in _RATIO_FEATURES.items()
    }


def _peer_group_key(level: str) -> Column:
    """Return the peer group key at ``level``. JSON encoding keeps null distinct from any name."""
    columns = {"source": ["lang", "source"], "language": ["lang"], "corpus": []}[level]
    return F.xxhash64(F.to_json(F.struct(F.lit(level).alias("peers"), *columns)))


def _assign_peer_groups(df: DataFrame, min_peers: int) -> DataFrame:
    """Assign peer groups to each ``cell``, a (language, source) pair.

    ``group`` is the group the cell is scored against, and ``member_of`` lists all groups whose
    estimates it contributes to.
    """
    cell_counts = materialize(df.groupBy("lang", "source").count(), "cells")
    cell_counts = cell_counts.select(
        _peer_group_key("source").alias("cell"),
        _peer_group_key("language").alias("language"),
        "count",
    )
    has_enough_peers = F.col("count") >= min_peers
    languages = cell_counts.groupBy("language").agg(
        (F.sum("count") >= min_peers).alias("common"),
        F.bool_or(~has_enough_peers).alias("has_small_cell"),
    )
    languages = materialize(languages, "languages")
    has_rare_language = not languages.where("NOT common").isEmpty()

    is_common_language = F.col("common")
    corpus_key = _peer_group_key("corpus")
    member_of = F.array(
        F.when(has_enough_peers, F.col("cell")),
        F.when(is_common_language & F.col("has_small_cell"), F.col("language")),
        F.when(F.lit(has_rare_language), corpus_key),
    )
    assignments = lookup_join(cell_counts, languages, ["language"], ["cell"]).select(
        "cell",
        F.when(has_enough_peers, "source")
        .when(is_common_language, "language")
        .otherwise("corpus")
        .alias("peers"),
        F.array_compact(member_of).alias("member_of"),
    )
    return materialize(assignments.withColumn("group", F.col("member_of")[0]), "peers")


def _compute_batch_statistics(texts: pa.Array) -> pa.Array:
    words = WordBatch.of(texts)
    n_lines, n_distinct_lines = np.zeros((2, len(texts)), np.int64)
    for row, (start, end) in enumerate(zip(words.bounds, words.bounds[1:] - 1)):
        lines = list(filter(bytes.strip, words.data[start:end].split(b"\n")))
        n_lines[row], n_distinct_lines[row] = len(lines), len(set(lines))
    columns = [
        words.counts(),
        *map(words.count_bytes, _COUNTED_BYTE_CLASSES.values()),
        n_lines,
        n_lines - n_distinct_lines,
        *_count_repetitions(words),
    ]
    return pa.StructArray.from_arrays(columns, STATISTICS)


def _count_repetitions(words: WordBatch) -> list[np.ndarray]:
    """Return per-text counts of words in repeated n-grams and of consecutive duplicate words."""
    row_indices = words.rows()
    word_hashes = words.hashes()
    adjacent_duplicates = np.flatnonzero(
        (np.diff(word_hashes) == 0) & (np.diff(row_indices) == 0)
    )
    ngram_starts, ngram_hashes = hash_ngrams(word_hashes, row_indices, PHRASE_WORDS)
    repeated_starts = ngram_starts[
        pd.Index(hash_pairs(row_indices[ngram_starts], ngram_hashes)).duplicated(
            keep=False
        )
    ]
    in_repeated_ngram = np.zeros(len(row_indices), bool)
    for offset in range(PHRASE_WORDS):
        in_repeated_ngram[repeated_starts + offset] = True
    return [
        np.bincount(row_indices[indexer], minlength=len(words.first) - 1)
        for indexer in (in_repeated_ngram, adjacent_duplicates)
    ]
