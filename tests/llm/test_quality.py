"""Test text statistics against reference counts and MCD estimates against exhaustive search."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from casecast.llm import queries
from casecast.llm.quality import (
    drop_low_quality,
    assess_quality,
    compute_text_statistics,
)
from casecast.llm.robust import chi_square_quantile, fit_mcd
from casecast.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents,
    generate_text,
    with_conflicting_columns,
    words_of,
)


def reference_statistics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map((text or "").count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def test_statistics_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a a",
        "a a a a a a",
        "x\n\n \n \nx\nx \nx\r\nx",
        "<#1> 50% $&|*",
    ]
    texts += [
        "a b c d e",
        "a b c d e f a b c d e",
        generate_text(1, 50_000) + "\n" + generate_text(1, 300),
    ]
    rows = (
        make_documents(spark, texts)
        .select("doc_id", compute_text_statistics())
        .orderBy("doc_id")
        .collect()
    )
    for text, (_, counts) in zip(texts, rows):
        assert reference_statistics(text).items() <= counts.asDict().items()


def test_chi_square_quantiles_match_tabulated_values():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert chi_square_quantile(0.999, 7) == pytest.approx(24.322, abs=1e-3)


def test_mcd_is_robust_to_clustered_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[400.0, 300.0], [300.0, 400.0]])
    large_group = np.vstack(
        [
            rng.multivariate_normal([50, -20], covariance, 4_000),
            rng.normal(200, 5, (400, 2)),
        ]
    )
    small_group = np.vstack(
        [rng.normal(0, 10, (9, 2)), [[300, 0], [-90, 250], [400, 400]]]
    )
    groups = [large_group, small_group, np.ones((50, 2))]
    rows = [
        (group_id, *map(float, point))
        for group_id, group in enumerate(groups)
        for point in group
    ]
    points_df = materialize(
        spark.createDataFrame(rows, "group long, x double, y double").coalesce(2)
    )
    estimates = {row.group: row for row in fit_mcd(points_df, ["x", "y"]).collect()}

    assert estimates[0].center == pytest.approx([50, -20], abs=2)
    assert np.linalg.inv(np.reshape(estimates[0].precision, (2, 2))) == pytest.approx(
        covariance, rel=0.3
    )
    best_subset = min(
        combinations(small_group, 9),
        key=lambda subset: np.linalg.det(np.cov(np.array(subset).T)),
    )
    assert estimates[1].center == pytest.approx(np.mean(best_subset, axis=0))
    assert (estimates[2].center, estimates[2].log_determinant) == (
        [1, 1],
        pytest.approx(0),
    )


def test_quality_is_assessed_within_peer_groups(spark):
    def make_table_text(seed):
        return " | ".join(words_of(generate_text(seed, 60)))

    input_rows = [
        (generate_text(seed, 20 + 7 * seed), "xx", "web") for seed in range(40)
    ]
    input_rows += [
        (generate_text("long", 30_000), "xx", "web"),
        (generate_text(1, 90), "xx", None),
        (generate_text(2, 90), None, None),
    ]
    input_rows += [(make_table_text(seed), "yy", "tables") for seed in range(20)]
    n_clean = len(input_rows)
    low_quality_texts = [
        make_table_text("stray"),
        generate_text(3, 80).upper().replace(" ", "!! "),
        "a b c d e " * 9,
        *EDGE_CASE_TEXTS,
    ]
    input_rows += [(text, "xx", "web") for text in low_quality_texts]
    texts, languages, sources = map(list, zip(*input_rows))
    docs = with_conflicting_columns(
        make_documents(spark, texts, lang=languages, source=sources)
    )
    rows = assess_quality(docs, min_peers=20).orderBy("doc_id").collect()

    assert [row.kept for row in rows] == [True] * n_clean + [False] * len(
        low_quality_texts
    )
    assert [row.peers for row in rows[40:44]] == [
        "source",
        "language",
        "corpus",
        "source",
    ]
    assert [row.base_failed for row in rows[n_clean:]] == [False, False] + [True] * 6
    assert all((row.distance is None) == row.base_failed for row in rows)


def test_filter_keeps_duplicate_rows_and_null_ids(spark):
    text = generate_text(0, 50)
    docs = with_conflicting_columns(
        make_documents(spark, [text, text, text, None], [1, 1, None, 2])
    )
    rows = assert_columns_preserved(drop_low_quality(docs), docs)
    assert sorted((row.doc_id for row in rows), key=str) == [1, 1, None]


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
def test_handles_corpus_with_no_valid_documents(spark, texts):
    assert [
        row.kept for row in assess_quality(make_documents(spark, texts)).collect()
    ] == [False] * len(texts)


def test_query_agrees_with_labels(spark, sample_dir):
    labels_df = queries.read(spark, sample_dir, "labels")
    joined_df = (
        queries.document_quality(spark, sample_dir)
        .join(labels_df, "doc_id")
        .filter("NOT base_failed")
    )
    is_correct = [row.kept == bool(row.quality) for row in joined_df.collect()]
    assert np.mean(is_correct) > 0.95
