"""Test substring deduplication against a brute-force index of all word windows."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from casecast.llm import queries
from casecast.llm.substrings import (
    remove_repeated_spans,
    build_repeated_span_report,
    find_repeated_spans,
)
from tests.builders import explain_plan, stored_tables
from tests.compare import assert_same_rows, connect_duckdb
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents,
    generate_text,
    with_conflicting_columns,
    words_of,
)


def reference_removals(texts, window):
    first_doc_by_window, removed_positions = {}, {}
    for doc_id, text in sorted(texts.items()):
        words = words_of(text)
        for start in range(len(words) - window + 1):
            if (
                first_doc_by_window.setdefault(
                    tuple(words[start : start + window]), doc_id
                )
                < doc_id
            ):
                removed_positions.setdefault(doc_id, set()).update(
                    range(start, start + window)
                )
    return removed_positions


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    shared_words = words_of(generate_text("shared", 80))
    corpus = [
        *EDGE_CASE_TEXTS,
        generate_text("long", 60_000),
        generate_text("long", 30_000),
        "la " * 3_000,
        "la " * 14,
    ]
    corpus += [generate_text("copied", 40)] * 30 + [
        generate_text("twice", 20) + " " + generate_text("twice", 20)
    ]
    corpus += [" ".join(rng.choices("ab", k=60)) for _ in range(20)]
    for seed in range(40):
        start = rng.randrange(50)
        passage = " ".join(shared_words[start : start + rng.randint(10, 30)])
        corpus.append(
            f"{generate_text(seed, 15)} {passage}\n{generate_text(-seed - 1, seed % 3)}"
        )
    return dict(zip(rng.sample(range(-(2**62), 2**62, 2**50), len(corpus)), corpus))


@pytest.mark.parametrize(("window", "first_level"), [(13, 4), (50, 7), (2, 1)])
def test_spans_match_brute_force(spark, texts, window, first_level):
    docs = make_documents(spark, list(texts.values()), list(texts))
    actual = {
        row.doc_id: {position for span in row.spans for position in range(*span)}
        for row in find_repeated_spans(
            docs, window, first_level, group_windows=10_000
        ).collect()
    }
    assert actual == reference_removals(texts, window)


def test_span_removal_preserves_whitespace_and_columns(spark):
    passage = " ".join(f"w{i}" for i in range(13))
    input_rows = [
        (1, f"{passage} first"),
        (1, f"{passage} first"),
        (2, f" a\tb\n{passage}\n c  d "),
        (3, passage),
        (4, f"tail {passage}"),
        (5, passage.upper()),
        (6, passage.removesuffix(" w12")),
        (None, passage),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    docs = with_conflicting_columns(
        make_documents(
            spark,
            [text for _, text in input_rows],
            [doc_id for doc_id, _ in input_rows],
        )
    )
    rows = assert_columns_preserved(remove_repeated_spans(docs), docs)
    expected = [*input_rows[:2], (2, " a\tb\nc  d "), (4, "tail"), *input_rows[5:]]
    assert sorted(((row.doc_id, row.text) for row in rows), key=repr) == sorted(
        expected, key=repr
    )


@pytest.mark.parametrize("given", [[], EDGE_CASE_TEXTS])
def test_prefix_doubling_stops_when_nothing_repeats(spark, given):
    rows = (
        build_repeated_span_report(make_documents(spark, given))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.text, row.n_words, row.n_removed) for row in rows] == [
        (text, len(words_of(text)), 0) for text in given
    ]


def test_skewed_windows_use_partial_aggregation_and_salted_joins(
    spark, tight_limits, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(explain_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    docs = make_documents(
        spark, [f"w{doc_id} {generate_text('common', 20)}" for doc_id in range(60)]
    )
    rows = find_repeated_spans(docs).collect()
    assert dict(rows) == {doc_id: [(1, 21)] for doc_id in range(1, 60)}
    assert sum("partial_min(doc_id" in plan for plan in plans) == 3
    assert sum("SortMergeJoin" in plan and "_salt" in plan for plan in plans) == 3
    assert not any("FlatMapGroups" in plan for plan in plans)


def test_adjacent_windows_share_a_row_until_last_level(spark):
    text = " ".join(f"w{i}" for i in range(3_012))
    with stored_tables() as tables:
        rows = find_repeated_spans(make_documents(spark, [text, text])).collect()
    assert dict(rows) == {1: [(0, 3_012)]}
    first_count, second_count, last_count = [
        n_rows for name, _, n_rows in tables if name == "level"
    ]
    assert first_count < 1_500 and second_count < 2_000 and last_count == 6_000


def test_words_differing_in_any_byte_are_not_duplicates(spark):
    # Synthetic words of varying length, some of which end in NUL.
    words = [
        "x" * length + suffix for length in range(1, 20) for suffix in ("", "y", "\0")
    ]
    rows = find_repeated_spans(make_documents(spark, words * 2), window=1).collect()
    assert dict(rows) == {len(words) + i: [(0, 1)] for i in range(len(words))}


def test_query_matches_reference_sql(spark, sample_dir):
    with connect_duckdb(sample_dir) as connection:
        expected = pa.table(connection.sql(queries.REPEATED_PASSAGES_SQL).arrow())
    assert sum(expected["n_removed"].to_pylist()) > 0
    assert_same_rows(queries.repeated_passages(spark, sample_dir).toArrow(), expected)
