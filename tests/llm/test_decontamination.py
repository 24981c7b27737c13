"""Tests for detecting verbatim and re-parameterised benchmark questions, using synthetic data."""

import re
from itertools import product

import pytest

from casecast.llm import queries
from casecast.llm.decontamination import (
    build_contamination_report,
    drop_contaminated,
    find_matching_passages,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

QUESTION_TEMPLATE = (
    "{0} walks {1} {2} to the market and buys {3} pears for the family. On the way back {4} stops"
    " to rest after half of the {5} {2}. How many {2} are still to go?"
)
SHORT_QUESTION = "which is the longest river that flows into the northern sea"
RACE_QUESTION_TEMPLATE = (
    "{} drove {} {} in {} hours and {} drove {} {} in {} hours. Who was faster?"
)


@pytest.fixture
def benchmark(spark):
    items = [
        (1, QUESTION_TEMPLATE.format("Ann", 6, "miles", 4, "Ann", 6)),
        (2, SHORT_QUESTION),
        (2, SHORT_QUESTION),
        (3, "too short to tell"),
        (4, "1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15"),
        (None, generate_text("nameless", 30)),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string").coalesce(2)
    )


def make_contaminated_text(passage, n_words=40):
    return (
        f"{generate_text(passage, n_words)}\nQuestion: {passage} {generate_text(0, 30)}"
    )


def test_flags_copies_and_consistent_variants(spark, benchmark, either_limits):
    original = QUESTION_TEMPLATE.format("Ann", 6, "miles", 4, "Ann", 6)
    cases = [
        (make_contaminated_text(original, 50_000), [1], False),
        (
            make_contaminated_text(
                original.upper().replace(" ", "\u00a0\n").replace(".", "…")
            ),
            [1],
            False,
        ),
        (
            make_contaminated_text(
                QUESTION_TEMPLATE.format(
                    "Jo Lee", "1,250.5", "km", "twenty-two", "Jo Lee", "1,250.5"
                )
            ),
            [1],
            True,
        ),
        (
            make_contaminated_text(
                QUESTION_TEMPLATE.format("Jo", 8, "km", 3, "Max", 8)
            ),
            None,
            False,
        ),
        (
            make_contaminated_text(QUESTION_TEMPLATE.format("Jo", 8, "km", 3, "Jo", 9)),
            None,
            False,
        ),
        (make_contaminated_text(generate_text("nameless", 30)), [], False),
        (make_contaminated_text(SHORT_QUESTION.replace("sea", "lake")), None, False),
        (make_contaminated_text("too short to tell"), None, False),
        (make_contaminated_text(", ".join(map(str, range(40, 70)))), None, False),
        *((text, None, False) for text in EDGE_CASE_TEXTS),
        *[(SHORT_QUESTION, [2], False)] * 40,
    ]
    docs = make_documents(spark, [text for text, _, _ in cases])
    report = build_contamination_report(docs, benchmark).orderBy("doc_id").collect()
    assert [row[1:] for row in report] == [
        (item_ids is not None, item_ids or [], is_variant)
        for _, item_ids, is_variant in cases
    ]


def test_variant_must_preserve_repeated_values_but_may_add_more(spark, benchmark):
    slot_values = list(
        product(["Jo", "Max"], [7, 8], ["km"], [7, 8], ["Jo", "Max"], [7, 8])
    )
    docs = make_documents(
        spark,
        [
            make_contaminated_text(QUESTION_TEMPLATE.format(*values))
            for values in slot_values
        ],
    )
    report = build_contamination_report(docs, benchmark).orderBy("doc_id").collect()
    assert [row.contaminated for row in report] == [
        values[:2] == values[4:] for values in slot_values
    ]


def test_matches_questions_that_are_mostly_placeholders(spark):
    def format_numbers(start, n_numbers):
        return ", ".join(map(str, range(start, start + n_numbers)))

    ranking_template = (
        "if {} is the best mark that anyone in the class got, rank {}, {}"
    )
    prefix_template = "{}, {}, {} are the marks that"
    items = [
        RACE_QUESTION_TEMPLATE.format("Tom", 60, "miles", 2, "Ann", 45, "miles", 3),
        f"add {format_numbers(1, 20)} together",
        f"multiply {format_numbers(1, 8)}",
        ranking_template.format(99, format_numbers(1, 30), 99),
        prefix_template.format(7, 7, format_numbers(10, 12)),
        prefix_template.format(7, 8, format_numbers(10, 12)) + " the pupils got",
    ]
    cases = [
        (RACE_QUESTION_TEMPLATE.format("Max", 80, "km", 4, "Eva", 30, "km", 5), [0]),
        (RACE_QUESTION_TEMPLATE.format("Max", 80, "km", 4, "Eva", 30, "miles", 5), []),
        (
            RACE_QUESTION_TEMPLATE.format(
                "Max", 80, "km", 4, "Eva", 30, "km", 5
            ).replace("Who was", "we went"),
            [],
        ),
        (f"add {format_numbers(40, 20)} together", [1]),
        (f"add {format_numbers(40, 19)} together", []),
        (f"multiply {format_numbers(40, 8)}", [2]),
        (ranking_template.format(88, format_numbers(40, 30), 88), [3]),
        (ranking_template.format(88, format_numbers(40, 30), 77), []),
        (prefix_template.format(3, 4, format_numbers(40, 12)) + " the pupils got", [5]),
        (format_numbers(40, 60), []),
    ]
    benchmark = spark.createDataFrame(
        list(enumerate(items)), "item_id long, text string"
    )
    docs = make_documents(
        spark,
        [
            doc_text
            for text, _ in cases
            for doc_text in (text, make_contaminated_text(f"{text};"))
        ],
    )
    report = build_contamination_report(docs, benchmark).orderBy("doc_id").collect()
    assert [row[1:] for row in report] == [
        (bool(item_ids), item_ids, bool(item_ids))
        for _, item_ids in cases
        for _ in range(2)
    ]


def test_checks_slots_when_doc_id_is_null(spark, benchmark):
    docs = make_documents(
        spark,
        [make_contaminated_text(QUESTION_TEMPLATE.format("Jo", 8, "km", 3, "Jo", 8))],
        [None],
    )
    assert build_contamination_report(docs, benchmark).collect() == [
        (None, True, [1], True)
    ]


def test_passages_report_word_offsets_and_slot_consistency(spark, benchmark):
    docs = make_documents(
        spark,
        [
            "so then "
            + QUESTION_TEMPLATE.format("Jo", 8, "km", 3, "Max", 8)
            + " the end"
        ],
    )
    (passage,) = find_matching_passages(docs, benchmark).collect()
    assert (passage.first_word, passage.last_word) == (
        2,
        1 + len(QUESTION_TEMPLATE.split()),
    )
    assert (passage.verbatim, passage.consistent, passage.item_ids) == (
        False,
        False,
        [1],
    )


def test_drop_contaminated_removes_whole_documents(spark, benchmark):
    texts = [SHORT_QUESTION, SHORT_QUESTION, SHORT_QUESTION, "clean", "clean", None]
    docs = with_conflicting_columns(make_documents(spark, texts, [1, 1, None, 2, 2, 3]))
    rows = assert_columns_preserved(drop_contaminated(docs, benchmark), docs)
    assert sorted(row.doc_id for row in rows) == [2, 2, 3]


def test_handles_empty_inputs(spark, benchmark):
    assert build_contamination_report(make_documents(spark, []), benchmark).isEmpty()
    assert (
        drop_contaminated(
            make_documents(spark, [SHORT_QUESTION]), benchmark.filter("false")
        ).count()
        == 1
    )


def test_query_flags_exactly_the_documents_with_13_gram_overlap(spark, sample_dir):
    def extract_ngrams(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return {tuple(words[i : i + 13]) for i in range(len(words) - 12)}

    items = queries.read(spark, sample_dir, "benchmark").collect()
    benchmark_ngrams = set().union(*(extract_ngrams(item.text) for item in items))
    expected = {
        row.doc_id
        for row in queries.read(spark, sample_dir).collect()
        if extract_ngrams(row.text) & benchmark_ngrams
    }
    flagged = (
        queries.benchmark_contamination(spark, sample_dir)
        .filter("contaminated")
        .collect()
    )
    assert {row.doc_id for row in flagged} == expected != set()

    docs, benchmark = (
        queries.read(spark, sample_dir, name) for name in ("documents", "benchmark")
    )
    template_matches = find_matching_passages(docs, benchmark).filter(
        "consistent AND NOT verbatim"
    )
    assert {row.doc_id for row in template_matches.collect()} == expected
