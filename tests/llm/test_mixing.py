"""Test source mixing against hand-computed targets and a reference running sum."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from casecast.llm import queries
from casecast.llm.mixing import (
    make_round_robin_weights,
    mix_sources,
    make_named_weights,
    plan_mix,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents,
    generate_text,
    with_conflicting_columns,
    words_of,
)

# Source weights are 1, 2, 3, 1 in code point order. Of the 3,000-word budget, "a" is capped at
# 3 x 20 and then "b" at 3 x 500, so "Z" and the null source split the remaining 1,440 evenly.
DOC_SIZES_BY_SOURCE = {"Z": [17] * 120, "a": [20], "b": [25] * 20, None: [11] * 40}
TARGETS = {"Z": 720, "a": 60, "b": 1_500, None: 720}


@pytest.fixture
def docs(spark):
    doc_specs = [
        (source, size)
        for source, sizes in DOC_SIZES_BY_SOURCE.items()
        for size in sizes
    ]
    texts = [generate_text(seed, size) for seed, (_, size) in enumerate(doc_specs)] + [
        None,
        "",
    ]
    return with_conflicting_columns(
        make_documents(
            spark, texts, source=[source for source, _ in doc_specs] + ["Z", "b"]
        )
    )


def test_each_source_is_sampled_to_exact_target(docs, either_limits):
    rows = plan_mix(docs, make_round_robin_weights((1, 2, 3))).collect()
    assert len(rows) == 183
    for source, target in TARGETS.items():
        source_rows = sorted(
            (row for row in rows if row.source == source),
            key=lambda row: (row.offset, row.size),
        )
        epochs, remainder = divmod(target, sum(DOC_SIZES_BY_SOURCE[source]))
        offset = 0
        for row in source_rows:
            assert (row.offset, row.source_size, row.target) == (
                offset,
                sum(DOC_SIZES_BY_SOURCE[source]),
                target,
            )
            assert row.taken == epochs * row.size + min(
                max(remainder - offset, 0), row.size
            )
            offset += row.size
        assert sum(row.taken for row in source_rows) == target


def test_mix_matches_plan_regardless_of_partitioning(docs):
    weights = make_round_robin_weights((1, 2, 3))
    rows = assert_columns_preserved(mix_sources(docs.repartition(5), weights), docs)
    word_counts = Counter()
    for row in rows:
        word_counts[row.doc_id] += len(words_of(row.text))
    assert +word_counts == dict(
        plan_mix(docs, weights).filter("taken > 0").select("doc_id", "taken").collect()
    )
    assert len({(row.doc_id, row.epoch) for row in rows}) == len(rows)


def test_named_weights_with_explicit_budget_and_sizes(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 40_000)] * 2
    docs = make_documents(
        spark, texts, [1, 1, None, None, 2, 3] * 2, source=["a"] * 6 + ["b"] * 6
    )
    rows = plan_mix(
        docs, make_named_weights({"a": 1}), budget=100, size=F.lit(10)
    ).collect()
    assert sum(row.taken for row in rows if row.source == "a") == 100
    assert {row.taken for row in rows if row.source == "b"} == {0}
    assert len({row.taken for row in rows if (row.source, row.doc_id) == ("a", 1)}) == 1


@pytest.mark.parametrize(
    "texts", [[], [None, ""], [generate_text(0, 40_000)]], ids=["none", "blank", "long"]
)
def test_single_source_is_sampled_for_one_epoch(spark, texts):
    mixed_df = mix_sources(make_documents(spark, texts), make_round_robin_weights((2,)))
    assert [row.text for row in mixed_df.collect()] == list(filter(None, texts))


def test_query_allocates_full_corpus_budget(spark, sample_dir):
    rows = queries.source_mix(spark, sample_dir).collect()
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    assert all(row.taken <= 3 * row.size for row in rows)
    for source, target in targets.items():
        assert (
            abs(sum(row.taken for row in rows if row.source == source) - target) <= 0.5
        )
