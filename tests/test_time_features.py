"""Test the time model's features under each strategy for looking up context effects."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from casecast.models.time_features import ContextEffects
from casecast.operators.skew import MAX_BROADCAST_BYTES_SETTING
from tests.builders import find_explode_nodes, settings, stored_tables

CASES_SCHEMA = "trace_id long, sequence array<int>, features array<int>, label double"


@pytest.fixture(scope="module")
def cases(spark):
    rows = [(i, [1 + i % 2, 3], [i], i % 2 * 2.0) for i in range(40)]
    return spark.createDataFrame(rows, CASES_SCHEMA)


@pytest.fixture(scope="module")
def effects(cases):
    return ContextEffects.of(cases, F.col("label"), 1)


def collect_feature_vectors(effects, cases):
    return {
        row.trace_id: row.vector.toArray().tolist()
        for row in effects.attach(cases).collect()
    }


def test_feature_vectors_match_expected_values(spark, effects):
    new_cases = [(1, [2, 3], [1], 0.0), (2, [], [-1], 0.0), (3, [9], [1], 0.0)]
    last_effect = 40 / 45
    path_effect = 20 / 25
    attr_effect = 1 / 6
    assert collect_feature_vectors(
        effects, spark.createDataFrame(new_cases, CASES_SCHEMA).coalesce(1)
    ) == {
        1: pytest.approx(
            [
                last_effect,
                *[last_effect + path_effect] * 5,
                attr_effect,
                attr_effect,
                0,
                path_effect,
                0,
                path_effect,
                2,
            ]
        ),
        2: [0] * 13,
        3: pytest.approx([*[0] * 6, attr_effect, *[0] * 5, 1]),
    }


def test_only_rare_contexts_are_joined(spark, cases, effects):
    with settings(
        spark, {MAX_BROADCAST_BYTES_SETTING: "3000"}
    ), stored_tables() as tables:
        actual = collect_feature_vectors(replace(effects), cases)
    assert actual == collect_feature_vectors(effects, cases)
    assert [n_rows for name, _, n_rows in tables if name == "wanted"] == [2 * 40]


def test_fitting_effects_explodes_precomputed_keys_once(cases):
    with stored_tables() as tables:
        ContextEffects.of(cases, F.col("label"), 1)
    assert ["xxhash64" in node for node in find_explode_nodes(tables, "effects")] == [
        False
    ]


def test_rare_context_lookup_explodes_precomputed_keys(spark, cases, effects):
    with settings(
        spark, {MAX_BROADCAST_BYTES_SETTING: "3000"}
    ), stored_tables() as tables:
        replace(effects).attach(cases)
    assert ["xxhash64" in node for node in find_explode_nodes(tables, "wanted")] == [
        False
    ]
