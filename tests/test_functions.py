"""Test column expressions against manually computed values."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from casecast.evaluation.metrics import (
    log_loss,
    count_correct_positions,
    count_non_padding_positions,
)
from casecast.functions import sequences
from casecast.functions.clock import parse_utc, seconds_between
from casecast.functions.labels import to_label
from casecast.functions.risk import risk_tier

NAN, INFINITY = float("nan"), float("inf")


def apply(spark, data_type, values, expr_fn):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expr_fn(F.col("x"))).collect()]


def test_risk_tier_boundaries_are_open_by_default(spark):
    durations = [
        99.0,
        100.0,
        101.0,
        149.0,
        150.0,
        151.0,
        199.0,
        200.0,
        201.0,
        NAN,
        None,
    ]
    sla = F.lit(100.0)
    open_tiers = apply(spark, "double", durations, lambda x: risk_tier(x, sla))
    closed_tiers = apply(spark, "double", durations, lambda x: risk_tier(x, sla, True))
    assert open_tiers == [0, 0, 1, 1, 0, 2, 2, 0, 3, 0, 0]
    assert closed_tiers == [0, 0, 1, 1, 1, 2, 2, 2, 3, 0, 0]


def test_seconds_between_truncates_toward_zero_across_dst_change(spark):
    start = datetime(2025, 3, 9, 1, 59, 59, 900000)
    end = datetime(2025, 3, 9, 3, 0, 1, 800000)
    df = spark.createDataFrame([(start, end)], "a timestamp_ntz, b timestamp_ntz")
    durations_df = df.select(seconds_between("a", "b"), seconds_between("b", "a"))
    assert durations_df.first() == (3601, -3601)


def test_parse_utc_accepts_only_valid_timestamps(spark):
    expected_by_input = {
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025-03-09T02:30:00.5Z": datetime(2025, 3, 9, 2, 30, 0, 500000),
        "2025-01-01 00:10:00.123456+05:30": datetime(2024, 12, 31, 18, 40, 0, 123456),
        "2024-02-29T23:00:00-01:15": datetime(2024, 3, 1, 0, 15),
        "2025-02-29 10:00:00": None,
        "2025-01-01 24:00:00": None,
        "2025-01-01 10:00:60": None,
        "2025-01-01 10:00": None,
        "2025-01-01 10:00:00.1234567": None,
        "2025-01-01 10:00:00+0100": None,
        " 2025-01-01 10:00:00": None,
        "-": None,
    }
    assert apply(spark, "string", expected_by_input, parse_utc) == list(
        expected_by_input.values()
    )


def test_to_label_formats_booleans_and_nulls_and_preserves_strings(spark):
    df = spark.createDataFrame(
        [(True, "true"), (False, ""), (None, None)], "a boolean, b string"
    )
    labels = df.select(to_label(df, "a"), to_label(df, "b")).collect()
    assert labels == [("True", "true"), ("False", ""), ("nan", "nan")]


def test_pad_sequence_pads_right_and_truncates_left(spark):
    arrays = [None, [], [1, 2], [1, 2, 2, 3], [1, 2, 2, 3, 4]]
    padded = apply(spark, "array<int>", arrays, lambda x: sequences.pad_sequence(x, 4))
    assert padded == [
        [0, 0, 0, 0],
        [0, 0, 0, 0],
        [1, 2, 0, 0],
        [1, 2, 2, 3],
        [2, 2, 3, 4],
    ]


def test_one_hot_encode_treats_padding_as_a_class(spark):
    matrices = apply(
        spark, "array<int>", [[2, 0]], lambda x: sequences.one_hot_encode(x, 3)
    )
    assert matrices == [[[0, 0, 1], [1, 0, 0]]]


def test_argmax_breaks_ties_by_lowest_index(spark):
    arrays = [[0.4, 0.4, 0.2], [0.1, 0.2, 0.7], [-0.0, 0.0]]
    assert apply(spark, "array<float>", arrays, sequences.argmax) == [0, 2, 0]


def test_decode_skips_padding_and_unknown_codes(spark):
    names = [None, "Open", 'Say "Ω"\\', "", None]
    codes = [2, 0, 3, -1, 4, 9]
    decoded = apply(spark, "array<int>", [codes], lambda x: sequences.decode(x, names))
    assert decoded == [['Say "Ω"\\', ""]]


def test_is_finite_matrix_checks_shape_and_values(spark):
    valid_row = [0.5, 0.5]
    matrices = [[valid_row], None, [], [valid_row, valid_row], [None], [[0.5]]]
    matrices += [[[0.5, value]] for value in (None, NAN, INFINITY, -INFINITY)]
    is_valid = apply(
        spark,
        "array<array<float>>",
        matrices,
        lambda x: sequences.is_finite_matrix(x, 1, 2),
    )
    assert is_valid == [True] + [False] * 9


def test_accuracy_ignores_padding_in_ground_truth(spark):
    pairs = [([2, 3, 0], [2, 1, 0]), ([3, 0, 0], [3, 2, 0]), ([0, 0, 0], [0, 0, 0])]
    df = spark.createDataFrame(pairs, "truth array<int>, said array<int>")
    counts = df.select(
        count_correct_positions("truth", "said"), count_non_padding_positions("truth")
    ).collect()
    assert counts == [(1, 2), (1, 1), (0, 0)]


def test_log_loss_is_finite_at_zero_and_one(spark):
    losses = apply(spark, "double", [0.0, 0.5, 1.0], log_loss)
    assert losses == pytest.approx([16.11809565, 0.69314718, 1e-7])
