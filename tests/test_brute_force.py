"""Test analyses with no SQL equivalent or fitted model against pure-Python references."""

from collections import Counter
from functools import cache
from statistics import mean

import numpy as np
import pytest
from casecast.evaluation.suffix_scores import get_valid_scores
from casecast.models.baselines import forecast_most_frequent_suffix
from casecast.models.markov import compute_expected_remaining
from casecast.operators.lags import count_lags
from casecast.plans import sla
from casecast.sources.tables import read_table
from tests import builders
from tests.builders import KNOWN_ACTIVITIES, get_activity_path, seconds, total_seconds


def reference_edit_distance(left, right):
    @cache
    def suffix_distance(i, j):
        if i == len(left) or j == len(right):
            return len(left) - i + len(right) - j
        substitution_cost = suffix_distance(i + 1, j + 1) + (left[i] != right[j])
        return min(
            substitution_cost,
            suffix_distance(i + 1, j) + 1,
            suffix_distance(i, j + 1) + 1,
        )

    return suffix_distance(0, 0)


def expected_similarities(folder):
    cases = folder.cases()
    activity_by_code = dict(enumerate(KNOWN_ACTIVITIES, 1))
    expected = {}
    for score in folder.tables["suffix_scores"]:
        path, probs = (
            get_activity_path(cases.get(score["trace_id"], [])),
            score["probs"] or [],
        )
        is_valid = len(probs) == 12 and None not in probs and np.isfinite(probs).all()
        if is_valid and 1 <= (score["prefix_len"] or 0) <= len(path):
            predicted_suffix = [
                activity_by_code[code]
                for code in np.argmax(probs, axis=1)
                if code in activity_by_code
            ]
            true_suffix = path[score["prefix_len"] :]
            distance = reference_edit_distance(predicted_suffix, true_suffix)
            similarity = 1 - distance / max(len(predicted_suffix), len(true_suffix), 1)
            expected[score["score_id"]] = (
                len(predicted_suffix),
                len(true_suffix),
                distance,
                similarity,
            )
    return expected


def collect_similarities(df):
    return {
        row.score_id: (
            row.predicted_length,
            row.true_length,
            row.distance,
            row.similarity,
        )
        for row in df.collect()
    }


def test_expected_remaining_with_high_probability_self_loop(spark):
    rows = builders.make_regular_case(
        1, ["Open", *["Retry"] * 100, "Close"], product="tv"
    )
    actual = compute_expected_remaining(
        builders.make_dataframe(spark, "event_log", rows), "product"
    ).collect()
    assert {row.activity: row[2:] for row in actual} == {
        "Open": pytest.approx((1, 101, 60_600)),
        "Retry": pytest.approx((100, 100, 60_000)),
        "Close": (1, 0, 0),
    }


def test_fft_lag_counts_match_brute_force(spark):
    rng = np.random.default_rng(0)
    paths = [rng.choice(list("abc"), size).tolist() for size in (700, 129, 128, 5, 1)]
    max_lags = {"a": 1_000, "b": 37, "c": 0}
    rows = [
        (trace_id, position, len(path), activity, max_lags[activity])
        for trace_id, path in enumerate(paths)
        for position, activity in enumerate(path, 1)
    ]
    steps_df = spark.createDataFrame(
        rows, "trace_id long, position long, n long, activity string, reach long"
    )
    prefixes_df = steps_df.toDF("trace_id", "k", "n", "last_activity", "reach")
    actual = count_lags(prefixes_df, steps_df.drop("reach"), page_events=100).collect()
    assert {row[:3]: row[3] for row in actual} == Counter(
        (activity, lag, later_activity)
        for path in paths
        for index, activity in enumerate(path)
        for lag, later_activity in enumerate(
            path[index + 1 : index + 1 + max_lags[activity]], 1
        )
    )


def test_baseline_handles_very_long_case(spark):
    events_df = spark.range(200_000).selectExpr(
        "0L AS trace_id",
        "id AS event_order",
        "string(id % 3) AS activity",
        "TIMESTAMP_NTZ '2025-01-01' AS start_ts",
        "TIMESTAMP_NTZ '2025-01-01' AS end_ts",
    )
    (row,) = forecast_most_frequent_suffix(
        events_df, events_df.filter("event_order = 0")
    ).collect()
    assert row.support == 66_667
    assert row.predicted_sequence == [str(step % 3) for step in range(1, 100_001)]
