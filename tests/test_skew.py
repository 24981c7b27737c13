"""Test scans, joins, quantiles and the train/test split against Python, with and without skew."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from casecast.functions.draws import sample_cut_point
from casecast.operators import sampling, skew
from casecast.operators.quantiles import exact_median, exact_quantile
from casecast.operators.sampling import assign_split
from casecast.operators.scan import with_row_number, scan_groups
from casecast.operators.skew import detect_skewed_groups, lookup_join
from tests import builders

NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    keys = (
        ["hot"] * 300 + [None] * 60 + [f"key-{rng.randrange(40)}" for _ in range(200)]
    )
    return [
        (key, position, rng.choice([None, -3, 5, 11]))
        for position, key in enumerate(keys)
    ]


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame(rows[::-1], "key string, place long, value long")


def largest_task_share(df):
    hot_key_df = df.select("key", F.spark_partition_id().alias("task")).filter(
        "key = 'hot'"
    )
    rows_per_task = Counter(row.task for row in hot_key_df.collect())
    return max(rows_per_task.values()) / rows_per_task.total()


def test_scan_groups_matches_python_reference(table, rows, either_limits):
    result_df = scan_groups(
        table,
        ["key"],
        ["place"],
        first={"opening": "value"},
        previous={"before": "value"},
        following={"after": "value"},
        running={"so_far": F.col("value") * F.col("before")},
        totals={"total": F.col("value")},
    )
    groups = defaultdict(list)
    for key, position, value in rows:
        groups[key].append((position, value))

    expected = set()
    for key, group in groups.items():
        values = [None, *(value for _, value in group), None]
        running_sum = 0
        for (position, value), prev_value, next_value in zip(group, values, values[2:]):
            running_sum += (value or 0) * (prev_value or 0)
            total = sum(filter(None, values))
            expected.add(
                (
                    key,
                    position,
                    value,
                    values[1],
                    prev_value,
                    next_value,
                    running_sum,
                    total,
                )
            )
    assert Counter(map(tuple, result_df.collect())) == Counter(expected)


def test_global_row_number_avoids_single_partition(table, rows, either_limits):
    numbered_df = with_row_number(table, [], [-F.col("place")], "number")
    assert {(row.place, row.number) for row in numbered_df.collect()} == {
        (position, len(rows) - position) for _, position, _ in rows
    }
    assert "SinglePartition" not in builders.explain_plan(numbered_df)


def test_detect_skewed_groups_flags_only_oversized_groups(table, tight_limits):
    skewed_df = table.filter(detect_skewed_groups(table, ["key"]))
    assert {row.key for row in skewed_df.collect()} == {"hot", None}
    assert detect_skewed_groups(table, ["place"]) is None


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, table, either_limits, how):
    lookup_rows = [("hot", 1), ("key-3", 2), (None, 3), ("absent", 4)]
    lookup_df = spark.createDataFrame(lookup_rows, "key string, n int")
    joined_df = lookup_join(table, lookup_df, ["key"], ["place"], how)
    assert Counter(joined_df.collect()) == Counter(
        table.join(lookup_df, "key", how).collect()
    )


def test_scan_distributes_skewed_group_across_tasks(spark, table, tight_limits):
    with builders.settings(
        spark, NO_AQE_OR_BROADCAST_CONF | {"spark.sql.shuffle.partitions": "16"}
    ):
        assert (
            largest_task_share(with_row_number(table, ["key"], ["place"], "number"))
            < 0.35
        )


def test_lookup_join_distributes_skewed_key_across_tasks(spark, table, tight_limits):
    lookup_df = spark.createDataFrame([("hot", 1)], "key string, n int")
    with builders.settings(spark, NO_AQE_OR_BROADCAST_CONF):
        assert largest_task_share(table.join(lookup_df, "key", "left")) == 1
        assert (
            largest_task_share(lookup_join(table, lookup_df, ["key"], ["place"])) < 0.6
        )


def test_handles_more_skewed_keys_than_max_listed_groups(
    spark, table, rows, tight_limits, monkeypatch
):
    monkeypatch.setattr(skew, "_MAX_LISTED_GROUPS", 1)
    assert table.filter(detect_skewed_groups(table, ["key"])).count() == len(rows)
    max_row_numbers_df = (
        with_row_number(table, ["key"], ["place"], "number")
        .groupBy("key")
        .max("number")
    )
    assert dict(max_row_numbers_df.collect()) == Counter(key for key, _, _ in rows)

    # Only the most skewed key is salted, so the rest of a large table is never replicated.
    filled_df = table.fillna("warm", "key")
    lookup_df = filled_df.select("key").distinct()
    with builders.settings(spark, NO_AQE_OR_BROADCAST_CONF):
        joined_df = lookup_join(filled_df, lookup_df, ["key"], ["place"], "inner")
        key_partitions = joined_df.select("key", F.spark_partition_id()).collect()
    tasks_per_key = Counter(key for key, _ in set(key_partitions))
    assert len(key_partitions) == len(rows)
    assert [key for key, n_tasks in tasks_per_key.items() if n_tasks > 1] == ["hot"]


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["a", "b", None]),
            st.integers(-(10**6), 10**6)
            | st.sampled_from([-65536, -1, 0, 65535, 65536]),
            st.integers(1, 5),
        ),
        min_size=12,
    ),
    st.sampled_from([0.0, 0.1, 0.5, 0.9, 1.0]),
)
def test_quantiles_match_numpy(spark, weighted_rows, fraction):
    df = spark.createDataFrame(weighted_rows, "key string, value long, times long")
    quantiles_df = exact_quantile(
        df, ["key"], "value", "quantile", fraction, weight="times"
    )
    groups = defaultdict(list)
    for key, value, weight in weighted_rows:
        groups[key] += [value] * weight
    expected = {key: np.quantile(values, fraction) for key, values in groups.items()}
    assert dict(quantiles_df.collect()) == pytest.approx(expected)


def test_median_interpolates_between_distant_values_and_ignores_nulls(spark):
    df = spark.createDataFrame([(-(10**9),), (None,), (10**9 + 1,)], "value long")
    assert exact_median(df, "value") == 0.5
    assert exact_median(df.filter("value IS NULL"), "value") is None


def get_holdout_trace_ids(cases_df, **options):
    holdout_df = assign_split(cases_df, **options).filter("split = 'test'")
    return {row.trace_id for row in holdout_df.collect()}


@pytest.mark.parametrize(
    "n_cases, n_test", [(0, 0), (1, 1), (15, 3), (16, 4), (5001, 1001)]
)
def test_holdout_size_is_20_percent_rounded_up(spark, n_cases, n_test):
    assert len(get_holdout_trace_ids(spark.range(n_cases).toDF("trace_id"))) == n_test


def test_split_depends_only_on_seed(spark, monkeypatch):
    cases_df = spark.range(20_000).toDF("trace_id")
    holdout_ids = get_holdout_trace_ids(cases_df)
    assert 0.18 < sum(trace_id < 10_000 for trace_id in holdout_ids) / 10_000 < 0.22
    assert get_holdout_trace_ids(cases_df, seed=1) != holdout_ids
    monkeypatch.setattr(sampling, "_MAX_CASES_RANKED", 1)
    assert get_holdout_trace_ids(cases_df.repartition(7)) == holdout_ids


def test_cut_points_are_uniform(spark):
    cases_df = spark.range(8_000).toDF("trace_id")
    counts = dict(cases_df.groupBy(sample_cut_point(F.lit(5))).count().collect())
    assert sorted(counts) == [1, 2, 3, 4]
    assert all(abs(count - 2_000) < 4 * math.sqrt(2_000) for count in counts.values())
    assert cases_df.select(sample_cut_point(F.lit(1))).distinct().collect() == [(1,)]
