"""Case-level train/test splitting with an exact test set size."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casecast.functions.draws import DEFAULT_SEED, HASH_BITS, seeded_hash

TRAIN, TEST = "train", "test"
DEFAULT_TEST_SHARE = 0.2

_BITS_PER_PASS = 12
_MAX_CASES_RANKED = 10_000


def assign_split(
    cases: DataFrame, test_share: float = DEFAULT_TEST_SHARE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``split``: ``test`` for exactly ``ceil(test_share * n_cases)`` cases, else ``train``."""
    is_test = is_sampled(cases, test_share, "split", seed)
    return cases.withColumn("split", F.when(is_test, TEST).otherwise(TRAIN))


def is_sampled(
    cases: DataFrame, share: float, salt: str, seed: int = DEFAULT_SEED
) -> Column:
    """Return a predicate that selects a random sample of exactly ``ceil(share * n_cases)`` cases.

    The cases with the lowest hashes are selected. Only the cutoff is computed, so the predicate is
    a per-row comparison and the cases are never shuffled or ranked. Finding the cutoff scans
    ``trace_id`` several times, so pass a materialized DataFrame.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"a share of the cases lies between 0 and 1, unlike {share}")
    if share == 0:
        return F.lit(False)
    return _in_lowest_fraction(cases, seeded_hash(salt, seed), Fraction(str(share)))


def is_train() -> Column:
    """Return a predicate that selects the training rows."""
    return F.col("split") == TRAIN


def _in_lowest_fraction(cases: DataFrame, case_hash: Column, share: Fraction) -> Column:
    """Select the lowest ``share`` of hashes, finding the cutoff by radix select on leading bits."""
    candidates = cases.select(case_hash.alias("ticket"), "trace_id")
    target_rank = None
    for shift in range(HASH_BITS - _BITS_PER_PASS, -1, -_BITS_PER_PASS):
        leading_bits = F.shiftright("ticket", shift)
        histogram = sorted(candidates.groupBy(leading_bits).count().collect())
        if target_rank is None:
            target_rank = math.ceil(
                share * sum(bucket_size for _, bucket_size in histogram)
            )
        if target_rank == 0:
            return F.lit(False)
        for bucket, bucket_size in histogram:
            if target_rank <= bucket_size:
                candidates = candidates.filter(leading_bits == bucket)
                break
            target_rank -= bucket_size
        if bucket_size <= _MAX_CASES_RANKED:
            break

    case_id = F.col("trace_id").cast("string")
    cutoff_hash, cutoff_case_id = sorted(
        candidates.select("ticket", case_id).collect()
    )[target_rank - 1]
    return (case_hash < cutoff_hash) | (
        (case_hash == cutoff_hash) & (case_id <= cutoff_case_id)
    )
