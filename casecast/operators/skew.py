"""Data skew detection and skew-aware joins.

A single case, account or label can make up a third of a log. Classifying a group as skewed only
affects how its rows are distributed across tasks; it never changes a result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StringType, StructType

MAX_GROUP_ROWS_SETTING = "spark.casecast.maxGroupRows"
MAX_BROADCAST_BYTES_SETTING = "spark.casecast.maxBroadcastBytes"

_DEFAULT_MAX_GROUP_ROWS = 200_000
_DEFAULT_MAX_BROADCAST_BYTES = 32 * 2**20
_SAMPLED_ROWS_AT_LIMIT = 100
_MAX_LISTED_GROUPS = 1_000
_SALT_BUCKETS_PER_TASK = 4
_BYTES_PER_FIELD = 16
_SALT_COL = "_salt"


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task should process."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(_DEFAULT_MAX_GROUP_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(spark: SparkSession, n_bytes: int) -> bool:
    """Return whether a table of ``n_bytes`` is within the broadcast threshold."""
    threshold = spark.conf.get(
        MAX_BROADCAST_BYTES_SETTING, str(_DEFAULT_MAX_BROADCAST_BYTES)
    )
    return n_bytes <= int(threshold)


def total_bytes(schema: StructType) -> Column:
    """Return an aggregate expression that estimates the in-memory size of rows with this schema."""
    row_bytes = F.lit(_BYTES_PER_FIELD * len(schema)).cast("long")
    for field in schema:
        if isinstance(field.dataType, StringType) or not isinstance(
            field.dataType, AtomicType
        ):
            row_bytes += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    return F.coalesce(F.sum(row_bytes), F.lit(0))


def detect_skewed_groups(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the rows of skewed groups, or ``None`` if there are none.

    If there are more than ``_MAX_LISTED_GROUPS`` skewed groups, the predicate matches every row.
    """
    skewed_hashes = _top_skewed_keys(
        _estimate_group_sizes(df, keys), keys, _MAX_LISTED_GROUPS + 1
    )
    if not skewed_hashes:
        return None
    return (
        F.lit(True)
        if len(skewed_hashes) > _MAX_LISTED_GROUPS
        else F.xxhash64(*keys).isin(*skewed_hashes)
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    table_bytes: int | None = None,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a ``lookup_df`` with one row per key.

    Broadcasts the lookup table if it is small enough, and otherwise falls back to ``salted_join``.
    Estimating its size costs an extra scan, so pass a materialized table or known ``table_bytes``.
    """
    if table_bytes is None:
        table_bytes = lookup_df.agg(total_bytes(lookup_df.schema)).first()[0]
    if fits_broadcast(df.sparkSession, table_bytes):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, spread_by, how, key_counts)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Shuffle-join a skewed ``df`` to a ``lookup_df`` of any size with one row per key.

    The top 1,000 skewed keys are salted with a hash of the ``spread_by`` columns, using a bucket
    count that scales with each key's row count. Only those keys' lookup rows are replicated. Any
    skewed key beyond them holds less than 0.1% of the rows. ``how`` must be ``left``, ``inner``,
    ``left_semi`` or ``left_anti``. Skewed keys are detected by sampling ``df``, unless
    ``key_counts`` provides a ``count`` per key.
    """
    keys = list(keys)
    # Force a sort-merge join: Spark uses the compressed file size and might otherwise broadcast.
    lookup_df = lookup_df.hint("merge")
    counts_df = _estimate_group_sizes(df, keys) if key_counts is None else key_counts
    buckets_by_hash = _top_skewed_keys(counts_df, keys, _MAX_LISTED_GROUPS)
    if not buckets_by_hash:
        return df.join(lookup_df, keys, how)

    key_hash = F.xxhash64(*keys)
    skewed_buckets = F.map_from_arrays(
        F.lit(list(buckets_by_hash)), F.lit(list(buckets_by_hash.values()))
    )[key_hash]
    n_buckets = (
        F.when(key_hash.isin(*buckets_by_hash), skewed_buckets)
        .otherwise(1)
        .cast("long")
    )
    salted_df = df.withColumn(_SALT_COL, F.pmod(F.xxhash64(*spread_by), n_buckets))
    key_casts = {key: F.col(key).cast(df.schema[key].dataType) for key in keys}
    replicated_df = lookup_df.withColumns(key_casts).withColumn(
        _SALT_COL, F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    return salted_df.join(replicated_df, [*keys, _SALT_COL], how).drop(_SALT_COL)


def _estimate_group_sizes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate each large group's ``count``, shuffling only a small sample of the key columns."""
    fraction = min(1.0, _SAMPLED_ROWS_AT_LIMIT / get_max_group_rows(df.sparkSession))
    sample_df = df.select(*keys).sample(fraction=fraction, seed=0)
    return sample_df.groupBy(*keys).agg((F.count("*") / fraction).alias("count"))


def _top_skewed_keys(
    counts_df: DataFrame, keys: Sequence[str], max_keys: int
) -> dict[int, int]:
    """Map the key hashes of the largest skewed groups to their number of salt buckets."""
    max_rows = get_max_group_rows(counts_df.sparkSession)
    n_partitions = get_shuffle_partitions(counts_df.sparkSession)
    skewed_df = counts_df.filter(F.col("count") > max_rows).select(
        F.xxhash64(*keys), "count"
    )
    return {
        key_hash: min(
            math.ceil(n_rows / max_rows), _SALT_BUCKETS_PER_TASK * n_partitions
        )
        for key_hash, n_rows in skewed_df.orderBy(F.desc("count")).take(max_keys)
    }
