"""Exact quantiles of integer seconds, without collecting an entire group in one task.

Spark's ``median`` keeps all of a group's distinct values in one aggregation buffer. This module
first counts values per bucket, uses those counts to find the bucket containing the target rank, and
then ranks only the values in that bucket. A task therefore processes one row per bucket of a group
(about 500 for a year of seconds) or the distinct values of one bucket, regardless of row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET_BITS = 16


def exact_quantile(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    fraction: float | Column = 0.5,
    weight: str | None = None,
) -> DataFrame:
    """Return an integer column's quantile as one row of ``keys`` and ``output_col`` per group.

    The quantile is linearly interpolated at the zero-based rank ``fraction * (count - 1)``.
    ``fraction`` may be an expression over the keys. ``weight`` names a column of frequency weights.
    Null keys form their own group, and null values are ignored. ``df`` is scanned twice.
    """
    bucketed = df.filter(F.col(value_col).isNotNull()).select(
        F.struct(*keys, F.lit(fraction).alias("_fraction")).alias("group"),
        F.col(value_col).cast("long").alias("value"),
        F.shiftright(F.col(value_col).cast("long"), _BUCKET_BITS).alias("band"),
        (F.col(weight) if weight else F.lit(1)).alias("count"),
    )
    histogram = bucketed.groupBy("group", "band", "value").agg(
        F.sum("count").alias("count")
    )

    bucket_window = Window.partitionBy("group", "band").orderBy("value")
    ranked = histogram.join(_find_rank_buckets(bucketed), ["group", "band"]).withColumn(
        "before", F.col("before") + F.sum("count").over(bucket_window) - F.col("count")
    )
    bounds = ranked.groupBy("group", "rank").agg(
        F.max(F.when(_contains_rank(F.floor("rank")), F.col("value"))).alias("low"),
        F.max(F.when(_contains_rank(F.ceil("rank")), F.col("value"))).alias("high"),
    )
    interpolation = (F.col("high") - F.col("low")) * (F.col("rank") - F.floor("rank"))
    return bounds.select(
        *[f"group.{key}" for key in keys],
        (F.col("low") + interpolation).alias(output_col),
    )


def exact_quantiles(
    df: DataFrame, value_col: str, fractions: Sequence[float]
) -> list[float | None]:
    """Return several quantiles of an integer column over all rows; each is ``None`` if empty."""
    exploded = df.select(
        value_col,
        F.explode(F.lit([float(fraction) for fraction in fractions])).alias("at"),
    )
    quantiles = dict(
        exact_quantile(exploded, ["at"], value_col, "quantile", F.col("at")).collect()
    )
    return [quantiles.get(fraction) for fraction in fractions]


def exact_median(df: DataFrame, value_col: str) -> float | None:
    """Return the interpolated median of an integer column over all rows, or ``None`` if empty."""
    return exact_quantiles(df, value_col, [0.5])[0]


def _find_rank_buckets(bucketed: DataFrame) -> DataFrame:
    """Return each group's target rank and the one or two buckets holding its neighbouring values."""
    running_window = Window.partitionBy("group").orderBy("band")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_counts = bucketed.groupBy("group", "band").agg(F.sum("count").alias("count"))
    ranked = bucket_counts.withColumns(
        {
            "before": F.sum("count").over(running_window) - F.col("count"),
            "rank": F.col("group._fraction") * (F.sum("count").over(group_window) - 1),
        }
    )
    return ranked.filter(
        _contains_rank(F.floor("rank")) | _contains_rank(F.ceil("rank"))
    ).drop("count")


def _contains_rank(rank: Column) -> Column:
    return (F.col("before") <= rank) & (rank < F.col("before") + F.col("count"))
