"""Minimum covariance determinant (MCD) estimation for any number of groups of any size.

The MCD is the mean and covariance of the most concentrated subset of a group, which makes it robust
to outliers. It is fitted with concentration steps (Rousseeuw and Van Driessen, 1999): compute each
point's distance from the current estimate, then re-estimate from the closest subset.

Each step is a single aggregation over all points. Moments are summed per shell (a narrow distance
bin), so a group of any size is reduced to a few hundred rows before the shuffle. The shell at the
subset boundary gets a fractional weight, which also weights tied points equally.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casecast.operators.skew import lookup_join
from casecast.workspace import materialize

_ESTIMATE_SCHEMA = (
    "center array<double>, precision array<double>, log_determinant double"
)
_SHELLS_PER_LOG_UNIT = 32
_TOLERANCE = 1e-3


def fit_mcd(
    points: DataFrame, features: Sequence[str], support: float = 0.75
) -> DataFrame:
    """Fit each ``group``, returning ``center``, row-major ``precision`` and ``log_determinant``.

    ``support`` is the fraction of each group used for the estimate. Scale features so that one unit
    is the smallest meaningful spread, because the covariance is regularized by adding 1 to every
    variance (Boudt et al., 2020). This keeps near-constant features from making it singular.

    Each group is initialized twice, from its medians and from its means. Both runs iterate until
    the determinant stops decreasing, and the estimate with the smaller determinant is returned.
    ``points`` is scanned on every iteration.
    """
    if not 0.5 <= support < 1:
        raise ValueError(
            "the support is at least half of a group, and less than all of it"
        )
    n_features = len(features)
    # Correct for truncation: the central subset of a normal distribution underestimates covariance.
    consistency_factor = support / chi_square_cdf(
        chi_square_quantile(support, n_features), n_features + 2
    )

    active = materialize(_build_initial_estimates(points, features), "estimates")
    converged = []
    while n_active := active.count():
        shells = _compute_shell_moments(
            points, features, active, n_active * 8 * (n_features + 4) ** 2
        )
        updated = shells.groupBy("group", "start").applyInArrow(
            lambda table: _run_concentration_step(
                table, n_features, support, consistency_factor
            ),
            f"group long, start int, {_ESTIMATE_SCHEMA}, settled boolean",
        )
        updated = materialize(updated, "estimates")
        converged.append(updated.filter("settled").drop("settled"))
        active = updated.filter("NOT settled").drop("settled")

    estimate = F.struct("center", "precision", "log_determinant")
    best = F.min_by(estimate, F.struct("log_determinant", "start")).alias("best")
    final_estimates = reduce(DataFrame.union, converged, active)
    return final_estimates.groupBy("group").agg(best).select("group", "best.*")


def squared_mahalanobis_distance(features: Sequence[str]) -> Column:
    """Return the squared Mahalanobis distance, using the row's ``center`` and ``precision``."""
    deviations = [f"(`{name}` - center[{i}])" for i, name in enumerate(features)]
    terms = (
        f"{1 if i == j else 2} * precision[{i * len(features) + j}] * {deviations[i]} * {deviations[j]}"
        for i, j in combinations_with_replacement(range(len(features)), 2)
    )
    return F.greatest(F.expr(" + ".join(terms)), F.lit(0.0))


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF with ``dof`` degrees of freedom at ``value``."""
    shape, half_value = dof / 2, value / 2
    powers = (shape + k for k in range(int(value) + 100))
    return sum(
        math.exp(power * math.log(half_value) - half_value - math.lgamma(power + 1))
        for power in powers
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert the chi-square CDF with ``dof`` degrees of freedom by bisection."""
    low, high = 0.0, 4.0 * dof + 200
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def _build_initial_estimates(points: DataFrame, features: Sequence[str]) -> DataFrame:
    # Rounding bounds the number of distinct values that an exact median has to count.
    medians = F.array(*[F.median(F.round(name, 1)) for name in features])
    means = F.array(*[F.avg(name) for name in features])
    return (
        points.groupBy("group")
        .agg(F.array(medians, means).alias("centers"))
        .select(
            "group",
            F.posexplode("centers").alias("start", "center"),
            F.lit(np.eye(len(features)).ravel()).alias("precision"),
            F.lit(math.inf).alias("log_determinant"),
        )
    )


def _compute_shell_moments(
    points: DataFrame, features: Sequence[str], estimates: DataFrame, n_bytes: int
) -> DataFrame:
    """Aggregate the point count, sums and sums of products per estimate and distance shell."""
    joined = lookup_join(points, estimates, ["group"], points.columns, "inner", n_bytes)
    shell = F.floor(
        F.log1p(squared_mahalanobis_distance(features)) * _SHELLS_PER_LOG_UNIT
    ).alias("shell")
    products = [
        F.col(a) * F.col(b) for a, b in combinations_with_replacement(features, 2)
    ]
    moments = F.array(*[F.sum(term) for term in (F.lit(1.0), *features, *products)])
    by_shell = joined.groupBy("group", "start", "log_determinant", shell)
    return by_shell.agg(moments.alias("moments"))


def _run_concentration_step(
    shells: pa.Table, n_features: int, support: float, consistency_factor: float
) -> pa.Table:
    """Re-estimate from the innermost shells that cover the ``support`` fraction of the points."""
    shells = shells.sort_by("shell")
    moments = np.stack(shells["moments"].to_numpy())
    counts = moments[:, 0]
    support_size = support * counts.sum()
    weights = ((support_size - (np.cumsum(counts) - counts)) / counts).clip(0, 1)
    center, upper_triangle = np.split(
        weights @ moments[:, 1:] / support_size, [n_features]
    )

    second_moments = np.zeros((n_features, n_features))
    second_moments[np.triu_indices(n_features)] = second_moments.T[
        np.triu_indices(n_features)
    ] = upper_triangle
    covariance = consistency_factor * (
        second_moments - np.outer(center, center)
    ) + np.eye(n_features)
    log_determinant = np.linalg.slogdet(covariance).logabsdet
    return pa.table(
        {
            "group": shells["group"][:1],
            "start": shells["start"][:1],
            "center": [center],
            "precision": [np.linalg.inv(covariance).ravel()],
            "log_determinant": [log_determinant],
            "settled": [
                not log_determinant < shells["log_determinant"][0].as_py() - _TOLERANCE
            ],
        }
    )
