"""Target encoding of a case's prefix and attribute labels into numeric features for tree models.

Each context of a case, such as its full prefix, one of its steps or one of its labels, is replaced
by its effect: how far the remaining time of training cases in that context deviates from the
baseline, shrunk towards zero for small samples (Micci-Barreca, 2001). Rare contexts would leak the
target, so their effects are computed out of fold during training.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casecast.errors import ModelError
from casecast.functions.draws import seeded_hash
from casecast.models.context_lookup import (
    RARE_ROWS_COL,
    ContextLookup,
    lookup_batch_values,
)
from casecast.models.inputs import (
    INPUT_COLUMNS,
    context_key,
    explode_contexts,
    label_contexts,
    last_step_context,
    path_contexts,
)
from casecast.operators.quantiles import exact_quantiles
from casecast.operators.skew import lookup_join
from casecast.workspace import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

_NUM_FOLDS = 5
_PRIOR_CASES = 5
# Frequent contexts use the same effect in every fold, so trees can also identify them at inference.
_RARE_CONTEXT_THRESHOLD = 20
_BYTES_PER_CONTEXT = 96


@dataclass(frozen=True)
class TimeScaler:
    """Robust scaler that centres remaining seconds on their median and divides by their spread.

    Under absolute loss each tree shifts a prediction by roughly the step size, which would be
    negligible on unscaled seconds.
    """

    median: float
    spread: float

    @classmethod
    def of(cls, cases: DataFrame) -> TimeScaler:
        """Fit the scaler on the ``remaining`` times of training cases, robustly to outliers."""
        p05, median, p95 = exact_quantiles(cases, "remaining", [0.05, 0.5, 0.95])
        if median is None:
            raise ModelError("there are no training cases to learn from")
        return cls(median, max((p95 - p05) / 4, 1.0))

    def scaled(self) -> Column:
        """Return ``remaining``, centred and scaled."""
        return (F.col("remaining") - self.median) / self.spread

    def label(self) -> Column:
        """Compress outliers in scaled ``remaining`` with asinh, which preserves order and medians."""
        return F.asinh(self.scaled())

    def seconds(self, label: Column) -> Column:
        """Convert a label back to seconds."""
        return F.sinh(label) * self.spread + self.median


@dataclass(frozen=True)
class ContextEffects:
    """A lookup ``table`` of ``effects`` per context: one per fold, then one for inference."""

    table: DataFrame
    n_attributes: int

    @classmethod
    def of(cls, cases: DataFrame, label: Column, n_attributes: int) -> ContextEffects:
        """Fit the last activity's effect on ``label``, and all other effects on the residual."""
        # Decimal sums are exact, so the effects do not depend on row order.
        value = label.cast("decimal(8, 6)").alias("value")
        last_step = last_step_context().alias("last")
        df = cases.select(
            "trace_id", *INPUT_COLUMNS, _fold_index().alias("fold"), value, last_step
        )
        baselines = materialize(
            df.groupBy("last").agg(F.avg("value").alias("usual")), "usual"
        )
        residual = (F.col("value") - F.col("usual")).cast("decimal(8, 6)").alias("left")
        df = lookup_join(df, baselines, ["last"], ["trace_id"])
        df = explode_contexts(
            df, _all_context_keys(n_attributes), "fold", "value", residual
        )

        fold_means = [
            f"double(sum(IF(fold <> {fold}, value, NULL)))"
            f" / (count_if(fold <> {fold}) + {_PRIOR_CASES})"
            for fold in range(_NUM_FOLDS + 1)
        ]
        effects = [
            f"IF(count(*) < {_RARE_CONTEXT_THRESHOLD}, {mean}, {fold_means[-1]})"
            for mean in fold_means
        ]
        target = F.when(F.col("place") > 0, F.col("left")).otherwise(F.col("value"))
        by_context = df.withColumn("value", target).groupBy("key")
        table = by_context.agg(
            F.array(*map(F.expr, effects)).alias("effects"), F.count("*").alias("cases")
        )
        return cls(materialize(table, "effects"), n_attributes)

    def attach(self, cases: DataFrame, out_of_fold: bool = False) -> DataFrame:
        """Add a feature ``vector`` of each case's effects. Unseen contexts have no effect."""
        n_scalar = len(_scalar_context_keys(self.n_attributes))
        n_paths = len(path_contexts())
        broadcast_effects = self._lookup.broadcast

        @F.arrow_udf("array<double>")
        def build_features(
            keys: pa.Array, rare_rows: pa.Array, folds: pa.Array, n_steps: pa.Array
        ) -> pa.Array:
            values, indices = lookup_batch_values(
                keys, broadcast_effects.value, rare_rows
            )
            fold_effects = np.full((len(values), _NUM_FOLDS + 1), np.nan)
            fold_effects[np.array(values.is_valid())] = np.array(
                values.flatten()
            ).reshape(-1, _NUM_FOLDS + 1)
            key_counts = keys.value_lengths().to_numpy()
            effects = fold_effects[indices, np.repeat(folds.to_numpy(), key_counts)]
            return _build_feature_vectors(
                effects, key_counts, n_steps.to_numpy(), n_scalar, n_paths
            )

        keys = _all_context_keys(self.n_attributes)
        fold = _fold_index() if out_of_fold else F.lit(_NUM_FOLDS)
        vector = array_to_vector(
            build_features(keys, RARE_ROWS_COL, fold, F.size("sequence"))
        )
        return (
            self._lookup.with_rare_rows(cases, keys)
            .withColumn("vector", vector)
            .drop(RARE_ROWS_COL)
        )

    @cached_property
    def _lookup(self) -> ContextLookup:
        return ContextLookup.of(self.table, "effects", F.lit(_BYTES_PER_CONTEXT))


def _fold_index() -> Column:
    return (seeded_hash("effect") % _NUM_FOLDS).cast("int")


def _scalar_context_keys(n_attributes: int) -> list[Column]:
    """Return the context keys that occur once per case, starting with the last activity's."""
    last_step = last_step_context()
    return [
        last_step,
        *path_contexts(),
        *label_contexts(n_attributes),
        *label_contexts(n_attributes, last_step),
    ]


def _all_context_keys(n_attributes: int) -> Column:
    """Return a case's scalar keys, then one key per distinct activity, then one key per step."""
    activity_keys = F.transform(
        F.array_distinct("sequence"), lambda code: context_key("seen", code)
    )
    step_keys = F.transform(
        "sequence", lambda code, index: context_key("step", index, code)
    )
    return F.concat(
        F.array(*_scalar_context_keys(n_attributes)), activity_keys, step_keys
    )


def _build_feature_vectors(
    effects: np.ndarray,
    key_counts: np.ndarray,
    n_steps: np.ndarray,
    n_scalar: int,
    n_paths: int,
) -> pa.Array:
    """Build each case's vector: scalar effects, min and max activity and step effects, and length.

    ``effects`` is a flat array in ``_all_context_keys`` order, with ``key_counts`` entries per case
    and NaN for unseen contexts.
    """
    ends = np.cumsum(key_counts)
    scalar_effects = np.nan_to_num(
        effects[(ends - key_counts)[:, None] + np.arange(n_scalar)]
    )
    scalar_effects[:, 1 : 1 + n_paths] += scalar_effects[:, :1]
    boundaries = np.column_stack(
        [ends - key_counts + n_scalar, ends - n_steps, ends]
    ).ravel()
    mins, maxs = (
        ufunc.reduceat(np.append(effects, np.nan), boundaries)
        for ufunc in (np.fmin, np.fmax)
    )
    extremes = np.nan_to_num(
        np.column_stack([mins[::3], maxs[::3], mins[1::3], maxs[1::3]])
    )
    extremes[n_steps == 0] = 0
    vectors = np.column_stack([scalar_effects, extremes, n_steps])
    return pa.ListArray.from_arrays(
        np.arange(len(key_counts) + 1) * vectors.shape[1], vectors.ravel()
    )
