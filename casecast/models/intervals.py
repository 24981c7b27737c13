"""Prediction intervals for the remaining time, using split conformal prediction."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casecast.errors import ModelError
from casecast.functions.draws import DEFAULT_SEED
from casecast.models.inputs import cached_for_fitting
from casecast.models.time_features import ContextEffects, TimeScaler
from casecast.operators.encoder import Encoder
from casecast.operators.quantiles import exact_quantiles
from casecast.operators.sampling import is_sampled
from casecast.workspace import materialize

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# The asinh transform is roughly linear up to this fraction of the spread, and logarithmic above it.
_LINEAR_RANGE = 0.25

# Residuals are quantized to millionths because exact quantiles are computed over integers.
_ERROR_QUANTIZATION_SCALE = 1_000_000


@dataclass(frozen=True)
class IntervalModel:
    """A random forest point estimate, with residual quantiles as ``offsets`` around it.

    Both are on an asinh (nearly logarithmic) scale, so intervals widen with the predicted time.
    Half of the training cases fit the forest and the other half form the calibration set, since
    in-sample residuals would make the intervals too narrow.
    """

    effects: ContextEffects
    forest: RandomForestRegressionModel
    unit: float
    offsets: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        cases: DataFrame,
        encoder: Encoder,
        quantiles: Mapping[str, float] = QUANTILES,
    ) -> IntervalModel:
        """Fit the named ``quantiles`` of ``remaining`` on materialized cases' model inputs."""
        unit = TimeScaler.of(cases).spread * _LINEAR_RANGE
        cases = cases.withColumn("label", F.asinh(F.col("remaining") / unit))
        in_fit_split = is_sampled(cases, 0.5, "forest")
        effects = ContextEffects.of(
            cases.filter(in_fit_split), F.col("label"), len(encoder.attributes)
        )
        fit_cases = effects.attach(cases.filter(in_fit_split), out_of_fold=True)
        with cached_for_fitting(
            fit_cases, ["trace_id"], ["vector", "label"]
        ) as examples:
            forest = _build_random_forest().fit(examples)

        residual = (
            ((F.col("label") - F.col("prediction")) * _ERROR_QUANTIZATION_SCALE)
            .cast("long")
            .alias("error")
        )
        residuals = materialize(
            forest.transform(effects.attach(cases.filter(~in_fit_split))).select(
                residual
            )
        )
        residual_quantiles = exact_quantiles(
            residuals, "error", list(quantiles.values())
        )
        if None in residual_quantiles:
            raise ModelError("ranges need at least two training cases")
        offsets = {
            name: value / _ERROR_QUANTIZATION_SCALE
            for name, value in zip(quantiles, residual_quantiles)
        }
        return cls(effects, forest, unit, offsets)

    def predict(self, cases: DataFrame) -> DataFrame:
        """Add one column per quantile, in seconds. They share a point estimate, so never cross."""
        bounds = [
            (F.sinh(F.col("prediction") + offset) * self.unit).alias(name)
            for name, offset in self.offsets.items()
        ]
        predictions = self.forest.transform(self.effects.attach(cases))
        return predictions.select(*cases.columns, *bounds)


def _build_random_forest() -> RandomForestRegressor:
    return RandomForestRegressor(
        featuresCol="vector",
        numTrees=20,
        maxDepth=8,
        minInstancesPerNode=5,
        featureSubsetStrategy="0.5",
        seed=DEFAULT_SEED,
    )
