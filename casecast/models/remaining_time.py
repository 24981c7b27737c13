"""Remaining-time model: gradient-boosted trees with absolute loss, predicting seconds per case."""

from __future__ import annotations

import re
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casecast.functions.draws import DEFAULT_SEED
from casecast.models.inputs import cached_for_fitting
from casecast.models.time_features import ContextEffects, TimeScaler
from casecast.operators.encoder import Encoder
from casecast.sources.records import read_record, write_record


@dataclass(frozen=True)
class TimeSettings:
    """Hyperparameters of the remaining-time model. Each iteration adds one tree."""

    iterations: int = 20
    depth: int = 5
    step_size: float = 0.05
    min_leaf_cases: int = 20

    def regressor(self) -> GBTRegressor:
        """Return an unfitted regressor that expects ``vector`` and ``label`` columns."""
        return GBTRegressor(
            featuresCol="vector",
            lossType="absolute",
            maxIter=self.iterations,
            maxDepth=self.depth,
            stepSize=self.step_size,
            minInstancesPerNode=self.min_leaf_cases,
            maxBins=64,
            seed=DEFAULT_SEED,
        )


@dataclass(frozen=True)
class TimeModel:
    """A fitted remaining-time model."""

    effects: ContextEffects
    scale: TimeScaler
    trees: GBTRegressionModel

    @classmethod
    def fit(
        cls, cases: DataFrame, encoder: Encoder, settings: TimeSettings = TimeSettings()
    ) -> TimeModel:
        """Fit a model that predicts ``remaining`` from the input columns of the given cases."""
        effects, scaler, training_df = build_labelled_vectors(cases, encoder)
        with cached_for_fitting(
            training_df, ["trace_id"], ["vector", "label"]
        ) as examples:
            return cls(effects, scaler, settings.regressor().fit(examples))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TimeModel:
        """Load a model written by ``save``."""
        metadata = read_record(spark, f"{path}/layout")
        effects = ContextEffects(
            spark.read.parquet(f"{path}/effects"), metadata["n_attributes"]
        )
        return cls(
            effects,
            TimeScaler(**metadata["scale"]),
            GBTRegressionModel.load(f"{path}/trees"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        self.trees.save(f"{path}/trees")
        self.effects.table.write.parquet(f"{path}/effects")
        metadata = {
            "n_attributes": self.effects.n_attributes,
            "scale": asdict(self.scale),
        }
        write_record(spark, metadata, f"{path}/layout")

    def predict(self, cases: DataFrame) -> DataFrame:
        """Add ``predicted_remaining``, in seconds and unclamped, to materialized cases."""
        scored = self.trees.transform(self.effects.attach(cases))
        seconds = self.scale.seconds(F.col("prediction"))
        return scored.select(*cases.columns, seconds.alias("predicted_remaining"))

    def predict_by_epoch(self, cases: DataFrame) -> DataFrame:
        """Return one row per case and ``epoch``, with ``predicted_remaining`` from that many trees."""
        scored = self.trees.transform(
            self.effects.attach(cases), {self.trees.leafCol: "leaves"}
        )
        staged = F.posexplode(_staged_predictions(self.trees, "leaves")).alias(
            "epoch", "sum"
        )
        by_epoch = scored.select(*cases.columns, staged).withColumn(
            "epoch", F.col("epoch") + 1
        )
        seconds = self.scale.seconds(F.col("sum"))
        return by_epoch.withColumn("predicted_remaining", seconds).drop("sum")


def build_labelled_vectors(
    cases: DataFrame, encoder: Encoder
) -> tuple[ContextEffects, TimeScaler, DataFrame]:
    """Return the fitted effects and scaler, and the training cases with ``vector`` and ``label``."""
    scaler = TimeScaler.of(cases)
    effects = ContextEffects.of(cases, scaler.label(), len(encoder.attributes))
    return (
        effects,
        scaler,
        effects.attach(cases, out_of_fold=True).withColumn("label", scaler.label()),
    )


def _staged_predictions(model: GBTRegressionModel, leaf_col: str) -> Column:
    """Return the cumulative prediction after each tree, given a vector of per-tree leaf indices."""
    # PySpark only exposes leaf values through a tree's debug string, which lists them in leaf order.
    leaf_values = [
        weight * np.float64(re.findall(r"Predict: (\S+)", tree.toDebugString))
        for tree, weight in zip(model.trees, model.treeWeights)
    ]
    flat_values = np.concatenate(leaf_values)
    offsets = np.cumsum([0, *map(len, leaf_values[:-1])])

    @F.arrow_udf("array<double>")
    def accumulate_leaf_values(leaves: pa.Array) -> pa.Array:
        leaf_indices = (
            leaves.flatten().to_numpy().astype(np.int64).reshape(-1, len(offsets))
        )
        sums = flat_values[offsets + leaf_indices].cumsum(axis=1)
        return pa.ListArray.from_arrays(
            np.arange(len(sums) + 1) * len(offsets), sums.ravel()
        )

    return accumulate_leaf_values(vector_to_array(leaf_col))
