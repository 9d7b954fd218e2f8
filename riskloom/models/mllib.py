"""Wrappers for random forests and other Spark ML classifiers."""

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import classification
from pyspark.ml.classification import (
    ProbabilisticClassificationModel,
    ProbabilisticClassifier,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.lending import DEFAULT_SEED, DEFAULTED, LABEL
from riskloom.models.base import PD, Examples, SplitImportance, feature_array
from riskloom.operators.sampling import class_weights, class_weight_expr
from riskloom.settings import require_settings, require_fractions
from riskloom.sources.storage import read_json, write_json

# Spark ML seeds sampling per partition, so partitioning must depend on the data and not on the cluster.
FIXED_PARALLELISM = 64

_COLUMN_PARAMS = {
    "featuresCol": "_features",
    "labelCol": LABEL,
    "weightCol": "_weight",
    "probabilityCol": "_probability",
    "rawPredictionCol": "_raw",
    "predictionCol": "_prediction",
}


@dataclass(frozen=True)
class MLlibModel:
    """A fitted Spark ML classifier with its feature names."""

    model: ProbabilisticClassificationModel
    features: Sequence[str]

    def score(self, df: DataFrame) -> DataFrame:
        """Add the probability of default to a model matrix."""
        assembled = df.withColumn("_features", _to_feature_vector(self.features))
        scored = self.model.transform(assembled)
        return scored.withColumn(PD, vector_to_array("_probability")[DEFAULTED]).drop(
            "_features", "_probability", "_raw", "_prediction"
        )

    def split_use(self) -> dict[str, SplitImportance] | None:
        """Return each feature's split count and importance, or None for non-tree models."""
        if not hasattr(type(self.model), "featureImportances"):
            return None
        # toDebugString is the only public API that exposes the splits.
        split_counts = Counter(
            map(int, re.findall(r"If \(feature (\d+) ", self.model.toDebugString))
        )
        importances = self.model.featureImportances.toArray()
        return {
            name: SplitImportance(split_counts[index], float(importances[index]))
            for index, name in enumerate(self.features)
        }

    def tree_sizes(self) -> list[tuple[int, int]]:
        """Return the depth and leaf count of each tree, or an empty list if this is not a tree ensemble."""
        return [
            (tree.depth, (tree.numNodes + 1) // 2)
            for tree in getattr(self.model, "trees", [])
        ]

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a folder."""
        self.model.write().overwrite().save(f"{folder}/mllib")
        metadata = {"class": type(self.model).__name__, "features": list(self.features)}
        write_json(spark, f"{folder}/mllib.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "MLlibModel":
        """Load a model written by :meth:`save`."""
        metadata = read_json(spark, f"{folder}/mllib.json")
        model = getattr(classification, metadata["class"]).load(f"{folder}/mllib")
        return cls(model, metadata["features"])


@dataclass(frozen=True)
class ClassBalancedLearner:
    """Fits any Spark ML classifier that supports a weight column, using balanced class weights."""

    estimator: ProbabilisticClassifier

    def fit(self, training: Examples, validation: Examples | None = None) -> MLlibModel:
        """Fit on the training set. The validation set is ignored."""
        weights = class_weights(*training.class_sizes)
        rows = training.spread_for_training(FIXED_PARALLELISM).select(
            _to_feature_vector(training.features).alias("_features"),
            LABEL,
            F.expr(class_weight_expr(weights)).alias("_weight"),
        )
        param_map = {
            self.estimator.getParam(name): column
            for name, column in _COLUMN_PARAMS.items()
        }
        return MLlibModel(self.estimator.fit(rows, param_map), training.features)


@dataclass(frozen=True)
class RandomForest:
    """A class-balanced random forest fitted on bootstrap samples of ``row_fraction`` of the rows.

    Each split considers ``feature_fraction`` of the features, or ``sqrt(n_features)`` by default.
    A node needs at least ``2 * min_leaf_rows`` rows to be split.
    """

    n_trees: int = 100
    max_depth: int = 10
    min_leaf_rows: int = 5
    row_fraction: float = 1.0
    feature_fraction: float | None = None
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        require_settings(
            self, "at least 1", lambda value: value >= 1, "n_trees", "min_leaf_rows"
        )
        require_settings(
            self, "from 1 to 30", lambda value: 1 <= value <= 30, "max_depth"
        )
        require_fractions(self, "row_fraction", "feature_fraction")

    def fit(self, training: Examples, validation: Examples | None = None) -> MLlibModel:
        """Fit on the training set. The validation set is ignored."""
        estimator = RandomForestClassifier(
            numTrees=self.n_trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            subsamplingRate=self.row_fraction,
            featureSubsetStrategy=(
                str(float(self.feature_fraction)) if self.feature_fraction else "sqrt"
            ),
            bootstrap=True,
            seed=self.seed,
        )
        return ClassBalancedLearner(estimator).fit(training)


def _to_feature_vector(features: Sequence[str]) -> Column:
    return array_to_vector(F.expr(feature_array(features)))
