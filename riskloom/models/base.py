"""Interfaces and helpers shared by all model types."""

import math
from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from threading import RLock
from typing import NamedTuple, Protocol, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.columns import require_columns
from riskloom.functions.credit import decision, apply_prior_correction
from riskloom.functions.sql import array, quoted, with_expressions
from riskloom.lending import APPLICANT_KEY, LABEL
from riskloom.operators.sampling import class_sizes

T = TypeVar("T")

# Output column for the predicted probability of default.
PD = "pd"

# Iterative training incurs per-task overhead on every pass, so keep partition sizes within these bounds.
MIN_ROWS_PER_TASK = 6_000
MAX_ROWS_PER_TASK = 500_000


@dataclass(frozen=True)
class Examples:
    """A labelled model matrix, with its feature names and the subset that is categorical."""

    rows: DataFrame
    features: Sequence[str]
    categorical: Sequence[str] = ()
    _prepared: dict = field(default_factory=dict, init=False, repr=False, compare=False)
    _preparing: RLock = field(
        default_factory=RLock, init=False, repr=False, compare=False
    )

    def __post_init__(self) -> None:
        require_columns(
            self.rows, [APPLICANT_KEY, LABEL, *self.features], "the training data"
        )

    def where(self, condition: str) -> "Examples":
        """Filter the examples by a SQL condition."""
        return replace(self, rows=self.rows.where(condition))

    def shared(self, func: Callable[..., T], *args: Hashable) -> T:
        """Return ``func(self, *args)``, computed once and cached for all models. Thread-safe."""
        key = func, args
        with self._preparing:
            if key not in self._prepared:
                self._prepared[key] = func(self, *args)
            return self._prepared[key]

    @cached_property
    def class_sizes(self) -> tuple[int, int]:
        """Counts of repaid and defaulted examples. Raises ValueError if either class is missing."""
        n_repaid, n_defaulted = class_sizes(self.rows)
        if not (n_repaid and n_defaulted):
            raise ValueError(
                f"training needs both classes, but {n_repaid} applicants repaid"
                f" and {n_defaulted} defaulted"
            )
        return n_repaid, n_defaulted

    @property
    def default_odds(self) -> float:
        """Ratio of defaulted to repaid examples."""
        n_repaid, n_defaulted = self.class_sizes
        return n_defaulted / n_repaid

    def spread_for_training(self, parallelism: int) -> DataFrame:
        """Repartition and sort by applicant key, targeting ``parallelism`` partitions within size limits."""
        n_rows = sum(self.class_sizes)
        min_partitions, max_partitions = (
            math.ceil(n_rows / size) for size in (MAX_ROWS_PER_TASK, MIN_ROWS_PER_TASK)
        )
        n_partitions = max(min_partitions, min(parallelism, max_partitions))
        return self.rows.repartition(n_partitions, APPLICANT_KEY).sortWithinPartitions(
            APPLICANT_KEY
        )


class SplitImportance(NamedTuple):
    """A feature's split count and share of the total split gain in a tree model."""

    n_splits: int
    importance: float


class Classifier(Protocol):
    """A fitted model."""

    def score(self, df: DataFrame) -> DataFrame:
        """Add the probability of default to a model matrix, without a shuffle."""

    def split_use(self) -> dict[str, SplitImportance] | None:
        """Return each feature's split count and importance, or None for non-tree models."""

    def tree_sizes(self) -> list[tuple[int, int]]:
        """Return the depth and leaf count of each tree."""

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a folder."""


class Learner(Protocol):
    """An estimator configured with its hyperparameters."""

    def fit(self, training: Examples, validation: Examples | None = None) -> Classifier:
        """Fit on ``training``. The validation set may only be used for early stopping."""


def feature_array(features: Sequence[str]) -> str:
    """Build a SQL expression that assembles the features into an array of doubles."""
    return array(f"double({quoted(name)})" for name in features)


def to_feature_matrix(arrays: pa.ListArray) -> np.ndarray:
    """Convert an Arrow batch of feature arrays to a matrix of shape (n_features, n_rows)."""
    return np.ascontiguousarray(arrays.flatten().to_numpy().reshape(len(arrays), -1).T)


def with_decisions(scores: DataFrame, default_odds: float) -> DataFrame:
    """Correct a class-balanced model's probabilities for the population prior and add decisions."""
    corrected_scores = with_expressions(
        scores, {PD: apply_prior_correction(PD, default_odds)}
    )
    return corrected_scores.selectExpr("*", f"{decision(PD)} AS decision")
