"""Class-balanced, L2-regularised logistic regression on unscaled features.

Lending features are correlated and range from binary flags to amounts in the millions. On such data,
Spark ML's first-order solver takes about 300 passes and its result varies between runs. Newton's method
converges to the unique minimum in about 10, at the cost of aggregating a Hessian whose size is quadratic
in the number of features.
"""

import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.credit import log_odds_to_probability
from riskloom.functions.sql import to_select_exprs, array, literal, quoted, sum_of
from riskloom.lending import APPLICANT_KEY
from riskloom.models.base import PD, Examples
from riskloom.models.passes import Batch, cache_blocks, sum_partitions
from riskloom.operators.sampling import class_weights
from riskloom.settings import require_settings
from riskloom.sources.storage import read_json, write_json

log = logging.getLogger(__name__)

# Convergence threshold for a step's predicted decrease, relative to the objective.
TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model of the log-odds of default, with its final objective value."""

    intercept: float
    coefficients: dict[str, float]
    objective: float

    def score(self, df: DataFrame) -> DataFrame:
        """Add the probability of default to a model matrix using a single SQL expression."""
        terms = [
            f"{literal(weight)} * {quoted(name)}"
            for name, weight in self.coefficients.items()
        ]
        log_odds = sum_of([literal(self.intercept), *terms])
        return df.selectExpr("*", f"{log_odds_to_probability(log_odds)} AS {PD}")

    def explain(self, df: DataFrame, means: Mapping[str, float]) -> DataFrame:
        """Return each applicant's ``pd``, the ``base_pd`` at the means and the feature ``contributions``.

        A contribution is the coefficient times the deviation from the mean, which is the Shapley
        value of a linear model with independent features (Lundberg and Lee, 2017).
        """
        terms = [
            (name, weight, means[name]) for name, weight in self.coefficients.items()
        ]
        base_log_odds = self.intercept + sum(weight * mean for _, weight, mean in terms)
        # Adding zero normalises -0.0, which occurs when a value equals the mean and its coefficient is negative.
        contributions = array(
            f"struct({literal(name)} AS feature,"
            f" {literal(weight)} * ({quoted(name)} - {literal(mean)}) + 0D AS contribution)"
            for name, weight, mean in terms
        )
        explanation = {
            "base_pd": log_odds_to_probability(literal(base_log_odds)),
            "contributions": contributions,
        }
        return self.score(df).selectExpr(
            APPLICANT_KEY, PD, *to_select_exprs(explanation)
        )

    def split_use(self) -> None:
        """Return None, since a linear model has no splits."""

    def tree_sizes(self) -> list:
        """Return an empty list, since a linear model has no trees."""
        return []

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a folder."""
        write_json(spark, f"{folder}/coefficients.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LinearModel":
        """Load a model written by :meth:`save`."""
        return cls(**read_json(spark, f"{folder}/coefficients.json"))


@dataclass(frozen=True)
class Logistic:
    """Minimises half the sum of squared coefficients plus ``loss_weight`` times the total log-loss.

    The intercept is not penalised. Each row has weight ``n_rows / (2 * class_size)``.
    """

    loss_weight: float = 0.1
    max_iterations: int = 1000

    def __post_init__(self) -> None:
        require_settings(
            self, "above 0", lambda value: value > 0, "loss_weight", "max_iterations"
        )

    def fit(
        self, training: Examples, validation: Examples | None = None
    ) -> LinearModel:
        """Fit on the training set. The validation set is ignored."""
        weights = self.loss_weight * np.array(class_weights(*training.class_sizes))
        penalty_mask = np.array([0.0] + [1.0] * len(training.features))
        blocks = cache_blocks(training, lambda batch: batch)

        def evaluate_objective(
            point: np.ndarray,
        ) -> tuple[float, np.ndarray, np.ndarray]:
            loss, gradient, hessian = sum_partitions(
                blocks, partial(_compute_loss_and_derivatives, point, weights)
            )
            l2_grad = penalty_mask * point
            return (
                loss + l2_grad @ l2_grad / 2,
                gradient + l2_grad,
                hessian + np.diag(penalty_mask),
            )

        try:
            point, objective = _minimise(
                evaluate_objective, np.zeros_like(penalty_mask), self.max_iterations
            )
        finally:
            blocks.unpersist()
        intercept, *coefficients = point.tolist()
        return LinearModel(
            intercept, dict(zip(training.features, coefficients)), float(objective)
        )


def _compute_loss_and_derivatives(
    point: np.ndarray, weights: np.ndarray, batches: Iterable[Batch]
) -> list:
    """Compute one partition's weighted log-loss, gradient and Hessian at ``point``."""
    loss = np.float64(0)
    gradient = np.zeros(len(point))
    hessian = np.zeros((len(point),) * 2)
    for values, labels, _ in batches:
        inputs = np.vstack([np.ones(len(labels)), values])
        weight = weights.take(labels)
        sign = 1 - 2.0 * labels
        losses = np.logaddexp(0, sign * (point @ inputs))
        p_correct = np.exp(-losses)
        p_incorrect = -np.expm1(-losses)
        loss += weight @ losses
        gradient += inputs @ (weight * sign * p_incorrect)
        inputs *= np.sqrt(weight * p_correct * p_incorrect)
        hessian += inputs @ inputs.T
    return [loss, gradient, hessian]


def _minimise(
    evaluate_objective: Callable, point: np.ndarray, max_passes: int
) -> tuple[np.ndarray, float]:
    """Run Newton's method with step halving and return the solution and its objective value."""
    objective, gradient, hessian = evaluate_objective(point)
    step = _newton_step(gradient, hessian)
    for _ in range(max_passes):
        if -gradient @ step <= TOLERANCE * objective:
            return point + step, objective
        trial = evaluate_objective(point + step)
        if trial[0] <= objective:
            point, (objective, gradient, hessian) = point + step, trial
            step = _newton_step(gradient, hessian)
        else:
            step = step / 2
    log.warning("logistic regression has not converged after %d passes", max_passes)
    return point, objective


def _newton_step(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    """Compute the Newton step, using diagonal scaling for feature scale and least squares for collinearity."""
    scale = 1 / np.sqrt(hessian.diagonal())
    return (
        -scale * np.linalg.lstsq(hessian * np.outer(scale, scale), gradient * scale)[0]
    )
