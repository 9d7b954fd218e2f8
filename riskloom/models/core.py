"""The core model: a logistic regression on eight application fields.

It needs no historical data and scores with a single SQL expression, so it can be published as a table,
explained exactly and applied to a stream.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.columns import require_columns
from riskloom.functions.sql import quoted, with_expressions
from riskloom.lending import APPLICANT_KEY, DAYS_EMPLOYED_SENTINEL
from riskloom.models.base import PD, Examples, with_decisions
from riskloom.models.logistic import LinearModel, Logistic
from riskloom.operators.imputation import fill_numeric, fit_number_fills
from riskloom.sources.storage import read_json, write_json
from riskloom.sources.tables import create_local_dataframe

# An application's external ratings, age, employment duration and main monetary amounts.
CORE_FEATURES = (
    "ext_rating_1",
    "ext_rating_2",
    "ext_rating_3",
    "days_birth",
    "days_employed",
    "amt_income_total",
    "amt_credit",
    "amt_goods_price",
)


@dataclass(frozen=True)
class CoreModel:
    """A fitted regression with the feature means, default odds and schema of its training data."""

    linear: LinearModel
    means: dict[str, float]
    default_odds: float
    input_schema: str

    @classmethod
    def fit(
        cls, applicants: DataFrame, features: Sequence[str] = CORE_FEATURES
    ) -> "CoreModel":
        """Fit on all labelled applicants. Raises ValueError if either class is missing."""
        cleaned = _nullify_employment_sentinel(applicants, features)
        raw_means = fit_number_fills(cleaned, features, "mean")
        means = {name: mean or 0.0 for name, mean in raw_means.items()}
        examples = Examples(fill_numeric(cleaned, means), features)
        input_schema = applicants.selectExpr(
            APPLICANT_KEY, *map(quoted, features)
        ).schema.toDDL()
        return cls(Logistic().fit(examples), means, examples.default_odds, input_schema)

    def explain(self, applicants: DataFrame) -> DataFrame:
        """Return each applicant's probability and feature contributions (exactly 0 for imputed values)."""
        return self.linear.explain(self._filled(applicants), self.means)

    def decide(self, applicants: DataFrame) -> DataFrame:
        """Return each applicant's prior-corrected probability of default and the resulting decision."""
        scores = self.linear.score(self._filled(applicants)).select(APPLICANT_KEY, PD)
        return with_decisions(scores, self.default_odds)

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return one row per term, with its coefficient, its fill value and the minimised objective."""
        terms = {**self.linear.coefficients, "intercept": self.linear.intercept}
        return create_local_dataframe(
            spark,
            (
                (term, terms[term], self.means.get(term), self.linear.objective)
                for term in terms
            ),
            "term string, coefficient double, fill_value double, objective double",
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model and its fill values to a folder."""
        self.linear.save(spark, folder)
        metadata = {
            name: value for name, value in vars(self).items() if name != "linear"
        }
        write_json(spark, f"{folder}/population.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "CoreModel":
        """Load a model written by :meth:`save`."""
        return cls(
            LinearModel.load(spark, folder),
            **read_json(spark, f"{folder}/population.json"),
        )

    def _filled(self, applicants: DataFrame) -> DataFrame:
        return fill_numeric(
            _nullify_employment_sentinel(applicants, list(self.means)), self.means
        )


def _nullify_employment_sentinel(
    applicants: DataFrame, features: Sequence[str]
) -> DataFrame:
    require_columns(applicants, features, "the application table")
    if "days_employed" not in features:
        return applicants
    days_employed_expr = f"nullif(days_employed, {DAYS_EMPLOYED_SENTINEL})"
    return with_expressions(applicants, {"days_employed": days_employed_expr})
