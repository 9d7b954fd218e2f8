"""Ordered feature engineering stages and the fitted pipeline from raw tables to model input."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.applicant import (
    add_applicant_features,
    get_applicant_input_columns,
)
from riskloom.features.histories import (
    MAX_STATUSES,
    add_bureau_features,
    add_payment_features,
    add_previous_features,
    find_statuses,
    get_history_input_columns,
)
from riskloom.functions.columns import require_columns
from riskloom.functions.sql import quoted
from riskloom.lending import APPLICANT_KEY, LABEL
from riskloom.operators.cleaning import Cleaning
from riskloom.sources.storage import read_json, write_json

# The history tables that models use by default, and all history tables that have a feature family.
CREDIT_HISTORIES = ("bureau", "previous_application")
ALL_HISTORIES = (*CREDIT_HISTORIES, "installments_payments")


@dataclass(frozen=True)
class FeatureInputs:
    """The input columns and application statuses recorded at fit time.

    Reusing them on later data keeps features consistent between training and scoring. A history
    table that was missing at fit time contributes no features.
    """

    application_columns: list[str]
    history_columns: dict[str, list[str]]
    statuses: list[str]

    @classmethod
    def fit(
        cls,
        applicants: DataFrame,
        tables: Mapping[str, DataFrame],
        max_statuses: int = MAX_STATUSES,
    ) -> "FeatureInputs":
        """Record the application columns, plus the history columns and statuses found in ``tables``."""
        history_names = [name for name in ALL_HISTORIES if name in tables]
        previous = tables.get("previous_application")
        return cls(
            application_columns=[name for name in applicants.columns if name != LABEL],
            history_columns={
                name: get_history_input_columns(name, tables[name].columns)
                for name in history_names
            },
            statuses=[] if previous is None else find_statuses(previous, max_statuses),
        )

    def needed_for(self, features: Sequence[str]) -> "FeatureInputs":
        """Return a copy with application columns pruned to the key, ``features`` and feature inputs."""
        required = {
            APPLICANT_KEY,
            *features,
            *get_applicant_input_columns(self.application_columns),
        }
        columns = [name for name in self.application_columns if name in required]
        return replace(self, application_columns=columns)

    def stages(
        self, applicants: DataFrame, tables: Mapping[str, DataFrame], *passthrough: str
    ) -> dict[str, DataFrame]:
        """Return the raw input and the result after each feature family, keeping ``passthrough`` columns."""
        require_columns(applicants, self.application_columns, "the application table")
        for name, columns in self.history_columns.items():
            if name not in tables:
                raise ValueError(f"the features need the table {name}")
            require_columns(tables[name], columns, name)
        families = {
            "bureau": ("bureau", add_bureau_features, []),
            "previous_application": (
                "previous",
                add_previous_features,
                [self.statuses],
            ),
            "installments_payments": ("payments", add_payment_features, []),
        }
        frame = applicants.selectExpr(
            *map(quoted, [*passthrough, *self.application_columns])
        )
        stages = {"raw": frame}
        frame = stages["application"] = add_applicant_features(frame)
        for name in self.history_columns:
            stage, add_features, fitted_args = families[name]
            frame = stages[stage] = add_features(frame, tables[name], *fitted_args)
        return stages

    def derive(
        self, applicants: DataFrame, tables: Mapping[str, DataFrame], *passthrough: str
    ) -> DataFrame:
        """Return one row per applicant with all features, before cleaning."""
        *_, final_stage = self.stages(applicants, tables, *passthrough).values()
        return final_stage


@dataclass(frozen=True)
class FeatureRecipe:
    """The fitted state needed to transform raw tables into the feature matrix."""

    inputs: FeatureInputs
    cleaning: Cleaning

    def apply(
        self, applicants: DataFrame, tables: Mapping[str, DataFrame]
    ) -> DataFrame:
        """Build the feature matrix, using only each applicant's own row and history."""
        return self.cleaning.transform(
            self.inputs.derive(applicants, tables), APPLICANT_KEY
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the recipe to a folder."""
        self.cleaning.save(spark, folder)
        write_json(spark, f"{folder}/feature_inputs.json", asdict(self.inputs))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FeatureRecipe":
        """Load a recipe written by :meth:`save`."""
        inputs = FeatureInputs(**read_json(spark, f"{folder}/feature_inputs.json"))
        return cls(inputs, Cleaning.load(spark, folder))
