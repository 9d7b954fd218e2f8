"""Model matrices (one numeric row per applicant, no missing values) and their fitted feature recipe."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskloom.features.histories import MAX_STATUSES
from riskloom.features.recipe import FeatureInputs, FeatureRecipe
from riskloom.functions.columns import get_feature_columns, union_with_tag
from riskloom.functions.sql import quoted
from riskloom.lending import APPLICANT_KEY, LABEL
from riskloom.operators.cleaning import Cleaning
from riskloom.operators.selection import MAX_CORRELATION, MAX_NULL_SHARE, align_columns
from riskloom.sources.storage import materialize
from riskloom.sources.tables import select_datasets


@dataclass(frozen=True)
class RawFeatures:
    """Uncleaned features for each dataset, with the cumulative feature count after each stage."""

    inputs: FeatureInputs
    datasets: dict[str, DataFrame]
    feature_counts: dict[str, int]

    @classmethod
    def build(
        cls,
        tables: Mapping[str, DataFrame],
        selected_features: Sequence[str] | None = None,
        max_statuses: int = MAX_STATUSES,
    ) -> "RawFeatures":
        """Derive ``selected_features`` (all by default) from the application and history tables.

        The train and test datasets share one query plan, so each history table is aggregated once.
        The result is materialized so that later scans do not recompute the joins.
        """
        datasets = select_datasets(tables)
        if "train" not in datasets:
            raise FileNotFoundError("features need the table application_train")
        train_df = datasets["train"]
        if LABEL not in train_df.columns:
            raise ValueError(f"the training table lacks the column {LABEL}")
        if "test" in datasets:
            datasets["test"] = align_columns(datasets["test"], train_df)
        inputs = FeatureInputs.fit(train_df, tables, max_statuses)
        # The joins need this shuffle anyway, unless the history tables are small enough to broadcast.
        applicants = union_with_tag(datasets, "_dataset").repartition(APPLICANT_KEY)
        stages = inputs.stages(applicants, tables, "_dataset", LABEL)
        *_, final_df = stages.values()
        features = (
            get_feature_columns(final_df.drop("_dataset"))
            if selected_features is None
            else selected_features
        )
        materialized_df = materialize(
            final_df.selectExpr(
                "_dataset", APPLICANT_KEY, LABEL, *map(quoted, features)
            )
        )
        columns_to_drop = {"train": ["_dataset"], "test": ["_dataset", LABEL]}
        return cls(
            inputs,
            {
                name: materialized_df.where(f"_dataset = '{name}'").drop(
                    *columns_to_drop[name]
                )
                for name in datasets
            },
            {
                name: len(get_feature_columns(df.drop("_dataset")))
                for name, df in stages.items()
            },
        )


@dataclass(frozen=True)
class ModelMatrix:
    """Feature matrices for "train" (with ID and label) and, optionally, "test" (with ID)."""

    recipe: FeatureRecipe
    datasets: dict[str, DataFrame]
    feature_counts: dict[str, int]

    @classmethod
    def build(
        cls,
        tables: Mapping[str, DataFrame],
        max_null_fraction: float = MAX_NULL_SHARE,
        max_correlation: float = MAX_CORRELATION,
        max_statuses: int = MAX_STATUSES,
    ) -> "ModelMatrix":
        """Derive raw features, fit the cleaning step on the training set and apply it to every dataset."""
        raw = RawFeatures.build(tables, max_statuses=max_statuses)
        cleaning = Cleaning.fit(
            raw.datasets["train"], max_null_fraction, max_correlation
        )
        passthrough_columns = {"train": [APPLICANT_KEY, LABEL], "test": [APPLICANT_KEY]}
        n_selected = len(cleaning.features)
        return cls(
            FeatureRecipe(raw.inputs.needed_for(cleaning.features), cleaning),
            {
                name: cleaning.transform(df, *passthrough_columns[name])
                for name, df in raw.datasets.items()
            },
            raw.feature_counts
            | {"pruned": n_selected + len(cleaning.correlated), "final": n_selected},
        )

    @property
    def features(self) -> list[str]:
        """Names of the selected features, in column order."""
        return self.recipe.cleaning.features
