"""Configurable cleaning pipeline that writes both application tables after every step.

Each step is fitted on the current training table and applied to both tables. It operates on those of its
``columns`` that earlier steps have not dropped, or on all applicable features by default. IDs and the
label are never modified.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.columns import (
    get_feature_columns,
    finite_only,
    get_float_features,
    numeric_features,
    get_string_features,
    union_all,
)
from riskloom.functions.sql import quoted
from riskloom.lending import DATASET_TABLES
from riskloom.operators.encoding import MAX_LEVELS, OneHotLayout
from riskloom.operators.imputation import (
    fill_categorical,
    fill_numeric,
    fit_category_fills,
    fit_number_fills,
)
from riskloom.operators.narrowing import choose_storage_types, narrow
from riskloom.operators.outliers import ZScoreBounds
from riskloom.operators.selection import (
    MAX_CORRELATION,
    MAX_NULL_SHARE,
    align_columns,
    check_column_quality,
    find_redundant_columns,
)
from riskloom.settings import get_settings, with_settings
from riskloom.sources.stage import Stage
from riskloom.sources.tables import read_datasets, table_path, write_tables


@dataclass(frozen=True)
class Tables:
    """The training and test datasets passed between steps.

    ``measured`` lists the input's floating-point columns, which cannot be identified by type after imputation.
    ``flag_names`` maps each one-hot indicator's stored column name to its original name.
    """

    datasets: dict[str, DataFrame]
    measured: list[str]
    flag_names: dict[str, str] = field(default_factory=dict)

    @property
    def train(self) -> DataFrame:
        return self.datasets["train"]

    def changed(self, transform: Callable[[DataFrame], DataFrame]) -> "Tables":
        """Return a copy with ``transform`` applied to both datasets."""
        return replace(
            self, datasets={name: transform(df) for name, df in self.datasets.items()}
        )


@dataclass(frozen=True, kw_only=True)
class Step:
    """Base class for cleaning steps, optionally restricted to ``columns``."""

    columns: list[str] | None = None

    def apply(self, tables: Tables) -> Tables:
        """Fit the step and apply it."""
        raise NotImplementedError

    def _among(self, eligible: Sequence[str]) -> list[str]:
        return [
            name
            for name in (eligible if self.columns is None else self.columns)
            if name in eligible
        ]


@dataclass(frozen=True)
class Prune(Step):
    """Drop columns that are constant or whose null fraction exceeds ``max_null_share``."""

    max_null_share: float = MAX_NULL_SHARE

    def apply(self, tables: Tables) -> Tables:
        column_quality = check_column_quality(
            tables.train, self._among(get_feature_columns(tables.train))
        )
        columns_to_drop = [
            name
            for name, quality in column_quality.items()
            if not quality.is_usable(self.max_null_share)
        ]
        return tables.changed(lambda df: df.drop(*columns_to_drop))


@dataclass(frozen=True)
class Fill(Step):
    """Cast numeric columns to double and impute nulls using :mod:`riskloom.operators.imputation` strategies."""

    numbers: str = "mean"
    categories: str = "missing"

    def apply(self, tables: Tables) -> Tables:
        numeric_fills = fit_number_fills(
            tables.train, self._among(numeric_features(tables.train)), self.numbers
        )
        category_fills = fit_category_fills(
            tables.train,
            self._among(get_string_features(tables.train)),
            self.categories,
        )
        return tables.changed(
            lambda df: fill_categorical(fill_numeric(df, numeric_fills), category_fills)
        )


@dataclass(frozen=True)
class Clip(Step):
    """Clip values to within ``threshold`` standard deviations of the mean, skipping counts and flags by default."""

    threshold: float = 3.0

    def apply(self, tables: Tables) -> Tables:
        columns = self._among(numeric_features(tables.train))
        if self.columns is None:
            columns = [name for name in columns if name in tables.measured]
        return tables.changed(
            ZScoreBounds.fit(tables.train, columns, self.threshold).clip
        )


@dataclass(frozen=True)
class Flags(Step):
    """One-hot encode string columns, dropping the first level."""

    max_levels: int = MAX_LEVELS

    def apply(self, tables: Tables) -> Tables:
        layout = OneHotLayout.fit(
            tables.train,
            self._among(get_string_features(tables.train)),
            self.max_levels,
        )
        flag_names = tables.flag_names | {
            flag.stored_as: flag.flag_name for flag in layout.flags
        }
        return replace(tables.changed(layout.transform), flag_names=flag_names)


@dataclass(frozen=True)
class Decorrelate(Step):
    """Drop numeric columns that are highly correlated with an earlier one, treating nulls as the median."""

    max_correlation: float = MAX_CORRELATION

    def apply(self, tables: Tables) -> Tables:
        medians = fit_number_fills(
            tables.train, self._among(numeric_features(tables.train))
        )
        fill_values = {name: median or 0.0 for name, median in medians.items()}
        redundancy = find_redundant_columns(
            tables.train, fill_values, self.max_correlation
        )
        return tables.changed(
            lambda df: df.drop(
                *(name for name in redundancy if redundancy[name].dropped)
            )
        )


@dataclass(frozen=True)
class Narrow(Step):
    """Downcast numeric columns to the smallest types that fit both datasets."""

    def apply(self, tables: Tables) -> Tables:
        columns = self._among(numeric_features(tables.train))
        storage_types = choose_storage_types(
            union_all(tables.datasets.values()).select(*map(quoted, columns))
        )
        return tables.changed(lambda df: narrow(df, storage_types))


STEPS = {
    step_cls.__name__.lower(): step_cls
    for step_cls in (Prune, Fill, Clip, Flags, Decorrelate, Narrow)
}


def parse_steps(step_configs: Sequence[Mapping[str, Any]]) -> list[Step]:
    """Build steps from a list like ``[{"step": "prune", "max_null_share": 0.9}, {"step": "fill"}]``."""
    if unknown := [
        config.get("step") for config in step_configs if config.get("step") not in STEPS
    ]:
        raise ValueError(f"unknown step(s) {unknown}; choose from {list(STEPS)}")
    return [
        with_settings(
            STEPS[config["step"]](),
            {name: config[name] for name in config if name != "step"},
        )
        for config in step_configs
    ]


def run_cleaning_steps(
    spark: SparkSession, input_folder: str, output_folder: str, steps: Sequence[Step]
) -> list[Tables]:
    """Run the steps in order and return the tables written after each one.

    Step ``n`` writes ``step_n/application_train`` and ``step_n/application_test``, so its folder can be the
    input of any job. The manifest records each table's path and shape, and each step with its settings.
    """
    train_df, test_df = map(finite_only, read_datasets(spark, input_folder).values())
    tables = Tables(
        {"train": train_df, "test": align_columns(test_df, train_df)},
        get_float_features(train_df),
    )
    stage, input_columns, written_tables, snapshots = (
        Stage(spark, output_folder),
        set(train_df.columns),
        {},
        [],
    )
    stage.begin()
    for step_number, step in enumerate(steps, 1):
        if unknown := [
            name
            for name in step.columns or ()
            if name not in input_columns | tables.flag_names.keys()
        ]:
            raise ValueError(
                f"step {step_number} names the unknown column(s): {', '.join(unknown)}"
            )
        tables = step.apply(tables)
        table_names = {
            dataset: f"step_{step_number}/{name}"
            for dataset, name in DATASET_TABLES.items()
        }
        step_outputs = {
            table_names[dataset]: df for dataset, df in tables.datasets.items()
        }
        written_tables |= write_tables(spark, step_outputs, output_folder)
        tables = replace(
            tables,
            datasets={
                dataset: written_tables[name] for dataset, name in table_names.items()
            },
        )
        snapshots.append(tables)
    stage.finish(
        written_tables,
        places={name: table_path(output_folder, name) for name in written_tables},
        steps=[
            {"step": type(step).__name__.lower()} | get_settings(step) for step in steps
        ],
        flag_names=tables.flag_names,
    )
    return snapshots
