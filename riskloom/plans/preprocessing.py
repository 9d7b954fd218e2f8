"""Preprocessing job: profile and clean the source tables, then save them as a stage."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskloom.concurrency import map_concurrently, run_concurrently
from riskloom.functions.columns import (
    get_feature_columns,
    build_numeric_expressions,
    union_with_tag,
    get_string_features,
)
from riskloom.lending import APPLICATION_TABLES, DEFAULT_SEED, SOURCE_TABLES
from riskloom.operators.encoding import MAX_LEVELS, CategoryCodes, OneHotLayout
from riskloom.operators.imputation import (
    fill_categorical,
    fill_numeric,
    fit_category_fills,
    fit_number_fills,
)
from riskloom.operators.outliers import ZScoreBounds
from riskloom.operators.profiling import (
    Gaps,
    NumericSummary,
    summarize_numeric,
    summary_table,
)
from riskloom.operators.statistics import series_statistics
from riskloom.plans.trial_data import sample_tables
from riskloom.sources.stage import Stage
from riskloom.sources.storage import require_distinct_folders
from riskloom.sources.tables import read_tables, create_local_dataframe, write_tables

_CHANGES_SCHEMA = """
    column_name string, n_rows bigint, n_filled bigint, fill_number double, fill_text string,
    n_levels bigint, mean_after double"""


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning options, applied using each table's own statistics. Keys and the label are never changed.

    Attributes:
        numbers: Imputation strategy for :func:`riskloom.operators.imputation.fit_number_fills`.
        categories: Imputation strategy for :func:`riskloom.operators.imputation.fit_category_fills`,
            or None to leave missing values in string columns.
        encoding: 'codes' for label encoding or 'flags' for one-hot encoding. Only label encoding saves
            its mapping, so features that read strings such as 'Active' cannot be built from one-hot output.
        outliers: 'clip' or 'remove' outliers in the application tables after imputation.
        flag_columns: String columns to one-hot encode; all by default.
        max_levels: Maximum combined cardinality of a table's one-hot encoded columns.
    """

    numbers: str = "median"
    categories: str | None = "mode"
    encoding: str | None = "codes"
    outliers: str | None = None
    flag_columns: Sequence[str] | None = None
    max_levels: int = MAX_LEVELS

    def __post_init__(self) -> None:
        if self.encoding not in (None, "codes", "flags"):
            raise ValueError(
                f"encoding must be 'codes' or 'flags', not {self.encoding!r}"
            )
        if self.outliers not in (None, "clip", "remove"):
            raise ValueError(
                f"outliers must be 'clip' or 'remove', not {self.outliers!r}"
            )


DEFAULT_RULES = CleaningRules()


def preprocess(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    sample_fraction: float = 1.0,
    rules: CleaningRules = DEFAULT_RULES,
    seed: int = DEFAULT_SEED,
    names: Sequence[str] = SOURCE_TABLES,
) -> DataFrame:
    """Clean each named table that exists, and return a per-column change report.

    Writes the cleaned tables, their manifest and their ``codes`` to the output folder. Its ``reports``
    subfolder holds the change report and each table's shape, missing values and numeric statistics
    before cleaning.
    """
    require_distinct_folders(spark, input_folder, output_folder)
    tables = read_tables(spark, input_folder, names, skip_absent=True)
    if not tables:
        raise FileNotFoundError(f"no source table lies in {input_folder}")
    tables = sample_tables(spark, tables, sample_fraction, seed)
    stage = Stage(spark, output_folder)
    stage.begin()
    results = map_concurrently(
        spark, lambda name: _preprocess_table(name, tables[name], rules, stage), tables
    )
    reports = {
        report: union_with_tag(
            {name: result[report] for name, result in results.items()}, "table_name"
        )
        for report in ("overview", "missing_values", "numeric_statistics", "changes")
    }
    coalesced_reports = {name: report.coalesce(1) for name, report in reports.items()}
    write_tables(spark, coalesced_reports, f"{output_folder}/reports")
    cleaned_tables = {name: result["cleaned"] for name, result in results.items()}
    stage.finish(cleaned_tables, encoding=rules.encoding)
    return reports["changes"]


def read_cleaned(stage: Stage, names: Sequence[str]) -> dict[str, DataFrame]:
    """Read the named tables that exist in a completed stage, decoding category codes back to strings."""
    tables = stage.read(names)
    encoding = stage.manifest().get("encoding")
    if encoding == "flags":
        raise ValueError(
            f"the stage in {stage.folder} has lost its text to flags; preprocess with codes"
        )
    if encoding is None:
        return tables
    encoders = {
        name: CategoryCodes.load(stage.spark, _codes(stage, name)) for name in tables
    }
    return {name: encoders[name].decode(df) for name, df in tables.items()}


def _codes(stage: Stage, name: str) -> str:
    return f"{stage.folder}/codes/{name}"


def _preprocess_table(
    name: str, df: DataFrame, rules: CleaningRules, stage: Stage
) -> dict[str, DataFrame]:
    """Profile, clean and save one table, and return the saved table with its reports."""
    spark = df.sparkSession
    missing_stats, summaries, (categorical_fills, encoder) = run_concurrently(
        spark,
        lambda: Gaps.measure(df),
        lambda: summarize_numeric(df),
        lambda: _fit_categorical(df, rules),
    )
    numeric_fills = _fit_numeric(df, summaries, rules)
    cleaned_df = fill_categorical(fill_numeric(df, numeric_fills), categorical_fills)
    if rules.outliers and name in APPLICATION_TABLES:
        bounds = ZScoreBounds.fit(df)
        cleaned_df = (
            bounds.clip(cleaned_df)
            if rules.outliers == "clip"
            else bounds.remove(cleaned_df)
        )
    if rules.encoding == "flags":
        one_hot_columns = [
            c
            for c in get_string_features(cleaned_df)
            if c in (rules.flag_columns or cleaned_df.columns)
        ]
        cleaned_df = OneHotLayout.fit(
            cleaned_df, one_hot_columns, rules.max_levels
        ).transform(cleaned_df)
    encoder.save(spark, _codes(stage, name))
    saved_df = stage.write(name, encoder.transform(cleaned_df))

    means = series_statistics(
        saved_df, build_numeric_expressions(saved_df), mean="avg({})"
    )
    changes = (
        (
            column,
            missing_stats.n_rows,
            (
                0
                if (numeric_fills | categorical_fills).get(column) is None
                else missing_stats.missing[column]
            ),
            numeric_fills.get(column),
            categorical_fills.get(column),
            (
                encoder.vocabularies[column].n_levels
                if column in encoder.vocabularies
                else None
            ),
            means[column].mean if column in means else None,
        )
        for column in get_feature_columns(df)
    )
    return {
        "cleaned": saved_df,
        "overview": missing_stats.overview(),
        "missing_values": missing_stats.worst_columns(),
        "numeric_statistics": summary_table(spark, summaries),
        "changes": create_local_dataframe(spark, changes, _CHANGES_SCHEMA),
    }


def _fit_numeric(
    df: DataFrame, summaries: dict[str, NumericSummary], rules: CleaningRules
) -> dict[str, float | None]:
    if rules.numbers == "median":
        return {name: summary.q2 for name, summary in summaries.items()}
    return fit_number_fills(df, list(summaries), rules.numbers)


def _fit_categorical(
    df: DataFrame, rules: CleaningRules
) -> tuple[dict[str, str], CategoryCodes]:
    columns = get_string_features(df)
    fill_values = (
        fit_category_fills(df, columns, rules.categories) if rules.categories else {}
    )
    columns_to_encode = columns if rules.encoding == "codes" else []
    return fill_values, CategoryCodes.fit(
        fill_categorical(df, fill_values), columns_to_encode
    )
