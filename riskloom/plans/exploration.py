"""Exploratory data analysis job for the labelled applicants and their history tables."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.concurrency import map_concurrently, run_concurrently
from riskloom.features.definitions import resolve_computable_features
from riskloom.functions.columns import (
    finite_only,
    numeric_features,
    build_numeric_expressions,
    union_with_tag,
    get_string_features,
)
from riskloom.functions.credit import years_since
from riskloom.lending import APPLICANT_KEY, BUREAU_LOAN_KEY, LABEL
from riskloom.operators.correlation import (
    pairwise_correlations,
    rank_by_label_correlation,
)
from riskloom.operators.distributions import box_statistics, trimmed_histogram
from riskloom.operators.keys import count_keys
from riskloom.operators.profiling import Gaps, describe, percent
from riskloom.operators.sampling import class_sizes
from riskloom.operators.segments import label_balance, label_crosstab, value_counts
from riskloom.sources.storage import write_json
from riskloom.sources.tables import (
    read_table,
    read_tables,
    create_local_dataframe,
    write_table,
)

# The main applicant columns covered by the reports.
KEY_NUMERIC_COLUMNS = (
    "amt_income_total",
    "amt_credit",
    "amt_annuity",
    "amt_goods_price",
    "days_birth",
    "days_employed",
)
CORRELATION_COLUMNS = (
    *KEY_NUMERIC_COLUMNS,
    "region_population_relative",
    "days_registration",
    "days_id_publish",
    "own_car_age",
    "cnt_fam_members",
    "cnt_children",
    LABEL,
)
KEY_CATEGORICAL_COLUMNS = (
    "name_contract_type",
    "code_gender",
    "flag_own_car",
    "flag_own_realty",
    "name_income_type",
    "name_education_type",
    "name_family_status",
    "name_housing_type",
    "occupation_type",
)
RISK_SEGMENT_COLUMNS = ("name_contract_type", "code_gender", "name_education_type")
BOX_PLOTS = {
    "credit": "double({amt_credit})",
    "log_income": "log1p({amt_income_total})",
    "age": years_since("{days_birth}"),
}

# Table name -> (columns to compute value counts for, number of top values to report per column).
VALUE_COUNT_SPECS = {
    "application_train": (KEY_CATEGORICAL_COLUMNS, 10),
    "bureau": (("credit_type",), 10),
    "previous_application": (("name_contract_status",), None),
}

_SUMMARY_SCHEMA = """
    n_rows bigint, n_columns int, pct_repaid double, pct_defaulted double, missing_cells bigint,
    missing_pct double, columns_with_missing int, numeric_features int, categorical_features int,
    bureau_applicants bigint, bureau_loans bigint, previous_rows bigint"""


def explore(spark: SparkSession, input_folder: str, report_folder: str) -> DataFrame:
    """Write the report tables and ``summary.json``, and return the summary as one row.

    Reports on a column or history that is absent are left out. Nothing is sampled.
    """
    applicants = read_table(spark, input_folder, "application_train")
    histories = read_tables(
        spark, input_folder, ["bureau", "previous_application"], skip_absent=True
    )
    missing_stats = Gaps.measure(applicants)
    numeric_exprs = build_numeric_expressions(
        applicants, _existing_columns(applicants, KEY_NUMERIC_COLUMNS)
    )
    report_builders: dict[str, Callable[[], DataFrame]] = {
        "label_balance": lambda: label_balance(applicants),
        "missing_values": lambda: missing_stats.worst_columns(top=None),
        "numeric_statistics": lambda: describe(applicants),
        "trimmed_histograms": lambda: trimmed_histogram(applicants, numeric_exprs),
        "category_counts": lambda: count_categories(
            {"application_train": applicants, **histories}
        ),
        "box_statistics": lambda: box_plots(applicants),
        "default_shares": lambda: label_crosstab(
            applicants, _existing_columns(applicants, RISK_SEGMENT_COLUMNS)
        ),
        "correlations": lambda: pairwise_correlations(
            applicants, _existing_columns(applicants, CORRELATION_COLUMNS)
        ),
        "label_correlations": lambda: rank_by_label_correlation(applicants),
    }
    summary, _ = run_concurrently(
        spark,
        lambda: _summarize(applicants, missing_stats, histories),
        lambda: map_concurrently(
            spark,
            lambda name: write_table(report_builders[name](), report_folder, name),
            report_builders,
        ),
    )
    write_json(spark, f"{report_folder}/summary.json", summary)
    return create_local_dataframe(spark, [tuple(summary.values())], _SUMMARY_SCHEMA)


def count_categories(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the top value counts for the main categorical columns of the applicant and history tables."""

    def count_values(name: str) -> DataFrame:
        columns, top_n = VALUE_COUNT_SPECS[name]
        return value_counts(
            tables[name], _existing_columns(tables[name], columns), top_n
        )

    spark = next(iter(tables.values())).sparkSession
    return union_with_tag(map_concurrently(spark, count_values, tables), "table_name")


def box_plots(applicants: DataFrame) -> DataFrame:
    """Compute box plot statistics of loan amount, log income and age for repayers and defaulters."""
    return box_statistics(
        finite_only(applicants),
        resolve_computable_features(BOX_PLOTS, applicants.columns),
    )


def _existing_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    return [name for name in columns if name in df.columns]


def _summarize(
    applicants: DataFrame, missing_stats: Gaps, histories: Mapping[str, DataFrame]
) -> dict:
    n_repaid, n_defaulted = class_sizes(applicants)
    key_counts = count_keys(histories).collect() if histories else []
    distinct_counts = {
        (row.table_name, row.key_column): row.n_distinct for row in key_counts
    }
    row_counts = {row.table_name: row.n_rows for row in key_counts}
    return {
        "n_rows": missing_stats.n_rows,
        "n_columns": len(applicants.columns),
        "pct_repaid": percent(n_repaid, missing_stats.n_rows),
        "pct_defaulted": percent(n_defaulted, missing_stats.n_rows),
        "missing_cells": missing_stats.missing_cells,
        "missing_pct": missing_stats.missing_pct,
        "columns_with_missing": sum(map(bool, missing_stats.missing.values())),
        "numeric_features": len(numeric_features(applicants)),
        "categorical_features": len(get_string_features(applicants)),
        "bureau_applicants": distinct_counts.get(("bureau", APPLICANT_KEY)),
        "bureau_loans": distinct_counts.get(("bureau", BUREAU_LOAN_KEY)),
        "previous_rows": row_counts.get("previous_application"),
    }
