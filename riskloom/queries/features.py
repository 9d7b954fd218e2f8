"""Queries for individual applicant feature groups and complete feature tables."""

from collections.abc import Iterable
from itertools import groupby
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.applicant import (
    AGE_FEATURES,
    RATIO_FEATURES,
    add_applicant_features,
    build_flag_features,
)
from riskloom.features.behaviour import (
    aggregate_instalment_features,
    aggregate_bureau_reports,
    aggregate_monthly_utilisation,
)
from riskloom.features.histories import (
    add_bureau_features,
    add_payment_features,
    add_previous_features,
    add_status_counts,
    find_statuses,
    build_status_features,
)
from riskloom.features.matrix import ModelMatrix
from riskloom.features.recipe import ALL_HISTORIES, CREDIT_HISTORIES
from riskloom.functions.columns import (
    unpivot_non_null,
    slot_to_name,
    union_with_tag,
    union_all,
)
from riskloom.functions.sql import to_select_exprs, array, literal, quoted
from riskloom.lending import APPLICANT_KEY, APPLICATION_TABLES
from riskloom.operators.rollups import NUMERIC_STATISTICS, join_rollup, roll_up
from riskloom.plans.feature_store import build_feature_store, summarize_build
from riskloom.plans.feature_tables import build_feature_tables
from riskloom.plans.history_features import build_history_features
from riskloom.plans.preprocessing import preprocess
from riskloom.sources.storage import scratch_folder
from riskloom.sources.tables import (
    select_datasets,
    read_datasets,
    read_table,
    read_tables,
    write_table,
)

_IDENTITY = ("dataset", APPLICANT_KEY)
# Features from each group that show the effect of cleaning, mapped to their output types.
_STAGE_FEATURES = {
    "name_income_type": "string",
    "occupation_type": "string",
    "ext_rating_1": "double",
    "income_annuity_ratio": "double",
    "years_employed": "double",
    "owns_property": "int",
    "bureau_active_count": "bigint",
    "bureau_closed_count": "bigint",
    "bureau_debt_mean": "double",
    "bureau_main_credit_type": "string",
    "prev_approved_count": "bigint",
    "prev_refused_count": "bigint",
    "prev_amt_annuity_mean": "double",
    "payment_late_count": "bigint",
    "payment_amount_sum": "double",
}
# SQL templates that cast and alias each statistic of a history column.
_STATISTIC_FIELDS = {
    name: f"double({{}}) AS {name}_value" for name in NUMERIC_STATISTICS
}
_STATISTIC_FIELDS |= {
    "count": "bigint({}) AS n_values",
    "nunique": "bigint({}) AS n_distinct",
}


def applicant_ratio_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute affordability ratios from income, loan amount, annuity, goods price and family size."""
    return _select_applicant_features(_read_applicants(spark, folder), RATIO_FEATURES)


def applicant_age_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute age, age group and length of employment."""
    return _select_applicant_features(_read_applicants(spark, folder), AGE_FEATURES)


def applicant_flag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute document, contact, ownership and family indicators."""
    applicants = _read_applicants(spark, folder)
    return _select_applicant_features(
        applicants, build_flag_features(applicants.columns)
    )


def bureau_features(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each applicant's bureau loans (loans from other lenders) into 21 features."""
    return add_bureau_features(*_read_applicants_and_history(spark, folder, "bureau"))


def previous_application_features(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each applicant's previous applications into 21 features."""
    return add_previous_features(
        *_read_applicants_and_history(spark, folder, "previous_application")
    )


def previous_status_counts(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Write each applicant's previous application counts by status and return them in long format."""
    applicants, previous_applications = _read_applicants_and_history(
        spark, folder, "previous_application"
    )
    statuses = find_statuses(previous_applications)
    counts_df = add_status_counts(applicants, previous_applications, statuses)
    saved_df = write_table(
        counts_df, output_folder or scratch_folder(spark, "statuses"), "status_counts"
    )
    feature_names = list(build_status_features(statuses))
    return unpivot_non_null(saved_df, feature_names, *_IDENTITY).selectExpr(
        *_IDENTITY,
        f"{slot_to_name(feature_names)} AS feature",
        "bigint(value) AS n_applications",
    )


def payment_features(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate payment delays and amounts per applicant."""
    return add_payment_features(
        *_read_applicants_and_history(spark, folder, "installments_payments")
    )


def payment_discipline(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate late and underpaid instalments and the longest late-payment streak per applicant."""
    return aggregate_instalment_features(
        read_table(spark, folder, "installments_payments")
    )


def card_balance_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate monthly credit card snapshots into summary statistics per cardholder."""
    return roll_up(read_table(spark, folder, "credit_card_balance"))


def card_utilisation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean, peak and latest credit card utilisation per applicant."""
    return aggregate_monthly_utilisation(
        read_table(spark, folder, "credit_card_balance")
    )


def pos_cash_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate monthly POS and cash loan snapshots into summary statistics for every applicant."""
    applicants, snapshots = _read_applicants_and_history(
        spark, folder, "pos_cash_balance"
    )
    return join_rollup(applicants, roll_up(snapshots, prefix="pos_"))


def bureau_balance_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate monthly bureau reports by loan, then by applicant."""
    return aggregate_bureau_reports(
        *read_tables(spark, folder, ["bureau_balance", "bureau"]).values()
    )


def applicant_feature_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Run the feature job for analysts and return the union of both saved tables."""
    work_folder = scratch_folder(spark, "feature-tables")
    result = build_feature_tables(
        spark, folder, f"{work_folder}/cleaned", f"{work_folder}/features"
    )
    return union_with_tag(result.datasets, "dataset")


def features_from_cleaned_stage(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Run preprocessing, build features from its encoded stage and return a subset of each feature group."""
    work_folder = output_folder or scratch_folder(spark, "staged")
    table_names = APPLICATION_TABLES + ALL_HISTORIES
    preprocess(spark, folder, f"{work_folder}/cleaned", names=table_names)
    result = build_feature_tables(
        spark,
        folder,
        f"{work_folder}/cleaned",
        f"{work_folder}/features",
        narrow_types=False,
    )
    features_df = union_with_tag(result.datasets, "dataset")
    source_exprs = {
        name: name if name in features_df.columns else "NULL"
        for name in _STAGE_FEATURES
    }
    cast_exprs = {
        name: f"{dtype}({source_exprs[name]})"
        for name, dtype in _STAGE_FEATURES.items()
    }
    return features_df.selectExpr(
        *_IDENTITY,
        *to_select_exprs({"read_from": literal(result.read_from)} | cast_exprs),
    )


def full_history_features(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Run the history feature job and return the saved statistics, one row per applicant and source column."""
    result = build_history_features(
        spark, folder, output_folder or scratch_folder(spark, "histories")
    )
    wide_df = union_with_tag(result.datasets, "dataset")
    structs_by_table = {}
    for (table, column), features in groupby(
        result.features, attrgetter("table_name", "column_name")
    ):
        stat_columns = {spec.statistic: quoted(spec.feature) for spec in features}
        fields = [
            f"{literal(table)} AS table_name",
            f"{literal(column)} AS column_name",
        ]
        fields += [
            template.format(stat_columns.get(name, "NULL"))
            for name, template in _STATISTIC_FIELDS.items()
        ]
        structs_by_table.setdefault(table, []).append(f"struct({', '.join(fields)})")
    return union_all(
        wide_df.selectExpr(*_IDENTITY, f"inline({array(structs)})")
        for structs in structs_by_table.values()
    )


def build_model_matrix(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Run the feature selection job and return the saved matrices in long format."""
    matrix = build_feature_store(
        spark, folder, output_folder or scratch_folder(spark, "features")
    )
    wide_df = union_with_tag(matrix.datasets, "dataset")
    return unpivot_non_null(
        wide_df, map(quoted, matrix.features), *_IDENTITY
    ).selectExpr(
        *_IDENTITY,
        f"{slot_to_name(matrix.features)} AS feature",
        "slot + 1 AS feature_no",
        "value AS feature_value",
    )


def feature_build_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count the columns added or removed at each step of the model matrix build."""
    matrix = ModelMatrix.build(
        read_tables(spark, folder, APPLICATION_TABLES + CREDIT_HISTORIES)
    )
    return summarize_build(spark, matrix, scratch_folder(spark, "feature-summary"))


def _read_applicants(spark: SparkSession, folder: str) -> DataFrame:
    return union_with_tag(read_datasets(spark, folder), "dataset")


def _select_applicant_features(
    applicants: DataFrame, names: Iterable[str]
) -> DataFrame:
    return add_applicant_features(applicants).select(*_IDENTITY, *names)


def _read_applicants_and_history(
    spark: SparkSession, folder: str, history: str
) -> tuple[DataFrame, DataFrame]:
    """Return all applicant IDs tagged by dataset, along with the given history table."""
    tables = read_tables(spark, folder, [*APPLICATION_TABLES, history])
    ids_by_dataset = {
        dataset: df.select(APPLICANT_KEY)
        for dataset, df in select_datasets(tables).items()
    }
    return union_with_tag(ids_by_dataset, "dataset"), tables[history]
