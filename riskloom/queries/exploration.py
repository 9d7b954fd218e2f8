"""Exploratory analysis of labelled applicants and their default rates."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.applicant import add_applicant_features
from riskloom.features.portfolio import risk_by_age_and_loans, risk_by_history
from riskloom.functions.columns import build_numeric_expressions, get_string_features
from riskloom.lending import APPLICANT_KEY
from riskloom.operators.correlation import (
    correlations_with_label,
    pairwise_correlations,
    rank_by_label_correlation,
)
from riskloom.operators.distributions import (
    default_rate_by_decile,
    histogram_by_label,
    trim_outliers,
    trimmed_histogram,
)
from riskloom.operators.segments import (
    label_balance,
    label_crosstab,
    segment_default_rates,
)
from riskloom.plans.exploration import (
    CORRELATION_COLUMNS,
    VALUE_COUNT_SPECS,
    KEY_NUMERIC_COLUMNS,
    RISK_SEGMENT_COLUMNS,
    box_plots,
    count_categories,
    explore,
)
from riskloom.sources.storage import scratch_folder
from riskloom.sources.tables import read_table, read_tables

FREE_TEXT = ("officer_note",)
AFFORDABILITY_RATIOS = (
    "credit_income_ratio",
    "income_annuity_ratio",
    "credit_goods_ratio",
)


def _read_labelled_applicants(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "application_train")


def explore_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Run the exploration job and return its summary."""
    return explore(spark, folder, scratch_folder(spark, "exploration"))


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Count applicants in each class (repaid or defaulted)."""
    return label_balance(_read_labelled_applicants(spark, folder))


def category_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the most frequent values in the key categorical columns of applicants, loans and applications."""
    return count_categories(read_tables(spark, folder, VALUE_COUNT_SPECS))


def iqr_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the values of each key numeric column within [Q1 - 1.5 * IQR, Q3 + 1.5 * IQR]."""
    applicants = _read_labelled_applicants(spark, folder)
    return trim_outliers(
        applicants,
        build_numeric_expressions(applicants, KEY_NUMERIC_COLUMNS),
        APPLICANT_KEY,
    )


def trimmed_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 50-bin histograms of the key numeric columns, excluding outliers."""
    applicants = _read_labelled_applicants(spark, folder)
    return trimmed_histogram(
        applicants, build_numeric_expressions(applicants, KEY_NUMERIC_COLUMNS), bins=50
    )


def histograms_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 30-bin histograms per class for the 20 numeric features most correlated with default."""
    applicants = _read_labelled_applicants(spark, folder)
    top_features = list(correlations_with_label(applicants))[:20]
    return histogram_by_label(
        applicants, build_numeric_expressions(applicants, top_features), bins=30
    )


def box_stats_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box plot statistics for loan amount, log income and age per class."""
    return box_plots(_read_labelled_applicants(spark, folder))


def crosstab_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Compute class proportions by contract type, gender and education, ranked by descending default rate."""
    return label_crosstab(
        _read_labelled_applicants(spark, folder), RISK_SEGMENT_COLUMNS
    )


def default_rate_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the default rate for each demographic, contract and employer segment."""
    applicants = _read_labelled_applicants(spark, folder)
    segment_columns = [
        name for name in get_string_features(applicants) if name not in FREE_TEXT
    ]
    return segment_default_rates(applicants, segment_columns)


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations among the key numeric columns and the label."""
    return pairwise_correlations(
        _read_labelled_applicants(spark, folder), CORRELATION_COLUMNS
    )


def label_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all numeric features by their absolute correlation with default."""
    return rank_by_label_correlation(_read_labelled_applicants(spark, folder))


def risk_by_age_and_active_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Compute default rate and mean bureau debt by age group and presence of an active bureau loan."""
    return risk_by_age_and_loans(
        *read_tables(spark, folder, ["application_train", "bureau"]).values()
    )


def risk_by_ratio_decile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the default rate by decile of each affordability ratio."""
    features_df = add_applicant_features(_read_labelled_applicants(spark, folder))
    return default_rate_by_decile(
        features_df, {name: name for name in AFFORDABILITY_RATIOS}
    )


def risk_by_repayment_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compute default rates by history of overdue bureau loans, refused applications and late payments."""
    history_tables = [
        "bureau",
        "bureau_balance",
        "previous_application",
        "installments_payments",
    ]
    tables = read_tables(spark, folder, ["application_train", *history_tables])
    return risk_by_history(tables["application_train"], tables)
