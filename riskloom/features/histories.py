"""Features derived from an applicant's bureau loans, previous applications and repayments.

History rows are not deduplicated. After the join, numeric features with no values to aggregate
default to 0; the count features distinguish missing history from a true zero.
"""

from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import DataFrame

from riskloom.features.definitions import resolve_computable_features, inputs_of
from riskloom.functions.columns import finite_only
from riskloom.functions.sql import literal, to_aliased_columns, smoothed_ratio
from riskloom.lending import APPLICANT_KEY
from riskloom.operators.rollups import join_rollup, category_profile

MAX_STATUSES = 1000


class DistinctCount(NamedTuple):
    """Feature definition for the distinct count of a string column."""

    column: str


class MostFrequent(NamedTuple):
    """Feature definition for the mode of a string column."""

    column: str


BUREAU_FEATURES = {
    "bureau_loan_count": "count(*)",
    "bureau_active_count": "count_if({credit_active} = 'Active')",
    "bureau_closed_count": "count_if({credit_active} = 'Closed')",
    "bureau_active_ratio": "{bureau_active_count} / {bureau_loan_count}",
    "bureau_credit_sum_mean": "avg({amt_credit_sum})",
    "bureau_credit_sum_max": "max({amt_credit_sum})",
    "bureau_credit_sum_min": "min({amt_credit_sum})",
    "bureau_credit_sum_sum": "sum({amt_credit_sum})",
    "bureau_debt_mean": "avg({amt_credit_sum_debt})",
    "bureau_debt_max": "max({amt_credit_sum_debt})",
    "bureau_debt_sum": "sum({amt_credit_sum_debt})",
    "bureau_debt_credit_ratio_mean": f"avg({smoothed_ratio('{amt_credit_sum_debt}', '{amt_credit_sum}')})",
    "bureau_max_overdue_days": "max({credit_day_overdue})",
    "bureau_mean_overdue_days": "avg({credit_day_overdue})",
    "bureau_has_overdue_count": "count_if({credit_day_overdue} > 0)",
    "bureau_credit_days_mean": "avg({days_credit})",
    "bureau_credit_days_max": "max({days_credit})",
    "bureau_credit_days_min": "min({days_credit})",
    "bureau_credit_types_count": DistinctCount("credit_type"),
    "bureau_main_credit_type": MostFrequent("credit_type"),
    "bureau_currency_count": DistinctCount("credit_currency"),
}

PREVIOUS_FEATURES = {
    "prev_application_count": "count(*)",
    "prev_approved_count": "count_if({name_contract_status} = 'Approved')",
    "prev_refused_count": "count_if({name_contract_status} = 'Refused')",
    "prev_approval_rate": "{prev_approved_count} / {prev_application_count}",
    "prev_amt_credit_mean": "avg({amt_credit})",
    "prev_amt_credit_max": "max({amt_credit})",
    "prev_amt_credit_min": "min({amt_credit})",
    "prev_amt_credit_sum": "sum({amt_credit})",
    "prev_amt_application_mean": "avg({amt_application})",
    "prev_amt_application_max": "max({amt_application})",
    "prev_amt_application_sum": "sum({amt_application})",
    "prev_amt_diff_mean": "avg({amt_credit} - {amt_application})",
    "prev_app_credit_ratio_mean": f"avg({smoothed_ratio('{amt_application}', '{amt_credit}')})",
    "prev_amt_annuity_mean": "avg({amt_annuity})",
    "prev_amt_annuity_max": "max({amt_annuity})",
    "prev_amt_annuity_sum": "sum({amt_annuity})",
    "prev_days_decision_mean": "avg({days_decision})",
    "prev_days_decision_max": "max({days_decision})",
    "prev_days_decision_min": "min({days_decision})",
    "prev_contract_types_count": DistinctCount("name_contract_type"),
    "prev_main_contract_type": MostFrequent("name_contract_type"),
}

_DAYS_LATE = "IF({days_paid} > {days_due}, bigint({days_paid}) - {days_due}, NULL)"

PAYMENT_FEATURES = {
    "payment_late_count": f"count({_DAYS_LATE})",
    "payment_late_days_mean": f"avg({_DAYS_LATE})",
    "payment_late_days_max": f"max({_DAYS_LATE})",
    "payment_amount_mean": "avg({amt_payment})",
    "payment_amount_sum": "sum({amt_payment})",
}

FEATURES_BY_HISTORY = {
    "bureau": BUREAU_FEATURES,
    "previous_application": PREVIOUS_FEATURES,
    "installments_payments": PAYMENT_FEATURES,
}

# Normalize a status for use in a column name: lowercase ASCII letters and replace every other
# non-digit character with an underscore. Statuses that normalize to the same name are counted together.
_STATUS_NAME = (
    "translate(regexp_replace(name_contract_status, '[^A-Za-z0-9]', '_'),"
    f" '{ascii_uppercase}', '{ascii_lowercase}')"
)


def add_bureau_features(applicants: DataFrame, bureau: DataFrame) -> DataFrame:
    """Add aggregates of each applicant's loans from other lenders."""
    return join_rollup(
        applicants,
        _aggregate_history(bureau, BUREAU_FEATURES),
        no_history="No Bureau Data",
    )


def add_previous_features(
    applicants: DataFrame, previous: DataFrame, statuses: Sequence[str] = ()
) -> DataFrame:
    """Add aggregates of each applicant's previous applications, including a count per status."""
    rollup = _aggregate_history(
        _with_status_name(previous), PREVIOUS_FEATURES | build_status_features(statuses)
    )
    return join_rollup(applicants, rollup, no_history="No Previous Apps")


def add_status_counts(
    applicants: DataFrame, previous: DataFrame, statuses: Sequence[str]
) -> DataFrame:
    """Add only the per-status counts of previous applications."""
    if not statuses:
        return applicants
    return join_rollup(
        applicants,
        _aggregate_history(
            _with_status_name(previous), build_status_features(statuses)
        ),
    )


def add_payment_features(applicants: DataFrame, payments: DataFrame) -> DataFrame:
    """Add aggregates of each applicant's payment delays and amounts."""
    return join_rollup(applicants, _aggregate_history(payments, PAYMENT_FEATURES))


def get_history_input_columns(table_name: str, columns: Sequence[str]) -> list[str]:
    """Return the subset of ``columns`` needed for a history table's features, including the join key."""
    input_columns = {APPLICANT_KEY}
    for feature in FEATURES_BY_HISTORY[table_name].values():
        input_columns |= (
            inputs_of(feature) if isinstance(feature, str) else {feature.column}
        )
    return [name for name in columns if name in input_columns]


def find_statuses(previous: DataFrame, max_statuses: int = MAX_STATUSES) -> list[str]:
    """Return the distinct normalized statuses, sorted by feature column name."""
    if "name_contract_status" not in previous.columns:
        return []
    raw_statuses = previous.select("name_contract_status").dropna().distinct()
    status_rows = (
        raw_statuses.selectExpr(_STATUS_NAME)
        .distinct()
        .limit(max_statuses + 1)
        .collect()
    )
    if len(status_rows) > max_statuses:
        raise ValueError(
            f"over {max_statuses} statuses are too many to give each a column"
        )
    return sorted((status for (status,) in status_rows), key=_status_column)


def build_status_features(statuses: Sequence[str]) -> dict[str, str]:
    """Build one count formula per normalized status."""
    return {
        _status_column(name): f"count_if({{_status}} = {literal(name)})"
        for name in statuses
    }


def _status_column(status: str) -> str:
    return f"prev_status_{status}_count"


def _with_status_name(previous: DataFrame) -> DataFrame:
    if "name_contract_status" not in previous.columns:
        return previous
    return previous.selectExpr("*", f"{_STATUS_NAME} AS _status")


def _aggregate_history(
    history: DataFrame, features: Mapping[str, str | DistinctCount | MostFrequent]
) -> DataFrame:
    """Aggregate a history table to one row per applicant, with computable features in declaration order.

    Numeric and categorical features are aggregated separately, each from its own columns. Both results
    are partitioned by applicant, so joining them needs no additional shuffle.
    """

    def get_categorical_features(feature_type: type) -> dict[str, str]:
        return {
            name: feature.column
            for name, feature in features.items()
            if isinstance(feature, feature_type) and feature.column in history.columns
        }

    formulas = {
        name: feature for name, feature in features.items() if isinstance(feature, str)
    }
    numeric_aggs = to_aliased_columns(
        resolve_computable_features(formulas, history.columns)
    )
    rollup = finite_only(history).groupBy(APPLICANT_KEY).agg(*numeric_aggs)
    distinct_counts = get_categorical_features(DistinctCount)
    modes = get_categorical_features(MostFrequent)
    if distinct_counts or modes:
        rollup = rollup.join(
            category_profile(history, distinct_counts, modes), APPLICANT_KEY, "left"
        )
    return rollup.select(
        APPLICANT_KEY, *(name for name in features if name in rollup.columns)
    )
