"""Default rates segmented by applicant demographics and repayment history."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from riskloom.features.applicant import add_applicant_features
from riskloom.features.behaviour import OVERDUE_STATUS
from riskloom.features.histories import add_bureau_features
from riskloom.functions.sql import to_aliased_columns
from riskloom.lending import APPLICANT_KEY, BUREAU_LOAN_KEY, DEFAULTED, LABEL
from riskloom.operators.rollups import look_up


def risk_by_age_and_loans(applicants: DataFrame, bureau: DataFrame) -> DataFrame:
    """Compute the default rate and mean bureau debt by age group and presence of an active bureau loan."""
    segment_exprs = {
        "age_group": "coalesce(age_group, 'unknown')",
        "has_active_loan": "bureau_active_count > 0",
    }
    segment_aggs = {
        "n_applicants": "count(*)",
        "default_pct": f"100 * avg({LABEL})",
        "mean_debt": "avg(bureau_debt_sum)",
    }
    features = add_bureau_features(add_applicant_features(applicants), bureau)
    return features.groupBy(*to_aliased_columns(segment_exprs)).agg(
        *to_aliased_columns(segment_aggs)
    )


def risk_by_history(
    applicants: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute the default rate segmented by overdue bureau loans, refused applications and late payments.

    Each history table is aggregated to one flag per applicant before the join.
    """
    overdue_loans = (
        tables["bureau_balance"]
        .where(f"status = '{OVERDUE_STATUS}'")
        .selectExpr(BUREAU_LOAN_KEY, "true AS reported_overdue")
        .distinct()
    )
    loan_aggs = to_aliased_columns({"credit_day_overdue": "max(credit_day_overdue)"})
    applicant_loans = (
        tables["bureau"].groupBy(APPLICANT_KEY, BUREAU_LOAN_KEY).agg(*loan_aggs)
    )
    loans = look_up(applicant_loans, overdue_loans, BUREAU_LOAN_KEY, "left")
    risk_flag_specs = {
        "bureau_history": (
            loans,
            "overdue",
            "credit_day_overdue > 0 OR reported_overdue",
        ),
        "application_history": (
            tables["previous_application"],
            "refused",
            "name_contract_status = 'Refused'",
        ),
        "payment_history": (
            tables["installments_payments"],
            "late",
            "days_paid > days_due",
        ),
    }
    applicant_flags = applicants.select(APPLICANT_KEY, LABEL)
    segment_exprs = {}
    for name, (history, flag_name, condition) in risk_flag_specs.items():
        flags = history.groupBy(APPLICANT_KEY).agg(
            *to_aliased_columns({flag_name: f"any(({condition}) IS TRUE)"})
        )
        applicant_flags = applicant_flags.join(flags, APPLICANT_KEY, "left")
        segment_exprs[name] = (
            f"CASE {flag_name} WHEN true THEN '{flag_name}' WHEN false THEN 'clean' ELSE 'none' END"
        )
    segment_aggs = {
        "n_applicants": "count(*)",
        "n_defaulted": f"count_if({LABEL} = {DEFAULTED})",
        "default_pct": f"100 * avg({LABEL})",
    }
    return applicant_flags.groupBy(*to_aliased_columns(segment_exprs)).agg(
        *to_aliased_columns(segment_aggs)
    )
