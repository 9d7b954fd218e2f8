"""Features that require an intermediate aggregation at instalment, month or loan grain."""

from pyspark.sql import DataFrame

from riskloom.functions.columns import finite_only
from riskloom.functions.sql import to_select_exprs, flag, literal, to_aliased_columns
from riskloom.lending import APPLICANT_KEY, BUREAU_LOAN_KEY, PREVIOUS_LOAN_KEY
from riskloom.operators.rollups import consecutive_runs, look_up, standard_aggregates

OVERDUE_STATUS = "Overdue"

# An instalment counts as underpaid only if the shortfall exceeds half a cent.
SHORTFALL_TOLERANCE = 0.005


def aggregate_instalment_features(payments: DataFrame) -> DataFrame:
    """Aggregate each applicant's late and underpaid instalments and longest late streak within a loan.

    Rows are deduplicated first, then payments towards the same instalment are combined.
    """
    loan_keys = [APPLICANT_KEY, PREVIOUS_LOAN_KEY]
    instalment_aggs = {
        "is_late": "max(days_paid) > max(days_due)",
        "gap": "max(amt_due) - coalesce(sum(amt_payment), 0)",
    }
    instalments = (
        finite_only(payments)
        .where(f"instalment_no IS NOT NULL AND {APPLICANT_KEY} IS NOT NULL")
        .distinct()
        .groupBy(*loan_keys, "instalment_no")
        .agg(*to_aliased_columns(instalment_aggs))
    )
    is_underpaid = f"gap > {literal(SHORTFALL_TOLERANCE)}"
    metric_exprs = {
        "n_instalments": "1",
        "n_short": flag(is_underpaid),
        "shortfall": f"IF({is_underpaid}, gap, 0)",
    }
    late_runs = consecutive_runs(
        instalments.selectExpr("*", *to_select_exprs(metric_exprs)),
        loan_keys,
        "instalment_no",
        in_run="is_late",
        totals=list(metric_exprs),
    )
    applicant_aggs = {
        "n_instalments": "sum(n_instalments)",
        "n_late": "sum(run_length)",
        "n_short": "sum(n_short)",
        "shortfall": "sum(shortfall)",
        "longest_late_run": "max(run_length)",
    }
    return late_runs.groupBy(APPLICANT_KEY).agg(*to_aliased_columns(applicant_aggs))


def aggregate_monthly_utilisation(card_balances: DataFrame) -> DataFrame:
    """Compute each applicant's mean, maximum and latest monthly credit card utilisation."""
    applicant_aggs = {
        "n_months": "count(*)",
        "utilisation_mean": "avg(utilisation)",
        "utilisation_max": "max(utilisation)",
        "latest_month": "max(months_balance)",
        "utilisation_latest": "max_by(utilisation, months_balance)",
    }
    return (
        finite_only(card_balances)
        .where(
            "months_balance IS NOT NULL AND amt_balance IS NOT NULL AND amt_credit_limit > 0"
        )
        .groupBy(APPLICANT_KEY, "months_balance")
        .agg(
            *to_aliased_columns(
                {"utilisation": "sum(amt_balance) / sum(amt_credit_limit)"}
            )
        )
        .groupBy(APPLICANT_KEY)
        .agg(*to_aliased_columns(applicant_aggs))
    )


def aggregate_bureau_reports(reports: DataFrame, bureau: DataFrame) -> DataFrame:
    """Aggregate monthly bureau reports by loan, then by borrower. Shared loans count for each borrower."""
    loan_aggs = {
        "reports": "count(*)",
        "overdue": f"count_if(status = '{OVERDUE_STATUS}')",
        "statuses": "count(DISTINCT status)",
        "first_month": "min(months_balance)",
    }
    loans = reports.groupBy(BUREAU_LOAN_KEY).agg(*to_aliased_columns(loan_aggs))
    borrowers = bureau.select(BUREAU_LOAN_KEY, APPLICANT_KEY).distinct()
    return (
        look_up(borrowers, loans, BUREAU_LOAN_KEY)
        .groupBy(APPLICANT_KEY)
        .agg(*to_aliased_columns({"n_loans": "count(*)", **standard_aggregates(loans)}))
    )
