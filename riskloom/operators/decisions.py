"""Apply the decision policy to a score log and report on the results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.credit import decision
from riskloom.functions.sql import finite_or_null, to_aliased_columns
from riskloom.lending import APPLICANT_KEY, CLASSES, DEFAULTED, LABEL


def get_latest_decisions(score_log: DataFrame) -> DataFrame:
    """Return the decision for each model and applicant, based on the latest finite score.

    Deduplication uses an aggregate, so rows for frequently scored applicants are reduced
    before the shuffle.
    """
    record = F.expr(f"struct(score, {LABEL}, amt_credit)")
    return (
        score_log.where(f"{finite_or_null('score')} IS NOT NULL")
        .groupBy("model_name", APPLICANT_KEY)
        .agg(F.max_by(record, F.struct("scored_at", "score_id")).alias("latest"))
        .selectExpr(
            "model_name",
            APPLICANT_KEY,
            "latest.*",
            f"{decision('latest.score')} AS decision",
        )
    )


def band_report(decisions: DataFrame, group_column: str) -> DataFrame:
    """Compute volume, share, exposure and observed default rate per group and decision."""
    agg_exprs = {
        "n_applicants": "count(*)",
        "credit_sum": f"coalesce(sum({finite_or_null('amt_credit')}), 0D)",
        "n_known": f"count_if({LABEL} IN {CLASSES})",
        "n_defaulted": f"count_if({LABEL} = {DEFAULTED})",
    }
    return (
        decisions.groupBy(group_column, "decision")
        .agg(*to_aliased_columns(agg_exprs))
        .selectExpr(
            group_column,
            "decision",
            "n_applicants",
            f"n_applicants / sum(n_applicants) OVER (PARTITION BY {group_column}) AS share",
            "credit_sum",
            "n_known",
            "try_divide(n_defaulted, n_known) AS default_rate",
        )
    )


def decision_migrations(decisions: DataFrame) -> DataFrame:
    """Count applicants and defaulters by decision pair for every pair of models.

    Applicants are pre-aggregated by their pattern of decisions across models, so models are
    compared once per distinct pattern rather than once per applicant.
    """
    decision_struct = (
        f"struct(model_name, decision, {LABEL} <=> {DEFAULTED} AS defaulted)"
    )
    pattern_counts = (
        decisions.groupBy(APPLICANT_KEY)
        .agg(
            *to_aliased_columns(
                {"verdicts": f"sort_array(collect_list({decision_struct}))"}
            )
        )
        .groupBy("verdicts")
        .count()
    )
    group_exprs = {
        "first_model": "earlier.model_name",
        "second_model": "later.model_name",
        "first_decision": "earlier.decision",
        "second_decision": "later.decision",
    }
    agg_exprs = {
        "n_applicants": "sum(count)",
        "n_defaulted": "sum(IF(earlier.defaulted, count, 0))",
    }
    return (
        pattern_counts.selectExpr("*", "posexplode(verdicts) AS (position, earlier)")
        .selectExpr(
            "*", "explode(slice(verdicts, position + 2, size(verdicts))) AS later"
        )
        .groupBy(*to_aliased_columns(group_exprs))
        .agg(*to_aliased_columns(agg_exprs))
    )
