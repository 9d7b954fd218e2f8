"""Streaming aggregations over repayments, bureau reports and scores.

Each is independent of arrival order and batch boundaries, and gives the same result on a static
DataFrame. Partial aggregation runs before the shuffle, so a hot key costs only one row of state.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.features.behaviour import OVERDUE_STATUS
from riskloom.features.definitions import resolve_computable_features
from riskloom.features.histories import PAYMENT_FEATURES
from riskloom.functions.columns import finite_only
from riskloom.functions.credit import decision
from riskloom.functions.sql import to_aliased_columns, utc_date
from riskloom.lending import APPLICANT_KEY, BUREAU_LOAN_KEY
from riskloom.streaming.runtime import LiveTable


def running_payment_features(payments: DataFrame) -> DataFrame:
    """Compute each applicant's payment count and the payment features used by the models."""
    features = resolve_computable_features(PAYMENT_FEATURES, payments.columns)
    agg_exprs = {name: f"coalesce({feature}, 0)" for name, feature in features.items()}
    return (
        finite_only(payments)
        .groupBy(APPLICANT_KEY)
        .agg(*to_aliased_columns({"n_payments": "count(*)", **agg_exprs}))
    )


def latest_loan_status(reports: DataFrame) -> DataFrame:
    """Return each bureau loan's latest reported month and status, and its last overdue month.

    Ties within a month are broken by taking the maximum status.
    """
    latest_report = "max(struct(months_balance, status))"
    agg_exprs = {
        "latest_month": f"{latest_report}.months_balance",
        "latest_status": f"{latest_report}.status",
        "last_overdue_month": f"max(IF(status = '{OVERDUE_STATUS}', months_balance, NULL))",
    }
    return (
        reports.where("months_balance IS NOT NULL")
        .groupBy(BUREAU_LOAN_KEY)
        .agg(*to_aliased_columns(agg_exprs))
    )


def daily_decisions(scores: DataFrame) -> DataFrame:
    """Aggregate volume, mean probability and exposure by UTC day, model and decision.

    Scores are deduplicated by ``score_id`` no matter how late they arrive, so there is no watermark.
    """
    group_exprs = {
        "score_date": utc_date("scored_at"),
        "model_name": "model_name",
        "decision": decision("score"),
    }
    agg_exprs = {
        "n_scores": "count(*)",
        "mean_score": "avg(score)",
        "credit_sum": "coalesce(sum(amt_credit), 0D)",
    }
    clean_df = finite_only(
        scores.select("score_id", "scored_at", "model_name", "score", "amt_credit")
    )
    return (
        clean_df.dropDuplicates(["score_id"])
        .groupBy(*to_aliased_columns(group_exprs))
        .agg(*to_aliased_columns(agg_exprs))
    )


@dataclass(frozen=True)
class StreamingAggregation:
    """A streaming aggregation persisted to a folder, with its grouping keys and input schema."""

    aggregate: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...]
    input_schema: str

    def start(
        self,
        stream: DataFrame,
        folder: str,
        trigger_interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the query. Without a trigger interval, it processes available data and stops."""
        table = LiveTable(stream.sparkSession, folder, self.keys)
        return table.follow(self.aggregate(stream), trigger_interval, state_partitions)

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the persisted result."""
        return LiveTable(spark, folder, self.keys).read()


PAYMENTS = StreamingAggregation(
    running_payment_features,
    keys=(APPLICANT_KEY,),
    input_schema="sk_id_curr bigint, days_due int, days_paid int, amt_payment double",
)
LOAN_STATUS = StreamingAggregation(
    latest_loan_status,
    keys=(BUREAU_LOAN_KEY,),
    input_schema="sk_id_bureau bigint, months_balance int, status string",
)
DECISION_MONITOR = StreamingAggregation(
    daily_decisions,
    keys=("score_date", "model_name", "decision"),
    input_schema=(
        "score_id bigint, model_name string, scored_at timestamp, score double, amt_credit double"
    ),
)
