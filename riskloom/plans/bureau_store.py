"""Incrementally update stored bureau features from batches of loan records."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.columns import finite_only
from riskloom.functions.sql import to_aliased_columns, divide_or_zero
from riskloom.lending import APPLICANT_KEY
from riskloom.sources.keyed_table import KeyedTable

_GRAIN = (APPLICANT_KEY, "credit_type")

# Stored column -> (aggregate expression over a batch, function that merges partial aggregates).
_TOTALS = {
    "n_loans": ("count(*)", "sum"),
    "n_active": ("count_if(credit_active = 'Active')", "sum"),
    "n_credits": ("count(amt_credit_sum)", "sum"),
    "credit": ("sum(amt_credit_sum)", "sum"),
    "debt": ("sum(amt_credit_sum_debt)", "sum"),
    "overdue_days": ("max(credit_day_overdue)", "max"),
    "first_delivery": ("min(delivery)", "min"),
    "last_delivery": ("max(delivery)", "max"),
}

_FEATURES = {
    "bureau_loan_count": "sum(n_loans)",
    "bureau_active_count": "sum(n_active)",
    "bureau_credit_sum_mean": divide_or_zero("sum(credit)", "sum(n_credits)"),
    "bureau_debt_sum": "coalesce(sum(debt), 0D)",
    "bureau_max_overdue_days": "coalesce(max(overdue_days), 0)",
    "bureau_credit_types_count": "count(credit_type)",
    "first_delivery": "min(first_delivery)",
    "last_delivery": "max(last_delivery)",
}


@dataclass(frozen=True)
class BureauStore:
    """Partial aggregates per applicant and credit type, from which exact features are derived.

    Means and distinct counts cannot be merged directly, but sums per credit type can.
    Each batch upserts only the aggregates it changes and never rereads earlier records.
    """

    spark: SparkSession
    folder: str

    @cached_property
    def _totals(self) -> KeyedTable:
        return KeyedTable(self.spark, self.folder, _GRAIN)

    def merge(self, batch_df: DataFrame, batch_id: int) -> bool:
        """Merge a batch of records. Return False and change nothing if it was already merged."""
        totals_df = (
            finite_only(batch_df)
            .selectExpr("*", f"int({batch_id}) AS delivery")
            .groupBy(*_GRAIN)
            .agg(
                *to_aliased_columns(
                    {name: agg_expr for name, (agg_expr, _) in _TOTALS.items()}
                )
            )
        )
        if self._totals.batches():
            existing_df = self._totals.read(matching=totals_df)
            merge_exprs = {
                name: f"{merge_func}({name})"
                for name, (_, merge_func) in _TOTALS.items()
            }
            totals_df = (
                existing_df.unionByName(totals_df)
                .groupBy(*_GRAIN)
                .agg(*to_aliased_columns(merge_exprs))
            )
        return self._totals.upsert(totals_df, batch_id)

    def features(self) -> DataFrame:
        """Return one feature row per applicant, equivalent to a full recompute from all merged records."""
        return (
            self._totals.read()
            .groupBy(APPLICANT_KEY)
            .agg(*to_aliased_columns(_FEATURES))
        )
