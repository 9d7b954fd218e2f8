"""Feature selection checks, and column alignment and comparison between training and test data."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from riskloom.concurrency import run_concurrently
from riskloom.functions.columns import (
    get_feature_columns,
    finite_only,
    unpivot_non_null,
    require_columns,
    get_string_features,
)
from riskloom.functions.sql import to_aliased_columns, quoted
from riskloom.lending import LABEL
from riskloom.operators.correlation import dense_correlations
from riskloom.operators.profiling import Gaps
from riskloom.operators.statistics import series_statistics
from riskloom.sources.tables import create_local_dataframe

MAX_NULL_SHARE = 0.8
MAX_CORRELATION = 0.9


class ColumnQuality(NamedTuple):
    """A column's null fraction and whether it has at most one distinct non-null value."""

    null_share: float | None
    is_constant: bool

    def is_usable(self, max_null_share: float = MAX_NULL_SHARE) -> bool:
        """Return whether the column is non-constant and its null fraction is within the limit."""
        return not self.is_constant and self.null_share <= max_null_share


def check_column_quality(
    df: DataFrame, columns: Sequence[str] | None = None
) -> dict[str, ColumnQuality]:
    """Profile the given columns (all features by default) in one scan, without a distinct count."""
    stats_by_column = series_statistics(
        finite_only(df),
        {
            name: quoted(name)
            for name in (get_feature_columns(df) if columns is None else columns)
        },
        null_share="try_divide(count(*) - count({}), count(*))",
        is_constant="min({}) <=> max({})",
    )
    return {name: ColumnQuality(*stats) for name, stats in stats_by_column.items()}


class Redundancy(NamedTuple):
    """A column's maximum absolute correlation with earlier columns, and the first one above the threshold."""

    max_correlation: float | None = None
    first_match: str | None = None

    @property
    def dropped(self) -> bool:
        """Whether an earlier column makes this one redundant."""
        return self.first_match is not None


def find_redundant_columns(
    df: DataFrame,
    fill_values: Mapping[str, float],
    max_correlation: float = MAX_CORRELATION,
) -> dict[str, Redundancy]:
    """Correlate each imputed column in ``fill_values`` with all earlier ones, including redundant ones."""
    columns = list(fill_values)
    abs_correlations = np.abs(dense_correlations(df, fill_values))
    result = {}
    for index, name in enumerate(columns):
        correlations = {
            other: float(correlation)
            for other, correlation in zip(columns, abs_correlations[index, :index])
            if not np.isnan(correlation)
        }
        matches = (
            other
            for other, correlation in correlations.items()
            if correlation > max_correlation
        )
        result[name] = Redundancy(
            max(correlations.values(), default=None), next(matches, None)
        )
    return result


def align_columns(test_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Select the training columns from ``test_df`` in training order, excluding the label."""
    columns = [name for name in train_df.columns if name != LABEL]
    require_columns(test_df, columns, "the table to score")
    return test_df.selectExpr(*map(quoted, columns))


def compare_datasets(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Report each feature's null fraction in both datasets and counts of test categories unseen in training."""
    string_columns = get_string_features(train_df)
    train_nulls, test_nulls, unseen = run_concurrently(
        train_df.sparkSession,
        lambda: Gaps.measure(train_df),
        lambda: Gaps.measure(test_df),
        lambda: _unseen_categories(train_df, test_df, string_columns),
    )
    return create_local_dataframe(
        train_df.sparkSession,
        (
            (
                name,
                position,
                train_nulls.share(name),
                test_nulls.share(name),
                *unseen.get(name, (None, None)),
            )
            for position, name in enumerate(get_feature_columns(train_df), 1)
        ),
        "column_name string, column_no int, train_null_share double, test_null_share double,"
        " n_unseen_values bigint, n_unseen_rows bigint",
    )


def _unseen_categories(
    train_df: DataFrame, test_df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[int, int]]:
    """For each column, count the distinct values found only in ``test_df`` and the rows containing them."""
    value_exprs = [quoted(name) for name in columns]
    counts_df = (
        unpivot_non_null(train_df, value_exprs, "true AS in_train")
        .unionByName(unpivot_non_null(test_df, value_exprs, "false AS in_train"))
        .groupBy("slot", "value")
        .agg(*to_aliased_columns({"seen": "any(in_train)", "n_rows": "count(*)"}))
        .where("NOT seen")
        .groupBy("slot")
        .agg(*to_aliased_columns({"n_values": "count(*)", "n_rows": "sum(n_rows)"}))
    )
    unseen_counts = {
        columns[slot]: (n_values, n_rows)
        for slot, n_values, n_rows in counts_df.collect()
    }
    return dict.fromkeys(columns, (0, 0)) | unseen_counts
