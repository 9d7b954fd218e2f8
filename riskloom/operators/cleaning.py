"""Convert a raw feature table to a numeric matrix with no missing values, using parameters fitted once."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskloom.concurrency import run_concurrently
from riskloom.functions.columns import (
    get_feature_columns,
    numeric_features,
    build_numeric_expressions,
    require_columns,
)
from riskloom.functions.sql import to_select_exprs, literal, quoted
from riskloom.operators.encoding import CategoryCodes
from riskloom.operators.imputation import fill_categorical
from riskloom.operators.selection import (
    MAX_CORRELATION,
    MAX_NULL_SHARE,
    ColumnQuality,
    check_column_quality,
    find_redundant_columns,
)
from riskloom.operators.statistics import quantile_order_statistics
from riskloom.sources.storage import read_json, write_json


@dataclass(frozen=True)
class Cleaning:
    """Fitted cleaning state: selected features in order, medians, category codes and dropped columns.

    The transform is row-wise, so an applicant's features never depend on the other rows
    in the table.
    """

    features: list[str]
    medians: dict[str, float]
    codes: CategoryCodes
    sparse_or_constant: list[str]
    correlated: list[str]

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        max_null_share: float = MAX_NULL_SHARE,
        max_correlation: float = MAX_CORRELATION,
    ) -> "Cleaning":
        """Drop sparse and constant columns, impute and encode the rest, then drop correlated ones.

        None of these steps uses the label.
        """
        medians, codes = run_concurrently(
            train.sparkSession,
            lambda: _fit_usable_medians(train, max_null_share),
            lambda: _fit_usable_codes(train, max_null_share),
        )
        centres = medians | dict.fromkeys(codes.vocabularies, 0.0)
        usable_centres = {
            name: centres[name]
            for name in get_feature_columns(train)
            if name in centres
        }
        dropped_columns = [
            name for name in get_feature_columns(train) if name not in usable_centres
        ]
        redundancy = find_redundant_columns(
            _encode(train, codes), usable_centres, max_correlation
        )
        features = [name for name in usable_centres if not redundancy[name].dropped]
        return cls(
            features=features,
            medians={
                name: median for name, median in medians.items() if name in features
            },
            codes=codes.only(features),
            sparse_or_constant=dropped_columns,
            correlated=[name for name in usable_centres if redundancy[name].dropped],
        )

    @property
    def categorical(self) -> list[str]:
        """The selected features that are encoded as category codes."""
        return list(self.codes.vocabularies)

    def transform(self, df: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Return ``passthrough_columns`` followed by the cleaned features as doubles."""
        require_columns(df, self.features, "the feature table")
        encoded_df = _encode(df, self.codes)
        feature_exprs = build_numeric_expressions(encoded_df, self.features)
        for name, median in self.medians.items():
            feature_exprs[name] = f"coalesce({feature_exprs[name]}, {literal(median)})"
        return encoded_df.selectExpr(
            *map(quoted, passthrough_columns), *to_select_exprs(feature_exprs)
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the fitted state to ``folder``."""
        self.codes.save(spark, folder)
        state = {name: value for name, value in vars(self).items() if name != "codes"}
        write_json(spark, f"{folder}/cleaning.json", state)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Cleaning":
        """Load the fitted state written by :meth:`save`."""
        state = read_json(spark, f"{folder}/cleaning.json")
        return cls(codes=CategoryCodes.load(spark, folder), **state)


def _fit_usable_medians(train: DataFrame, max_null_share: float) -> dict[str, float]:
    """Compute medians of the usable numeric features, reusing the order statistics for quality checks.

    A constant series is added to the features to get the total row count.
    """
    stats_by_column = quantile_order_statistics(
        train, build_numeric_expressions(train) | {None: "0D"}, (0, 0.5, 1)
    )
    n_rows = stats_by_column.pop(None).count
    medians = {}
    for name, stats in stats_by_column.items():
        null_share = (n_rows - stats.count) / n_rows if n_rows else None
        quality = ColumnQuality(
            null_share, is_constant=stats.quantile(0) == stats.quantile(1)
        )
        if quality.is_usable(max_null_share):
            medians[name] = stats.quantile(0.5)
    return medians


def _fit_usable_codes(train: DataFrame, max_null_share: float) -> CategoryCodes:
    """Fit codes for the usable non-numeric features. Sparse free text is dropped before the shuffle."""
    numeric = set(numeric_features(train))
    column_quality = check_column_quality(
        train, [name for name in get_feature_columns(train) if name not in numeric]
    )
    usable_columns = [
        name
        for name, quality in column_quality.items()
        if quality.is_usable(max_null_share)
    ]
    return CategoryCodes.fit(train, usable_columns)


def _encode(df: DataFrame, codes: CategoryCodes) -> DataFrame:
    modes = {name: vocab.mode for name, vocab in codes.vocabularies.items()}
    return codes.transform(fill_categorical(df, modes))
