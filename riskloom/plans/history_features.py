"""History feature job: aggregate every history table to applicant level using the same statistics."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.columns import (
    numeric_features,
    union_with_tag,
    get_string_features,
)
from riskloom.functions.sql import quoted
from riskloom.lending import APPLICANT_KEY, BUREAU_LOAN_KEY, HISTORY_TABLES, LABEL
from riskloom.operators.rollups import (
    CATEGORICAL_STATISTICS,
    NUMERIC_STATISTICS,
    join_rollup,
    roll_up,
    roll_up_via_bridge,
)
from riskloom.sources.stage import Stage
from riskloom.sources.storage import materialize
from riskloom.sources.tables import read_datasets, read_tables, create_local_dataframe


class Feature(NamedTuple):
    """A feature column's name, source table, source column and aggregate statistic."""

    feature: str
    table_name: str
    column_name: str
    statistic: str


class HistoryFeatures(NamedTuple):
    """The saved table for each dataset, the ordered feature list, and the skipped history tables."""

    datasets: dict[str, DataFrame]
    features: list[Feature]
    skipped: list[str]


def build_history_features(
    spark: SparkSession,
    input_folder: str,
    feature_folder: str,
    numeric_stats: Sequence[str] = tuple(NUMERIC_STATISTICS),
    categorical_stats: Sequence[str] = tuple(CATEGORICAL_STATISTICS),
    excluded: Sequence[str] = (),
) -> HistoryFeatures:
    """Save ``train`` and ``test`` with columns ``<table>_<column>_<statistic>``, and the ``feature_list``.

    Undefined statistics default to 0. Missing history tables are skipped and listed in the manifest.
    ``bureau_balance`` is also skipped if ``bureau``, its bridge table to applicants, is missing.

    Args:
        numeric_stats: Statistics to compute for numeric columns.
        categorical_stats: Statistics to compute for string columns.
        excluded: Columns to exclude from every history table, in addition to the ID columns.
    """
    if unknown := {*numeric_stats} - {*NUMERIC_STATISTICS} | {*categorical_stats} - {
        *CATEGORICAL_STATISTICS
    }:
        raise ValueError(f"unknown statistic(s): {', '.join(sorted(unknown))}")
    histories = read_tables(spark, input_folder, HISTORY_TABLES, skip_absent=True)
    if "bureau" not in histories:
        histories.pop("bureau_balance", None)
    wide_df = union_with_tag(read_datasets(spark, input_folder), "dataset").select(
        "dataset", APPLICANT_KEY, LABEL
    )
    features = []
    for name, df in histories.items():
        history_df, prefix = df.drop(*excluded), f"{name}_"
        stats_by_column = dict.fromkeys(numeric_features(history_df), numeric_stats)
        stats_by_column |= dict.fromkeys(
            get_string_features(history_df), categorical_stats
        )
        table_features = [
            Feature(f"{prefix}{column}_{statistic}", name, column, statistic)
            for column in history_df.columns
            for statistic in stats_by_column.get(column, ())
        ]
        if not table_features:
            continue
        if name == "bureau_balance":
            bridge_df = histories["bureau"].select(BUREAU_LOAN_KEY, APPLICANT_KEY)
            rollup = roll_up_via_bridge(
                history_df, bridge_df, prefix, numeric_stats, categorical_stats
            )
        else:
            rollup = roll_up(
                history_df,
                prefix=prefix,
                numbers=numeric_stats,
                categories=categorical_stats,
            )
        wide_df, features = join_rollup(wide_df, rollup), features + table_features

    # Materialize train and test together so each history table is aggregated only once.
    wide_df = materialize(
        wide_df.select(
            "dataset", APPLICANT_KEY, LABEL, *(quoted(name) for name, *_ in features)
        )
    )
    tables = {
        "train": wide_df.where("dataset = 'train'").drop("dataset"),
        "test": wide_df.where("dataset = 'test'").drop("dataset", LABEL),
    }
    feature_list_df = create_local_dataframe(
        spark,
        ((feature_no, *feature) for feature_no, feature in enumerate(features, 1)),
        "feature_no int, feature string, table_name string, column_name string, statistic string",
    )
    skipped = [name for name in HISTORY_TABLES if name not in histories]
    saved_tables = Stage(spark, feature_folder).save(
        tables | {"feature_list": feature_list_df}, skipped=skipped
    )
    return HistoryFeatures(
        {name: saved_tables[name] for name in tables}, features, skipped
    )
