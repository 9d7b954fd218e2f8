"""Feature job for analysts: build readable feature tables without encoding strings or imputing nulls."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.histories import MAX_STATUSES
from riskloom.features.matrix import RawFeatures
from riskloom.features.recipe import ALL_HISTORIES
from riskloom.functions.columns import union_all
from riskloom.lending import APPLICATION_TABLES
from riskloom.operators.narrowing import choose_storage_types, narrow
from riskloom.operators.selection import check_column_quality
from riskloom.plans.preprocessing import read_cleaned
from riskloom.sources.stage import Stage
from riskloom.sources.tables import read_tables


@dataclass(frozen=True)
class FeatureTables:
    """The saved feature table for each dataset, and the input it was built from ('stage' or 'raw')."""

    read_from: str
    datasets: dict[str, DataFrame]


def build_feature_tables(
    spark: SparkSession,
    input_folder: str,
    stage_folder: str,
    feature_folder: str,
    *,
    tables: Sequence[str] = APPLICATION_TABLES + ALL_HISTORIES,
    features: Sequence[str] | None = None,
    max_null_share: float | None = 0.9,
    narrow_types: bool = True,
    max_statuses: int = MAX_STATUSES,
) -> FeatureTables:
    """Build and save the applicant, bureau, previous-application and payment features.

    Reads the cleaned stage if it is complete, decoding category codes back to strings. Otherwise all
    tables, histories included, are read raw, so that cleaned and raw tables are never mixed.

    Args:
        tables: Names of the input tables. Missing tables are skipped.
        features: Build only these features, which lets Spark prune unused source columns.
        max_null_share: Drop features that are constant or exceed this null fraction in the
            training set. None keeps all features.
        narrow_types: Downcast each numeric column to the smallest type that fits both datasets.
        max_statuses: Maximum number of previous-application statuses that may each get a feature.
    """
    stage = Stage(spark, stage_folder)
    if stage.is_complete():
        read_from = "stage"
        sources = read_cleaned(stage, tables)
    else:
        read_from = "raw"
        sources = read_tables(spark, input_folder, tables, skip_absent=True)

    datasets = RawFeatures.build(sources, features, max_statuses).datasets
    if max_null_share is not None:
        column_quality = check_column_quality(datasets["train"])
        columns_to_drop = [
            name
            for name, quality in column_quality.items()
            if not quality.is_usable(max_null_share)
        ]
        datasets = {name: df.drop(*columns_to_drop) for name, df in datasets.items()}
    if narrow_types:
        storage_types = choose_storage_types(union_all(datasets.values()))
        datasets = {name: narrow(df, storage_types) for name, df in datasets.items()}
    return FeatureTables(
        read_from, Stage(spark, feature_folder).save(datasets, read_from=read_from)
    )
