"""Data cleaning queries: imputation, outlier handling, categorical encoding and feature selection."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.concurrency import map_concurrently, run_concurrently
from riskloom.functions.columns import (
    get_float_features,
    numeric_features,
    build_numeric_expressions,
    union_with_tag,
    get_string_features,
)
from riskloom.lending import APPLICANT_KEY, LABEL
from riskloom.operators.encoding import CategoryCodes, OneHotLayout
from riskloom.operators.imputation import (
    assemble_vectors,
    fill_categorical,
    fill_numeric,
    fit_category_fills,
    fit_number_fills,
)
from riskloom.operators.outliers import ZScoreBounds
from riskloom.operators.profiling import Gaps, profile_columns, apply_per_table
from riskloom.operators.selection import (
    align_columns,
    check_column_quality,
    compare_datasets,
    find_redundant_columns,
)
from riskloom.operators.statistics import series_statistics
from riskloom.plans.cleaning_steps import (
    Clip,
    Decorrelate,
    Fill,
    Flags,
    Narrow,
    Prune,
    run_cleaning_steps,
)
from riskloom.plans.exploration import KEY_CATEGORICAL_COLUMNS
from riskloom.plans.preprocessing import preprocess
from riskloom.sources.storage import scratch_folder
from riskloom.sources.tables import (
    read_datasets,
    read_table,
    create_local_dataframe,
    write_table,
    write_tables,
)

HISTORIES_WITH_AMOUNTS = (
    "bureau",
    "previous_application",
    "installments_payments",
    "credit_card_balance",
)
STANDARD_RECIPE = (
    Prune(),
    Fill(),
    Clip(),
    Flags(columns=list(KEY_CATEGORICAL_COLUMNS)),
    Decorrelate(),
    Narrow(),
)


def preprocess_tables(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Run the preprocessing job on all rows, and return its per-column change report."""
    return preprocess(
        spark,
        folder,
        output_folder or scratch_folder(spark, "cleaned"),
        sample_fraction=1,
    )


def clean_by_recipe(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Run the six standard cleaning steps, and profile the feature columns saved by each step."""
    output_path = output_folder or scratch_folder(spark, "recipe")
    step_results = dict(
        enumerate(run_cleaning_steps(spark, folder, output_path, STANDARD_RECIPE), 1)
    )

    def profile_step(step_no: int) -> DataFrame:
        result = step_results[step_no]
        datasets = {
            name: df.drop(APPLICANT_KEY, LABEL) for name, df in result.datasets.items()
        }
        return apply_per_table(
            datasets, lambda df: profile_columns(df, result.flag_names), "dataset"
        )

    return union_with_tag(
        map_concurrently(spark, profile_step, step_results), "step_no"
    ).drop("column_no", "n_characters")


def impute_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Impute numeric train and test columns once per strategy: training median, training mean and zero."""
    datasets = read_datasets(spark, folder)
    columns = numeric_features(datasets["train"])
    applicants = union_with_tag(datasets, "dataset").selectExpr(
        "dataset", APPLICANT_KEY, *columns
    )

    def impute(strategy: str) -> DataFrame:
        return fill_numeric(
            applicants, fit_number_fills(datasets["train"], columns, strategy)
        )

    return union_with_tag(
        map_concurrently(spark, impute, ["median", "mean", "zero"]), "strategy"
    )


def impute_categorical(spark: SparkSession, folder: str) -> DataFrame:
    """Impute categorical train and test columns once per strategy: training mode and a placeholder."""
    datasets = read_datasets(spark, folder)
    columns = get_string_features(datasets["train"])
    applicants = union_with_tag(datasets, "dataset").selectExpr(
        "dataset", APPLICANT_KEY, *columns
    )
    imputed_by_strategy = {
        strategy: fill_categorical(
            applicants, fit_category_fills(datasets["train"], columns, strategy)
        )
        for strategy in ("mode", "missing")
    }
    return union_with_tag(imputed_by_strategy, "strategy")


def approx_median_impute(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Impute the large history tables with approximate medians, save them, and return a per-column report."""
    output_path = output_folder or scratch_folder(spark, "filled")

    def impute_table(name: str) -> list[tuple]:
        df = read_table(spark, folder, name)
        columns = get_float_features(df)
        medians, missing_stats = run_concurrently(
            spark,
            lambda: fit_number_fills(df, columns, "approximate_median"),
            lambda: Gaps.measure(df.select(*columns)),
        )
        saved_df = write_table(fill_numeric(df, medians), output_path, name)
        means = series_statistics(
            saved_df, build_numeric_expressions(saved_df, columns), mean="avg({})"
        )
        return [
            (
                name,
                column,
                missing_stats.n_rows - n,
                0 if medians[column] is None else n,
                medians[column],
                *means[column],
            )
            for column, n in missing_stats.missing.items()
        ]

    return create_local_dataframe(
        spark,
        (
            row
            for rows in map_concurrently(
                spark, impute_table, HISTORIES_WITH_AMOUNTS
            ).values()
            for row in rows
        ),
        "table_name string, column_name string, n_values bigint, n_filled bigint,"
        " fill_value double, mean_after double",
    )


def zscore_outlier_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count values more than three standard deviations from the mean, per dataset and floating-point column."""
    datasets = read_datasets(spark, folder)
    return apply_per_table(
        datasets, lambda df: ZScoreBounds.fit(df).count(df), "dataset"
    )


def zscore_clip(spark: SparkSession, folder: str) -> DataFrame:
    """Clip each dataset's floating-point outliers once per strategy: nearer bound and upper bound."""

    def clip_outliers(applicants: DataFrame) -> DataFrame:
        bounds = ZScoreBounds.fit(applicants)
        df = applicants.selectExpr(APPLICANT_KEY, *bounds.columns)
        return union_with_tag(
            {clip_to: bounds.clip(df, clip_to) for clip_to in ("nearer", "upper")},
            "clip_to",
        )

    clipped_df = apply_per_table(read_datasets(spark, folder), clip_outliers, "dataset")
    return clipped_df.selectExpr("clip_to", "* EXCEPT (clip_to)")


def zscore_remove(spark: SparkSession, folder: str) -> DataFrame:
    """Return the applicants in each dataset that have no outliers in any floating-point column."""

    def remove_outliers(applicants: DataFrame) -> DataFrame:
        bounds = ZScoreBounds.fit(applicants)
        return bounds.remove(applicants.selectExpr(APPLICANT_KEY, *bounds.columns))

    return apply_per_table(read_datasets(spark, folder), remove_outliers, "dataset")


def label_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Label-encode the string columns of train and test using codes fitted on the training set."""
    datasets = read_datasets(spark, folder)
    columns = get_string_features(datasets["train"])
    applicants = union_with_tag(datasets, "dataset").selectExpr(
        "dataset", APPLICANT_KEY, *columns
    )
    return CategoryCodes.fit(datasets["train"], columns).transform(applicants)


def one_hot_encode(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Save train and test with the main categorical columns one-hot encoded, and return the flags set to 1."""
    datasets = read_datasets(spark, folder)
    encoder = OneHotLayout.fit(datasets["train"], KEY_CATEGORICAL_COLUMNS)
    tables = {name: encoder.transform(df) for name, df in datasets.items()}
    tables["flags"] = encoder.describe(spark)
    saved_tables = write_tables(
        spark, tables, output_folder or scratch_folder(spark, "one-hot")
    )
    encoded_df = union_with_tag(
        {name: saved_tables[name] for name in datasets}, "dataset"
    )
    return encoder.raised_flags(encoded_df, ["dataset", APPLICANT_KEY])


def assemble_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Assemble each applicant's numeric features into a vector, imputing missing values with training means."""
    datasets = read_datasets(spark, folder)
    means = fit_number_fills(
        datasets["train"], numeric_features(datasets["train"]), "mean"
    )
    return assemble_vectors(
        union_with_tag(datasets, "dataset"), means, ["dataset", APPLICANT_KEY, LABEL]
    )


def drop_sparse_and_constant_columns(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Save train and test without sparse and constant columns, and return a per-column quality report."""
    datasets = read_datasets(spark, folder)
    column_quality = check_column_quality(datasets["train"])
    _drop_columns_and_save(
        datasets,
        [name for name, quality in column_quality.items() if not quality.is_usable()],
        output_folder,
    )
    return create_local_dataframe(
        spark,
        (
            (name, *quality, quality.is_usable(0.8), quality.is_usable(0.9))
            for name, quality in column_quality.items()
        ),
        "column_name string, null_share double, is_constant boolean, kept_at_80 boolean,"
        " kept_at_90 boolean",
    )


def drop_correlated_columns(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Save train and test without numeric columns that are highly correlated with an earlier column."""
    datasets = read_datasets(spark, folder)
    train_df = datasets["train"]
    medians = fit_number_fills(train_df, numeric_features(train_df), "median")
    results = find_redundant_columns(
        train_df, {name: median or 0.0 for name, median in medians.items()}
    )
    _drop_columns_and_save(
        datasets,
        [name for name, result in results.items() if result.dropped],
        output_folder,
    )
    return create_local_dataframe(
        spark,
        (
            (
                name,
                column_no,
                result.max_correlation,
                result.dropped,
                result.first_match,
            )
            for column_no, (name, result) in enumerate(results.items(), 1)
        ),
        "column_name string, column_no int, max_correlation double, dropped boolean,"
        " first_match string",
    )


def train_test_alignment(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Save the test table aligned to the training schema, and return a comparison of the two datasets."""
    train_df, test_df = read_datasets(spark, folder).values()
    aligned_df = align_columns(test_df, train_df)
    comparison_df, _ = run_concurrently(
        spark,
        lambda: compare_datasets(train_df, aligned_df),
        lambda: write_table(
            aligned_df, output_folder or scratch_folder(spark, "aligned"), "test"
        ),
    )
    return comparison_df


def _drop_columns_and_save(
    datasets: dict[str, DataFrame], columns: list[str], output_folder: str | None
) -> None:
    spark = datasets["train"].sparkSession
    pruned_datasets = {name: df.drop(*columns) for name, df in datasets.items()}
    write_tables(
        spark, pruned_datasets, output_folder or scratch_folder(spark, "pruned")
    )
