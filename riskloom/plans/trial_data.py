"""Sample a small dataset for a trial run."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.concurrency import map_concurrently
from riskloom.functions.columns import union_with_tag, union_all
from riskloom.functions.sql import to_aliased_columns
from riskloom.lending import (
    APPLICANT_KEY,
    APPLICATION_TABLES,
    BUREAU_LOAN_KEY,
    DEFAULT_SEED,
    LENDING_TABLES,
)
from riskloom.operators.rollups import look_up
from riskloom.operators.sampling import (
    filter_histories_by_applicants,
    sample_applicants,
    sample_rows,
)
from riskloom.sources.storage import require_distinct_folders
from riskloom.sources.tables import read_tables, write_tables

TRIAL_FRACTION = 0.1

_SIZE_COLUMNS = {
    "bureau": "n_bureau",
    "bureau_balance": "n_bureau_months",
    "previous_application": "n_previous",
    "installments_payments": "n_payments",
    "pos_cash_balance": "n_pos_cash",
    "credit_card_balance": "n_card",
}


def build_trial_data(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    fraction: float = TRIAL_FRACTION,
    seed: int = DEFAULT_SEED,
    names: Sequence[str] = LENDING_TABLES,
) -> dict[str, DataFrame]:
    """Write and return a referentially consistent sample of the named tables, skipping missing ones."""
    require_distinct_folders(spark, input_folder, output_folder)
    tables = read_tables(spark, input_folder, names, skip_absent=True)
    return write_tables(
        spark, sample_tables(spark, tables, fraction, seed), output_folder
    )


def sample_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    fraction: float,
    seed: int = DEFAULT_SEED,
    by_applicant: bool = True,
) -> dict[str, DataFrame]:
    """Sample the given fraction of applicants, keeping all of their history rows.

    If ``by_applicant`` is False, each table is sampled independently. This works for profiling but
    leaves the sampled applicants with incomplete histories.
    """
    if fraction == 1:
        return dict(tables)
    if not by_applicant:
        return map_concurrently(
            spark, lambda name: sample_rows(tables[name], fraction, seed), tables
        )
    application_names = [name for name in APPLICATION_TABLES if name in tables]
    if not application_names:
        raise ValueError("sampling by applicant needs an application table")
    samples = map_concurrently(
        spark,
        lambda name: sample_applicants(tables[name], fraction, seed),
        application_names,
    )
    ids_df = union_all(
        applicants.select(APPLICANT_KEY) for applicants in samples.values()
    )
    return samples | filter_histories_by_applicants(
        ids_df, {name: df for name, df in tables.items() if name not in samples}
    )


def count_history_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows per applicant in each of the six history tables."""
    month_counts_df = (
        tables["bureau_balance"]
        .groupBy(BUREAU_LOAN_KEY)
        .agg(*to_aliased_columns({"n": "count(*)"}))
    )
    bridge_df = tables["bureau"].select(BUREAU_LOAN_KEY, APPLICANT_KEY).distinct()
    row_counts = {
        name: (
            look_up(bridge_df, month_counts_df, BUREAU_LOAN_KEY).select(
                APPLICANT_KEY, "n"
            )
            if name == "bureau_balance"
            else tables[name].selectExpr(APPLICANT_KEY, "1L AS n")
        )
        for name in _SIZE_COLUMNS
    }
    agg_exprs = {
        column: f"sum(IF(source = '{name}', n, 0))"
        for name, column in _SIZE_COLUMNS.items()
    }
    return (
        union_with_tag(row_counts, "source")
        .groupBy(APPLICANT_KEY)
        .agg(*to_aliased_columns(agg_exprs))
    )
