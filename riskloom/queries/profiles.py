"""Data profiling and referential integrity queries for the source tables."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.concurrency import map_concurrently
from riskloom.lending import HISTORY_TABLES, LENDING_TABLES, SOURCE_TABLES
from riskloom.operators.keys import count_keys, estimate_keys, foreign_key_coverage
from riskloom.operators.narrowing import choose_storage_types, narrow
from riskloom.operators.profiling import (
    Gaps,
    classify_columns,
    describe,
    apply_per_table,
    preview,
    sketch_quartiles,
)
from riskloom.plans.ingestion import ingest_lines
from riskloom.sources.csv_lines import infer_file_schemas
from riskloom.sources.storage import scratch_folder
from riskloom.sources.tables import (
    read_table,
    read_tables,
    create_local_dataframe,
    write_table,
)


def ingest_application_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the raw application CSV lines and return each line's outcome and typed values."""
    return ingest_lines(
        read_table(spark, folder, "application_csv"), scratch_folder(spark, "ingest")
    )


def infer_csv_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the column types of each input CSV file to reveal schema drift."""
    return infer_file_schemas(read_table(spark, folder, "application_csv"))


def table_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shape, column types and missing value count of each source table."""
    tables = read_tables(spark, folder, SOURCE_TABLES)
    return apply_per_table(tables, lambda df: Gaps.measure(df).overview())


def missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 columns with the most missing values in each source table."""
    tables = read_tables(spark, folder, SOURCE_TABLES)
    return apply_per_table(tables, lambda df: Gaps.measure(df).worst_columns(20))


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first three rows of each source table, in sort order, as JSON."""
    return apply_per_table(read_tables(spark, folder, SOURCE_TABLES), preview)


def column_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each feature's exact distinct count and classify it as numeric or categorical."""
    return apply_per_table(read_tables(spark, folder, SOURCE_TABLES), classify_columns)


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count, mean, standard deviation, range and exact quartiles of each numeric feature."""
    return apply_per_table(read_tables(spark, folder, LENDING_TABLES), describe)


def approx_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quartiles and the exact count and range in a single scan of each table."""
    return apply_per_table(read_tables(spark, folder, LENDING_TABLES), sketch_quartiles)


def key_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct applicants and loans in each history table, and find the most frequent key."""
    return count_keys(read_tables(spark, folder, HISTORY_TABLES))


def approx_key_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct applicant and loan counts for each history table and across all of them."""
    return estimate_keys(read_tables(spark, folder, HISTORY_TABLES))


def history_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count orphan rows and parents without child rows for each foreign key."""
    return foreign_key_coverage(read_tables(spark, folder, LENDING_TABLES))


def narrow_storage_types(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Write the lending tables downcast to the smallest numeric types that fit, and report those types."""
    target_folder = output_folder or scratch_folder(spark, "narrowed")

    def downcast_and_write(table_name: str) -> list[tuple]:
        df = read_table(spark, folder, table_name)
        storage_types = choose_storage_types(df)
        write_table(narrow(df, storage_types), target_folder, table_name)
        return [
            (table_name, column, *type_info)
            for column, type_info in storage_types.items()
        ]

    return create_local_dataframe(
        spark,
        (
            row
            for rows in map_concurrently(
                spark, downcast_and_write, LENDING_TABLES
            ).values()
            for row in rows
        ),
        "table_name string, column_name string, min_value double, max_value double,"
        " narrow_type string",
    )
