"""Ingest raw CSV data into typed Parquet tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from riskloom.concurrency import map_concurrently
from riskloom.functions.columns import get_columns_by_type, union_all
from riskloom.functions.sql import quoted
from riskloom.operators.narrowing import choose_storage_types, narrow
from riskloom.sources.csv_files import BrokenQuotingError, read_csv
from riskloom.sources.csv_lines import APPLICATION_FILE_SCHEMA, parse_lines
from riskloom.sources.storage import exists, materialize
from riskloom.sources.tables import create_local_dataframe, write_table, write_tables


class UnreadableSourceError(RuntimeError):
    """A source file exists but could not be loaded."""


@dataclass(frozen=True)
class CsvSource:
    """A source file and its read options for :func:`riskloom.sources.csv_files.read_csv`."""

    file_name: str
    schema: StructType | None = None
    columns: Sequence[str] | None = None
    row_limit: int | None = None

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the CSV file with the configured options."""
        return read_csv(
            spark, path, self.schema, columns=self.columns, row_limit=self.row_limit
        )


def load_sources(
    spark: SparkSession,
    csv_folder: str,
    table_folder: str,
    sources: Mapping[str, CsvSource],
    narrow_types: bool = False,
) -> DataFrame:
    """Load each configured file into a table, and return its load status and table statistics.

    A missing file is reported as 'skipped'. A corrupt file fails the job, because downstream jobs would
    otherwise treat its applicants as having no history. With ``narrow_types``, numeric columns are
    downcast to the smallest types that fit their values.
    """

    def load_source(name: str) -> tuple:
        path = f"{csv_folder}/{sources[name].file_name}"
        if not exists(spark, path):
            return name, "skipped", None, None, None, None
        try:
            df = sources[name].read(spark, path)
            if narrow_types:
                df = materialize(df)
                df = narrow(df, choose_storage_types(df))
            saved_df = write_table(df, table_folder, name)
        except (BrokenQuotingError, PySparkException, Py4JJavaError) as error:
            raise UnreadableSourceError(
                f"cannot load the table {name} from {path}"
            ) from error
        return name, "loaded", *_compute_table_stats(saved_df)

    return create_local_dataframe(
        spark,
        map_concurrently(spark, load_source, sources).values(),
        "table_name string, outcome string, n_rows bigint, n_columns int, n_missing bigint,"
        " n_characters bigint",
    )


def ingest_lines(
    lines_df: DataFrame, output_folder: str, schema: str = APPLICATION_FILE_SCHEMA
) -> DataFrame:
    """Validate raw CSV lines, and write the ``accepted`` and ``rejected`` tables.

    Accepted rows are typed and keep their file name and line number. Rejected lines keep their raw text
    and rejection reason, so they can be corrected and resubmitted. Returns the outcome of every line.
    """
    parsed_df = parse_lines(lines_df, schema).persist()
    try:
        outputs = {
            "accepted": parsed_df.where("outcome = 'ok'").drop("line_text", "outcome"),
            "rejected": parsed_df.where("outcome != 'ok'").selectExpr(
                "file_name", "line_no", "line_text", "outcome AS reason"
            ),
        }
        saved_tables = write_tables(lines_df.sparkSession, outputs, output_folder)
    finally:
        parsed_df.unpersist()
    outcome_dfs = [
        saved_tables["accepted"].selectExpr("*", "'ok' AS outcome"),
        saved_tables["rejected"].withColumnRenamed("reason", "outcome"),
    ]
    return (
        union_all(outcome_dfs)
        .selectExpr(*map(quoted, parsed_df.columns))
        .drop("line_text")
    )


def _compute_table_stats(df: DataFrame) -> tuple[int, int, int, int]:
    """Return the row count, column count, null count and total length of all string values."""
    length_exprs = [
        f"coalesce(length({quoted(name)}), 0L)"
        for name in get_columns_by_type(df, StringType)
    ]
    total_length_expr = f"coalesce(sum({' + '.join(length_exprs) or '0'}), 0)"
    count_exprs = (f"count({quoted(name)})" for name in df.columns)
    ((n_rows, n_characters, *non_null_counts),) = df.selectExpr(
        "count(*)", total_length_expr, *count_exprs
    ).collect()
    return (
        n_rows,
        len(non_null_counts),
        n_rows * len(non_null_counts) - sum(non_null_counts),
        n_characters,
    )
