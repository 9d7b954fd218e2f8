"""Helpers for loading test data and comparing results."""

import math
import os
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from riskloom.lending import SOURCE_TABLES

NAN, INF = math.nan, math.inf

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE[]": "array<double>",
}


def get_data_folder(name: str) -> str:
    """Return the path to a test dataset, such as "sf0.01"."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in a folder."""
    connection = duckdb.connect()
    for name in (*SOURCE_TABLES, "application_csv", "score_log"):
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection


def read_finite_table(folder: str, name: str) -> pd.DataFrame:
    """Read a Parquet table without Spark, preserving nullable int32 columns and replacing infinities with NaN."""
    table = pq.read_table(f"{folder}/{name}.parquet")
    table = table.to_pandas(types_mapper={pa.int32(): pd.Int32Dtype()}.get)
    float_columns = table.select_dtypes("float")
    return table.assign(**float_columns.where(np.isfinite(float_columns)))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting a subset of columns."""
    return _sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas via Arrow."""
    return df.toArrow().to_pandas()


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two collections of rows are equal within a floating-point tolerance, ignoring order."""
    actual = (
        collect_sorted_rows(actual)
        if isinstance(actual, DataFrame)
        else _sort_rows(actual)
    )
    expected = (
        collect_sorted_rows(expected)
        if isinstance(expected, DataFrame)
        else _sort_rows(expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that a DataFrame's schema and rows match a DuckDB query over the same tables."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(sql)
        types = [_SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types]
        assert df.dtypes == list(zip(expected.columns, types))
        assert_same_rows(_to_tuples(df.toArrow()), expected.fetchall())


def pairwise_auc(labels, scores) -> float:
    """Compute ROC AUC by comparing all positive-negative pairs."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return float((score_diffs > 0).mean() + (score_diffs == 0).mean() / 2)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _to_tuples(table: pa.Table):
    return zip(*(column.to_pylist() for column in table.columns))


def _sort_rows(rows) -> list[tuple]:
    """Sort rows by their non-float, non-list values first, so rounding error cannot change the order."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) for value in row if not isinstance(value, float | list)
        ]
        return exact_values, [
            f"{value + 0:.6e}" if isinstance(value, float) else "" for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _close(left, right, tolerance: float) -> bool:
    if isinstance(left, tuple | list) and isinstance(right, tuple | list):
        return len(left) == len(right) and all(
            _close(*pair, tolerance) for pair in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right
