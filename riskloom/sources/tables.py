"""Read and write Parquet tables stored at ``<folder>/<name>.parquet``."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.concurrency import map_concurrently
from riskloom.lending import DATASET_TABLES
from riskloom.sources.storage import exists


def table_path(folder: str, name: str) -> str:
    """Return the path of a table within a folder."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table by name."""
    return spark.read.parquet(table_path(folder, name))


def read_tables(
    spark: SparkSession, folder: str, names: Iterable[str], skip_absent: bool = False
) -> dict[str, DataFrame]:
    """Read tables by name. Unreadable tables always raise; missing ones raise unless ``skip_absent``."""
    if skip_absent:
        names = [name for name in names if exists(spark, table_path(folder, name))]
    return map_concurrently(spark, lambda name: read_table(spark, folder, name), names)


def select_datasets(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return the application tables in ``tables``, keyed by dataset name ("train" or "test")."""
    return {
        dataset: tables[name]
        for dataset, name in DATASET_TABLES.items()
        if name in tables
    }


def read_datasets(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read both application tables, keyed by dataset name."""
    return select_datasets(read_tables(spark, folder, DATASET_TABLES.values()))


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite a table and return a DataFrame backed by the written files.

    The rest of the folder is left unchanged.
    """
    path = table_path(folder, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write tables concurrently and return DataFrames backed by the written files."""
    return map_concurrently(
        spark, lambda name: write_table(tables[name], folder, name), tables
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side rows, such as computed statistics or fitted values.

    Converting through Arrow yields a local relation: Catalyst knows its size, and reading it starts
    no Python workers.
    """
    spark_schema = StructType.fromDDL(schema)
    names = spark_schema.fieldNames()
    records = [dict(zip(names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
