"""DataFrame helpers for adding columns without name collisions, materializing results and finding hot keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.session import session_settings
from riskloom.sources.storage import materialize

BROADCAST_VALUES = 500_000
PARTITIONS_PER_FILE = 32


def unique_column_name(frame: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing = {column.lower() for column in frame.columns}
    while name in existing:
        name += "_"
    return name


def expand_struct(frame: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, overwriting columns with the same names."""
    temp_column = unique_column_name(frame, "fields")
    frame = frame.withColumn(temp_column, struct)
    fields = frame.schema[temp_column].dataType.fieldNames()
    return frame.withColumns(
        {field: F.col(temp_column)[field] for field in fields}
    ).drop(temp_column)


def row_key() -> Column:
    """Hash ``doc_id`` and ``text`` into the join key for per-document results."""
    return F.xxhash64("doc_id", "text")


def left_join_null_safe(frame: DataFrame, key: Column, results: DataFrame) -> DataFrame:
    """Left-join ``results`` on its first column, which must be unique. Null keys match each other."""
    key_name = unique_column_name(frame, "result_key")
    values_name = unique_column_name(frame, "result_values")
    key_column, *value_columns = results.columns
    packed = results.select(
        F.col(key_column).alias(key_name), F.struct(*value_columns).alias(values_name)
    )
    joined = frame.join(packed, key.eqNullSafe(F.col(key_name)), "left")
    return expand_struct(joined, F.col(values_name)).drop(key_name, values_name)


def materialize_alone(frame: DataFrame, within: str | None = None) -> DataFrame:
    """Materialize a DataFrame and have Spark clean up its upstream shuffle files immediately."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with session_settings(frame.sparkSession, cleanup_conf):
        return materialize(frame, within)


def materialize_compacted(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame much smaller than the corpus, repartitioning to avoid many small files."""
    spark = frame.sparkSession
    n_files = int(spark.conf.get("spark.sql.shuffle.partitions")) // PARTITIONS_PER_FILE
    return materialize_alone(
        frame.repartition(max(n_files, spark.sparkContext.defaultParallelism))
    )


def broadcast_if_small(frame: DataFrame, values_per_row: Column | int = 1) -> DataFrame:
    """Materialize a DataFrame and add a broadcast hint if it has at most ``BROADCAST_VALUES`` values."""
    materialized = materialize_compacted(frame)
    n_values = materialized.agg(F.sum(F.lit(values_per_row))).first()[0] or 0
    return F.broadcast(materialized) if n_values <= BROADCAST_VALUES else materialized


def find_count_threshold(counts: DataFrame, limit: int) -> int:
    """Return approximately the lowest ``count`` threshold that at most ``limit`` rows meet or exceed.

    Uses a log-scale histogram with eight bins per doubling to avoid a global sort or single-partition shuffle.
    """
    log_bin = F.floor(8 * F.log2(F.col("count") + 1))
    histogram = counts.groupBy(log_bin).agg(
        F.max("count").alias("top"), F.count("*").alias("n_rows")
    )
    for max_count, n_rows in sorted(
        histogram.select("top", "n_rows").collect(), reverse=True
    ):
        limit -= n_rows
        if limit < 0:
            return max_count + 1
    return 0
