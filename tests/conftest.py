"""Shared Spark session and test data fixtures."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from riskloom.lending import HISTORY_TABLES, SOURCE_TABLES, is_key_or_label
from riskloom.models.base import Examples
from riskloom.models.validation import HoldOut
from riskloom.sources.storage import materialize
from riskloom.sources.tables import create_local_dataframe
from tests.support import get_data_folder

# Synthetic dirty values that an upstream system could send.
EDGE_CASE_VALUES = {
    "double": [None, math.nan, math.inf, -math.inf, -0.0, 0.0, -1.0],
    "int32": [None, 0, -1],
    "string": [None, "", "N/A", "it's ${x} \\", "\U0001f600", "～", "é", "é"],
}


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        # Test tables are so small that the JVM's optimising JIT compiler only adds overhead.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.python.unix.domain.socket.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a large UTC offset to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from a schema and rows; single-column rows may be scalars."""

    def create_df(schema, rows):
        return create_local_dataframe(
            spark, (row if isinstance(row, tuple) else (row,) for row in rows), schema
        )

    return create_df


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    """Return a folder of the smallest lending tables, with edge-case values and duplicate history rows."""
    folder = tmp_path_factory.mktemp("awkward")
    rng = np.random.default_rng(7)
    for name in (*SOURCE_TABLES, "score_log", "application_csv"):
        arrow_table = pq.read_table(f"{get_data_folder('sf0.001')}/{name}.parquet")
        if name == "score_log":
            # Rows sharing a score_id must stay identical, so deduplicate now and add duplicates last.
            arrow_table = arrow_table.take(
                np.unique(arrow_table["score_id"], return_index=True)[1]
            )
        for index, field in enumerate(arrow_table.schema):
            edge_cases = EDGE_CASE_VALUES.get(str(field.type))
            is_required = is_key_or_label(field.name) or field.name == "model_name"
            if edge_cases and not is_required and name != "application_csv":
                values = [
                    (
                        edge_cases[rng.integers(len(edge_cases))]
                        if value is not None and rng.random() < 0.06
                        else value
                    )
                    for value in arrow_table[index].to_pylist()
                ]
                arrow_table = arrow_table.set_column(
                    index, field.name, pa.array(values, field.type)
                )
        if name in (*HISTORY_TABLES, "score_log"):
            arrow_table = pa.concat_tables(
                [arrow_table, arrow_table.take(rng.integers(len(arrow_table), size=40))]
            )
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture
def many_tasks(spark):
    """Force large-table plans: disable coalescing and auto-broadcast joins, and split skewed partitions."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(scope="session")
def hold_out(table):
    """Return a hold-out split of synthetic examples whose label depends on rating, flag and three regions."""
    rng, n_rows = np.random.default_rng(6), 2500
    columns = {
        "rating": rng.normal(size=n_rows),
        "amount": rng.lognormal(12, 1, n_rows).round(),
        "flag": (rng.random(n_rows) < 0.3).astype(float),
        "region": rng.integers(8, size=n_rows).astype(float),
        "noise": rng.random(n_rows),
        "constant": np.full(n_rows, 7.0),
    }
    is_risky_region = np.isin(columns["region"], [1, 4, 6])
    log_odds = (
        -3 - 1.5 * columns["rating"] + 0.8 * columns["flag"] + 1.5 * is_risky_region
    )
    labels = (rng.random(n_rows) < 1 / (1 + np.exp(-log_odds))).astype(int)
    schema = "sk_id_curr bigint, target int, " + ", ".join(
        f"{name} double" for name in columns
    )
    df = materialize(
        table(schema, zip(range(n_rows), labels, *columns.values())).coalesce(2)
    )
    return HoldOut.split(Examples(df, list(columns), ["region"]))
