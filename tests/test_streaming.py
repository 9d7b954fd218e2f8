"""Tests that streaming results match batch results regardless of arrival order or restarts."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from riskloom import cli
from riskloom.models.core import CoreModel
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.tables import read_table
from riskloom.streaming.aggregations import (
    DECISION_MONITOR,
    LOAN_STATUS,
    PAYMENTS,
    latest_loan_status,
)
from riskloom.streaming.runtime import read_parquet_stream
from riskloom.streaming.scoring import read_decisions
from tests.support import assert_same_rows, collect_sorted_rows


def split_into_random_batches(data_dir, table_name, n_batches):
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    permutation = np.random.default_rng(9).permutation(len(arrow_table))
    return [
        arrow_table.take(indices) for indices in np.array_split(permutation, n_batches)
    ]


@pytest.mark.parametrize(
    ("result", "source", "is_stored_before_the_stop"),
    [
        (PAYMENTS, "installments_payments", True),
        (LOAN_STATUS, "bureau_balance", False),
        (DECISION_MONITOR, "score_log", True),
    ],
)
def test_stream_recovers_from_failure_and_matches_batch_result(
    spark,
    awkward_folder,
    tmp_path,
    monkeypatch,
    result,
    source,
    is_stored_before_the_stop,
):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    input_dir.mkdir()
    for index, batch in enumerate(split_into_random_batches(awkward_folder, source, 3)):
        pq.write_table(batch, input_dir / f"{index}.parquet")
    stream_df = read_parquet_stream(
        spark, str(input_dir), result.input_schema, files_per_batch=1
    )
    original_upsert = KeyedTable.upsert

    def fail_in_second_batch(store, changes, batch):
        if batch != 1 or is_stored_before_the_stop:
            original_upsert(store, changes, batch)
        if batch == 1:
            raise RuntimeError("stopped")
        return True

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", fail_in_second_batch)
        result.start(stream_df, output_dir).awaitTermination()
    result.start(stream_df, output_dir).awaitTermination()
    expected = result.aggregate(read_table(spark, awkward_folder, source))
    assert_same_rows(result.read(spark, output_dir), expected)
    assert (
        "RocksDB" in (tmp_path / "output" / "checkpoint" / "offsets" / "2").read_text()
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_loan_status_uses_latest_month_even_if_status_is_null(table):
    reports_df = table(
        LOAN_STATUS.input_schema,
        [
            (1, -1, "Closed"),
            (1, -1, None),
            (1, -1, "Current"),
            (1, -5, "Overdue"),
            (1, None, "Z"),
        ]
        + [(2, -1, None), (2, -2, "Current"), (3, None, "Overdue")],
    )
    assert collect_sorted_rows(latest_loan_status(reports_df)) == [
        (1, -1, "Current", -5),
        (2, -1, None, None),
    ]


def test_stream_scores_each_application_exactly_once(spark, awkward_folder, tmp_path):
    input_dir = tmp_path / "inbox"
    model_dir = str(tmp_path / "model")
    output_dir = str(tmp_path / "output")
    input_dir.mkdir()
    cli.main(["train-core", awkward_folder, model_dir])
    for index, batch in enumerate(
        split_into_random_batches(awkward_folder, "application_test", 2)
    ):
        pq.write_table(batch, input_dir / f"{index}.parquet")
        cli.main(["stream-decisions", str(input_dir), model_dir, output_dir])
    expected = CoreModel.load(spark, model_dir).decide(
        read_table(spark, awkward_folder, "application_test")
    )
    assert_same_rows(read_decisions(spark, output_dir), expected)
