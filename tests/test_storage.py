"""Tests for materialized stages, keyed tables and shared scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from riskloom.concurrency import map_concurrently
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.storage import materialize, shared_folder
from tests.support import collect_sorted_rows


def test_upsert_replaces_rows_by_key_across_snapshots(spark, table, tmp_path):
    store = KeyedTable(spark, str(tmp_path / "odd [name]"), ["key"], snapshot_every=2)
    expected = {}
    for batch_id, keys in enumerate(
        [["a", None], ["a", "b"], [None], [], ["c"], ["a"]]
    ):
        assert store.upsert(
            table("n int, key string", [(batch_id, key) for key in keys]),
            f"x_{batch_id}",
        )
        expected |= dict.fromkeys(keys, batch_id)
    assert not store.upsert(table("n int, key string", [(9, "a")]), "x_1")
    assert {row.key: row.n for row in store.read().collect()} == expected
    matched_df = store.read(matching=table("key string", ["b", None]))
    assert collect_sorted_rows(matched_df, "key", "n") == [("b", 1), (None, 2)]


def test_writer_deletes_only_its_own_superseded_versions(spark, table, tmp_path):
    def create_writer():
        return KeyedTable(spark, str(tmp_path), ["key"], snapshot_every=2)

    create_writer().upsert(table("key int, n int", [(0, 0)]), 0)
    store = create_writer()
    for batch_id in range(1, 8):
        store.upsert(table("key int, n int", [(batch_id % 5, batch_id)]), batch_id)
    assert sorted(int(path.name[:10]) for path in tmp_path.iterdir()) == [0, 4, 5, 6, 7]
    assert not create_writer().upsert(table("key int, n int", [(0, -1)]), 2)
    assert collect_sorted_rows(create_writer().read()) == [
        (0, 5),
        (1, 6),
        (2, 7),
        (3, 3),
        (4, 4),
    ]


def test_failed_upsert_leaves_table_unchanged_and_can_be_retried(
    spark, table, tmp_path
):
    store = KeyedTable(spark, str(tmp_path), ["key"])
    store.upsert(table("key bigint, n int", [(0, 1)]), 1)
    with pytest.raises(PySparkException):
        store.upsert(
            spark.range(8).selectExpr(
                "id AS key", "IF(id < 7, 2, raise_error('stop')) AS n"
            ),
            2,
        )
    assert collect_sorted_rows(store.read()) == [(0, 1)]
    assert store.upsert(table("key bigint, n int", [(0, 2)]), 2)
    assert collect_sorted_rows(store.read()) == [(0, 2)]


def test_materialize_writes_to_shared_folder(spark, table):
    files = materialize(table("n int", [1])).inputFiles()
    assert files and all(
        shared_folder(spark).removeprefix("file:") in path for path in files
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_concurrent_jobs_inherit_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("team", "risk")
    try:
        assert map_concurrently(spark, context.getLocalProperty, ["team", "other"]) == {
            "team": "risk",
            "other": None,
        }
    finally:
        context.setLocalProperty("team", None)
