"""Distributed passes over the training data for iterative learners.

Rows are cached across the cluster as NumPy blocks. In each pass, every task computes partial sums over
its own blocks. Their size is independent of the row count, and they are merged with a tree reduction.
Blocks are stored in an RDD because planning a new DataFrame would triple the fixed cost of each pass.
"""

import gc
import math
import socket
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from functools import cache, partial, reduce
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel

from riskloom.lending import APPLICANT_KEY, LABEL
from riskloom.models.base import Examples, feature_array, to_feature_matrix
from riskloom.session import ship_package

B = TypeVar("B")
R = TypeVar("R")

# Approximate limit on task results merged per process. Each extra tree level adds a shuffle to every pass.
MERGE_FAN_IN = 64


class Batch(NamedTuple):
    """A batch of examples: a feature-by-row matrix, labels, and 64-bit applicant key hashes (``tickets``)."""

    values: np.ndarray
    labels: np.ndarray
    tickets: np.ndarray


def cache_blocks(
    examples: Examples,
    to_block: Callable[[Batch], B],
    max_tasks: float = math.inf,
    regroup: Callable[[Iterable[B]], Iterable[B]] = iter,
) -> RDD[B]:
    """Convert each Arrow batch to a block, apply ``regroup`` per partition, and cache the result.

    Blocks are distributed across all cores, up to ``max_tasks``. The caller must unpersist the RDD.
    """
    spark = examples.rows.sparkSession
    ship_package(spark)
    training_df = examples.spread_for_training(
        min(spark.sparkContext.defaultParallelism, max_tasks)
    ).selectExpr(
        f"{feature_array(examples.features)} AS features",
        f"tinyint({LABEL}) AS labels",
        f"xxhash64({APPLICANT_KEY}) AS tickets",
    )
    packed_df = training_df.mapInArrow(
        _pack, "features binary, labels binary, tickets binary"
    )
    return (
        packed_df.rdd.map(_unpack)
        .map(to_block)
        .mapPartitions(regroup)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )


def sum_partitions(
    blocks: RDD[B], task: Callable[[Iterable[B]], list[np.ndarray]]
) -> list[np.ndarray]:
    """Run ``task`` on each partition's blocks and sum the returned arrays element-wise."""
    depth = math.ceil(math.log(blocks.getNumPartitions(), MERGE_FAN_IN))
    partial_sums = blocks.mapPartitionsWithIndex(partial(_sum_partition, task))
    return (
        partial_sums.treeReduce(_add, depth)
        if depth > 1
        else reduce(_add, partial_sums.collect())
    )


def run_promptly(task: Callable[[Iterable[B]], R], blocks: Iterable[B]) -> R:
    """Run a task in a Python worker, avoiding GC and TCP delays that would dominate thousands of short tasks.

    Workers run a full garbage collection after each task, so library objects are frozen to exclude them.
    Nagle's algorithm and delayed ACKs together stall the end of a message, so both are disabled if possible.
    """
    for connection in _init_worker():
        for option in ("TCP_NODELAY", "TCP_QUICKACK"):
            with suppress(AttributeError, OSError):
                connection.setsockopt(socket.IPPROTO_TCP, getattr(socket, option), 1)
    return task(blocks)


@cache
def _init_worker() -> list[socket.socket]:
    """Exclude live objects from garbage collection and return the worker's sockets. Runs once per process."""
    gc.collect()
    connections = [obj for obj in gc.get_objects() if type(obj) is socket.socket]
    gc.freeze()
    return connections


def _sum_partition(
    task: Callable[[Iterable[B]], R], _: int, blocks: Iterable[B]
) -> list[R]:
    return [run_promptly(task, blocks)]


def _add(first: list[np.ndarray], second: list[np.ndarray]) -> list[np.ndarray]:
    """Add corresponding arrays, upcasting narrower dtypes to 64 bits."""
    return [
        np.add(a, b, dtype=np.result_type(a, np.int64)) for a, b in zip(first, second)
    ]


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features, *other_columns = batch.columns
        arrays = [
            to_feature_matrix(features),
            *(column.to_numpy() for column in other_columns),
        ]
        yield pa.record_batch(
            [[array.tobytes()] for array in arrays], batch.schema.names
        )


def _unpack(row: tuple[bytes, bytes, bytes]) -> Batch:
    values, labels, key_hashes = map(
        np.frombuffer, row, (np.float64, np.uint8, np.uint64)
    )
    return Batch(values.reshape(-1, len(labels)), labels, key_hashes)
