"""Submit independent Spark jobs concurrently so that small jobs do not leave the cluster underutilised."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

K = TypeVar("K")
V = TypeVar("V")

MAX_CONCURRENT_JOBS = 10


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run the actions concurrently and return their results in order.

    Each thread inherits the caller's job group and scheduler pool, so cancelling the caller
    cancels them all. The first failure is raised after all actions have finished.
    """
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[K], V], keys: Iterable[K]
) -> dict[K, V]:
    """Return ``{key: action(key)}``, running the calls concurrently."""
    keys = list(keys)
    return dict(
        zip(keys, run_concurrently(spark, *(partial(action, key) for key in keys)))
    )
