"""Group billions of integer entries by key, packing many entries into each Spark row.

One row per n-gram would make the shuffle several times larger than the corpus. Instead, each task sorts its
entries, partitions them by hash bucket and shuffles one compressed block per bucket. Entries are the columns
of a uint64 matrix whose first row holds the keys.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from riskloom.llm.common.arrays import slice_by_cost, find_run_starts, hash_uint64

PACKED_BUCKET_SCHEMA = "bucket long, n_lines int, n_entries int, content binary"
BUCKET_ENTRIES = 1 << 19


def sorted_by_key(parts: list[np.ndarray]) -> np.ndarray:
    """Concatenate the parts and sort their entries by key."""
    entries = np.concatenate(parts, axis=1)
    return entries.take(np.argsort(entries[0]), axis=1)


def summed_by_key(parts: list[np.ndarray]) -> np.ndarray:
    """Sum values by key, returning one entry per key in sorted order."""
    entries = sorted_by_key(parts)
    run_starts = find_run_starts(entries[0])
    return np.stack(
        [
            entries[0][run_starts],
            *(np.add.reduceat(values, run_starts) for values in entries[1:]),
        ]
    )


def _get_key(entries: np.ndarray) -> np.ndarray:
    return entries[0]


def _pack(entries: np.ndarray) -> bytes:
    """XOR-delta encode the keys, group bytes by significance (byte shuffle) and compress with zstd."""
    encoded = entries.copy()
    encoded[0, 1:] ^= entries[0, :-1]
    byte_planes = encoded.view(np.uint8).reshape(*encoded.shape, 8).transpose(0, 2, 1)
    return pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)


def _unpack(n_lines: int, n_entries: int, content: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(content, 8 * n_lines * n_entries, "zstd"), np.uint8
    )
    entries = (
        byte_planes.reshape(n_lines, 8, n_entries)
        .transpose(0, 2, 1)
        .copy()
        .view(np.uint64)[..., 0]
    )
    np.bitwise_xor.accumulate(entries[0], out=entries[0])
    return entries


@dataclass(frozen=True)
class HashBuckets:
    """Hash-partition about ``n_entries`` entries into buckets that each fit in a task's memory.

    ``route`` returns the partitioning key of each entry, and ``merge`` combines entries on both the map and
    reduce sides. To keep blocks large, each shuffle splits data at most ``fan_out`` ways. With more buckets
    than that, entries reach their final bucket over several shuffles, like a tree aggregation.
    """

    n_entries: int
    merge: Callable[[list[np.ndarray]], np.ndarray] = summed_by_key
    route: Callable[[np.ndarray], np.ndarray] = _get_key
    fan_out: int = 4096

    @property
    def _count(self) -> int:
        return self.n_entries // BUCKET_ENTRIES + 1

    @property
    def _spans(self) -> list[int]:
        """The number of adjacent buckets that are still grouped together at each shuffle level."""
        n_shuffles = max(math.ceil(math.log(self._count, self.fan_out)), 1)
        branching_factor = math.ceil(self._count ** (1 / n_shuffles))
        return [
            branching_factor**n_remaining for n_remaining in reversed(range(n_shuffles))
        ]

    def parcels(
        self, entries: np.ndarray, level: int = 0, sender: int | None = None
    ) -> pa.RecordBatch:
        """Pack key-sorted entries into one ``PACKED_BUCKET_SCHEMA`` row per bucket.

        At intermediate shuffle levels, ``sender`` is the salt that selects a bucket within the span. It
        defaults to a hash of the entries and must be deterministic across task retries.
        """
        span = self._spans[level]
        buckets = hash_uint64(self.route(entries)) % self._count
        if span > 1:
            buckets = (
                buckets // span * span
                + (hash_uint64(entries).sum() if sender is None else sender) % span
            )
        order = np.argsort(
            buckets.astype(np.min_scalar_type(self._count + span)), kind="stable"
        )
        buckets = buckets[order]
        entries = entries.take(order, axis=1)
        bucket_starts = find_run_starts(buckets)
        blocks = np.split(entries, bucket_starts, axis=1)[1:]
        return pa.record_batch(
            {
                "bucket": buckets[bucket_starts].view(np.int64),
                "n_lines": np.full(len(blocks), len(entries), np.int32),
                "n_entries": pa.array([block.shape[1] for block in blocks], pa.int32()),
                "content": pa.array(map(_pack, blocks), pa.binary()),
            }
        )

    def send(self, parts: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        """Merge a task's entries in a bounded buffer, flushing packed blocks when it is full and at the end."""
        buffer, partition_id = [], TaskContext.get().partitionId()
        for part in parts:
            buffer.append(part)
            if sum(entries.shape[1] for entries in buffer) > 2 * BUCKET_ENTRIES:
                buffer = [self.merge(buffer)]
                if buffer[0].shape[1] > 1.5 * BUCKET_ENTRIES:
                    yield self.parcels(buffer.pop(), sender=partition_id)
        if buffer:
            yield self.parcels(self.merge(buffer), sender=partition_id)

    def reduce(
        self,
        blocks: DataFrame,
        bucket_fn: Callable[[np.ndarray], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Shuffle entries to their final buckets and apply ``bucket_fn`` to each bucket's merged entries."""
        for level in range(1, len(self._spans)):
            blocks = self._per_bucket(blocks, PACKED_BUCKET_SCHEMA, self.parcels, level)
        return self._per_bucket(blocks, schema, bucket_fn)

    def _per_bucket(
        self, blocks: DataFrame, schema: str, bucket_fn: Callable, *args
    ) -> DataFrame:
        def process_bucket(rows: pa.Table) -> pa.Table:
            bucket_blocks = rows.drop_columns("bucket").to_pylist()
            buffer = []
            for block_slice in slice_by_cost(
                rows["n_entries"].to_numpy(), 2 * BUCKET_ENTRIES
            ):
                buffer = [
                    self.merge(
                        buffer
                        + [_unpack(**block) for block in bucket_blocks[block_slice]]
                    )
                ]
            return pa.table(bucket_fn(buffer.pop(), *args))

        return blocks.groupBy("bucket").applyInArrow(process_bucket, schema)
