"""File sources, checkpointing and sinks shared by the streaming jobs."""

import threading
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from riskloom.session import session_settings
from riskloom.sources.keyed_table import KeyedTable

# Late data is always accepted, so state is never evicted. RocksDB keeps it on executor disks rather
# than on the heap, and changelog checkpointing saves only each batch's changes.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_start_lock = threading.Lock()


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders, using an explicit schema."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def checkpointed_writer(
    stream: DataFrame, folder: str, trigger_interval: str | None
) -> DataStreamWriter:
    """Create a stream writer that checkpoints to, and resumes from, ``<folder>/checkpoint``.

    It runs a micro-batch every ``trigger_interval``, e.g. "1 minute". Without an interval, it
    processes all available data and then stops.
    """
    writer = stream.writeStream.option("checkpointLocation", f"{folder}/checkpoint")
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )


@dataclass(frozen=True)
class LiveTable:
    """The materialized result of a streaming aggregation, stored in one folder with its checkpoint.

    Each micro-batch upserts only the groups it changed. A batch replayed after a restart is
    detected by its ID, so no row is lost or counted twice.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str]

    @cached_property
    def _rows(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/rows", self.keys)

    def follow(
        self,
        aggregated_df: DataFrame,
        trigger_interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume upserting into the table from a stream grouped by the table's keys.

        The number of state partitions defaults to the number of shuffle partitions and cannot change
        after the first run. State store settings configured on the session take precedence.
        """
        settings = {
            name: self.spark.conf.get(name, value)
            for name, value in _ROCKSDB_STATE_CONFIG.items()
        }
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        writer = checkpointed_writer(
            aggregated_df, self.folder, trigger_interval
        ).outputMode("update")
        # A query copies the session configuration when it starts.
        with _start_lock, session_settings(self.spark, settings):
            return writer.foreachBatch(self._apply).start()

    def read(self) -> DataFrame:
        """Read the table as of the last completed batch."""
        return self._rows.read()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self._rows.upsert(batch_df, batch_id):
            # Spark commits state only when a batch is consumed, so write replays to the noop sink.
            batch_df.write.format("noop").mode("append").save()
