"""A Parquet table with idempotent upserts, for stores maintained by batch loads or streams."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import union_with_tag
from riskloom.sources.storage import (
    glob,
    read_json,
    remove_temp_folder,
    verbatim,
    write_json,
)


class _Version(NamedTuple):
    number: int
    path: str
    batch: str


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer, merge-on-read table with one current row per key.

    An upsert writes only the changed rows to a new folder, so its cost scales with the batch rather than
    the table. A folder becomes visible once Spark writes its ``_SUCCESS`` marker, so an interrupted write
    leaves the previous version readable. Every ``snapshot_every``-th upsert writes a full snapshot, which
    bounds the number of folders a reader must merge, and records the batches it includes.

    A writer deletes its own folders once two newer snapshots exist, which bounds storage for long-running
    jobs while giving readers time to finish. Folders from earlier runs that predate the latest snapshot are
    no longer read and can be safely deleted.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str]
    snapshot_every: int = 16
    _written: dict[int, str] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def batches(self) -> list[str]:
        """Return the IDs of the applied batches, oldest first."""
        return self._batches(self._versions())

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current row for each key, optionally restricted to the keys in ``matching``.

        Rows are filtered before versions are merged, so a lookup never aggregates the whole table.
        """
        versions = self._versions()
        if not versions:
            raise FileNotFoundError(f"nothing is stored in {self.folder}")
        layers = self._layers(versions)
        if matching is not None:
            # Compare keys as structs to make the join null-safe.
            lookup_keys = matching.select(F.struct(*self.keys).alias("_wanted"))
            join_condition = F.struct(*self.keys) == F.col("_wanted")
            layers = [
                layer.join(lookup_keys, join_condition, "left_semi") for layer in layers
            ]
        return self._latest(layers)

    def upsert(self, changes: DataFrame, batch_id: str | int) -> bool:
        """Insert or replace the rows in ``changes``, which must have at most one row per key.

        Returns False without modifying the table if ``batch_id`` has already been applied.
        """
        versions = self._versions()
        applied_batches = self._batches(versions)
        if str(batch_id) in applied_batches:
            return False
        next_version = versions[-1].number + 1 if versions else 0
        kind = "changes" if next_version % self.snapshot_every else "snapshot"
        if versions and kind == "snapshot":
            changes = self._latest([*self._layers(versions), changes])
        path = f"{self.folder}/{next_version:010d}_{kind}_{uuid.uuid4().hex[:8]}_{quote(str(batch_id), safe='')}"
        if kind == "snapshot":
            write_json(self.spark, f"{path}/_earlier_batches.json", applied_batches)
        writer = changes.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.mode("append").parquet(path)
        self._written[next_version] = path
        if versions and kind == "snapshot":
            for expired_version in [
                number for number in self._written if number < versions[0].number
            ]:
                remove_temp_folder(self.spark, self._written.pop(expired_version))
        return True

    def _versions(self) -> list[_Version]:
        """List the latest snapshot and the incremental versions committed after it."""
        versions = []
        for marker in glob(self.spark, f"{verbatim(self.folder)}/*/_SUCCESS"):
            path = marker.removesuffix("/_SUCCESS")
            number, kind, _, batch_id = path.rpartition("/")[2].split("_", 3)
            if kind == "snapshot":
                versions.clear()
            versions.append(_Version(int(number), path, unquote(batch_id)))
        return versions

    def _batches(self, versions: list[_Version]) -> list[str]:
        earlier_batches = (
            read_json(self.spark, f"{versions[0].path}/_earlier_batches.json")
            if versions
            else []
        )
        return earlier_batches + [version.batch for version in versions]

    def _layers(self, versions: list[_Version]) -> list[DataFrame]:
        snapshot_path, *change_paths = (verbatim(version.path) for version in versions)
        snapshot_df = self.spark.read.parquet(snapshot_path)
        return [
            snapshot_df,
            *map(self.spark.read.schema(snapshot_df.schema).parquet, change_paths),
        ]

    def _latest(self, layers: list[DataFrame]) -> DataFrame:
        if len(layers) == 1:
            return layers[0]
        columns = layers[0].columns
        values = F.struct(*(name for name in columns if name not in self.keys))
        return (
            union_with_tag(dict(enumerate(layers)), "_layer")
            .groupBy(*self.keys)
            .agg(F.max_by(values, "_layer").alias("_values"))
            .select(*self.keys, "_values.*")
            .select(*columns)
        )
