"""Small-file I/O and scratch storage on any Hadoop-compatible file system."""

import json
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path or URI."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_distinct_folders(
    spark: SparkSession, input_folder: str, output_folder: str
) -> None:
    """Raise if the folders are the same, since a job that reuses table names would overwrite its input."""
    resolved_paths = [
        _resolve_hadoop_path(spark, folder) for folder in (input_folder, output_folder)
    ]
    if len({fs.makeQualified(path).toString() for fs, path in resolved_paths}) == 1:
        raise ValueError(
            f"the output folder must differ from the input folder {input_folder}"
        )


def verbatim(path: str) -> str:
    """Escape glob metacharacters so that readers treat the path literally."""
    return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write bytes to a single small file, overwriting it if it exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def concat_files(spark: SparkSession, part_paths: Sequence[str], path: str) -> None:
    """Concatenate part files from the shared folder into a single file, in order.

    On a mounted file system, one task per part copies it to its offset in the output. Other file systems
    allow only one writer per file, so the parts are streamed sequentially.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    sources = [_resolve_hadoop_path(spark, part_path) for part_path in part_paths]
    if {
        path_fs.getUri().getScheme() for path_fs, _ in [(fs, hadoop_path), *sources]
    } != {"file"}:
        output_stream = fs.create(hadoop_path, True)
        try:
            for source_fs, source in sources:
                input_stream = source_fs.open(source)
                try:
                    input_stream.transferTo(output_stream)
                finally:
                    input_stream.close()
        finally:
            output_stream.close()
        return

    def to_local_path(fs_path) -> Path:
        return Path(fs.makeQualified(fs_path).toUri().getPath())

    if to_local_path(hadoop_path).is_dir():
        raise IsADirectoryError(path)
    # Write to a staging file and move it into place only once it is complete.
    _, staging_path = _resolve_hadoop_path(
        spark, f"{scratch_folder(spark, 'joining')}/file"
    )
    staging_file = to_local_path(staging_path)
    part_files = [to_local_path(source) for _, source in sources]
    staging_file.touch()

    def copy_part(part_and_offset: tuple[Path, int]) -> None:
        part_file, offset = part_and_offset
        with part_file.open("rb") as src, staging_file.open("r+b") as dst:
            dst.seek(offset)
            shutil.copyfileobj(src, dst)

    offsets = accumulate(
        (part_file.stat().st_size for part_file in part_files), initial=0
    )
    spark.sparkContext.parallelize(
        list(zip(part_files, offsets)), len(part_files) or 1
    ).foreach(copy_part)
    shutil.move(staging_file, to_local_path(hadoop_path))


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a summary or fitted state as a single pretty-printed JSON file."""
    write_bytes(spark, path, json.dumps(document, indent=2).encode() + b"\n")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a file written by :func:`write_json`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def remove_temp_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use only on uniquely named folders the caller created in this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, and use it for checkpoints if none is set.

    On a cluster it must be configured with ``spark.checkpoint.dir``. Only local mode, where all
    executors share one disk, falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="riskloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a scratch folder under the shared folder. It is deleted when the application exits."""
    folder = f"{shared_folder(spark)}/riskloom-{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def passing_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new scratch folder for intermediate tables and delete it when the context exits."""
    folder = scratch_folder(spark, purpose)
    try:
        yield folder
    finally:
        remove_temp_folder(spark, folder)


def materialize(df: DataFrame, parent_folder: str | None = None) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back, so it is computed only once.

    Unlike a cache, the copy survives executor loss, needs no unpersist, and supports column pruning
    in later scans. If ``parent_folder`` is a :func:`passing_folder`, the copy is deleted with it.
    """
    spark = df.sparkSession
    path = (
        f"{parent_folder}/{uuid.uuid4().hex}"
        if parent_folder
        else f"{scratch_folder(spark, 'table')}/rows"
    )
    # For a short-lived table, dictionary encoding costs more than the space it saves.
    df.write.option("parquet.enable.dictionary", False).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
