"""Apply vectorised functions to a text column in size-bounded chunks."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from riskloom.llm.common.arrays import slice_by_cost, lengths_to_offsets
from riskloom.llm.common.frames import expand_struct
from riskloom.session import ship_package

# Small enough for a chunk's working arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 20

BatchFunction = Callable[[list[bytes]], Sequence]


def to_utf8_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, replacing null with empty bytes."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield consecutive ``(row_slice, texts)`` chunks without splitting any text."""
    # Arrow's allocator would otherwise retain memory from earlier batches for the worker's lifetime.
    pa.default_memory_pool().release_unused()
    for row_slice in slice_by_cost(pc.binary_length(texts).to_numpy() + 1, chunk_bytes):
        yield row_slice, texts[row_slice].to_pylist()


def map_texts(
    docs: DataFrame,
    partition_fn: Callable[[Iterator[list[bytes]]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``partition_fn`` to each partition's text chunks and return the resulting rows."""
    ship_package(docs.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from partition_fn(
            texts for batch in batches for _, texts in iter_text_chunks(batch[0])
        )

    return docs.select(to_utf8_bytes().alias("text")).mapInArrow(
        process_partition, schema
    )


def with_batch_columns(
    frame: DataFrame,
    batch_fn: BatchFunction,
    schema: str,
    column: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, which ``batch_fn`` returns in order for each chunk of texts."""
    ship_package(frame.sparkSession)
    struct = StructType.fromDDL(schema)
    arrow_struct = to_arrow_type(struct)

    def process_chunk(texts: list[bytes]) -> pa.StructArray:
        columns = [
            (
                values.cast(field.type)
                if isinstance(values, pa.Array)
                else pa.array(values, field.type)
            )
            for values, field in zip(batch_fn(texts), arrow_struct, strict=True)
        ]
        return pa.StructArray.from_arrays(columns, fields=list(arrow_struct))

    def process_batch(texts: pa.Array) -> pa.Array:
        chunks = [
            process_chunk(chunk) for _, chunk in iter_text_chunks(texts, chunk_bytes)
        ]
        return pa.chunked_array(chunks, arrow_struct).combine_chunks()

    # Mark the UDF nondeterministic so Catalyst does not evaluate it again for a filter on its result.
    batch_udf = F.arrow_udf(process_batch, struct).asNondeterministic()
    return expand_struct(frame, batch_udf(to_utf8_bytes(column)))


def to_list_array(
    row_ids: np.ndarray, n_rows: int, values: np.ndarray | dict
) -> pa.ListArray:
    """Group values, or structs given as a dict of fields, into one list per row. ``row_ids`` must be ascending."""
    if isinstance(values, dict):
        values = pa.record_batch(values).to_struct_array()
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(row_ids, minlength=n_rows)).astype(np.int32),
        values,
    )


def to_uint64(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Reinterpret a 64-bit column, such as hashes stored as Spark longs, as unsigned integers."""
    return column.to_numpy().view(np.uint64)
