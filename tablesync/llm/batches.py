"""Helpers for running NumPy code over a DataFrame in chunks of bounded size."""

import itertools
import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablesync.llm.arrays import lengths_to_offsets

Columns = Sequence[pa.Array | np.ndarray | Sequence]

# Small enough for a chunk's intermediate arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 18


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk of ``df``. It must return the columns of ``schema``, or none.

    A chunk is an Arrow record batch. If there is a ``text`` column, each chunk holds at most
    ``chunk_bytes`` of text plus one row, because a text is never split across chunks.
    """
    return map_chunks_with_setup(df, lambda: func, schema, chunk_bytes)


def map_chunks_with_setup(
    df: DataFrame,
    setup: Callable[[], Callable[[pa.RecordBatch], Columns]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Like ``map_chunks``, but call ``setup`` once per task to build the chunk function."""
    output_schema = arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        func = setup()
        for batch in batches:
            for chunk in _split_batch(batch, chunk_bytes):
                if columns := func(chunk):
                    yield to_record_batch(columns, output_schema)

    return df.mapInArrow(apply, schema)


def map_column(
    func: Callable[[pa.RecordBatch], np.ndarray | Sequence],
    data_type: str,
    **columns: Column,
) -> Column:
    """Like ``map_chunks``, but for one new column: ``func`` maps ``columns`` to a value per row."""
    names = list(columns)
    arrow_type = arrow_schema(f"value {data_type}")[0].type

    def apply(*arrays: pa.Array) -> pa.Array:
        chunks = _split_batch(pa.record_batch(list(arrays), names), CHUNK_BYTES)
        results = [pa.array(func(chunk), arrow_type) for chunk in chunks]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return F.arrow_udf(apply, data_type)(*columns.values())


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Like ``map_chunks``, but for rows grouped by ``key``. Groups must be of bounded size."""
    output_schema = arrow_schema(schema)

    def apply(group: pa.Table) -> pa.Table:
        return pa.table(to_record_batch(func(group), output_schema))

    return df.groupBy(key).applyInArrow(apply, schema)


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like ``map_groups``, but cogroup two DataFrames by ``key``. Either side may be empty."""
    output_schema = arrow_schema(schema)

    def apply(left: pa.Table, right: pa.Table) -> pa.Table:
        return pa.table(to_record_batch(func(left, right), output_schema))

    return (
        left_df.groupBy(key).cogroup(right_df.groupBy(key)).applyInArrow(apply, schema)
    )


def with_chunk_ids(df: DataFrame, chunk_bytes: int) -> DataFrame:
    """Add a ``chunk`` column with a random id per chunk. Materialize the result before using it."""

    def add_chunk_id(chunk: pa.RecordBatch) -> Columns:
        return *chunk.columns, [uuid.uuid4().hex] * chunk.num_rows

    return map_chunks(
        df, add_chunk_id, f"{df.schema.toDDL()}, chunk string", chunk_bytes
    )


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch, casting each column to its type in ``schema``."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and segment ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(list_array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array, treating null lists as empty."""
    lengths = pc.list_value_length(list_array).fill_null(0).to_numpy()
    return list_array.flatten().to_numpy(), lengths_to_offsets(lengths)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Like ``to_list_array``, but as raw bytes to avoid per-element overhead in Spark."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _split_batch(batch: pa.RecordBatch, chunk_bytes: int) -> list[pa.RecordBatch]:
    chunk_ids = np.zeros(batch.num_rows, np.int64)
    if "text" in batch.schema.names:
        byte_lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        chunk_ids = lengths_to_offsets(byte_lengths)[:-1] // chunk_bytes
    chunk_offsets = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), batch.num_rows]
    return [
        batch.slice(start, end - start)
        for start, end in itertools.pairwise(chunk_offsets)
    ]
