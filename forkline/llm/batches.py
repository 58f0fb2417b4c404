"""Run Python on Arrow batches with bounded memory. Row functions receive integer arrays as NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

ROWS_PER_CHUNK = 512


def make_row_udf(
    func_factory: Callable[[], Callable], result_ddl: str
) -> Callable[..., Column]:
    """Wrap a row-wise Python function as an Arrow UDF. Each task calls `func_factory` once to create the function."""
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            yield pa.array(
                [func(*row) for row in _iter_rows(batch.flatten())], arrow_type
            )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    udf = F.arrow_udf(process_batches, result_type).asNondeterministic()
    return lambda *columns: udf(F.struct(*columns))


def flat_map_rows(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    schema: str,
    preprocess: Callable = iter,
) -> DataFrame:
    """Flat-map each row's values to the tuples that `func` yields. `preprocess` transforms the batches first."""
    row_type = to_arrow_type(DataType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_rows = (
            result
            for batch in preprocess(batches)
            for row in _iter_rows(batch.columns)
            for result in func(*row)
        )
        for chunk in batched(output_rows, ROWS_PER_CHUNK):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return df.mapInArrow(process_batches, schema)


def flat_map_groups(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    func: Callable[..., Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Flat-map each group with `func`, which receives its rows sorted by `order` and without the key columns."""
    row_type = to_arrow_type(DataType.fromDDL(schema))
    n_keys = len(keys)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(
            (row for batch in batches for row in _iter_rows(batch.columns)),
            lambda row: row[:n_keys],
        )
        output_rows = (
            result
            for _, group in groups
            for result in func(row[n_keys:] for row in group)
        )
        for chunk in batched(output_rows, ROWS_PER_CHUNK):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    keys_first_df = df.select(*keys, *(name for name in df.columns if name not in keys))
    return (
        keys_first_df.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(process_batches, schema)
    )


def chunk_by_weight[Item](
    items: Iterable[Item], get_weight: Callable[[Item], int], max_weight: int
) -> Iterator[list[Item]]:
    """Group consecutive items into chunks of at most `max_weight`. An item over the limit gets its own chunk."""
    chunk, total_weight = [], 0
    for item in items:
        if chunk and total_weight + get_weight(item) > max_weight:
            yield chunk
            chunk, total_weight = [], 0
        chunk.append(item)
        total_weight += get_weight(item)
    if chunk:
        yield chunk


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that a binary column holds at most `max_bytes` per batch, or a single oversized value."""
    for batch in batches:
        offsets = flatten_binary_array(batch[column])[1]
        start = 0
        while start < len(batch):
            end = max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1,
            )
            yield batch.slice(start, end - start)
            start = end


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a view of a binary array's contiguous bytes, and its value offsets. The array must have no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `flatten_binary_array`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _iter_rows(columns: list[pa.Array]) -> Iterator[tuple]:
    for start in range(0, len(columns[0]), ROWS_PER_CHUNK):
        yield from zip(
            *(
                _to_python_values(column.slice(start, ROWS_PER_CHUNK))
                for column in columns
            )
        )


def _to_python_values(column: pa.Array) -> Iterable:
    if pa.types.is_binary(column.type) or (
        pa.types.is_integer(column.type) and not column.null_count
    ):
        # Equivalent to `to_pylist`, but avoids creating an Arrow scalar per value.
        return column.to_numpy(zero_copy_only=False).tolist()
    is_numeric_list = pa.types.is_list(column.type) and pa.types.is_integer(
        column.type.value_type
    )
    return (
        column.to_numpy(zero_copy_only=False) if is_numeric_list else column.to_pylist()
    )
