"""Helpers for applying a Python function to each file or signal in a DataFrame via Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillgate.session import ship_package

# Python workers cannot spill to disk, so they flush buffered results at roughly this size.
MAX_PENDING_BYTES = 4 * 2**20
_BYTES_PER_SCALAR = 64


def flat_map_rows(
    df: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., Iterable[tuple]],
    output_schema: StructType,
    drop: Sequence[str] = (),
    outer: bool = False,
) -> DataFrame:
    """Call ``func`` on each row's ``input_cols`` values and emit one row per result tuple.

    Each tuple is appended to its source row as the ``output_schema`` columns. Source columns that
    are in ``drop`` or share a name with an output column are dropped, so a large payload is sent to
    Python once and never serialized back. With ``outer``, a row without results is kept with null
    outputs. Array outputs may be NumPy arrays. Results are flushed incrementally, so one row may
    produce any number of them. No shuffle is performed.
    """
    ship_package(df.sparkSession)
    passthrough_fields = [
        field for field in df.schema if field.name not in (*drop, *output_schema.names)
    ]
    passthrough_cols = [field.name for field in passthrough_fields]
    output_fields = list(to_arrow_schema(output_schema))

    def process_row(scalars: Iterable[pa.Scalar]) -> Iterator[tuple]:
        result = None
        for result in func(*(scalar.as_py() for scalar in scalars)):
            yield result
        if outer and result is None:
            yield (None,) * len(output_schema)

    def build_batch(
        batch: pa.RecordBatch, row_indices: list[int], results: list[tuple]
    ) -> pa.RecordBatch:
        columns = {name: batch[name].take(row_indices) for name in passthrough_cols}
        for field, values in zip(output_fields, zip(*results), strict=True):
            columns[field.name] = pa.array(values, field.type)
        return pa.record_batch(columns)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        enable_malloc_reuse()
        for batch in batches:
            row_indices, results, pending_bytes = [], [], 0
            for row_index, scalars in enumerate(
                zip(*(batch[name] for name in input_cols))
            ):
                for result in process_row(scalars):
                    row_indices.append(row_index)
                    results.append(result)
                    pending_bytes += sum(map(_size, result))
                    if pending_bytes >= MAX_PENDING_BYTES:
                        yield build_batch(batch, row_indices, results)
                        row_indices, results, pending_bytes = [], [], 0
            if results:
                yield build_batch(batch, row_indices, results)

    required_cols = dict.fromkeys([*passthrough_cols, *input_cols])
    return df.select(*required_cols).mapInArrow(
        process_partition, StructType([*passthrough_fields, *output_schema])
    )


def enable_malloc_reuse() -> None:
    """Make glibc reuse memory from temporary arrays to avoid repeated page faults.

    Freeing a large block raises glibc's dynamic mmap threshold, so it stops returning blocks up to
    that size to the operating system.
    """
    np.empty(2**24, np.uint8)


def _size(value: object) -> int:
    if isinstance(value, np.ndarray):
        return value.nbytes
    if isinstance(value, list):
        return sum(map(_size, value))
    return _BYTES_PER_SCALAR + (len(value) if isinstance(value, (bytes, str)) else 0)
