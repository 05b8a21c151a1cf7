"""Arrow batches inside tasks, read and written so that a file's bytes are not held more often than needed."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from sheetlake.session import limit_batches

TASKS_PER_CORE = 4


def spread_files(files: DataFrame, *keys) -> DataFrame:
    """`files` dealt by `keys` over several tasks for each core, which get few of them at once."""
    limit_batches(files.sparkSession)
    cores = max(files.sparkSession.sparkContext.defaultParallelism, 1)
    return files.repartition(TASKS_PER_CORE * cores, *keys)


def single_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Each row as a dict, converted when it is reached; binary values are views of the batch.

    Converting whole batches, or copying the bytes of a file, would hold them a second time.
    """
    for batch in batches:
        columns = [(name, _reader(column)) for name, column in zip(batch.schema.names, batch.columns)]
        for i in range(batch.num_rows):
            yield {name: read(i) for name, read in columns}


def _reader(column: pa.Array) -> Callable[[int], object]:
    """Gives the value at a place of `column`."""
    if not pa.types.is_binary(column.type):
        return lambda i: column[i].as_py()
    known, (_, ends, data) = column.is_valid(), column.buffers()  # column[i] would copy the bytes
    ends = memoryview(ends or b"").cast("i")[column.offset:]
    data = memoryview(data or b"").cast("B")
    return lambda i: data[ends[i]:ends[i + 1]] if known[i].as_py() else None


def record_batch(columns: dict[str, list], schema: pa.Schema) -> pa.RecordBatch:
    """A batch of `columns`; a binary value that is alone in its column is not copied."""
    return pa.RecordBatch.from_arrays([_array(columns[field.name], field.type) for field in schema], schema=schema)


def _array(values: list, kind: pa.DataType) -> pa.Array:
    if pa.types.is_binary(kind) and len(values) == 1 and values[0] is not None:
        ends = pa.array([0, len(values[0])], pa.int32()).buffers()[1]
        return pa.Array.from_buffers(kind, 1, [None, ends, pa.py_buffer(values[0])])
    return pa.array(values, kind)
