"""Helpers for passing Arrow batches to vectorized code in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from metricmill.functions import ColumnOrName, as_column
from metricmill.llm.common.arrays import sizes_to_offsets, find_runs

# Intermediate arrays use about 20 times as much memory as the input text.
CHUNK_BYTES = 1 << 20


def slices_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Return consecutive slices, each with total weight below ``limit`` excluding its last row."""
    starts, sizes = find_runs(sizes_to_offsets(weights)[:-1] // limit)
    return [
        slice(start, start + size)
        for start, size in zip(starts.tolist(), sizes.tolist())
    ]


def text_slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> list[slice]:
    """Return slices of about ``limit`` bytes each, without splitting any text."""
    return slices_by_weight(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def map_texts(
    text: ColumnOrName,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, in chunks that never split a text."""

    def map_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in text_slices(texts, chunk_bytes)]
        )

    # Mark the UDF nondeterministic so the optimizer does not rerun it for a filter on its result.
    return F.arrow_udf(map_chunks, return_type).asNondeterministic()(
        as_column(text).cast("string")
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no run of equal keys spans batches. Runs must be bounded in size."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_run_start = find_runs(*columns(rows, *keys))[0][-1]
        if last_run_start:
            yield rows[:last_run_start]
        pending = [rows[last_run_start:]]
    yield from pending


def columns(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Return the named columns as NumPy arrays. The columns must not contain nulls."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def to_struct_array(
    fields: Mapping[str, np.ndarray | pa.Array | list],
) -> pa.StructArray:
    """Build a struct array from a mapping of field names to values."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Build a list array from flattened values and the size of each list."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def flatten_list_array(column: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return flattened values and sizes, inverting ``to_list_array``; null lists count as empty."""
    return column.flatten(), column.value_lengths().fill_null(0).to_numpy().astype(
        np.int64
    )
