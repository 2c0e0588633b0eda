"""Utilities for running NumPy code on Arrow batches in slices of bounded size."""

from collections.abc import Callable, Iterator
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType

T = TypeVar("T")

SLICE_SIZE = 2**21


def iter_slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Split strings or lists into slices of `size` bytes or elements, plus at most one value."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return iter_runs(
        lengths_to_offsets(length_fn(values).fill_null(0).to_numpy())[:-1] // size
    )


def make_arrow_udf(
    func: Callable[..., pa.Array], return_type: str | DataType
) -> Callable[..., Column]:
    """Wrap an Arrow array function as a UDF. Its first argument must contain strings or lists."""

    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_slices(columns[0]):
                yield func(*(column[row_slice] for column in columns))

    # Mark the UDF nondeterministic so that filtering on its result does not evaluate it twice.
    return arrow_udf(apply_in_slices, return_type).asNondeterministic()


class WorkerSingleton(Generic[T]):
    """An object built from plain data once per Python worker and reused across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable[..., T], *arguments):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> T:
        """Return the instance, cached for the lifetime of this worker's copy of the broadcast."""
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["arguments"])
        return cache["built"]


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask that is true at the first position and wherever any key changes."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return changed


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    return np.flatnonzero(is_run_start(*keys))


def iter_runs(*keys: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of equal keys, or a single empty slice for empty input."""
    starts = find_run_starts(*keys).tolist() or [0]
    return map(slice, starts, [*starts[1:], len(keys[0])])


def get_string_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null strings, and their offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting `data` at the given element offsets."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data.view(np.uint8))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting `values` at the given offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten numeric lists into values and offsets, treating null lists as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return np.asarray(pc.list_flatten(lists)), lengths_to_offsets(lengths)
