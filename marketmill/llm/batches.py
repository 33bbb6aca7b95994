"""Helpers for running NumPy code on size-bounded slices of Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_SIZE = 1 << 20
SLICE_ROWS = 1 << 12
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4_000_000


def use_small_batches(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless already configured, as each task holds several copies of a batch off-heap."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def vectorised_udf(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_size: int = SLICE_SIZE,
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `kernel` to slices of about `slice_size` bytes of text or list elements.

    The UDF is marked non-deterministic only to prevent Spark from re-evaluating it for a filter.
    """
    use_small_batches(SparkSession.active())

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(
                kernel,
                (
                    [batch]
                    if pa.types.is_struct(batch.type)
                    else slices(batch, slice_size)
                ),
            )

    return F.arrow_udf(apply_to_slices, return_type).asNondeterministic()


def slices(values: pa.Array, slice_size: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of a string or list array. A value larger than `slice_size` gets its own slice."""
    offsets, start = offsets_of(values), 0
    while start < len(values):
        stop_by_size = (
            np.searchsorted(offsets, offsets[start] + slice_size, side="right") - 1
        )
        stop = int(np.clip(stop_by_size, start + 1, start + SLICE_ROWS))
        yield values[start:stop]
        # Arrow would otherwise retain its peak memory allocation for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
        start = stop


def offsets_of(values: pa.Array) -> np.ndarray:
    """Return the start offset of each string, binary or list value, followed by the end offset of the last."""
    is_large = values.type in (
        pa.large_string(),
        pa.large_binary(),
    ) or pa.types.is_large_list(values.type)
    offset_dtype = np.dtype(np.int64 if is_large else np.int32)
    return np.frombuffer(
        values.buffers()[1],
        offset_dtype,
        len(values) + 1,
        values.offset * offset_dtype.itemsize,
    ).astype(np.int64)


def bytes_of(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets, rebased to 0."""
    offsets = offsets_of(values)
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array_from_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting `data` at `offsets`, which are measured in elements rather than bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def hash_values(values: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each binary value."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(values),
    )


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, where consecutive `offsets` delimit the segments."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row and each row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return is_run_start


def struct_of(fields: Mapping[str, np.ndarray | pa.Array]) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class WorkerSingleton[T]:
    """An object built lazily from a broadcast model file, once per Python worker, and cached across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[[bytes], T], model: bytes
    ):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"model": model})

    def __call__(self) -> T:
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(cache["model"])
        return cache["built"]
