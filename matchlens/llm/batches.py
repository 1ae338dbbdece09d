"""Helpers for applying NumPy and Arrow functions to a text column in slices of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

MAX_SLICE_BYTES = 1 << 20
MAX_SLICE_ROWS = 4096
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BATCH_BYTES = 8 * MAX_SLICE_BYTES

BatchIterator = Iterator[pa.RecordBatch]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent segment, given the segment offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def list_array_to_matrix(
    list_array: pa.Array | pa.ChunkedArray, width: int
) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one row per list. Every list must have ``width`` elements."""
    return np.asarray(pc.list_flatten(list_array)).reshape(len(list_array), width)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.RecordBatch.from_pydict(fields).to_struct_array()


def iter_text_slices(
    *texts: pa.Array, slice_bytes: int = MAX_SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of at most ``MAX_SLICE_ROWS`` rows and, excluding their last row, ``slice_bytes`` of text."""
    row_sizes = sum(
        pc.binary_length(column).fill_null(0).to_numpy() for column in texts
    )
    slice_ids = (
        sizes_to_offsets(row_sizes + slice_bytes // MAX_SLICE_ROWS + 1)[:-1]
        // slice_bytes
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(row_sizes)]))


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured. Each task holds Spark's default 64 MB twice, off-heap."""
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, MAX_BATCH_BYTES)


@contextmanager
def _release_arrow_memory() -> Iterator[None]:
    """Release unused memory on exit. Workers are reused, and Arrow's default allocator would retain peak usage."""
    pa.set_memory_pool(pa.system_memory_pool())
    yield
    pa.system_memory_pool().release_unused()


def map_texts(
    func: Callable[..., pa.Array],
    return_type: str,
    *texts: Column | str,
    slice_bytes: int = MAX_SLICE_BYTES
) -> Column:
    """Apply ``func`` to the text columns as an Arrow UDF, one slice at a time to limit memory use."""

    @arrow_udf(return_type)
    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        with _release_arrow_memory():
            slices = iter_text_slices(*columns, slice_bytes=slice_bytes)
            return pa.concat_arrays(
                [
                    func(*(column[row_slice] for column in columns))
                    for row_slice in slices
                ]
            )

    _limit_arrow_batch_size(SparkSession.active())
    return apply_in_slices(*texts)


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = MAX_SLICE_BYTES
) -> BatchIterator:
    """Split record batches into slices with about ``slice_bytes`` of data in the ``text`` column."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], slice_bytes=slice_bytes):
            yield batch[row_slice]


def map_batch_slices(
    df: DataFrame,
    func: Callable[[BatchIterator], BatchIterator],
    schema: str | StructType,
    slice_bytes: int = MAX_SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition with ``mapInArrow``, splitting its batches with ``slice_batches`` first."""

    def apply_in_slices(batches: BatchIterator) -> BatchIterator:
        with _release_arrow_memory():
            yield from func(slice_batches(batches, slice_bytes))

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(apply_in_slices, schema)
