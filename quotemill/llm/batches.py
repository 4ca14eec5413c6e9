"""Conversions between Spark columns, Arrow batches and flat numpy arrays."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

MIB = 2**20

# Per-row overhead added to the text size, which bounds the row count in blocks of short texts.
_ROW_BYTES = 512


def text_or_empty(column: str) -> Column:
    """Return the column as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def map_texts(
    column: str,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    block_bytes: int,
) -> Column:
    """Apply `func` to blocks of whole texts in an Arrow UDF, returning one value per text."""

    @F.arrow_udf(result_type)
    def map_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[block]) for block in iter_block_slices(texts, block_bytes)]
        )

    return map_blocks(text_or_empty(column))


def iter_block_slices(texts: pa.Array, block_bytes: int) -> Iterator[slice]:
    """Yield consecutive row slices of at most `block_bytes`. A larger text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + _ROW_BYTES)
    start = 0
    while start < len(texts):
        limit = (
            int(np.searchsorted(offsets, offsets[start] + block_bytes, side="right"))
            - 1
        )
        stop = max(start + 1, limit)
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to Arrow-style offsets: each start offset, then the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def concat_lists_by_group(
    lists: pa.ListArray, group_offsets: np.ndarray
) -> pa.ListArray:
    """Concatenate the lists within each group delimited by `group_offsets`."""
    return list_array(lists.offsets.to_numpy()[group_offsets], lists.values)


def get_offsets_and_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based offsets and concatenated bytes of a string or binary array."""
    strings = strings.cast(pa.binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    """Build a binary array as a zero-copy view of `data`, split at `offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values in a sorted array."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_run_start)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each value with one SplitMix64 step, a pseudorandom bijection on 64-bit integers."""
    mixed = values.astype(np.uint64, copy=False) + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed
