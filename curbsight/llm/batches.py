"""Helpers for moving text between Spark, Arrow and NumPy in size-bounded batches."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 4 << 20


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, aliased as ``text``. Nulls become empty bytes."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b"")).alias("text")


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Slice batches to about ``SLICE_BYTES`` of ``column`` each, exceeded by at most one value."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        slice_ids = (np.cumsum(sizes) - sizes) // SLICE_BYTES
        for start, end in pairwise([*run_starts(slice_ids), len(batch)]):
            yield batch.slice(start, end - start)


def values(array: pa.Array) -> list:
    """Convert an Arrow array of bytes or non-null numbers to a Python list."""
    return array.to_numpy(zero_copy_only=False).tolist()


def concat_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts into one byte array and return it with their boundary offsets."""
    return np.frombuffer(b"".join(texts), np.uint8), lengths_to_offsets(
        list(map(len, texts))
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a ``large_binary`` array from ``data`` and ``offsets`` without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def binary_buffers(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of an unsliced ``large_binary`` array."""
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(array) + 1)
    return np.frombuffer(data or b"", np.uint8, offsets[-1]), offsets


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_run_start = np.ones(len(keys), bool)
    is_run_start[1:] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_run_start)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the given ranges into a single index array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
