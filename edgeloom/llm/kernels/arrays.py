"""Helpers for splitting a task's rows into bounded-size chunks and working with ragged arrays."""

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Per-row overhead added to the text size, so that chunks of empty strings are also bounded.
_ROW_BYTES = 256


def iter_text_chunks(texts: pa.Array, chunk_bytes: int = 1 << 20) -> Iterator[pa.Array]:
    """Yield consecutive chunks of about `chunk_bytes` without splitting any text. Nulls become empty strings."""
    texts = texts.fill_null("")
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    for start, stop in pairwise(
        [*find_run_starts(cumulative_bytes // chunk_bytes), len(texts)]
    ):
        yield texts.slice(start, stop - start)


def groups(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[tuple[int, pa.Table]]:
    """Group by the integer column `key`, yielding each value with its rows. The input must be sorted by `key`."""

    def iter_runs() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, stop in pairwise([*find_run_starts(keys), len(keys)]):
                yield int(keys[start]), batch.slice(start, stop - start)

    for key_value, runs in groupby(iter_runs(), lambda run: run[0]):
        yield key_value, pa.Table.from_batches([batch_slice for _, batch_slice in runs])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets (an exclusive prefix sum)."""
    return np.cumsum(sizes) - sizes


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all ranges `[start, start + size)`."""
    return np.repeat(starts - sizes_to_offsets(sizes), sizes) + np.arange(sizes.sum())


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers with pseudorandom output."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def split_to_binary(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split an array into consecutive segments of the given sizes and return each as a binary value."""
    offsets = np.append(0, np.cumsum(sizes) * values.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.ascontiguousarray(values).ravel()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(
        pa.binary()
    )
