"""NumPy views of Arrow batches, and array utilities used inside tasks."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are several times larger than the input text, so tasks process this many bytes at a time.
SLICE_BYTES = 2 << 20

_GATHER_CHUNK_BYTES = 1 << 15


def flatten(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a binary array and the len(values) + 1 offsets that delimit its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def gather_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.LargeBinaryArray:
    """Extract substrings in chunks, since the index array is eight times the size of the bytes it selects."""
    parts = [
        data[concat_ranges(starts[part], lengths[part])]
        for part in slice_by_size(lengths, _GATHER_CHUNK_BYTES)
    ]
    return unflatten(np.concatenate([data[:0], *parts]), lengths_to_offsets(lengths))


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into consecutive slices. A slice may exceed `target_size` by less than its last item's size."""
    start_offsets = lengths_to_offsets(sizes)[:-1]
    for start, end in pairwise(
        [*find_run_starts(start_offsets // target_size).tolist(), len(sizes)]
    ):
        yield slice(start, end)


def slice_texts(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes)


def split_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about `target_bytes` of ``text``. A longer text is never split.

    All columns are marked nullable to match batches that a task builds itself, so the task can return both.
    """
    for batch in batches:
        for row_slice in slice_texts(batch["text"], target_bytes):
            yield pa.record_batch(batch[row_slice].columns, batch.column_names)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def split_lengths(
    lengths: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split items into chunks of at most `limit`. Return each chunk's item index, offset in the item and length."""
    counts = (lengths + limit - 1) // limit
    indices = np.repeat(np.arange(len(lengths)), counts)
    offsets = limit * concat_ranges(np.zeros_like(counts), counts)
    return indices, offsets, np.minimum(lengths[indices] - offsets, limit)


def positions_to_rows(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Map positions in a flattened array to row indices. `positions` must be in ascending order."""
    return np.repeat(
        np.arange(len(offsets) - 1), np.diff(np.searchsorted(positions, offsets))
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def aggregate_over_runs(
    ufunc: np.ufunc, values: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Reduce each run with `ufunc` (sum, minimum, etc.) and repeat the result for every element of the run."""
    return np.repeat(
        ufunc.reduceat(values, starts), np.diff(starts, append=len(values))
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian 64-bit word starting at each byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash unsigned 64-bit integers using the SplitMix64 finaliser and its standard constants."""
    mixed = values + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed
