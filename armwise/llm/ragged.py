"""Helpers for ragged arrays, represented within tasks as a flat array and row offsets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted unique values."""
    sorted_values = np.sort(values)
    return sorted_values[run_offsets(sorted_values)[:-1]]


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets and lengths of the runs of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2] - boundaries[::2]


def chunk_rows(
    lengths: np.ndarray, max_length: int | np.ndarray
) -> tuple[np.ndarray, ...]:
    """Split rows into chunks of at most ``max_length`` elements.

    Return each chunk's row index, offset within that row, and length.
    """
    max_length = np.broadcast_to(max_length, lengths.shape)
    n_chunks = -(-lengths // max_length)
    row_indices = np.repeat(np.arange(len(lengths)), n_chunks)
    starts = expand_ranges(np.zeros_like(n_chunks), n_chunks) * max_length[row_indices]
    return (
        row_indices,
        starts,
        np.minimum(lengths[row_indices] - starts, max_length[row_indices]),
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a list column's flattened values and list lengths, treating null lists as empty."""
    lengths = pc.list_value_length(column).fill_null(0)
    return pc.list_flatten(column).to_numpy(), lengths.to_numpy()


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array of each row's raw bytes from flat values and row offsets."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of a binary column, which must not contain nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
