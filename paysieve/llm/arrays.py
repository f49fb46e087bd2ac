"""Helpers for ragged arrays, stored as flat values plus row start *offsets* and a final end offset."""

import numpy as np
import numpy.typing as npt
import pyarrow as pa


def lengths_to_offsets(lengths: npt.ArrayLike) -> np.ndarray:
    """Convert row lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive identical rows. All columns must have the same length."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def unpack(
    column: pa.Array, dtype: npt.DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values (a zero-copy ``dtype`` view) and offsets of a string or binary column without nulls."""
    is_large = pa.types.is_large_string(column.type) or pa.types.is_large_binary(
        column.type
    )
    _, offset_buffer, data = column.buffers()
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    byte_offsets = np.frombuffer(
        offset_buffer,
        np.int64 if is_large else np.int32,
        column.offset + len(column) + 1,
    )
    byte_offsets = byte_offsets[column.offset :].astype(np.int64)
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row's values into a binary column. This is the inverse of :func:`unpack`."""
    byte_offsets = pa.array(np.asarray(offsets) * values.itemsize).cast(pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
