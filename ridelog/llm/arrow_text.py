"""Whole Arrow columns of text seen as one byte array, for vectorised work inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column end to end, and the offsets of its rows.

    Row ``i`` is ``data[offsets[i]:offsets[i + 1]]``; a null row is empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return whole[ends[0] : ends[-1]], ends - ends[0]


def binary_slices(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """An Arrow array whose values are the consecutive slices of ``data`` between ``offsets``."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def take_ranges(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``values[s:s + n]`` for every (s, n) pair, end to end."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(starts - (ends - lengths), lengths)]


def small_batches(batch: pa.RecordBatch, text_column: int, most_bytes: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """Cuts a batch between rows so that each part holds few bytes of text, or one long text."""
    if not batch.num_rows:
        return
    lengths = np.diff(text_bytes(batch.column(text_column))[1])
    first, held = 0, 0
    for i, n in enumerate(lengths.tolist()):
        if held and held + n > most_bytes:
            yield batch.slice(first, i - first)
            first, held = i, 0
        held += n
    yield batch.slice(first)
