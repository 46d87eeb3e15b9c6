"""NumPy views of Arrow columns, for the work that tasks do on a batch of rows.

A ragged column is one flat array plus offsets: row `i` owns `flat[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Tasks handle about this much text at a time, which bounds their memory.
SLICE_BYTES = 1 << 20
# An odd 64-bit multiplier: the fraction of the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

Batches = Iterator[pa.RecordBatch]


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where rows of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_row_indices(offsets: np.ndarray) -> np.ndarray:
    """The row of each flat element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges with these starts and lengths, laid end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Mark the first element, and each that differs from the one before in any column."""
    opens = np.ones(len(columns[0]), bool)
    opens[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return opens


def flatten_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a text or binary column, in which null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_list(column: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """The elements and offsets of a list column, in which null counts as empty."""
    return column.flatten(), lengths_to_offsets(_row_sizes(column))


def to_binary_array(flat: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """A binary column whose rows hold the raw bytes of their elements."""
    bounds = pa.array(offsets * flat.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(flat))
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, bounds, data])


def to_list_array(flat: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """A list column from its elements and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)


def concat_binary_rows(column: pa.Array, offsets: np.ndarray) -> pa.BinaryArray:
    """Concatenate the rows of a binary column between consecutive offsets."""
    data, bounds = flatten_bytes(column)
    return to_binary_array(data, bounds[offsets])


def extract_spans(
    flat: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.BinaryArray:
    """A binary column of ascending spans of `flat` that don't overlap."""
    bounds = np.append(np.column_stack([starts, ends]), len(flat))
    return to_binary_array(flat, bounds).take(np.arange(0, 2 * len(starts), 2))


def slice_batches(
    batches: Batches, column: str = "text", size: int = SLICE_BYTES
) -> Batches:
    """Cut batches between rows, to about `size` bytes or list elements of `column` each."""
    for batch in batches:
        part = lengths_to_offsets(_row_sizes(batch[column]))[:-1] // size
        for start, end in pairwise([*np.flatnonzero(run_start_mask(part)), len(part)]):
            yield batch.slice(start, end - start)


def pack_varints(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Store rows of unsigned integers with seven bits to a byte, so small ones take one byte."""
    values = values.astype(np.uint64, copy=False)
    widest = max(1, -(-int(values.max(initial=0)).bit_length() // 7))
    digits = np.empty((len(values), widest), np.uint8)
    used = np.ones((len(values), widest + 1), bool)
    lengths = np.ones(len(values), np.uint8)
    for place in range(widest):
        low = values.astype(np.uint8) & 127
        values = values >> 7
        used[:, place + 1] = more = values > 0
        digits[:, place] = low | (more.view(np.uint8) << 7)
        lengths += more
    return to_binary_array(digits[used[:, :-1]], lengths_to_offsets(lengths)[offsets])


def unpack_varints(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The integers and offsets that `pack_varints` stored."""
    data, bounds = flatten_bytes(column)
    starts = np.concatenate([[0], np.flatnonzero(data < 128) + 1])
    lengths = np.diff(starts)
    values = (data[starts[:-1]] & 127).astype(np.uint64)
    for place in range(1, lengths.max(initial=0)):
        digit = (data.take(starts[:-1] + place, mode="clip") & 127) * (lengths > place)
        values |= digit.astype(np.uint64) << (7 * place)
    return values, np.searchsorted(starts, bounds)


def _row_sizes(column: pa.Array) -> np.ndarray:
    measure = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
    )
    return measure(column).fill_null(0).to_numpy()
