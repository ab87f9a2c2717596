"""NumPy helpers for ragged arrays, stored as flat values plus row offsets."""

import numpy as np
import pyarrow as pa

ArrowColumn = pa.Array | pa.ChunkedArray


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finaliser."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one index array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each row. Empty rows sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    values = np.sort(values)
    runs = run_offsets(values)
    return values[runs[:-1]], np.diff(runs)


def factorise(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and each input value's index into them."""
    order = np.argsort(values)
    sorted_values = values[order]
    runs = run_offsets(sorted_values)
    indices = np.empty(len(values), np.int64)
    indices[order] = offsets_to_row_indices(runs)
    return sorted_values[runs[:-1]], indices


def as_array(column: ArrowColumn) -> pa.Array:
    """Return the column as a single Arrow array, combining chunks if needed."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row's raw bytes into a binary column, far cheaper for Spark to transfer than one row per value."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack(column: ArrowColumn, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into flat values and row offsets. The column must not contain nulls."""
    column = as_array(column.cast(pa.large_binary()))
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(memoryview(data or b"")[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack_varints(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Pack non-negative integers into a binary column as varints, with seven data bits per byte.

    More compact than ``pack`` when most values are small. Without ``offsets``, all values go in one row.
    """
    sizes = np.ones(len(values), np.uint8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << shift
    starts = lengths_to_offsets(sizes)
    data = np.empty(starts[-1], np.uint8)
    positions, remaining = starts[:-1], values
    while len(remaining):
        has_more = remaining > 127
        data[positions] = remaining.astype(np.uint8) | (has_more.view(np.uint8) << 7)
        pending = np.flatnonzero(has_more)
        positions = positions[pending] + 1
        remaining = remaining[pending] >> 7
    return pack(data, starts[[0, len(values)] if offsets is None else offsets])


def unpack_varints(column: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Decode a column produced by ``pack_varints`` into flat values and row offsets."""
    data, byte_offsets = unpack(column, np.uint8)
    last_bytes = np.flatnonzero(data < 128)
    values = data[last_bytes].astype(np.int64)
    # Index -1 is safe: it wraps around to the last byte, which always terminates a varint.
    pending = np.flatnonzero(data[last_bytes - 1] > 127)
    positions = last_bytes[pending] - 1
    while len(pending):
        values[pending] = (values[pending] << 7) | (data[positions] & 127)
        still_pending = np.flatnonzero(data[positions - 1] > 127)
        pending = pending[still_pending]
        positions = positions[still_pending] - 1
    return values, np.searchsorted(last_bytes, byte_offsets)
