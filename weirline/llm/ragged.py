"""Ragged numeric arrays, stored as flat ``values`` and row offsets (``bounds``).

Shuffling packed rows costs a few bytes per value, compared with dozens for one Spark row per value.
"""

import numpy as np
import pyarrow as pa
from zstandard import ZstdCompressor, ZstdDecompressor

_VARINT_LIMITS = np.uint64(1) << np.arange(7, 64, 7, dtype=np.uint64)
_COMPRESSION_THRESHOLD = 128


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def positions_in_row(bounds: np.ndarray) -> np.ndarray:
    """Return the position of each element within its row."""
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(bounds) - 1, np.result_type(values, np.int64))
    non_empty_rows = np.flatnonzero(np.diff(bounds))
    sums[non_empty_rows] = np.add.reduceat(
        values, bounds[non_empty_rows], dtype=sums.dtype
    )
    return sums


def find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted array and the offsets of their runs."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    starts = np.flatnonzero(is_start)
    return sorted_values[starts], np.append(starts, len(sorted_values))


def to_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def pack_into_first_row(values: np.ndarray | pa.Array, num_rows: int) -> pa.ListArray:
    """Build a list column with a batch-level summary in its first row and all other rows empty."""
    return to_lists(values, np.minimum(np.arange(num_rows + 1), 1) * len(values))


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the values and row offsets of a list column. Nulls are treated as empty."""
    lists = _combine_chunks(lists)
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Encode each row as the raw in-memory bytes of its values."""
    offsets = pa.array(bounds * values.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def from_binary(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of a binary or string column. Nulls are treated as empty."""
    column = _combine_chunks(column).cast(pa.binary()).fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)[column.offset :][
        : len(column) + 1
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Encode each row as varints (seven bits per byte), so small values take fewer bytes."""
    remaining = values.astype(np.uint64)
    starts = lengths_to_offsets(
        np.searchsorted(_VARINT_LIMITS, remaining, side="right") + 1
    )
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(remaining):
        has_more = remaining >= 128
        data[positions] = remaining.astype(np.uint8) | (has_more.view(np.uint8) << 7)
        remaining = remaining[has_more] >> 7
        positions = positions[has_more] + 1
    return to_binary(data, starts[bounds])


def unpack(packed: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode varint-encoded rows into signed 64-bit values and row offsets."""
    data, offsets = from_binary(packed)
    ends = np.flatnonzero(data < 128)
    values = data[ends].astype(np.int64)
    widths = np.diff(ends, prepend=-1)
    bytes_read = 1
    pending = np.flatnonzero(widths > 1)
    while len(pending):
        values[pending] = (values[pending] << 7) | (
            data[ends[pending] - bytes_read] & 127
        )
        bytes_read += 1
        pending = pending[widths[pending] > bytes_read]
    return values, np.searchsorted(ends, offsets)


def pack_ascending(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Delta-encode and pack rows of 64-bit values. Each row must be sorted and non-empty."""
    deltas = values.copy()
    deltas[1:] -= values[:-1]
    deltas[bounds[:-1]] = values[bounds[:-1]]
    return pack(deltas, bounds)


def unpack_ascending(
    packed: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    deltas, bounds = unpack(packed)
    prefix_sums = lengths_to_offsets(deltas)
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[bounds[:-1]], np.diff(bounds)),
        bounds,
    )


def compress(column: pa.Array) -> pa.BinaryArray:
    """Compress long rows with zstd, as Spark's shuffle codec lacks entropy coding. Nulls become empty."""
    zstd = ZstdCompressor(level=1)
    rows = (
        b"z" + zstd.compress(row) if len(row) > _COMPRESSION_THRESHOLD else b"-" + row
        for row in _to_byte_strings(column)
    )
    return pa.array(rows, pa.binary())


def decompress(column: pa.Array | pa.ChunkedArray) -> pa.BinaryArray:
    zstd = ZstdDecompressor()
    encoded_rows = _to_byte_strings(column)
    rows = (
        zstd.decompress(row[1:]) if row[:1] == b"z" else row[1:] for row in encoded_rows
    )
    return pa.array(rows, pa.binary())


def _to_byte_strings(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        _combine_chunks(column)
        .cast(pa.binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
    )


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
