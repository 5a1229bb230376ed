"""NumPy helpers for the ragged lists and integer tables that tasks work on. A table is a sequence of columns."""

import struct
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

Columns = Sequence[np.ndarray]


def to_numpy(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some consecutive lists starts, and where the last ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def list_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """For each item of some consecutive lists, the number of its list."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all the given ranges, one range after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def reduce_lists(
    operation: np.ufunc, items: np.ndarray, sizes: np.ndarray, empty: float = 0
) -> np.ndarray:
    """Reduce each of some consecutive lists. The result has the type of ``empty``, which an empty list gives."""
    results = np.full(len(sizes), empty)
    results[sizes > 0] = operation.reduceat(
        items, sizes_to_offsets(sizes)[:-1][sizes > 0], dtype=results.dtype
    )
    return results


def count_in_lists(is_counted: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The true items in each of some consecutive lists. Summing them would first make every item eight bytes wide."""
    return np.diff(np.searchsorted(np.flatnonzero(is_counted), sizes_to_offsets(sizes)))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into stretches whose sizes add up to less than ``limit`` plus that of their last item."""
    cuts = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*cuts.tolist(), len(sizes)])
    )


def downcast_ints(column: np.ndarray) -> np.ndarray:
    """A column of non-negative integers in half the memory, if they fit."""
    return column.astype(np.int32) if column.max(initial=0) < 2**31 else column


def row_keys(table: Columns) -> np.ndarray:
    """One integer per row that compares as the rows do. The columns must not be negative."""
    keys = np.zeros(len(table[0]), np.int64)
    key_count = 1
    for column in table:
        width = int(column.max(initial=0)) + 1
        if key_count * width >= 2**63:
            distinct, keys = np.unique(keys, return_inverse=True)
            key_count = len(distinct)
        keys = keys * width + column
        key_count = key_count * width
    return keys


def sort_rows(table: Columns) -> list[np.ndarray]:
    """The rows in order. They are sorted as single integers, which is several times faster than by their places."""
    keys = np.zeros(len(table[0]), np.int64)
    key_bits = 0
    steps = []
    for column in table:
        bits = int(column.max(initial=0)).bit_length()
        prefixes = None
        if key_bits + bits > 63:
            prefixes, keys = np.unique(keys, return_inverse=True)
            key_bits = len(prefixes).bit_length()
        keys = keys << bits | column
        key_bits = key_bits + bits
        steps.append((bits, prefixes))
    keys, columns = np.sort(keys), []
    for bits, prefixes in reversed(steps):
        columns.insert(0, downcast_ints(keys & ((1 << bits) - 1)))
        keys = keys >> bits if prefixes is None else prefixes[keys >> bits]
    return columns


def is_run_start(table: Columns) -> np.ndarray:
    """Whether each row differs from the one before it."""
    starts = np.zeros(len(table[0]), bool)
    starts[:1] = True
    for column in table:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def distinct_rows(table: Columns) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct rows in order, and for each given row its place among them."""
    keys = row_keys(table)
    order = np.argsort(keys)
    starts = is_run_start([keys[order]])
    places = np.empty(len(keys), np.int64)
    places[order] = np.cumsum(starts) - 1
    firsts = order[starts]
    return [column[firsts] for column in table], places


def searchsorted_rows(sorted_table: Columns, probes: Columns) -> np.ndarray:
    """For each row of ``probes``, how many rows of the table are less."""
    size = len(sorted_table[0])
    before = np.zeros(len(probes[0]), np.int64)
    for step in reversed(range(size.bit_length())):
        rows = np.minimum(before + (1 << step), size) - 1
        is_less = np.zeros(len(before), bool)
        for column, probe in zip(reversed(sorted_table), reversed(probes), strict=True):
            is_less = np.where(column[rows] == probe, is_less, column[rows] < probe)
        before = np.where(is_less, rows + 1, before)
    return before


def compress_table(table: Columns) -> bytes:
    """Compress a table of non-negative integers, each byte position on its own, since high bytes hardly vary."""
    widths = [(int(column.max(initial=0)).bit_length() + 7) // 8 for column in table]
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    parts = [struct.pack("<QB", len(table[0]), len(table)), bytes(widths)]
    for column, width in zip(table, widths, strict=True):
        for plane in column.astype("<i8").view(np.uint8).reshape(-1, 8).T[:width]:
            parts += [
                compressor.compress(plane.tobytes()),
                compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*parts, compressor.flush()])


def decompress_table(packed: bytes) -> np.ndarray:
    row_count, column_count = struct.unpack_from("<QB", packed)
    widths = packed[9 : 9 + column_count]
    content = (
        zstandard.ZstdDecompressor()
        .decompressobj()
        .decompress(packed[9 + column_count :])
    )
    planes = np.frombuffer(content, np.uint8).reshape(sum(widths), row_count)
    table = np.zeros((column_count, row_count, 8), np.uint8)
    places = [
        (column, byte) for column, width in enumerate(widths) for byte in range(width)
    ]
    for (column, byte), plane in zip(places, planes, strict=True):
        table[column, :, byte] = plane
    return table.view("<i8")[:, :, 0]


def concat_tables(tables: Sequence[Columns]) -> list[np.ndarray]:
    return [np.concatenate(parts) for parts in zip(*tables, strict=True)]
