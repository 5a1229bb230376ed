"""Serialise slices of a sorted integer table into compact binary payloads for shuffling.

A value is delta-encoded when all preceding columns match the previous row. Large payloads are then compressed. Small
payloads, which dominate when there are many destinations, are varint-encoded together in one vectorised pass, so the
cost scales with the number of rows rather than the number of payloads.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from accordant.llm.arrays import (
    Columns,
    downcast_ints,
    sizes_to_offsets,
    list_parent_indices,
    compress_table,
    concat_ranges,
    reduce_lists,
    to_numpy,
    decompress_table,
)

PAYLOAD_SCHEMA = "size long, parcel binary"

_COMPRESSION_THRESHOLD = 256
_VARINT_DATA_BITS = 7
_CONTINUATION_BIT = 1 << _VARINT_DATA_BITS


def pack_payloads(
    table: Columns, sizes: np.ndarray
) -> dict[str, np.ndarray | pa.Array]:
    """Encode consecutive row slices as ``PAYLOAD_SCHEMA`` columns. Each slice must be sorted and non-empty."""
    offsets, encoded = sizes_to_offsets(sizes), []
    same_prefix = _continuation_mask(offsets)
    for column in table:
        deltas = column - np.roll(column, 1)
        encoded.append(np.where(same_prefix, deltas, column))
        same_prefix &= deltas == 0

    is_large = sizes >= _COMPRESSION_THRESHOLD
    small_sizes = sizes * ~is_large
    small_rows = concat_ranges(offsets[:-1], small_sizes)
    data, byte_offsets = _encode_varints(
        np.column_stack([column[small_rows] for column in encoded]).ravel()
    )
    buffers = [
        None,
        pa.py_buffer(
            byte_offsets[sizes_to_offsets(small_sizes) * len(table)].astype(np.int32)
        ),
        pa.py_buffer(data),
    ]
    compressed = [
        compress_table([column[offsets[i] : offsets[i + 1]] for column in encoded])
        for i in np.flatnonzero(is_large)
    ]
    payloads = pa.Array.from_buffers(pa.binary(), len(sizes), buffers)
    return {
        "size": sizes,
        "parcel": pc.replace_with_mask(
            payloads, is_large, pa.array(compressed, pa.binary())
        ),
    }


def unpack_payloads(
    payloads: pa.RecordBatch | pa.Table, column_count: int
) -> list[np.ndarray]:
    """Decode the payloads and concatenate their rows in order."""
    sizes = to_numpy(payloads["size"])
    offsets = sizes_to_offsets(sizes)
    is_large = sizes >= _COMPRESSION_THRESHOLD
    encoded = np.empty((column_count, offsets[-1]), np.int64)
    varint_values = _decode_varints(
        b"".join(to_numpy(payloads["parcel"].filter(~is_large)))
    )
    encoded[:, concat_ranges(offsets[:-1], sizes * ~is_large)] = varint_values.reshape(
        -1, column_count
    ).T
    for i in np.flatnonzero(is_large):
        encoded[:, offsets[i] : offsets[i + 1]] = decompress_table(
            payloads["parcel"][i].as_py()
        )

    same_prefix = _continuation_mask(offsets)
    table = []
    for deltas in encoded:
        totals = np.cumsum(deltas)
        table.append(
            downcast_ints(
                totals
                - np.maximum.accumulate(np.where(same_prefix, 0, totals - deltas))
            )
        )
        same_prefix &= deltas == 0
    return table


def _continuation_mask(offsets: np.ndarray) -> np.ndarray:
    mask = np.ones(offsets[-1], bool)
    mask[offsets[:-1]] = False
    return mask


def _encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return varint bytes (7 data bits plus a continuation bit) and each value's offset, then the total length."""
    lengths = np.searchsorted(_CONTINUATION_BIT ** np.arange(1, 9), values, "right") + 1
    offsets = sizes_to_offsets(lengths)
    value_indices = list_parent_indices(lengths)
    data = (
        values[value_indices]
        >> _VARINT_DATA_BITS * (np.arange(len(value_indices)) - offsets[value_indices])
    ) % _CONTINUATION_BIT + _CONTINUATION_BIT
    data[offsets[1:] - 1] -= _CONTINUATION_BIT
    return data.astype(np.uint8), offsets


def _decode_varints(data: bytes) -> np.ndarray:
    byte_values = np.frombuffer(data, np.uint8).astype(np.int64)
    lengths = np.diff(np.flatnonzero(byte_values < _CONTINUATION_BIT), prepend=-1)
    return reduce_lists(
        np.add,
        byte_values % _CONTINUATION_BIT
        << _VARINT_DATA_BITS * concat_ranges(0 * lengths, lengths),
        lengths,
    )
