"""LEB128 varint encoding for lists of small non-negative integers, at less than half the shuffle size of arrays."""

import numpy as np
import pyarrow as pa

from starlex.llm.batches import from_bytes, lengths_to_offsets, to_bytes

_CONTINUATION_BIT = 0x80


def encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each slice of ``values`` between consecutive ``offsets`` as one binary value."""
    widths = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << bits
    starts = lengths_to_offsets(widths)
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(values):
        remaining = np.flatnonzero(values >= _CONTINUATION_BIT)
        data[positions] = values.astype(np.uint8)
        values = values[remaining] >> 7
        positions = positions[remaining]
        data[positions] |= _CONTINUATION_BIT
        positions = positions + 1
    return from_bytes(data, starts[offsets])


def decode_varints(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``encode_varints`` back into values and offsets."""
    data, offsets = to_bytes(column)
    end_positions = np.flatnonzero(data < _CONTINUATION_BIT)
    values = data[end_positions].astype(np.int32)
    widths = np.diff(end_positions, prepend=-1)
    for step in range(1, widths.max(initial=0)):
        remaining = np.flatnonzero(widths > step)
        values[remaining] = (
            values[remaining] << 7 | data[end_positions[remaining] - step] & 0x7F
        )
    return values, np.searchsorted(end_positions, offsets)
