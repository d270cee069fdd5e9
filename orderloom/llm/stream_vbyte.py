"""Variable-length encoding of 32-bit integers with separate control and data streams.

Follows the layout in Lemire, Kurz and Rupp, "Stream VByte" (2018). Each integer takes one to four
little-endian data bytes. Each control byte stores the byte length minus one of four integers, two
bits each, least significant bits first. Every list is zero-padded to a multiple of four integers.
"""

from __future__ import annotations

import numpy as np

from orderloom.llm.arrays import RaggedArray, sizes_to_offsets, ranges

_BYTE_LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
# Lookup tables indexed by control byte: how many of the group's 16 bytes are stored, and which.
_DATA_BYTE_COUNTS = _BYTE_LENGTHS.sum(axis=1)
_DATA_BYTE_MASKS = (np.arange(4) < _BYTE_LENGTHS[:, :, None]).reshape(256, 16)


def control_sizes(sizes: np.ndarray) -> np.ndarray:
    """Return the number of control bytes needed for each list size."""
    return (sizes + 3) // 4


def encode(numbers: RaggedArray) -> tuple[RaggedArray, RaggedArray]:
    """Encode each list of integers into its control bytes and data bytes."""
    pad_indices = np.repeat(numbers.bounds[1:], -numbers.sizes % 4)
    padded = np.insert(numbers.values.astype("<u4", copy=False), pad_indices, 0)
    codes = (padded > 0xFF).view(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    data = padded.view(np.uint8).take(_data_byte_indices(control))
    offsets = sizes_to_offsets(control_sizes(numbers.sizes))
    return RaggedArray(control, offsets), RaggedArray(
        data, sizes_to_offsets(_DATA_BYTE_COUNTS.take(control))[offsets]
    )


def decode(control: np.ndarray, data: np.ndarray, sizes: np.ndarray) -> RaggedArray:
    """Decode lists of the given sizes from their concatenated control bytes and data bytes."""
    padded = np.zeros(16 * len(control), np.uint8)
    padded[_data_byte_indices(control)] = data
    pad_indices = ranges(
        4 * sizes_to_offsets(control_sizes(sizes))[:-1] + sizes, -sizes % 4
    )
    return RaggedArray(
        np.delete(padded.view("<u4"), pad_indices), sizes_to_offsets(sizes)
    )


def _data_byte_indices(control: np.ndarray) -> np.ndarray:
    return np.flatnonzero(_DATA_BYTE_MASKS.take(control, axis=0))
