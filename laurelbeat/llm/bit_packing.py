"""Bit packing for unsigned integers with a fixed width of 1 to 32 bits, unpadded and least significant bit first.

Eight values fill a whole number of bytes, so value ``k`` of every group has the same byte and bit offset. Packing
and unpacking therefore take eight strided array operations, and the packed data supports random access.
"""

from __future__ import annotations

import numpy as np

_GROUP_SIZE = 8


def min_bit_width(vocabulary_size: int) -> int:
    """Return the minimum bit width that can represent every id in a vocabulary."""
    return max((vocabulary_size - 1).bit_length(), 1)


def pack(values: np.ndarray, bits: int) -> bytes:
    """Pack the values into ``ceil(len(values) * bits / 8)`` bytes."""
    if int(values.max(initial=0)) >> bits:
        raise ValueError(f"{values.max()} does not fit in {bits} bits.")
    groups = np.zeros((-(-len(values) // _GROUP_SIZE), _GROUP_SIZE), np.uint64)
    groups.ravel()[: len(values)] = values
    # Use one row per group, padded so that its last value can be written as a full 64-bit word.
    rows = np.zeros((len(groups), bits + 8), np.uint8)
    for lane in range(_GROUP_SIZE):
        byte_offset, shift = divmod(lane * bits, 8)
        rows[:, byte_offset : byte_offset + 8].view("<u8")[:, 0] |= (
            groups[:, lane] << shift
        )
    return rows[:, :bits].tobytes()[: -(-len(values) * bits // 8)]


def unpack(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Unpack values ``start`` to ``stop - 1``, reading only the groups that contain them."""
    first_group = start // _GROUP_SIZE
    n_groups = -(-stop // _GROUP_SIZE) - start // _GROUP_SIZE
    data = packed[first_group * bits : (first_group + n_groups) * bits].ljust(
        (n_groups + 1) * bits + 8, b"\0"
    )
    groups = np.empty((n_groups, _GROUP_SIZE), "<u4")
    for lane in range(_GROUP_SIZE):
        byte_offset, shift = divmod(lane * bits, 8)
        groups[:, lane] = (
            np.ndarray(n_groups, "<u8", data, byte_offset, (bits,)) >> shift
            & (1 << bits) - 1
        )
    return groups.ravel()[
        start - first_group * _GROUP_SIZE : stop - first_group * _GROUP_SIZE
    ]
