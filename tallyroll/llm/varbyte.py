"""Variable-byte encoding of 32-bit integers, with lengths stored separately from the data.

A value takes one to four data bytes, in little-endian order. A control byte holds the lengths of
four values, two bits each (Lemire, Kurz and Rupp, "Stream VByte", 2018). Every row of a ragged
array starts a new control byte, so rows can be moved and decoded independently.
"""

import numpy as np

from tallyroll.llm.ragged import lengths_to_offsets, spans

# Lookup tables: the four value lengths for each control byte, and the bit mask for each length.
LENGTHS_BY_CONTROL_BYTE = (
    (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
).astype(np.uint8)
MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)

# For each two-bit code, which of a value's four bytes are written.
USED_BYTE_MASKS = np.tri(4, dtype=bool).view(np.uint32).ravel()

Ragged = tuple[np.ndarray, np.ndarray]


def encode(values: np.ndarray, offsets: np.ndarray) -> tuple[Ragged, Ragged]:
    """Encode a ragged array as control bytes and data bytes, each with its row offsets."""
    values = values.astype("<u4", copy=False)
    codes = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    data = values.view(np.uint8)[USED_BYTE_MASKS[codes].view(bool)]

    control_offsets, in_use = _control_slots(np.diff(offsets))
    slots = np.zeros(len(in_use), np.uint8)
    slots[in_use] = codes
    control = slots[0::4] | slots[1::4] << 2 | slots[2::4] << 4 | slots[3::4] << 6
    return (control, control_offsets), (
        data,
        offsets + lengths_to_offsets(codes)[offsets],
    )


def decode(control: np.ndarray, data: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Decode consecutive rows into a flat array, given the number of values in each row."""
    lengths = (
        LENGTHS_BY_CONTROL_BYTE.view(np.uint32)
        .ravel()[control]
        .view(np.uint8)[_control_slots(counts)[1]]
    )
    starts = lengths_to_offsets(lengths)
    if starts[-1] != len(data):
        raise ValueError(
            f"control bytes describe {starts[-1]} data bytes, not {len(data)}"
        )
    padded = np.concatenate((data, np.zeros(3, np.uint8)))
    uint32_windows = np.ndarray(len(data), "<u4", padded, strides=(1,))
    return uint32_windows[starts[:-1]] & MASKS[lengths]


def _control_slots(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row offsets in control bytes and a mask of the non-padding two-bit slots."""
    offsets = lengths_to_offsets((counts + 3) // 4)
    in_use = np.ones(4 * offsets[-1], bool)
    in_use[spans(4 * offsets[:-1] + counts, -counts % 4)] = False
    return offsets, in_use
