"""Hilbert curve indexing (Skilling, 2004)."""

import numpy as np


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates in ``[0, 2 ** bits)``.

    Cells with consecutive indices are adjacent in the grid. An index uses at most 63 bits.
    """
    if coords.shape[1] * bits > 63:
        raise ValueError("the grid has too many cells for a 64-bit key")
    axes = coords.T.astype(np.int64)
    levels = [1 << level for level in range(bits - 1, 0, -1)]
    # From the coarsest level down, rotate and reflect each sub-cube into the standard orientation.
    for level in levels:
        for axis in axes:
            is_upper_half = (axis & level) != 0
            swap_mask = np.where(is_upper_half, 0, (axes[0] ^ axis) & (level - 1))
            axes[0] ^= np.where(is_upper_half, level - 1, swap_mask)
            axis ^= swap_mask
    # The axes now hold the bits of the Gray-coded index. Interleave and decode them.
    keys = np.zeros(len(coords), np.int64)
    parity = np.zeros(len(coords), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            parity ^= (axis >> level) & 1
            keys = keys << 1 | parity
    return keys
