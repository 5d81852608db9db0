"""SetSketch (Ertl, 2021): a compact, mergeable sketch for LSH banding and similarity estimation.

Each set element is assigned an exponentially distributed value per register, and the register
stores the quantised logarithm of the minimum. The sketch of a union is the element-wise maximum of
the input sketches. Two sets match in a register with probability close to their Jaccard similarity.
"""

import math
from collections.abc import Sequence

import numpy as np

from mizzle.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    mix_hash64,
)

# With this base and rate, 16-bit registers cover sets of up to 10 ** 18 elements.
BASE = 1.001
RATE = 20.0
REGISTER_DTYPE = np.dtype("<u2")

PART_ELEMENTS = 2**16


def sketch(sets: Sequence[np.ndarray], n_registers: int) -> np.ndarray:
    """Return one row of registers per set of 64-bit hashes. Large sets are sketched in chunks."""
    registers = _sketch_parts(
        [elements[:PART_ELEMENTS] for elements in sets], n_registers
    )
    for row, elements in enumerate(sets):
        for start in range(PART_ELEMENTS, len(elements), PART_ELEMENTS):
            chunk_sketch = _sketch_parts(
                [elements[start : start + PART_ELEMENTS]], n_registers
            )
            registers[row] = merge(registers[row], chunk_sketch[0])
    return registers


def merge(registers: np.ndarray, other_registers: np.ndarray) -> np.ndarray:
    """Return the registers of the union of two sets."""
    return np.maximum(registers, other_registers)


class JointEstimate:
    """Estimates the Jaccard similarity of one set to each of several others from their sketches."""

    def __init__(
        self,
        registers: np.ndarray,
        size: int,
        other_registers: np.ndarray,
        other_sizes: np.ndarray,
    ):
        self._above = np.count_nonzero(registers > other_registers, axis=1)
        self._below = np.count_nonzero(registers < other_registers, axis=1)
        self._equal = len(registers) - self._above - self._below
        self._own_share = size / (size + other_sizes)
        self._other_share = 1.0 - self._own_share

    def similarity(self) -> np.ndarray:
        """Return the maximum-likelihood Jaccard estimate (closed form for a base near 1)."""
        product = self._own_share * self._other_share
        own_term = self._own_share**2 * (self._equal + self._below)
        other_term = self._other_share**2 * (self._equal + self._above)
        root = np.sqrt(
            (own_term - other_term) ** 2 + 4 * self._above * self._below * product**2
        )
        return (own_term + other_term - root) / (
            2 * (self._above + self._below + self._equal) * product
        )

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of ``similarity`` given the register comparison counts."""
        p_above = _exceedance_probability(
            self._own_share - self._other_share * similarity
        )
        p_below = _exceedance_probability(
            self._other_share - self._own_share * similarity
        )
        probabilities = np.maximum([p_above, p_below, 1.0 - p_above - p_below], 1e-12)
        return (np.log(probabilities) * [self._above, self._below, self._equal]).sum(
            axis=0
        )

    def may_reach(self, threshold: float, max_z_score: float = 5.0) -> np.ndarray:
        """Flag pairs where a likelihood-ratio test cannot reject similarity >= ``threshold``."""
        estimate = self.similarity()
        test_statistic = 2.0 * (
            self.log_likelihood(estimate) - self.log_likelihood(threshold)
        )
        return (estimate >= threshold) | (test_statistic <= max_z_score**2)


def _exceedance_probability(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return P(register > other register), given the fraction of the union only in this set."""
    return -np.log1p(
        -np.maximum(exclusive_fraction, 0.0) * (1.0 - 1.0 / BASE)
    ) / math.log(BASE)


def _sketch_parts(sets: Sequence[np.ndarray], n_registers: int) -> np.ndarray:
    """Sketch sets by assigning ascending, exponentially spaced values to random registers.

    Each element seeds its own sequence, which stops once it exceeds all of the set's register
    minima. This usually takes only a few draws.
    """
    minima = np.full((len(sets), n_registers), np.inf)
    seeds = np.concatenate(sets)
    set_ids = offsets_to_segment_ids(lengths_to_offsets(list(map(len, sets))))
    last_values, n_drawn = np.zeros(len(seeds)), 0
    while len(seeds):
        draws = np.arange(n_drawn, n_drawn + n_drawn // 2 + 1, dtype=np.uint64) + 1
        bits = mix_hash64(seeds + draws[:, None] * GOLDEN_RATIO_64)
        values = -np.log(((bits >> 24).view(np.int64) + 0.5) / 2.0**40)
        values[0] += last_values
        np.cumsum(values, axis=0, out=values)
        targets = ((bits & 0xFFFFFF) * n_registers >> 24).view(
            np.int64
        ) + set_ids * n_registers
        np.minimum.at(minima.ravel(), targets.ravel(), values.ravel())
        active = np.flatnonzero(values[-1] < minima.max(axis=1)[set_ids])
        seeds = seeds[active]
        set_ids = set_ids[active]
        last_values = values[-1, active]
        n_drawn += len(draws)
    levels = np.floor(1.0 - np.log(minima / (n_registers * RATE)) / math.log(BASE))
    return np.clip(levels, 0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)
