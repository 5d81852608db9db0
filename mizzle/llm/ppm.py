"""Prediction by partial matching (Cleary and Witten, 1984; escape method C of Moffat, 1990).

Each n-gram packs a byte and its preceding symbols into one integer, with the most recent symbol in
the least significant bits. Texts are left-padded with a start symbol, so symbols need nine bits.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from mizzle.llm.arrays import lookup_sorted
from mizzle.llm.texts import Texts, iter_slices

SYMBOL_BITS = 9
START = 256
MAX_ORDER = 6
WINDOW_BYTES = 2**21


def iter_ngrams(texts: Texts, order: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(start_offset, ngrams)`` for each bounded-size window, with one n-gram per byte."""
    data = np.frombuffer(bytes(order) + texts.data, np.uint8)
    lengths = np.diff(texts.offsets)
    for start in range(0, len(texts.data), WINDOW_BYTES):
        end = min(start + WINDOW_BYTES, len(texts.data))
        ngrams = data[start:end].astype(np.int64)
        for step in range(1, order + 1):
            ngrams <<= SYMBOL_BITS
            ngrams |= data[start + step : end + step]
        for position in range(order):
            pad_indices = texts.offsets[:-1][lengths > position] + position
            pad_indices = (
                pad_indices[(pad_indices >= start) & (pad_indices < end)] - start
            )
            start_padding = sum(
                START << SYMBOL_BITS * lag for lag in range(position + 1, order + 1)
            )
            ngrams[pad_indices] = (
                _last_symbols(ngrams[pad_indices], position + 1) | start_padding
            )
        yield start, ngrams


@dataclass(frozen=True)
class ContextTable:
    """All contexts of a given length, sorted ascending, with their next-byte counts."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray
    """Escape count per context: the number of distinct bytes observed after it."""
    totals: np.ndarray
    """Sum of the escape count and all byte counts per context."""
    ruled_out: np.ndarray
    """Total count of this context's bytes in the next shorter context, excluded after an escape."""


@dataclass(frozen=True)
class ContextTree:
    """A static byte-level PPM model; ``levels[n]`` holds the contexts of ``n`` symbols."""

    levels: list[ContextTable]

    @classmethod
    def fit(cls, strings: pa.Array, order: int) -> "ContextTree":
        """Fit the model by counting bytes in contexts of up to ``order`` symbols."""
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"the order must be from 0 to {MAX_ORDER}")
        ngrams = counts = np.zeros(0, np.int64)
        for batch in iter_slices(strings, WINDOW_BYTES):
            for _, window in iter_ngrams(Texts.of(batch), order):
                window_ngrams, window_counts = np.unique(window, return_counts=True)
                ngrams, counts = _sum_counts_by_key(
                    np.append(ngrams, window_ngrams), np.append(counts, window_counts)
                )
        levels = []
        for context_length in range(order, -1, -1):
            suffixes = _last_symbols(ngrams, context_length)
            backoff_ngrams, backoff_counts = _sum_counts_by_key(suffixes, counts)
            contexts, escapes = np.unique(ngrams >> SYMBOL_BITS, return_counts=True)
            context_offsets = np.cumsum(escapes) - escapes
            totals = np.add.reduceat(counts, context_offsets) + escapes
            excluded_counts = np.add.reduceat(
                backoff_counts[np.searchsorted(backoff_ngrams, suffixes)],
                context_offsets,
            )
            levels.append(
                ContextTable(ngrams, counts, contexts, escapes, totals, excluded_counts)
            )
            ngrams, counts = backoff_ngrams, backoff_counts
        return cls(levels[::-1])

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length, in bits, of each n-gram's last byte.

        The probabilities of all 256 byte values sum to 1 in any context.
        """
        probabilities = np.ones(len(ngrams))
        excluded_counts = np.zeros(len(ngrams), np.int64)
        pending_rows = np.arange(len(ngrams))
        for context_length, level in reversed(list(enumerate(self.levels))):
            keys = _last_symbols(ngrams[pending_rows], context_length + 1)
            has_context, context_indices = lookup_sorted(
                level.contexts, keys >> SYMBOL_BITS
            )
            has_ngram, ngram_indices = lookup_sorted(level.grams, keys[has_context])
            weights = level.escapes[context_indices]
            rows = pending_rows[has_context]
            weights[has_ngram] = level.counts[ngram_indices]
            probabilities[rows] *= weights / (
                level.totals[context_indices] - excluded_counts[rows]
            )
            excluded_counts[rows] = level.ruled_out[context_indices]
            pending_rows = np.delete(
                pending_rows, np.flatnonzero(has_context)[has_ngram]
            )
        probabilities[pending_rows] /= 256 - len(self.levels[0].grams)
        return -np.log2(probabilities)


def _last_symbols(ngrams: np.ndarray, count: int) -> np.ndarray:
    return ngrams & ((1 << SYMBOL_BITS * count) - 1)


def _sum_counts_by_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    keys, inverse_indices = np.unique(keys, return_inverse=True)
    return keys, np.bincount(inverse_indices, counts, len(keys)).astype(np.int64)
