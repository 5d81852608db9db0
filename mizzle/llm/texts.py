"""Text batches as contiguous UTF-8 buffers, with vectorised word splitting and hashing."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mizzle.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    mix_hash64,
)

WHITE_SPACE = b" \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SLICE_BYTES = 2**19
SLICE_ROWS = 2048

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def iter_slices(strings: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield size-bounded slices of a column. An oversized text gets its own slice, untruncated."""
    offsets = lengths_to_offsets(pc.binary_length(strings).fill_null(0).to_numpy())
    start = 0
    while start < len(strings):
        n_within_budget = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right"))
            - 1
            - start
        )
        count = min(max(n_within_budget, 1), SLICE_ROWS)
        yield strings.slice(start, count)
        start += count


def binary_column(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a buffer and its offsets, without copying the data."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of words. The spans of text ``i`` are at ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Texts:
    """Texts concatenated into one buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> "Texts":
        """Build from a string or binary column, treating nulls as empty."""
        column = strings.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lower(self) -> "Texts":
        """Return a copy with ASCII letters lower-cased and all other bytes unchanged."""
        return Texts(self.data.lower(), self.offsets)

    def among(self, byte_values: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in ``byte_values``."""
        table = bytes(value in byte_values for value in range(256))
        return np.frombuffer(self.data.translate(table), bool)

    def words(self, separators: bytes = WHITE_SPACE) -> WordSpans:
        """Split each text on ``separators`` and return the spans of the non-empty words."""
        is_separator = np.concatenate([[True], self.among(separators), [True]])
        separator_before = is_separator[:-1]
        separator_after = is_separator[1:]
        is_text_boundary = np.zeros(len(self.data) + 1, bool)
        is_text_boundary[self.offsets] = True
        starts = np.flatnonzero(
            ~separator_after & (separator_before | is_text_boundary)
        )
        ends = np.flatnonzero(~separator_before & (separator_after | is_text_boundary))
        return WordSpans(starts, ends, np.searchsorted(starts, self.offsets))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each full span, reading it in 8-byte blocks."""
        uint64_view = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )

        def read_block(start: np.ndarray, end: np.ndarray) -> np.ndarray:
            return uint64_view[start] & _LOW_BYTE_MASKS[np.minimum(end - start, 8)]

        lengths = ends - starts
        sums = mix_hash64(read_block(starts, ends)) + lengths.astype(np.uint64)
        long_spans = np.flatnonzero(lengths > 8)
        if len(long_spans):
            offsets = lengths_to_offsets((lengths[long_spans] - 1) // 8)
            span_ids = offsets_to_segment_ids(offsets)
            block_indices = np.arange(len(span_ids)) - offsets[span_ids] + 1
            blocks = read_block(
                starts[long_spans][span_ids] + 8 * block_indices,
                ends[long_spans][span_ids],
            )
            block_hashes = mix_hash64(
                blocks + block_indices.astype(np.uint64) * GOLDEN_RATIO_64
            )
            sums[long_spans] += np.add.reduceat(block_hashes, offsets[:-1])
        return mix_hash64(sums)


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of ``width`` hashes starting at each position, zero-padding the end."""
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    combined = hashes.copy()
    for shift in range(1, width):
        combined *= GOLDEN_RATIO_64
        combined += padded[shift : shift + len(hashes)]
    return mix_hash64(combined)
