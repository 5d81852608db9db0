"""Word shingling and near-duplicate clustering of the shingle sets within a single task."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa

from mizzle.llm.arrays import distinct, lengths_to_offsets, offsets_to_segment_ids
from mizzle.llm.set_sketch import JointEstimate
from mizzle.llm.texts import Texts, rolling_hashes


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH banding parameters for near-duplicate detection.

    Two texts are near-duplicates if the Jaccard similarity of their shingles is at least
    ``min_percent``. The default bands miss a pair at exactly 75% with probability 2e-6.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 48
    band_registers: int = 5

    @property
    def n_registers(self) -> int:
        """The number of registers per sketch."""
        return self.bands * self.band_registers

    def holds(self, overlap: Any, size: Any, other_size: Any) -> Any:
        """Check whether an intersection size meets the threshold. Accepts arrays and columns."""
        return 100 * overlap >= self.min_percent * (size + other_size - overlap)


def compute_shingle_sets(strings: pa.Array, width: int) -> list[np.ndarray]:
    """Return sorted, distinct 64-bit hashes of each text's lower-cased ``width``-word shingles.

    A text with fewer than ``width`` words yields one shingle, or none if it has no words.
    """
    texts = Texts.of(strings).lower()
    words = texts.words()
    # Zero-pad each text so that shingles do not cross text boundaries.
    padded = np.zeros(len(words.starts) + width * len(texts), np.uint64)
    positions = np.arange(len(words.starts)) + width * offsets_to_segment_ids(
        words.offsets
    )
    padded[positions] = texts.hashes(words.starts, words.ends)
    shingles = rolling_hashes(padded, width)
    n_words = np.diff(words.offsets)
    starts = words.offsets[:-1] + width * np.arange(len(texts))
    counts = np.maximum(n_words - width + 1, n_words > 0)
    return [
        distinct(shingles[start : start + count])
        for start, count in zip(starts, counts)
    ]


class SketchedSets:
    """Non-empty sets with their sketches and current cluster labels."""

    def __init__(
        self,
        sets: Sequence[np.ndarray],
        registers: np.ndarray,
        labels: np.ndarray,
        rule: SimilarityConfig,
    ) -> None:
        self._registers = registers
        self.labels = labels.copy()
        self._rule = rule
        self._sizes = np.array([len(elements) for elements in sets])
        window_hashes = rolling_hashes(
            registers.ravel().astype(np.uint64), rule.band_registers
        )
        self._bands = (
            window_hashes[:: rule.band_registers].reshape(len(sets), rule.bands).copy()
        )

        # Elements that occur in only one set cannot contribute to an intersection.
        _, codes, counts = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        encoded_sets = np.split(codes, np.cumsum(self._sizes)[:-1])
        self._shared = [elements[counts[elements] > 1] for elements in encoded_sets]
        self._n_shared = np.array([len(elements) for elements in self._shared])
        self._marks = np.zeros(len(counts), bool)

    def link(self, query: int, candidates: np.ndarray) -> None:
        """Merge the clusters of the query set and its matching candidates under the minimum label.

        Filters run from cheapest to most expensive: sizes, LSH bands, joint estimate, exact overlap.
        """
        size, sizes = self._sizes[query], self._sizes
        max_overlap = np.minimum(self._n_shared[query], self._n_shared[candidates])
        in_other_cluster = self.labels[candidates] != self.labels[query]
        candidates = candidates[
            in_other_cluster & self._rule.holds(max_overlap, size, sizes[candidates])
        ]
        candidates = candidates[
            (self._bands[candidates] == self._bands[query]).any(axis=1)
        ]
        if len(candidates):
            query_sketch = self._registers[query]
            candidate_sketches = self._registers[candidates]
            estimate = JointEstimate(
                query_sketch, size, candidate_sketches, sizes[candidates]
            )
            candidates = candidates[estimate.may_reach(self._rule.min_percent / 100)]
        if len(candidates):
            matches = candidates[
                self._rule.holds(
                    self._common(query, candidates), size, sizes[candidates]
                )
            ]
            merged_labels = self.labels[np.append(matches, query)]
            self.labels[np.isin(self.labels, merged_labels, kind="sort")] = (
                merged_labels.min()
            )

    def _common(self, query: int, candidates: np.ndarray) -> np.ndarray:
        self._marks[self._shared[query]] = True
        hits = self._marks[
            np.concatenate([self._shared[candidate] for candidate in candidates])
        ]
        self._marks[self._shared[query]] = False
        return np.add.reduceat(
            hits, lengths_to_offsets(self._n_shared[candidates])[:-1], dtype=np.int64
        )
