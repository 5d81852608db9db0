"""A locality-preserving sort key that clusters documents with similar vocabulary.

A document's *profile* is a small vector of its hashed token frequencies. Profiles are projected
onto their top principal components, and the key is the Hilbert index of the projected point.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mizzle.llm.arrays import offsets_to_segment_ids, sigmoid
from mizzle.llm.hilbert import hilbert_keys
from mizzle.llm.texts import Texts

PROFILE_BITS = 7
PROFILE_SIZE = 2**PROFILE_BITS
KEY_BITS = 48

_FIBONACCI_MULTIPLIER = np.uint32(0x9E3779B9)


def compute_token_profiles(token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the square root of each document's token share per hash bucket, quantised to uint8."""
    n_documents = len(offsets) - 1
    flat_indices = offsets_to_segment_ids(offsets) * PROFILE_SIZE + (
        token_ids * _FIBONACCI_MULTIPLIER >> (32 - PROFILE_BITS)
    )
    counts = np.bincount(flat_indices, minlength=n_documents * PROFILE_SIZE).reshape(
        n_documents, -1
    )
    frequencies = counts / np.maximum(np.diff(offsets), 1)[:, None]
    return np.round(255 * np.sqrt(frequencies)).astype(np.uint8)


def curve_key(df: DataFrame, dimensions: int) -> Column:
    """Fit PCA on the ``profile`` column of ``df`` and return a Hilbert sort key expression."""
    mean, axes = _compute_principal_axes(_sum_moments(df), dimensions)
    bits = KEY_BITS // dimensions

    @F.arrow_udf("long")
    def compute_keys(profiles: pa.Array) -> pa.Array:
        # The sigmoid spreads standardised coordinates roughly uniformly over the grid.
        unit_coords = sigmoid(
            1.7 * np.einsum("dp,pa->da", _profiles_to_matrix(profiles) - mean, axes)
        )
        return pa.array(hilbert_keys(np.round(unit_coords * (2**bits - 1)), bits))

    return compute_keys("profile")


def _profiles_to_matrix(profiles: pa.Array) -> np.ndarray:
    return np.frombuffer(Texts.of(profiles).data, np.uint8).reshape(-1, PROFILE_SIZE)


def _sum_moments(df: DataFrame) -> np.ndarray:
    """Compute the Gram matrix of the profiles, with a constant 1 appended to each profile.

    The sums are integers, so the result does not depend on partitioning.
    """
    matrix_size = PROFILE_SIZE + 1

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((matrix_size, matrix_size), np.int64)
        for batch in batches:
            augmented = np.column_stack(
                [_profiles_to_matrix(batch["profile"]), np.ones(len(batch))]
            )
            sums += (augmented.T @ augmented).astype(np.int64)
        flat_indices = np.flatnonzero(np.triu(sums))
        yield pa.record_batch(
            [flat_indices, sums.ravel()[flat_indices]], ["cell", "part"]
        )

    partial_sums = df.select("profile").mapInArrow(
        compute_partial_sums, "cell long, part long"
    )
    totals = partial_sums.groupBy("cell").agg(F.sum("part").alias("total")).toArrow()
    upper = np.zeros((matrix_size, matrix_size))
    upper.ravel()[totals["cell"].to_numpy()] = totals["total"].to_numpy()
    return upper + np.triu(upper, 1).T


def _compute_principal_axes(
    moments: np.ndarray, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean profile and the top principal axes, scaled to give unit variance."""
    averages = moments / max(moments[-1, -1], 1.0)
    mean = averages[-1, :-1]
    variances, eigenvectors = np.linalg.eigh(averages[:-1, :-1] - np.outer(mean, mean))
    scaled_axes = eigenvectors / np.sqrt(np.maximum(variances, 1.0))
    return mean, np.ascontiguousarray(scaled_axes[:, ::-1][:, :dimensions])
