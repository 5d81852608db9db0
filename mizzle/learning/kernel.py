"""A support vector classifier with a Gaussian (RBF) kernel, using the Nystroem approximation.

The exact method evaluates the kernel for every pair of examples. Here each example is compared with
a fixed number of landmarks instead. Whitening these kernel values gives features whose inner
products approximate the kernel, and a linear SVM is fitted to them over all examples.

MLlib caches those features and makes about a hundred passes over them. Large training sets use
Newton's method instead, which needs so few passes that the features can be recomputed in each.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from mizzle.learning.examples import MAX_CACHED_ROWS, Examples
from mizzle.learning.models import KernelClassifier, RainModel
from mizzle.learning.newton import MAX_STEPS, Search

GAMMA = 0.7
PENALTY = 1.0
LANDMARKS = 256

# Duplicate landmarks produce zero eigenvalues, whose components cannot be whitened.
_SMALLEST_EIGENVALUE = 1e-8
# The kernel approximation error is far larger than this, so further passes would gain nothing.
_TOLERANCE = 1e-4
# Newton's method needs curvature, so the hinge loss is smoothed over these decreasing widths.
_ROUNDINGS = (1.0, 0.3, 0.1, 0.03)
# Keeps the Hessian invertible when no example falls in the smoothed region of the hinge loss.
_INTERCEPT_PENALTY = 1e-6
_ROWS_AT_ONCE = 1024


def fit_kernel_svm(
    examples: Examples,
    gamma: float = GAMMA,
    penalty: float = PENALTY,
    n_landmarks: int = LANDMARKS,
    max_cached_rows: int = MAX_CACHED_ROWS,
) -> RainModel:
    """Fit an SVM by minimising half the squared norm plus ``penalty`` times total hinge loss."""
    input_cols = examples.inputs.names
    sample_df = examples.inputs.apply(examples.sample(n_landmarks))
    landmarks = np.array(sample_df.select(*input_cols).collect())

    def rbf_kernel(points: np.ndarray) -> np.ndarray:
        squared_norms = (points**2).sum(axis=1)[:, None] + (landmarks**2).sum(axis=1)
        return np.exp(-gamma * (squared_norms - 2 * points @ landmarks.T))

    eigenvalues, eigenvectors = np.linalg.eigh(rbf_kernel(landmarks))
    nonzero_mask = eigenvalues > _SMALLEST_EIGENVALUE
    whitening = eigenvectors[:, nonzero_mask] / np.sqrt(eigenvalues[nonzero_mask])

    def embed_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = np.column_stack([batch[name].to_numpy() for name in input_cols])
            features = rbf_kernel(points) @ whitening
            offsets = np.arange(len(points) + 1, dtype=np.int32) * features.shape[1]
            feature_lists = pa.ListArray.from_arrays(offsets, features.ravel())
            yield pa.record_batch(
                {"features": feature_lists, "label": batch["target_rain"]}
            )

    if examples.n_train > max_cached_rows:
        intercept, *coefficients = _fit_uncached(
            examples, landmarks, whitening, gamma, penalty
        )
    else:
        embedded_df = examples.training.mapInArrow(
            embed_batches, "features array<double>, label int"
        )
        svc = LinearSVC(
            regParam=1 / (penalty * examples.n_train),
            standardization=False,
            tol=_TOLERANCE,
        )
        model = svc.fit(
            embedded_df.withColumn("features", array_to_vector(F.col("features")))
        )
        intercept = model.intercept
        coefficients = model.coefficients.toArray()
    weights = whitening @ coefficients
    classifier = KernelClassifier(
        landmarks.tolist(), weights.tolist(), intercept, gamma
    )
    return RainModel(examples.inputs, classifier, examples.horizon_hours)


def _fit_uncached(
    examples: Examples,
    landmarks: np.ndarray,
    whitening: np.ndarray,
    gamma: float,
    penalty: float,
) -> Sequence[float]:
    """Fit by Newton's method and return the intercept and one coefficient per whitened feature."""
    # Whitening is linear, so it is applied to the sums instead of to every example.
    basis = np.pad(whitening, (1, 0))
    basis[0, 0], size = 1.0, basis.shape[1]
    ridge = np.array([_INTERCEPT_PENALTY, *[1.0] * (size - 1)]) / penalty

    def run_newton(initial_coefs: Sequence[float], smoothing: float) -> Sequence[float]:
        search = Search(initial_coefs, initial_coefs)
        for _ in range(MAX_STEPS):
            coefs = search.trial
            loss, grad, hess = _sum_hinge_moments(
                examples, landmarks, gamma, basis @ coefs, smoothing
            )
            # Whitening amplifies round-off, so add jitter to keep the Hessian positive semidefinite.
            hess = hess + np.eye(len(hess)) * hess.trace() * 1e-14
            grad = basis.T @ grad
            hess = basis.T @ hess @ basis
            search = search.advance(
                np.r_[loss, grad, hess[np.triu_indices(size)]], ridge
            )
            decrement = (grad + ridge * coefs) @ np.subtract(coefs, search.trial)
            if search.done or (
                search.best == coefs and decrement < _TOLERANCE * search.objective
            ):
                return search.best
        raise ArithmeticError(f"the fit did not converge in {MAX_STEPS} steps")

    return reduce(run_newton, _ROUNDINGS, [0.0] * size)


def _sum_hinge_moments(
    examples: Examples,
    landmarks: np.ndarray,
    gamma: float,
    weights: np.ndarray,
    smoothing: float,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Sum the smoothed hinge loss, gradient and Hessian at ``weights`` (intercept first)."""
    input_cols = examples.inputs.names
    size = len(weights)
    # Multiplying [x, ||x||^2, 1] by this matrix gives the RBF exponents; the intercept's is 0.
    terms = np.vstack(
        [2 * landmarks.T, -np.ones(len(landmarks)), -(landmarks**2).sum(axis=1)]
    )
    exponents = gamma * np.pad(terms, ((0, 0), (1, 0)))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loss = 0.0
        grad = np.zeros(size)
        hess = np.zeros((size, size))
        for batch in batches:
            for start in range(0, len(batch), _ROWS_AT_ONCE):
                chunk = batch.slice(start, _ROWS_AT_ONCE)
                points = np.column_stack(
                    [chunk[name].to_numpy() for name in input_cols]
                )
                kernel = (
                    np.c_[points, (points**2).sum(axis=1), np.ones(len(chunk))]
                    @ exponents
                )
                np.exp(kernel, out=kernel)
                signs = 2.0 * chunk["target_rain"].to_numpy() - 1
                slack = 1 - signs * (kernel @ weights)
                loss_deriv = np.clip((slack + smoothing) / (2 * smoothing), 0, 1)
                quadratic_rows = kernel[np.abs(slack) <= smoothing]
                loss += np.where(loss_deriv < 1, smoothing * loss_deriv**2, slack).sum()
                grad -= (signs * loss_deriv) @ kernel
                hess += quadratic_rows.T @ quadratic_rows
        sums = np.r_[loss, grad, hess.ravel() / (2 * smoothing)]
        yield pa.record_batch({"sums": [sums.tobytes()]})

    partial_sums = examples.training.mapInArrow(sum_partition, "sums binary").rdd
    sums = partial_sums.map(lambda row: np.frombuffer(row.sums)).treeReduce(np.add)
    return sums[0], sums[1 : size + 1], sums[size + 1 :].reshape(size, size)
