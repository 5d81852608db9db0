"""Tests that the kernel SVM converges to its optimum without caching its features."""

import numpy as np

from mizzle.learning import kernel
from mizzle.plans.models import load_examples


def test_uncached_fit_matches_cached_fit(spark, small_dir, monkeypatch):
    examples = load_examples(spark, small_dir)
    training_pdf = examples.training.toPandas()
    signed_labels = 2 * training_pdf.pop("target_rain").to_numpy() - 1

    def fit_and_evaluate(**options) -> tuple[float, np.ndarray]:
        model = kernel.fit_kernel_svm(examples, **options).classifier
        landmarks = np.array(model.landmarks)
        weights = np.array(model.weights)

        def rbf_kernel(points: np.ndarray) -> np.ndarray:
            return np.exp(-0.7 * ((points[:, None] - landmarks) ** 2).sum(axis=2))

        margins = rbf_kernel(training_pdf.to_numpy()) @ weights + model.intercept
        hinge_loss = np.maximum(1 - signed_labels * margins, 0).sum()
        return weights @ rbf_kernel(landmarks) @ weights / 2 + hinge_loss, margins > 0

    cached_objective, cached_predictions = fit_and_evaluate()
    monkeypatch.delattr(kernel, "LinearSVC")
    objective, predictions = fit_and_evaluate(max_cached_rows=0)
    assert (
        objective < 1.001 * cached_objective
        and (predictions == cached_predictions).mean() > 0.99
    )
