"""Hyperparameter sampling for the random forest."""

import random
from dataclasses import asdict
from functools import partial

from mizzle.learning.candidates import ForestSettings, fit_forest
from mizzle.learning.tracking import Trial
from mizzle.schema import SEED

TRIALS = 10
MAX_DEPTH = 30
FEATURE_SHARES = (0.05, 0.8)
CLASS_WEIGHTS = ("balanced", "none")
LEAF_SIZES = range(5, 101, 5)


def propose_settings(n_trials: int, seed: int = SEED) -> list[ForestSettings]:
    """Sample hyperparameters evenly across the search space using a Latin hypercube.

    Each hyperparameter's range is split into ``n_trials`` strata, and each stratum is sampled
    once. Depth is sampled on a log scale, since an extra level matters most for shallow trees.
    Samples do not depend on earlier scores, so the trials can run in parallel.
    """
    if n_trials < 1:
        raise ValueError("tuning needs at least one trial")
    rng = random.Random(seed)

    def sample_strata() -> list[float]:
        return [
            (n + rng.random()) / n_trials for n in rng.sample(range(n_trials), n_trials)
        ]

    candidates = []
    for depth, fraction, weight, leaf in zip(
        sample_strata(), sample_strata(), sample_strata(), sample_strata()
    ):
        leaf_size = LEAF_SIZES[int(leaf * len(LEAF_SIZES))]
        low, high = FEATURE_SHARES
        candidates.append(
            ForestSettings(
                max_depth=int((MAX_DEPTH + 1) ** depth),
                max_features=round(low + fraction * (high - low), 3),
                class_weight=CLASS_WEIGHTS[int(weight * len(CLASS_WEIGHTS))],
                min_samples_leaf=leaf_size,
            )
        )
    # Schedule the deepest forests first, since they take longest to train.
    return sorted(candidates, key=lambda settings: -settings.max_depth)


def build_forest_trials(n_trials: int) -> list[Trial]:
    """Build one trial per sampled configuration, numbered from 1."""
    return [
        Trial(
            partial(fit_forest, settings=settings),
            "random_forest",
            {"trial_no": trial_no, **asdict(settings), "seed": SEED},
        )
        for trial_no, settings in enumerate(propose_settings(n_trials), 1)
    ]
