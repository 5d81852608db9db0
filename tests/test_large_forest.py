"""Tests that the forest for large training sets uses all examples and performs on par with MLlib."""

from functools import partial

import numpy as np
import pytest

from mizzle.learning import candidates, large_forest, tuning
from mizzle.learning.binned_trees import (
    Bag,
    Binned,
    TreeParams,
    PartialTree,
    bin_features,
    bootstrap_counts,
)
from mizzle.learning.candidates import N_TREES, fit_forest
from mizzle.learning.large_forest import fit_binned_forest
from mizzle.learning.models import RainModel
from mizzle.plans.models import load_examples
from mizzle.plans.training import tune_forest
from mizzle.schema import SEED


@pytest.fixture(scope="module")
def examples(spark, small_dir):
    return load_examples(spark, small_dir)


def test_deep_tree_leaves_match_weighted_rain_fraction_of_bootstrap_samples(examples):
    forest = fit_binned_forest(examples, TreeParams(6, 3, 11, 5, (1.0, 3.0)), n_trees=3)
    partitions = [np.array(rows).T for rows in examples.training.rdd.glom().collect()]
    blocks = [
        bin_features(list(columns), [*forest.thresholds, [0.5]])
        for columns in partitions
    ]

    for tree_index, tree in enumerate(forest.trees):
        class_counts = np.zeros((len(tree.cut), 2))
        depths = set()
        for block_index, block in enumerate(blocks):
            bag = Bag.bootstrap(block, [SEED, 0, tree_index, block_index])
            for row, sample_count in zip(
                block[bag.starts // block.shape[1]], bag.draws
            ):
                node, depth = 0, 0
                while tree.left[node] != node:
                    node = tree.left[node] + (row[tree.input[node]] > tree.cut[node])
                    depth += 1
                class_counts[node, row[-1]] += sample_count
                depths.add(depth)
        has_samples = class_counts.any(axis=1)
        n_dry, n_rain = class_counts[has_samples].T
        assert class_counts.sum() == pytest.approx(examples.n_train, rel=0.05)
        assert max(depths) == 11 and (n_dry + n_rain).min() == 5
        np.testing.assert_allclose(
            tree.rain[has_samples], 3 * n_rain / (n_dry + 3 * n_rain), atol=1e-6
        )


def test_binned_forest_matches_cached_forest_and_can_be_reloaded(examples, output):
    cached_model = fit_forest(examples)
    binned_model = fit_forest(examples, max_cached_rows=0)
    expected, actual, reloaded = (
        model.predict(examples.rows)
        .toPandas()
        .sort_values("row_id")["probability"]
        .to_numpy()
        for model in (
            cached_model,
            binned_model,
            RainModel.load(binned_model.publish(output)),
        )
    )
    assert len(binned_model.classifier.trees) == N_TREES
    assert np.abs(actual - expected).mean() < 0.02 and np.array_equal(actual, reloaded)
    importances = [
        model.classifier.importances() for model in (binned_model, cached_model)
    ]
    np.testing.assert_allclose(*importances, atol=0.07)


def test_tuning_runs_without_mllib_classifier(spark, tiny_dir, output, monkeypatch):
    monkeypatch.delattr(candidates, "RandomForestClassifier")
    monkeypatch.setattr(tuning, "fit_forest", partial(fit_forest, max_cached_rows=0))
    trials = tune_forest(spark, tiny_dir, output.path, n_trials=2).collect()
    (best_trial,) = [trial for trial in trials if trial.is_best]
    assert best_trial.val_f1_score == max(trial.val_f1_score for trial in trials)
    assert best_trial.test_accuracy > 0.6
    assert len(output.find("runs/artifacts/*/trees")) == len(trials) == 2


def test_forests_on_same_examples_reuse_binned_features(examples, monkeypatch):
    params = TreeParams(6, 2, 2, 5, (1.0, 1.0))
    first_forest = fit_binned_forest(examples, params, n_trees=1)
    monkeypatch.delattr(large_forest, "_binned_blocks")
    np.testing.assert_array_equal(
        fit_binned_forest(examples, params, n_trees=1).trees, first_forest.trees
    )


@pytest.mark.parametrize("inputs_per_node", [1, 2, 5])
def test_columnar_counts_match_row_wise_counts(inputs_per_node):
    rows = (
        np.random.default_rng(1)
        .integers([32] * 6 + [2], size=(40_001, 7))
        .astype(np.int8)
    )
    binned = Binned.of(rows)
    sample_counts = bootstrap_counts(len(rows), [2])
    bag = Bag.of(rows, sample_counts)
    node_ids = np.zeros(np.count_nonzero(sample_counts), int)
    partial_tree = PartialTree.start(
        TreeParams(6, inputs_per_node, 9, 5, (1.0, 1.0)), [3]
    )
    while len(partial_tree.buds):
        counts = partial_tree.count(bag, node_ids)
        np.testing.assert_array_equal(
            partial_tree.count_block(binned, sample_counts), counts
        )
        partial_tree = partial_tree.split(counts, defer_rows=200)
        node_ids = partial_tree.tree.step(bag.bins, bag.starts, node_ids)
        np.testing.assert_array_equal(
            partial_tree.tree.leaves(binned)[sample_counts > 0], node_ids
        )
    assert len(partial_tree.tree.cut) > 100
