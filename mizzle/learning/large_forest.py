"""A random forest for training sets on which MLlib's implementation is too slow.

The algorithm matches MLlib's: 32 bins per feature, a Poisson bootstrap of all examples per tree,
the best Gini split over a random feature subset at each node, and pruning of splits that never
change the predicted class. However, MLlib caches a bootstrap count per example and tree, and needs
more passes as the number of nodes grows.

Here each example takes one byte per feature, and bootstrap counts are regenerated from their seed.
Large nodes are split using class counts aggregated across partitions. For smaller nodes in deep
trees, the examples are shuffled to a single task that grows the remaining subtree.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from threading import Lock
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.sql import DataFrame

from mizzle.learning.binned_trees import (
    BINS,
    Bag,
    Binned,
    TreeParams,
    PartialTree,
    Tree,
    bin_features,
    bootstrap_counts,
)
from mizzle.learning.examples import Examples
from mizzle.learning.models import BinnedForest
from mizzle.schema import SEED
from mizzle.sources.folders import materialize

BRANCH_ROWS = 2**19
# Up to this depth, the histograms of all nodes are smaller than the examples they summarise.
_COUNTED_DEPTH = 8
_MIN_BRANCHES = 4
_DRAWS_PER_TASK = 2**23
_BLOCKS_PER_TASK = 8
# Matches the sample size that MLlib uses to compute bin thresholds.
_THRESHOLD_ROWS = 10_000
_BAG_SEED, _NODE_SEED = [SEED, 0], [SEED, 1]

_Block = tuple[int, Binned]
_Branch = tuple[int, int, int]
_Binning = tuple[list[list[float]], RDD[_Block]]

_binning_cache: WeakKeyDictionary[Examples, _Binning] = WeakKeyDictionary()
_binning_lock = Lock()


def fit_binned_forest(
    examples: Examples, rule: TreeParams, n_trees: int
) -> BinnedForest:
    """Fit a forest, growing each tree on its own bootstrap sample of all training examples."""
    thresholds, blocks = _get_or_create_binning(examples)
    subtree_rows = min(BRANCH_ROWS, examples.n_train // _MIN_BRANCHES)
    defer_rows = subtree_rows if rule.max_depth > _COUNTED_DEPTH else 0

    partial_trees = {
        n: PartialTree.start(rule, [*_NODE_SEED, n, 0]) for n in range(n_trees)
    }
    while active_trees := {
        n: partial for n, partial in partial_trees.items() if len(partial.buds)
    }:
        partial_trees |= _grow_level(blocks, active_trees, defer_rows)
    trees = {n: partial.tree.pruned() for n, partial in partial_trees.items()}
    if unfinished := {
        n: partial for n, partial in partial_trees.items() if partial.deferred
    }:
        n_tasks = math.ceil(examples.n_train * len(unfinished) / _DRAWS_PER_TASK)
        trees |= _grow_subtrees(blocks, unfinished, rule, n_tasks)
    return BinnedForest(thresholds, list(trees.values()))


def _get_or_create_binning(examples: Examples) -> _Binning:
    """Return the bin thresholds and binned examples, cached for reuse across forests."""
    with _binning_lock:
        if examples not in _binning_cache:
            thresholds = _compute_bin_thresholds(examples)
            blocks = _binned_blocks(
                examples.training, examples.inputs.names, thresholds
            )
            _binning_cache[examples] = thresholds, blocks
        return _binning_cache[examples]


def _compute_bin_thresholds(examples: Examples) -> list[list[float]]:
    """Compute approximate equal-frequency bin thresholds for each feature."""
    fraction = min(1.0, _THRESHOLD_ROWS / examples.n_train)
    sample = examples.training.sample(fraction, SEED).toArrow()
    thresholds = []
    for name in examples.inputs.names:
        values, counts = np.unique(sample[name].to_numpy(), return_counts=True)
        midpoints = (values[:-1] + values[1:]) / 2
        if len(midpoints) >= BINS:
            quantile_idx = counts.cumsum().searchsorted(
                np.arange(1, BINS) / BINS * len(sample)
            )
            midpoints = np.unique(midpoints.take(quantile_idx, mode="clip"))
        thresholds.append(midpoints.tolist())
    return thresholds


def _binned_blocks(
    training: DataFrame, inputs: Sequence[str], thresholds: list[list[float]]
) -> RDD[_Block]:
    """Return an RDD of (partition ID, binned examples), with the label as the last column."""
    col_names = [*inputs, "target_rain"]
    bin_edges = [*thresholds, [0.5]]

    def bin_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = ([batch[name].to_numpy() for name in col_names] for batch in batches)
        if packed := b"".join(
            bin_features(values, bin_edges).tobytes() for values in columns
        ):
            yield pa.record_batch(
                {"block": [TaskContext.get().partitionId()], "bins": [packed]}
            )

    blocks = materialize(
        training.mapInArrow(bin_partition, "block long, bins binary")
    ).rdd
    n_cores = blocks.context.defaultParallelism
    n_tasks = n_cores * math.ceil(
        blocks.getNumPartitions() / _BLOCKS_PER_TASK / n_cores
    )
    return blocks.coalesce(n_tasks).mapValues(
        lambda bins: Binned.of(np.frombuffer(bins, np.int8).reshape(-1, len(col_names)))
    )


def _grow_level(
    blocks: RDD[_Block], partial_trees: dict[int, PartialTree], defer_rows: int
) -> dict[int, PartialTree]:
    """Split the frontier nodes of all trees in a single pass over the examples."""

    def compute_histograms(block: _Block) -> Iterator[tuple[int, np.ndarray]]:
        block_id, binned = block
        for tree_id, partial in partial_trees.items():
            weights = bootstrap_counts(
                len(binned.rows), [*_BAG_SEED, tree_id, block_id]
            )
            yield tree_id, partial.count_block(binned, weights)

    n_tasks = min(len(partial_trees), math.ceil(blocks.getNumPartitions() / 4))
    histograms = blocks.flatMap(compute_histograms).reduceByKey(np.add, n_tasks)
    split_trees = histograms.map(
        lambda kv: (kv[0], partial_trees[kv[0]].split(kv[1], defer_rows))
    )
    return split_trees.collectAsMap()


def _grow_subtrees(
    blocks: RDD[_Block],
    partial_trees: dict[int, PartialTree],
    rule: TreeParams,
    n_tasks: int,
) -> dict[int, Tree]:
    """Shuffle each deferred leaf's examples to a single task and grow its subtree locally."""
    n_cols = rule.n_inputs + 2

    def key_by_leaf(block: _Block) -> Iterator[tuple[_Branch, tuple[bytes, int]]]:
        block_id, binned = block
        for tree_id, partial in partial_trees.items():
            weights = bootstrap_counts(
                len(binned.rows), [*_BAG_SEED, tree_id, block_id]
            )
            in_bag = np.flatnonzero(weights > 0)
            n_nodes = len(partial.tree.cut)
            leaf_ids = partial.tree.leaves(binned).astype(np.min_scalar_type(n_nodes))[
                in_bag
            ]
            columns = np.vstack([binned.columns, weights.view(np.uint8)])
            sample = columns.take(
                in_bag[leaf_ids.argsort(kind="stable")], axis=1, mode="wrap"
            )
            chunks = np.split(
                sample, np.bincount(leaf_ids, minlength=n_nodes).cumsum(), axis=1
            )
            for leaf, depth in partial.deferred.items():
                if chunk := chunks[leaf].tobytes():
                    compressed = pa.compress(chunk, "zstd", asbytes=True)
                    yield (tree_id, leaf, depth), (compressed, len(chunk))

    def grow_subtree(
        group: tuple[_Branch, Iterable[tuple[bytes, int]]],
    ) -> tuple[int, tuple[int, Tree]]:
        (tree_id, leaf, depth), compressed = group
        chunks = [
            np.frombuffer(pa.decompress(*chunk, "zstd"), np.int8)
            for chunk in compressed
        ]
        sample = np.hstack([chunk.reshape(n_cols, -1) for chunk in chunks])
        subtree = PartialTree.start(rule, [*_NODE_SEED, tree_id, leaf], depth)
        return tree_id, (leaf, subtree.finish(Bag.of(sample[:-1].T, sample[-1])))

    n_tasks = max(n_tasks, blocks.context.defaultParallelism)
    subtrees = blocks.flatMap(key_by_leaf).groupByKey(n_tasks).map(grow_subtree)
    by_tree = subtrees.groupByKey(min(n_tasks, len(partial_trees)))
    trees = by_tree.map(
        lambda kv: (kv[0], partial_trees[kv[0]].tree.grafted(dict(kv[1])))
    )
    return trees.mapValues(Tree.pruned).collectAsMap()
